"""Photo and digit jobs that SQL can state, against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, oracle
from lattica.plans import digits as D
from lattica.plans import photos as P

CASES = [
    ("photo_quarantine", P.photo_quarantine, P.PHOTO_QUARANTINE_SQL),
    ("kernel_catalog_check", P.kernel_catalog_check, P.KERNEL_CATALOG_CHECK_SQL),
    ("digit_quarantine", D.digit_quarantine, D.DIGIT_QUARANTINE_SQL),
    ("minibatches", D.minibatches, D.MINIBATCHES_SQL),
    ("one_hot", D.one_hot, D.ONE_HOT_SQL),
    ("split_channels", P.split_channels, P.SPLIT_CHANNELS_SQL),
    ("grayscale", P.grayscale, P.GRAYSCALE_SQL),
    ("grayscale_rounded", P.grayscale_rounded, P.GRAYSCALE_ROUNDED_SQL),
    ("photo_ingest", P.photo_ingest, P.PHOTO_INGEST_SQL),
    ("camera_report", P.camera_report, P.CAMERA_REPORT_SQL),
    ("assemble_images", P.assemble_images, P.ASSEMBLE_IMAGES_SQL),
    ("photo_gray_job", P.photo_gray_job, P.PHOTO_GRAY_JOB_SQL),
    ("photo_blur_job", P.photo_blur_job, P.PHOTO_BLUR_JOB_SQL),
    ("photo_gray_then_blur", P.photo_gray_then_blur, P.PHOTO_GRAY_THEN_BLUR_SQL),
    ("photo_filter_job", P.photo_filter_job, P.PHOTO_FILTER_JOB_SQL),
    ("box_blur", P.box_blur, P.BOX_BLUR_SQL),
    ("filter_3x3", P.filter_3x3, P.FILTER_3X3_SQL),
    ("filter_3x3_padded", P.filter_3x3_padded, P.FILTER_3X3_PADDED_SQL),
    ("filter_3x3_truncating", P.filter_3x3_truncating, P.FILTER_3X3_TRUNCATING_SQL),
    ("clamp_pixels", P.clamp_pixels, P.CLAMP_PIXELS_SQL),
    ("normalize_pixels", D.normalize_pixels, D.NORMALIZE_PIXELS_SQL),
    ("read_idx", D.read_idx, D.READ_IDX_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, table_dir, name, query, sql):
    assert_same_rows(query(spark, table_dir), oracle(table_dir, sql))
