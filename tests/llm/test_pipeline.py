"""The corpus pipeline as a whole, and that its stages leave a caller's own columns alone."""

from __future__ import annotations

import hashlib

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

# Names that the stages use for columns of their own.
NAMES = ("key", "score", "n_removed_lines", "topic", "weight", "kept", "copies", "copy", "n_tokens", "window", "id", "sid")


def test_stages_keep_columns_of_any_name(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id")).alias(c) for c in NAMES])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        rows = kept.select("doc_id", *NAMES).collect()
        assert rows and all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in NAMES), name


def test_pipeline_encodes_only_documents_of_the_table(spark, small_dir):
    ids = {r["doc_id"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect()}
    found = corpus_pipeline.run(spark, small_dir).collect()
    assert found and {r["doc_id"] for r in found} <= ids and all(r["n_tokens"] >= 0 for r in found)
    # The ids themselves are there to train on, and belong to the digests beside them.
    assert all(len(r["token_ids"]) == r["n_tokens"] for r in found) and any(r["token_ids"] for r in found)
    assert all(hashlib.sha256(np.array(r["token_ids"], "<u4").tobytes()).hexdigest() == r["ids_sha256"] for r in found)
