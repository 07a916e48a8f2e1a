"""How much of a stream one micro-batch takes in."""

from __future__ import annotations

import tempfile

from lattica.sources.tables import SCHEMAS, read_stream
from lattica.streaming import store


def test_small_files_arrive_in_one_batch(spark):
    landing, seen = tempfile.mkdtemp(prefix="landing-"), []
    for i in range(3):
        spark.createDataFrame([(i, "train", i, 1)], SCHEMAS["digit_labels"]).coalesce(1).write.mode("append").parquet(landing)
    source = read_stream(spark, landing, "digit_labels")
    store.run_until_caught_up(source, lambda b, i: seen.append(b.count()), tempfile.mkdtemp(prefix="stream-"), "three_files")
    assert seen == [3]
