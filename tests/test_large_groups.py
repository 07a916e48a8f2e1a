"""Ranks within groups that hold nearly all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lattica.operators.numbering import group_rank
from lattica.sources import digits as dg


def test_only_keys_of_examples_are_ranked(spark, small_dir, monkeypatch):
    ranked = []
    monkeypatch.setattr(dg, "group_rank", lambda df, *a: ranked.extend(df.columns) or group_rank(df, *a))
    images, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("digit_images", "digit_labels"))
    assert dg.pixel_examples(images, labels).count() and sorted(ranked) == ["dataset", "label", "record_no"]


def test_rows_of_one_large_group_stay_spread_while_ranked(spark):
    rows = spark.range(20_000).select(F.lit("all").alias("g"), (F.col("id") * 7919 % 20_000).alias("v"))
    ranked = group_rank(rows, ["g"], ["v"], "pos", 8)
    assert ranked.where("pos != v").count() == 0
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with_join = group_rank(rows, ["g"], ["v"], "pos", 8).hint("merge")
        sizes = with_join.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(r["count"] for r in sizes) < 20_000
