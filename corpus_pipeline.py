"""Cleans the documents table for language-model training, stage by stage.

Each stage reads what the one before it wrote. All but the last keep the table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lattica.context import new_run_dir
from lattica.llm import byte_pairs, line_windows, near_duplicates, quality_net, source_mixing
from lattica.llm.text import read_table

STAGES = [
    ("quality classifier", quality_net.keep_good_documents),
    ("line dedup", line_windows.keep_new_lines),
    ("near duplicates", near_duplicates.keep_one_of_each_group),
    ("source mixing", source_mixing.sample_mix),
    ("byte-pair encoding", byte_pairs.encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids, counts and digests of the documents that all stages keep."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
