"""Column expressions over whole texts, shared by the corpus jobs.

A word is a run of characters other than the six ASCII white-space characters. All
expressions run inside the JVM. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import bound_arrow_batches, freed_shuffles
from lattica.functions.arrays import let

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    bound_arrow_batches(spark)
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table and read back; the shuffle files it took are deleted."""
    with freed_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_columns(df: DataFrame, step: Callable[[DataFrame], DataFrame], added: Collection[str]) -> DataFrame:
    """The rows of ``step(df)`` with just the columns of ``df``.

    ``added`` names what the step adds; a column that ``df`` has under such a name is kept."""
    aside = df.toDF(*[f"__own_{c}" if c in added else c for c in df.columns])
    return step(aside).select(*aside.columns).toDF(*df.columns)


def whole_text(col: str | Column) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def words(col: str | Column) -> Column:
    """Words of a text in order; an empty array for a text without any."""
    trimmed = F.btrim(whole_text(col), F.lit(SPACES))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE_RUN)))


def lower_ascii(col: str | Column) -> Column:
    """The text with A-Z lower-cased and every other character kept."""
    text = whole_text(col)
    return F.when(text.rlike("^[\\x00-\\x7F]*$"), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
