"""Fixed schemas of the raw input tables and a reader that never infers types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "photos": _schema(
        ("photo_id", LongType()),
        ("path", StringType()),
        ("received_at", TimestampType()),
        ("captured_at", TimestampType()),
        ("height", IntegerType()),
        ("width", IntegerType()),
        ("n_channels", IntegerType()),
        ("mode", IntegerType()),
        ("data", BinaryType()),
    ),
    "filter_kernels": _schema(
        ("kernel_id", LongType()),
        ("name", StringType()),
        ("weights", ArrayType(DoubleType())),
    ),
    "matrix_lines": _schema(
        ("line_id", LongType()),
        ("path", StringType()),
        ("line_no", LongType()),
        ("modified_at", TimestampType()),
        ("text", StringType()),
    ),
    "matmul_requests": _schema(
        ("request_id", LongType()),
        ("left_path", StringType()),
        ("right_path", StringType()),
        ("output_path", StringType()),
        ("requested_at", TimestampType()),
    ),
    "vector_lines": _schema(
        ("line_id", LongType()),
        ("path", StringType()),
        ("line_no", LongType()),
        ("modified_at", TimestampType()),
        ("text", StringType()),
    ),
    "digit_images": _schema(
        ("record_id", LongType()),
        ("dataset", StringType()),
        ("record_no", LongType()),
        ("n_rows", IntegerType()),
        ("n_cols", IntegerType()),
        ("pixels", BinaryType()),
    ),
    "digit_labels": _schema(
        ("label_id", LongType()),
        ("dataset", StringType()),
        ("record_no", LongType()),
        ("label", IntegerType()),
    ),
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``table_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


def stream_source_path(table_dir: str, name: str) -> str:
    """A file-stream source path for one table: the table's own file, written as a glob so
    the stream source accepts it (a folder of arriving files works the same way)."""
    return f"{table_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(spark: SparkSession, source: str, name: str, max_bytes: int = 512 << 20) -> DataFrame:
    """Table ``name`` as a stream from ``source`` (a folder of arriving Parquet files or a
    glob), with its fixed schema, about ``max_bytes`` of new files per micro-batch.

    A micro-batch has fixed costs and looks at what earlier ones kept, so their number follows
    the bytes that arrive and not the number of files."""
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes).parquet(source)


def trim_spaces(text: str | Column) -> Column:
    """The text without the ASCII white space around it, tabs and line ends included."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))
