"""JPEG export of gray images with the JDK's ImageIO encoder, run inside Spark tasks.

The encoder is a small Java UDF kept as source in this package. On first use it is compiled
against the running Spark's jars into a scratch folder, added to the session with ``ADD JAR``
and registered as a SQL function, so encoding stays in the JVM next to the data. Files are
written by the tasks that encode them; reading them back uses Spark's own image source.
"""

from __future__ import annotations

import os
import subprocess
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

ENCODER_CLASS = "lattica.jpeg.ImageJpegEncoder"
ENCODER_FUNCTION = "lattica_image_jpeg"
_SOURCE = os.path.join(os.path.dirname(__file__), "java", "ImageJpegEncoder.java")
_REGISTERED: set[int] = set()


def _class_path(spark: SparkSession) -> str:
    """Where the running JVM has Spark's classes from, whatever the installation looks like."""
    jvm = spark._jvm
    udf = jvm.java.lang.Thread.currentThread().getContextClassLoader().loadClass("org.apache.spark.sql.api.java.UDF4")
    own = udf.getProtectionDomain().getCodeSource().getLocation().getPath()
    return os.pathsep.join([own, jvm.java.lang.System.getProperty("java.class.path")])


def _build_jar(spark: SparkSession) -> str:
    work = tempfile.mkdtemp(prefix="lattica-jpeg-")
    classes = os.path.join(work, "classes")
    os.makedirs(classes)
    subprocess.run(
        ["javac", "-nowarn", "-cp", _class_path(spark), "-d", classes, _SOURCE], check=True, capture_output=True
    )
    jar = os.path.join(work, "lattica-jpeg.jar")
    with zipfile.ZipFile(jar, "w") as zf:
        for root, _, files in os.walk(classes):
            for name in files:
                full = os.path.join(root, name)
                zf.write(full, os.path.relpath(full, classes))
    return jar


def register_encoder(spark: SparkSession) -> str:
    """Make the SQL function ``lattica_image_jpeg(data, height, width, channels)`` available."""
    key = id(spark)
    if key not in _REGISTERED:
        spark.sql(f"ADD JAR '{_build_jar(spark)}'")
        spark.udf.registerJavaFunction(ENCODER_FUNCTION, ENCODER_CLASS, BinaryType())
        _REGISTERED.add(key)
    return ENCODER_FUNCTION


def with_file_names(images: DataFrame) -> DataFrame:
    """Add ``file``: the path with its extension replaced by ``.jpg``.

    Where paths differ only in their extension, one gets that name, first of all the path
    that is called so already, and the others keep theirs with ``.jpg`` added. Should that be
    another path's name, a digest of the path goes before it.
    """
    name = F.concat(F.regexp_replace("path", r"\.[^./]*$", ""), F.lit(".jpg"))
    same = Window.partitionBy("name").orderBy(F.col("path") != F.col("name"), "path")
    names = images.select("path", name.alias("name")).withColumn("nth", F.row_number().over(same))
    taken = names.where("nth = 1").select(F.col("name").alias("longer"), F.lit(True).alias("taken"))
    names = (
        names.withColumn("longer", F.when(F.col("nth") > 1, F.concat("path", F.lit(".jpg"))))
        .join(taken, "longer", "left")
        .select(
            "path",
            F.when(F.col("nth") == 1, F.col("name"))
            .when(F.col("taken"), F.concat("path", F.lit("."), F.sha2("path", 256), F.lit(".jpg")))
            .otherwise(F.col("longer"))
            .alias("file"),
        )
    )
    return images.join(names, "path")


def encode_gray(images: DataFrame) -> DataFrame:
    """Add ``jpeg``: the gray plane of each ``path, height, width, gray`` row as JPEG bytes."""
    fn = register_encoder(images.sparkSession)
    return images.withColumn("jpeg", F.call_function(fn, "gray", "height", "width", F.lit(1)))


def encode_images(images: DataFrame) -> DataFrame:
    """Add ``jpeg``: each ``path, height, width, channels, data`` image (gray, or R, G, B)
    encoded at quality 100."""
    register_encoder(images.sparkSession)
    return images.withColumn(
        "jpeg", F.call_function(ENCODER_FUNCTION, F.col("data"), F.col("height"), F.col("width"), F.col("channels"))
    )


def write_images(images: DataFrame, out_dir: str) -> None:
    """Encode every image as a JPEG file named after its path (extension ``.jpg``)."""
    write_files(encode_images(with_file_names(images)), out_dir)


def write_files(encoded: DataFrame, out_dir: str) -> None:
    """Write each row's ``jpeg`` bytes to ``out_dir/<file>``; each task writes its own rows."""
    root = out_dir.rstrip("/")

    def write_partition(rows):
        fs, base = _file_system(root)
        for row in rows:
            target = f"{base}/{row['file']}"
            fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with fs.open_output_stream(target) as out:
                out.write(bytes(row["jpeg"]))

    encoded.select("file", "jpeg").foreachPartition(write_partition)


def _file_system(root: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(root if "://" in root or root.startswith("file:") else "file://" + os.path.abspath(root))


def frame_size(jpeg: bytes) -> tuple[int, int]:
    """Height and width that the frame header of a baseline or progressive JPEG states."""
    at = 2
    while jpeg[at + 1] not in (0xC0, 0xC1, 0xC2):
        at += 2 + int.from_bytes(jpeg[at + 2 : at + 4], "big")
    return int.from_bytes(jpeg[at + 5 : at + 7], "big"), int.from_bytes(jpeg[at + 7 : at + 9], "big")


def written_sizes(names: DataFrame, out_dir: str) -> DataFrame:
    """``path, file, height, width`` of every written file of ``names`` (path, file), read from it.

    Files are opened by name, because Spark's readers pass over names that start with ``_``
    or a full stop."""
    root = out_dir.rstrip("/")

    def read(batches):
        fs, base = _file_system(root)
        for batch in batches:
            sizes = []
            for name in batch.column(1).to_pylist():
                with fs.open_input_stream(f"{base}/{name}") as file:
                    sizes.append(frame_size(file.read()))
            height, width = zip(*sizes) if sizes else ((), ())
            columns = [*batch.columns, pa.array(height, pa.int32()), pa.array(width, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["path", "file", "height", "width"])

    return names.select("path", "file").mapInArrow(read, "path string, file string, height int, width int")


def read_back(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file, height, width, n_channels, data`` of every JPEG under ``out_dir``, decoded by
    Spark's image source; ``file`` is relative to ``out_dir``."""
    images = spark.read.format("image").option("recursiveFileLookup", "true").load(out_dir)
    base = _path_part(out_dir)
    # The origin is a URI: decode its escapes, but keep a plus sign, which stands for itself.
    origin = F.url_decode(F.replace(F.col("image.origin"), F.lit("+"), F.lit("%2B")))
    start = F.instr(origin, base) + F.lit(len(base) + 1)
    return images.select(
        F.substring(origin, start, F.length(origin)).alias("file"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.data").alias("data"),
    )


def _path_part(uri: str) -> str:
    """The path component of a folder URI or plain path, without a trailing slash."""
    from urllib.parse import urlparse

    parsed = urlparse(uri)
    path = parsed.path if parsed.scheme else os.path.abspath(uri)
    return path.rstrip("/")


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every image file under ``folder`` with Spark's image source into an images
    table ``path, height, width, channels, data`` with samples in R, G, B order (alpha
    dropped) or one gray plane. Files that fail to decode are left out."""
    from lattica.sources.photos import rgb_images

    raw = read_back(spark, folder).where(F.col("height") > 0)
    decoded = raw.select(
        F.col("file").alias("path"),
        F.lit(0).cast("long").alias("photo_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("timestamp").alias("captured_at"),
        "height",
        "width",
        F.col("n_channels").alias("n_channels"),
        "data",
    )
    return rgb_images(decoded).select(
        "path", "height", "width", "channels", F.col("data_rgb").alias("data")
    )
