"""Photo jobs: ingest and quarantine, gray conversion, 3x3 filters, packing and export.

Each public function of ``(spark, table_dir)`` reads the raw ``photos`` (and
``filter_kernels``) tables of ``table_dir`` and returns its result as a DataFrame. Jobs that
store results write them under a fresh run folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import bound_arrow_batches, new_run_dir, reliable_checkpoint
from lattica.functions import pixels as px
from lattica.operators import image as im
from lattica.operators import mosaic
from lattica.operators.ordering import longest_gaps
from lattica.sources import photos as ph
from lattica.sources.kernels import kernel_catalog, resolve_kernel
from lattica.sources.tables import read_table


def _photos(spark: SparkSession, table_dir: str) -> DataFrame:
    bound_arrow_batches(spark)
    return read_table(spark, table_dir, "photos")


def _clean(spark: SparkSession, table_dir: str) -> DataFrame:
    return ph.clean_images(_photos(spark, table_dir)).withColumnRenamed("data_rgb", "data")


def _kernels(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "filter_kernels")


HOUR_MICROS = 3_600_000_000


def _clean_and_quarantine(photos: DataFrame, out: str) -> DataFrame:
    """The clean images of ``photos``; paths without one are written to ``out``/quarantine."""
    keys = ph.delivery_keys(photos)
    ph.quarantine(photos, keys).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return ph.clean_images(photos, keys)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def photo_ingest(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate deliveries, keep the first valid one per path as RGB, quarantine the rest.

    Writes ``clean`` and ``quarantine`` tables under ``out_dir`` and returns ``clean``."""
    out = out_dir or new_run_dir(spark, "photo_ingest")
    return _write_and_read(_clean_and_quarantine(_photos(spark, table_dir), out), f"{out}/clean")


def photo_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paths with no usable delivery, with the reason of their first delivery."""
    return ph.quarantine(_photos(spark, table_dir))


def split_channels(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per pixel of every clean three-channel photo, with r, g and b columns."""
    return im.split_channels(_clean(spark, table_dir))


def grayscale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-pixel truncating gray level, a column expression over the pixel table."""
    p = split_channels(spark, table_dir)
    return p.select("path", "y", "x", im.gray_level(F.col("r"), F.col("g"), F.col("b")).alias("gray"))


def grayscale_rounded(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-pixel float32 gray level rounded half to even."""
    p = split_channels(spark, table_dir)
    return p.select("path", "y", "x", im.gray_level_rounded(F.col("r"), F.col("g"), F.col("b")).alias("gray"))


def clamp_pixels(spark: SparkSession, table_dir: str, kernel: str = "outline") -> DataFrame:
    """Raw float32 red-channel filter sums of interior pixels and their byte values."""
    _, weights = resolve_kernel(_kernels(spark, table_dir), kernel)
    sums = im.filter_sums(_clean(spark, table_dir).where(F.col("channels") == 3), weights, channel=0)
    return sums.select("path", "y", "x", "raw", im.clamp_level(F.col("raw")).alias("clamped"))


def filter_3x3(spark: SparkSession, table_dir: str, kernel: str = "emboss") -> DataFrame:
    """Red channel of every clean RGB photo through a named kernel, one row per pixel."""
    _, weights = resolve_kernel(_kernels(spark, table_dir), kernel)
    return im.filter_pixels(_clean(spark, table_dir).where(F.col("channels") == 3), weights, 0, "clamped")


def box_blur(spark: SparkSession, table_dir: str) -> DataFrame:
    """3x3 mean filter of each channel of every clean RGB photo, one row per pixel."""
    return im.box_blur_pixels(_clean(spark, table_dir))


def filter_3x3_truncating(spark: SparkSession, table_dir: str) -> DataFrame:
    """Red-channel box blur whose double running sum is truncated after every tap."""
    return im.filter_pixels(_clean(spark, table_dir).where(F.col("channels") == 3), im.BOX_WEIGHTS, 0, "truncating")


def filter_3x3_padded(spark: SparkSession, table_dir: str) -> DataFrame:
    """Red-channel box blur of every pixel, border included, outside neighbours 0."""
    return im.filter_pixels(_clean(spark, table_dir).where(F.col("channels") == 3), im.BOX_WEIGHTS, 0, "padded")


def photo_gray_job(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """8-bit gray image of every clean photo, written as a table keyed by path."""
    out = out_dir or new_run_dir(spark, "photo_gray_job")
    clean = _clean_and_quarantine(_photos(spark, table_dir), out).withColumnRenamed("data_rgb", "data")
    return _write_and_read(im.gray_images(clean), f"{out}/gray")


def photo_blur_job(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Box blur of every channel of every clean photo, written as a table keyed by path."""
    out = out_dir or new_run_dir(spark, "photo_blur_job")
    clean = _clean_and_quarantine(_photos(spark, table_dir), out).withColumnRenamed("data_rgb", "data")
    blurred = im.filtered_images(clean, im.BOX_WEIGHTS)
    return _write_and_read(blurred, f"{out}/blurred")


def mosaic_blur_job(
    spark: SparkSession, table_dir: str, band_rows: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Box blur of one picture too large for a value or task, stored row by row.

    The picture is all clean colour photos, one below the other in path order. Photos that
    meet are blurred across their seam."""
    out = out_dir or new_run_dir(spark, "mosaic_blur_job")
    colour = _clean_and_quarantine(_photos(spark, table_dir), out).where("channels = 3").withColumnRenamed("data_rgb", "data")
    return _write_and_read(mosaic.blur_stack(colour, im.BOX_WEIGHTS, band_rows), f"{out}/rows")


def photo_filter_job(spark: SparkSession, table_dir: str, kernel: str = "sobel_x", out_dir: str | None = None) -> DataFrame:
    """One named stored kernel applied to every channel of every clean photo."""
    kernel_id, weights = resolve_kernel(_kernels(spark, table_dir), kernel)
    out = out_dir or new_run_dir(spark, "photo_filter_job")
    clean = _clean_and_quarantine(_photos(spark, table_dir), out).withColumnRenamed("data_rgb", "data")
    filtered = im.filtered_images(clean, weights).select(
        "path", F.lit(kernel_id).cast("long").alias("kernel_id"), "height", "width", "channels", "data"
    )
    return _write_and_read(filtered, f"{out}/filtered")


def photo_edges_job(
    spark: SparkSession,
    table_dir: str,
    across: str = "sobel_x",
    down: str = "sobel_y",
    out_dir: str | None = None,
) -> DataFrame:
    """Edges of every clean photo's gray image, from the slopes of two named kernels together."""
    (_, a), (_, b) = (resolve_kernel(_kernels(spark, table_dir), name) for name in (across, down))
    out = out_dir or new_run_dir(spark, "photo_edges_job")
    clean = _clean_and_quarantine(_photos(spark, table_dir), out).withColumnRenamed("data_rgb", "data")
    return _write_and_read(im.edge_images(clean, a, b), f"{out}/edges")


def camera_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per camera: photos, unusable ones, re-deliveries, mean gray level and longest silence.

    The camera is the second part of a path that has at least three. Each delivery is
    measured where it lies, so image bytes are read once and never shuffled."""
    parts = F.split("path", "/")
    kept = F.min(F.when(F.col("gray_sum").isNotNull(), F.struct("received_at", "photo_id", "captured_at", "gray_sum", "n_pixels")))
    photos = reliable_checkpoint(
        ph.gray_totals(_photos(spark, table_dir))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_rows"), kept.alias("kept"))
        .select(F.when(F.size(parts) >= 3, F.get(parts, F.lit(1))).otherwise("").alias("camera"), "n_rows", "kept.*")
    )
    counts = photos.groupBy("camera").agg(
        F.count(F.lit(1)).alias("n_photos"),
        F.count_if(F.col("gray_sum").isNull()).alias("n_unusable"),
        (F.sum("n_rows") - F.count(F.lit(1))).alias("n_resent"),
        (F.sum("gray_sum") / F.sum("n_pixels")).alias("brightness"),
    )
    gaps = longest_gaps(photos.select("camera", F.unix_micros("captured_at").alias("at")), "camera", "at", HOUR_MICROS)
    return counts.join(gaps, "camera", "left").select(
        *counts.columns, (F.col("longest_gap") / 1e6).alias("longest_gap")
    )


def photo_gray_then_blur(spark: SparkSession, table_dir: str) -> DataFrame:
    """Gray conversion followed by the box blur of the gray plane, fused per image."""
    w = list(im.BOX_WEIGHTS)

    def gray_then_blur(a):
        return px.filter_plane(px.gray_truncating(a), w)

    return im.map_images(_clean(spark, table_dir), gray_then_blur, "gray_blur", keep_channels=False)


def assemble_images(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pixel table of :func:`split_channels` packed back into interleaved RGB images."""
    return im.assemble_images(split_channels(spark, table_dir))


def kernel_catalog_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every stored kernel with its normalised name, usability, weight sum and shadowing."""
    return kernel_catalog(_kernels(spark, table_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states one query's result over the raw tables registered as views.

PHOTO_QUARANTINE_SQL = """
WITH checked AS (
    SELECT *, CASE
        WHEN height < 1 OR width < 1 THEN 'undecodable'
        WHEN n_channels NOT IN (1, 3, 4)
             OR NOT ((n_channels = 1 AND mode = 0) OR (n_channels = 3 AND mode = 16) OR (n_channels = 4 AND mode = 24))
            THEN 'bad_channels'
        WHEN octet_length(data) <> CAST(height AS BIGINT) * width * n_channels THEN 'bad_length'
    END AS reason
    FROM photos
)
SELECT path, count(*) AS n_deliveries, min(received_at) AS first_received_at,
       first(reason ORDER BY received_at, photo_id) AS reason
FROM checked GROUP BY path
HAVING count(*) FILTER (WHERE reason IS NULL) = 0
"""

KERNEL_CATALOG_CHECK_SQL = """
WITH k AS (
    SELECT *, lower(trim(name)) AS norm_name,
           coalesce(weights IS NOT NULL AND len(weights) = 9
                    AND len(list_filter(weights, lambda w: w IS NULL)) = 0, false) AS usable
    FROM filter_kernels
)
SELECT kernel_id, norm_name, usable, CAST(len(weights) AS INTEGER) AS n_weights,
       CASE WHEN usable THEN list_sum(weights) END AS weight_sum,
       kernel_id > min(kernel_id) OVER (PARTITION BY norm_name) AS shadowed
FROM k
"""


def photo_export_jpeg(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode the gray image of every clean photo as a quality-100 JPEG file in ``out_dir``
    (one file per path, extension ``.jpg``) and report each file's size read back."""
    from lattica.sources import jpeg

    out = out_dir or new_run_dir(spark, "photo_export_jpeg")
    gray = jpeg.with_file_names(photo_gray_job(spark, table_dir))
    jpeg.write_files(jpeg.encode_gray(gray), out)
    return jpeg.written_sizes(gray, out)

# Clean three-channel pixels of the earliest valid delivery per path, samples read from the
# hex text of the B, G, R(, A) bytes.
CLEAN_PIXELS_CTE = """
WITH checked AS (
    SELECT *, height >= 1 AND width >= 1
              AND ((n_channels = 1 AND mode = 0) OR (n_channels = 3 AND mode = 16) OR (n_channels = 4 AND mode = 24))
              AND octet_length(data) = CAST(height AS BIGINT) * width * n_channels AS valid
    FROM photos
), clean AS (
    SELECT path, height, width, n_channels, hex(data) AS hx FROM checked WHERE valid
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at, photo_id) = 1
), rgb AS (
    SELECT path, CAST(t.k // width AS INTEGER) AS y, CAST(t.k % width AS INTEGER) AS x,
           ('0x' || substr(hx, 2 * (t.k * n_channels + 2) + 1, 2))::INTEGER AS r,
           ('0x' || substr(hx, 2 * (t.k * n_channels + 1) + 1, 2))::INTEGER AS g,
           ('0x' || substr(hx, 2 * (t.k * n_channels) + 1, 2))::INTEGER AS b
    FROM clean, range(CAST(height AS BIGINT) * width) t(k)
    WHERE n_channels IN (3, 4)
)
"""

SPLIT_CHANNELS_SQL = CLEAN_PIXELS_CTE + "SELECT path, y, x, r, g, b FROM rgb"

GRAYSCALE_SQL = CLEAN_PIXELS_CTE + """
SELECT path, y, x, CAST(floor((0.299::DOUBLE * r + 0.587::DOUBLE * g) + 0.114::DOUBLE * b) AS INTEGER) AS gray
FROM rgb
"""

GRAYSCALE_ROUNDED_SQL = CLEAN_PIXELS_CTE + """
SELECT path, y, x,
       CAST(round_even((0.299::FLOAT * r::FLOAT + 0.587::FLOAT * g::FLOAT) + 0.114::FLOAT * b::FLOAT, 0) AS INTEGER) AS gray
FROM rgb
"""


def _filter_sql(channel: str, weights: str, mode: str = "clamped") -> str:
    """SQL of a 3x3 filter of one channel of the clean RGB pixels.

    ``weights`` is a SQL list of nine weights, row-major. ``clamped`` adds float32 products
    centre, W, E, N, NW, NE, S, SW, SE and leaves a black border; ``padded`` also filters the
    border with outside neighbours 0; ``truncating`` truncates a double running sum after
    each tap in row-major order; ``raw`` returns the unclamped float32 sum of interior pixels.
    """
    offsets = {"c": (0, 0), "w": (0, -1), "e": (0, 1), "n": (-1, 0), "nw": (-1, -1), "ne": (-1, 1), "s": (1, 0), "sw": (1, -1), "se": (1, 1)}
    index = {name: (dy + 1) * 3 + dx + 2 for name, (dy, dx) in offsets.items()}
    joins = "\n".join(
        f"LEFT JOIN rgb t_{k} ON t_{k}.path = p.path AND t_{k}.y = p.y + ({dy}) AND t_{k}.x = p.x + ({dx})"
        for k, (dy, dx) in offsets.items()
    )
    taps = ", ".join(f"coalesce(t_{k}.{channel}, 0) AS v_{k}" for k in offsets)
    float_terms = [f"(v_{k}::FLOAT * (wt[{index[k]}])::FLOAT)" for k in ("c", "w", "e", "n", "nw", "ne", "s", "sw", "se")]
    fsum = float_terms[0]
    for term in float_terms[1:]:
        fsum = f"({fsum} + {term})"
    if mode == "truncating":
        acc = "0.0::DOUBLE"
        for k in ("nw", "n", "ne", "w", "c", "e", "sw", "s", "se"):
            acc = f"trunc({acc} + v_{k}::DOUBLE * (1.0::DOUBLE / 9.0::DOUBLE))"
        total = acc
    else:
        total = fsum
    clamp = f"CASE WHEN s > 255 THEN 255 WHEN s < 0 THEN 0 ELSE CAST(trunc(s) AS INTEGER) END"
    interior = "p.y BETWEEN 1 AND p.height - 2 AND p.x BETWEEN 1 AND p.width - 2"
    if mode == "raw":
        select = f"SELECT path, y, x, s AS raw, {clamp} AS clamped FROM sums WHERE interior"
    elif mode == "padded":
        select = f"SELECT path, y, x, {clamp} AS value FROM sums"
    else:
        select = f"SELECT path, y, x, CASE WHEN interior THEN {clamp} ELSE 0 END AS value FROM sums"
    return (
        CLEAN_PIXELS_CTE
        + f""", dims AS (SELECT path, height, width FROM clean),
pixels AS (SELECT r.*, d.height, d.width FROM rgb r JOIN dims d USING (path)),
gathered AS (
    SELECT p.path, p.y, p.x, {interior} AS interior, {taps}
    FROM pixels p
{joins}
), sums AS (
    SELECT path, y, x, interior, {total} AS s FROM gathered, (SELECT {weights} AS wt) k
)
{select}
"""
    )


_BOX = "[" + ", ".join(["1.0 / 9.0"] * 9) + "]::DOUBLE[]"


def _named_weights(name: str) -> str:
    return (
        "(SELECT weights FROM filter_kernels WHERE lower(trim(name)) = '"
        + name
        + "' ORDER BY kernel_id LIMIT 1)"
    )


BOX_BLUR_SQL = (
    "SELECT r.path, r.y, r.x, r.value AS r, g.value AS g, b.value AS b FROM ("
    + _filter_sql("r", _BOX)
    + ") r JOIN ("
    + _filter_sql("g", _BOX)
    + ") g USING (path, y, x) JOIN ("
    + _filter_sql("b", _BOX)
    + ") b USING (path, y, x)"
)
FILTER_3X3_SQL = _filter_sql("r", _named_weights("emboss"))
FILTER_3X3_PADDED_SQL = _filter_sql("r", _BOX, "padded")
FILTER_3X3_TRUNCATING_SQL = _filter_sql("r", _BOX, "truncating")
CLAMP_PIXELS_SQL = _filter_sql("r", _named_weights("outline"), "raw")

_CLEAN_HEX_CTE = """
WITH checked AS (
    SELECT *, height >= 1 AND width >= 1
              AND ((n_channels = 1 AND mode = 0) OR (n_channels = 3 AND mode = 16) OR (n_channels = 4 AND mode = 24))
              AND octet_length(data) = CAST(height AS BIGINT) * width * n_channels AS valid
    FROM photos
), clean AS (
    SELECT *, hex(data) AS hx FROM checked WHERE valid
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at, photo_id) = 1
), rgb_hex AS (
    SELECT path, unhex(string_agg(
               substr(hx, 2 * (t.k * n_channels + 2) + 1, 2) || substr(hx, 2 * (t.k * n_channels + 1) + 1, 2)
               || substr(hx, 2 * (t.k * n_channels) + 1, 2), '' ORDER BY t.k)) AS data_rgb
    FROM clean, range(CAST(height AS BIGINT) * width) t(k)
    WHERE n_channels IN (3, 4) GROUP BY path
)
"""

PHOTO_INGEST_SQL = _CLEAN_HEX_CTE + """
SELECT c.path, c.photo_id, c.received_at, c.captured_at, c.height, c.width,
       CASE WHEN c.n_channels = 1 THEN 1 ELSE 3 END AS channels,
       CASE WHEN c.n_channels = 1 THEN c.data ELSE r.data_rgb END AS data_rgb
FROM clean c LEFT JOIN rgb_hex r USING (path)
"""

ASSEMBLE_IMAGES_SQL = _CLEAN_HEX_CTE + """
SELECT c.path, c.height, c.width, r.data_rgb AS data FROM clean c JOIN rgb_hex r USING (path)
"""

PHOTO_GRAY_JOB_SQL = CLEAN_PIXELS_CTE + """
, gray AS (
    SELECT path, unhex(string_agg(printf('%02X', CAST(floor((0.299::DOUBLE * r + 0.587::DOUBLE * g) + 0.114::DOUBLE * b) AS INTEGER)), ''
                                  ORDER BY y, x)) AS gray
    FROM rgb GROUP BY path
)
SELECT c.path, c.height, c.width, CASE WHEN c.n_channels = 1 THEN unhex(c.hx) ELSE g.gray END AS gray
FROM clean c LEFT JOIN gray g USING (path)
"""

CAMERA_REPORT_SQL = CLEAN_PIXELS_CTE + """
, gray_rows AS (
    SELECT path, unnest(range(octet_length(unhex(hx)))) AS k, hx FROM clean WHERE n_channels = 1
), levels AS (
    SELECT path, CAST(floor((0.299::DOUBLE * r + 0.587::DOUBLE * g) + 0.114::DOUBLE * b) AS BIGINT) AS gray FROM rgb
    UNION ALL
    SELECT path, ('0x' || substr(hx, 2 * k + 1, 2))::BIGINT FROM gray_rows
), cameras AS (
    SELECT path, count(*) AS n_rows, count(*) FILTER (WHERE valid) AS n_valid,
           CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[2] ELSE '' END AS camera
    FROM checked GROUP BY path
), times AS (
    SELECT camera, c.captured_at FROM cameras JOIN (
        SELECT path, captured_at FROM checked WHERE valid
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at, photo_id) = 1
    ) c USING (path) WHERE c.captured_at IS NOT NULL
), gaps AS (
    SELECT camera, max(gap) AS longest_gap FROM (
        SELECT camera, (epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (PARTITION BY camera ORDER BY captured_at)) / 1e6 AS gap
        FROM times
    ) GROUP BY camera
), bright AS (
    SELECT camera, avg(gray) AS brightness FROM levels JOIN cameras USING (path) GROUP BY camera
)
SELECT camera, count(*) AS n_photos, count(*) FILTER (WHERE n_valid = 0) AS n_unusable,
       CAST(sum(n_rows) - count(*) AS BIGINT) AS n_resent, any_value(brightness) AS brightness, any_value(longest_gap) AS longest_gap
FROM cameras LEFT JOIN bright USING (camera) LEFT JOIN gaps USING (camera) GROUP BY camera
"""

# Every sample of every clean image as (path, ch, y, x, v): R, G, B planes of colour images
# (alpha dropped) and the single plane of gray ones.
_PLANES_CTE = """
WITH checked AS (
    SELECT *, height >= 1 AND width >= 1
              AND ((n_channels = 1 AND mode = 0) OR (n_channels = 3 AND mode = 16) OR (n_channels = 4 AND mode = 24))
              AND octet_length(data) = CAST(height AS BIGINT) * width * n_channels AS valid
    FROM photos
), clean AS (
    SELECT path, height, width, n_channels, CASE WHEN n_channels = 1 THEN 1 ELSE 3 END AS channels,
           hex(data) AS hx
    FROM checked WHERE valid
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at, photo_id) = 1
), planes AS (
    SELECT path, height, width, channels, ch.c AS ch,
           CAST(t.k // width AS INTEGER) AS y, CAST(t.k % width AS INTEGER) AS x,
           ('0x' || substr(hx, 2 * (t.k * n_channels + CASE WHEN n_channels = 1 THEN 0 ELSE 2 - ch.c END) + 1, 2))::INTEGER AS v
    FROM clean, range(CAST(height AS BIGINT) * width) t(k), range(3) ch(c)
    WHERE ch.c < channels
)
"""


def _image_filter_sql(weights: str, kernel_id: str | None = None) -> str:
    """SQL of the clamped float32 3x3 filter of every channel of every clean image, packed
    back into interleaved bytes per path."""
    offsets = {"c": (0, 0), "w": (0, -1), "e": (0, 1), "n": (-1, 0), "nw": (-1, -1), "ne": (-1, 1), "s": (1, 0), "sw": (1, -1), "se": (1, 1)}
    joins = "\n".join(
        f"LEFT JOIN planes t_{k} ON t_{k}.path = p.path AND t_{k}.ch = p.ch AND t_{k}.y = p.y + ({dy}) AND t_{k}.x = p.x + ({dx})"
        for k, (dy, dx) in offsets.items()
    )
    taps = ", ".join(f"coalesce(t_{k}.v, 0) AS v_{k}" for k in offsets)
    total = None
    for k, (dy, dx) in offsets.items():
        term = f"(v_{k}::FLOAT * (wt[{(dy + 1) * 3 + dx + 2}])::FLOAT)"
        total = term if total is None else f"({total} + {term})"
    clamp = "CASE WHEN s > 255 THEN 255 WHEN s < 0 THEN 0 ELSE CAST(trunc(s) AS INTEGER) END"
    kernel_col = f"CAST({kernel_id} AS BIGINT) AS kernel_id, " if kernel_id else ""
    return (
        _PLANES_CTE
        + f""", gathered AS (
    SELECT p.path, p.height, p.width, p.channels, p.ch, p.y, p.x,
           p.y BETWEEN 1 AND p.height - 2 AND p.x BETWEEN 1 AND p.width - 2 AS interior, {taps}
    FROM planes p
{joins}
), sums AS (
    SELECT *, {total} AS s FROM gathered, (SELECT {weights} AS wt) k
), outputs AS (
    SELECT path, height, width, channels, ch, y, x, CASE WHEN interior THEN {clamp} ELSE 0 END AS value FROM sums
)
SELECT path, {kernel_col}height, width, channels,
       unhex(string_agg(printf('%02X', value), '' ORDER BY y, x, ch)) AS data
FROM outputs GROUP BY path, height, width, channels
"""
    )


PHOTO_BLUR_JOB_SQL = _image_filter_sql(_BOX)
PHOTO_FILTER_JOB_SQL = _image_filter_sql(
    _named_weights("sobel_x"),
    "(SELECT kernel_id FROM filter_kernels WHERE lower(trim(name)) = 'sobel_x' ORDER BY kernel_id LIMIT 1)",
)


def _gray_then_blur_sql() -> str:
    offsets = {"c": (0, 0), "w": (0, -1), "e": (0, 1), "n": (-1, 0), "nw": (-1, -1), "ne": (-1, 1), "s": (1, 0), "sw": (1, -1), "se": (1, 1)}
    joins = "\n".join(
        f"LEFT JOIN grays t_{k} ON t_{k}.path = p.path AND t_{k}.y = p.y + ({dy}) AND t_{k}.x = p.x + ({dx})"
        for k, (dy, dx) in offsets.items()
    )
    total = None
    for k in offsets:
        term = f"(coalesce(t_{k}.v, 0)::FLOAT * (1.0 / 9.0)::FLOAT)"
        total = term if total is None else f"({total} + {term})"
    return (
        _PLANES_CTE
        + f""", grays AS (
    SELECT path, height, width, y, x,
           CASE WHEN channels = 1 THEN max(v)
                ELSE CAST(floor((0.299::DOUBLE * max(v) FILTER (WHERE ch = 0) + 0.587::DOUBLE * max(v) FILTER (WHERE ch = 1))
                                + 0.114::DOUBLE * max(v) FILTER (WHERE ch = 2)) AS INTEGER) END AS v
    FROM planes GROUP BY path, height, width, channels, y, x
), sums AS (
    SELECT p.path, p.height, p.width, p.y, p.x,
           p.y BETWEEN 1 AND p.height - 2 AND p.x BETWEEN 1 AND p.width - 2 AS interior, {total} AS s
    FROM grays p
{joins}
)
SELECT path, height, width,
       unhex(string_agg(printf('%02X', CASE WHEN NOT interior THEN 0 WHEN s > 255 THEN 255 WHEN s < 0 THEN 0
                                            ELSE CAST(trunc(s) AS INTEGER) END), '' ORDER BY y, x)) AS gray_blur
FROM sums GROUP BY path, height, width
"""
    )


PHOTO_GRAY_THEN_BLUR_SQL = _gray_then_blur_sql()
