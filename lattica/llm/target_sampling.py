"""Draws the documents that look most like a target collection, by hashed word n-grams.

Features are runs of one to ``MAX_RUN`` consecutive words, hashed into buckets. A bucket's
gain is the log ratio of its smoothed shares in the target and in the whole corpus. A
document's weight is the mean gain of its features. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, in proportion to their
exponentiated weights.

The texts of a batch are joined with a separator and read by one regular expression pass.
A search for the documents' offsets tells which runs would cross from one into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import reliable_checkpoint
from lattica.llm.text import read_table
from lattica.operators.numbering import global_rank

MAX_RUN = 2
BUCKETS = 10_000
LEAST_WORDS = 20
JOINED_BYTES = 1 << 20
SEPARATOR = b"\n"
WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")


def joined_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as lower-cased UTF-8, in groups of about ``JOINED_BYTES``; a null one is empty."""
    group, size = [], 0
    for text in texts:
        group.append((text.as_py() or b"").lower())
        size += len(group[-1])
        if size > JOINED_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def hashed_runs(texts: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, ends) for runs of one word, then of two, up to ``MAX_RUN``.

    ``places`` lists the buckets of the runs of all texts in order; those of text i end
    before ``ends[i]``.
    """
    words: list[bytes] = []
    starts: list[int] = []
    for found in WORD.finditer(SEPARATOR.join(texts)):
        words.append(found[0])
        starts.append(found.start())
    offsets = np.cumsum([0, *(len(t) + len(SEPARATOR) for t in texts)])
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    hashes = list(map(zlib.crc32, words))
    for size in range(1, MAX_RUN + 1):
        if size > 1:
            hashes = [zlib.crc32(word, zlib.crc32(b" ", h)) for h, word in zip(hashes, words[size - 1 :])]
        first, last = text_of[: len(hashes)], text_of[size - 1 :]
        within = first == last
        ends = np.cumsum(np.bincount(first[within], minlength=len(texts)))
        yield np.array(hashes, np.int64)[within] % buckets, ends


def bucket_counts(df: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket; summed per task, then by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in joined_texts(batch.column(0)):
                for places, _ in hashed_runs(texts, buckets):
                    total += np.bincount(places, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = df.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    # One row per bucket reaches the driver, whatever the size of the corpus.
    total = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, floored."""
    in_corpus, in_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (in_corpus + n) / ((s + 1) * (in_target + n))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weigh(df: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of ``df`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in joined_texts(batch.column(1)):
                n_words, n_features, total = np.zeros((3, len(texts)), np.int64)
                for size, (places, ends) in enumerate(hashed_runs(texts, len(gains)), 1):
                    sums = np.append(0, np.cumsum(gains[places]))[np.append(0, ends)]
                    counts = np.diff(ends, prepend=0)
                    n_features += counts
                    total += np.diff(sums)
                    if size == 1:
                        n_words = counts
                columns = [n_words, n_features, total // np.maximum(n_features, 1)]
                ids = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"]
                )
                at += len(texts)

    schema = df.select("doc_id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return df.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    Of the documents with at least ``LEAST_WORDS`` words, ``percent`` % are drawn, rounded
    down; their ``rank`` counts from 1 by falling score, then rising doc_id. Others have no
    rank. The noise of a row hangs on its doc_id and the seed, so a repeated id has the same.
    Null and empty texts have no features and weigh 0. An empty target gives every feature
    the same count of zero.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    scored = weigh(docs, gains).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= LEAST_WORDS).alias("long")
    )
    order = [F.col("long").desc(), F.col("score").desc(), F.col("doc_id"), F.col("n_features")]
    # Ranking reads its rows twice, to find ranges and to deal rows out; the texts are read once.
    ranked = global_rank(reliable_checkpoint(scored), order, "place")
    n_drawn = percent * ranked.where("long").count() // 100
    rank = F.when(F.col("place") < n_drawn, F.col("place") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def sampled_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    docs, target = (read_table(spark, table_dir, name) for name in ("documents", "benchmark"))
    return draw_like_target(docs.select("doc_id", "text"), target)
