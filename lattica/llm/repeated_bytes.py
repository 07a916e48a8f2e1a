"""Removes every byte that a string of ``SIZE`` bytes covers which the corpus holds twice.

Equal strings have to meet. Each string belongs to the smallest hash among its grams of
``SIZE // 3`` bytes, so equal ones belong to the same hash, and neighbouring strings mostly
share theirs: a text falls into short stretches, one per hash. Hashes found at one place
only are dropped first. The distinct stretches of the others are dealt out by hash and sorted
in blocks by a suffix array.

The array is built in two stages. Suffixes smaller than their successors are sorted
directly; a scan of the buckets of first bytes then puts every other suffix in place, by the
order of its successor. Neighbours whose common prefix reaches ``SIZE`` are repeated strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import freed_shuffles, new_run_dir
from lattica.llm.text import read_table

SIZE = 200
SLAB = 1 << 20  # strings of a text hashed at once
LONGEST_STRETCH = 4096  # strings in one stretch; only periodic text has longer ones
BLOCK_BYTES = 1 << 18  # text sorted at once
CROWDED = 1024  # distinct stretches of one hash beyond which their strings are told apart by hashes of their own

_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, joined from runs of 1, 2, 4 and more bytes."""
    part = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    part ^= part >> np.uint64(29)
    length, done, found = 1, 0, None
    while True:
        if size & length:
            if found is None:
                found = part
            else:
                n = len(codes) - done - length + 1
                found = found[:n] * _BASE ^ (part[done : done + n] >> np.uint64(7)) + part[done : done + n]
            done += length
            if done == size:
                found = (found ^ (found >> np.uint64(31))) * _MIX
                return found ^ (found >> np.uint64(32))
        part = part[:-length] * _BASE + (part[length:] ^ (part[length:] >> np.uint64(31)))
        length *= 2


def sliding(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (a minimum or maximum) of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (width - size)], values[width - size :])


def smallest_grams(text: bytes, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slab of a text: its offset, the hashes of its grams, and the smallest one in every string."""
    gram = size // 3
    for at in range(0, len(text) - size + 1, SLAB):
        hashes = gram_hashes(np.frombuffer(text[at : at + SLAB + size - 1], np.uint8), gram)
        yield at, hashes, sliding(np.minimum, hashes, size - gram + 1)


def gram_keys(text: bytes, size: int) -> np.ndarray:
    """The hash of each gram that is the smallest of some string, once per place."""
    keys = [np.zeros(0, np.uint64)]
    for _, hashes, smallest in smallest_grams(text, size):
        width = len(hashes) - len(smallest) + 1
        chosen = hashes == sliding(np.maximum, np.pad(smallest, width - 1), width)
        keys.append(hashes[chosen])
    return np.concatenate(keys).view(np.int64)


def stretches(text: bytes, size: int) -> Iterator[tuple[int, int, int]]:
    """(key, start, end): the neighbouring strings of one hash, which cover bytes start to end."""
    for at, _, smallest in smallest_grams(text, size):
        starts = np.append(0, np.flatnonzero(smallest[1:] != smallest[:-1]) + 1)
        keys = smallest[starts].view(np.int64).tolist()
        bounds = [*starts.tolist(), len(smallest)]
        for key, low, high in zip(keys, bounds, bounds[1:]):
            for start in range(low, high, LONGEST_STRETCH):
                yield key, at + start, at + min(start + LONGEST_STRETCH, high) + size - 1


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes in the order of their first ``depth`` bytes, in two stages."""
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    n = len(codes)
    # A suffix compares with its successor as the next two different bytes do; the last one is larger.
    steps = np.append(np.sign(np.diff(codes)), -1)
    turns = np.flatnonzero(steps)
    smaller = steps[turns[np.searchsorted(turns, np.arange(n))]] > 0
    sizes = np.bincount(codes, minlength=256)
    ends = np.cumsum(sizes)
    free = ends - sizes  # the next free place of each bucket
    order = np.empty(n, np.int64)

    direct = sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + depth])
    direct = np.array(direct, np.int64)
    n_direct = np.bincount(codes[direct], minlength=256)
    first_direct = ends - n_direct
    before = np.cumsum(n_direct) - n_direct
    order[np.arange(len(direct)) + (first_direct - before)[codes[direct]]] = direct

    def induce(scanned: np.ndarray) -> None:
        """Put the larger ones among the predecessors of scanned suffixes in their buckets."""
        found = scanned[scanned > 0] - 1
        found = found[~smaller[found]]
        bucket = codes[found]
        by_bucket = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=256)
        places = np.arange(len(found)) + np.repeat(free - np.cumsum(counts) + counts, counts)
        order[places] = found[by_bucket]
        free[:] += counts

    induce(np.array([n]))
    for byte in np.flatnonzero(sizes):
        done = ends[byte] - sizes[byte]
        while done < free[byte]:
            done, scanned = free[byte], order[done : free[byte]].copy()
            induce(scanned)
        induce(order[first_direct[byte] : ends[byte]])
    return order


def common_prefixes(text: bytes, starts: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix has in common with the one before it."""
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), most)
    found = np.zeros(len(starts), np.int64)
    for low in range(1, len(starts), 1 << 14):
        high = min(low + (1 << 14), len(starts))
        differ = strings[starts[low - 1 : high - 1]] != strings[starts[low:high]]
        found[low:high] = np.where(differ.any(axis=1), differ.argmax(axis=1), most)
    return found


def repeated_strings(texts: list[bytes], size: int) -> np.ndarray:
    """For the joined texts, whether the string at each place is within one text and found again."""
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    places = np.arange(len(joined))
    whole = places + size <= ends[np.searchsorted(ends, places, side="right")]
    order = suffix_order(joined, size)
    order = order[whole[order]]
    same = common_prefixes(joined, order, size) >= size
    repeated = np.zeros(len(joined), bool)
    repeated[order[same]] = True
    repeated[order[:-1][same[1:]]] = True
    return repeated


def spans(repeated: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The runs of bytes that the marked strings cover, as (start, end) before overlaps merge."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    return [(a, b + size - 1) for a, b in edges.reshape(-1, 2).tolist()]


def without_spans(text: bytes, found: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the bytes of the spans, and how many runs of bytes went."""
    kept, at, n_runs = [], 0, 0
    last = -1
    for start, end in sorted(found):
        if start > last:
            n_runs += 1
            kept.append(text[at:start])
        last = max(last, end)
        at = max(at, end)
    return b"".join([*kept, text[at:]]), n_runs


def _per_text(df: DataFrame, emit: Callable, names: list[str]) -> DataFrame:
    """(id, text_hash, *names) with the long columns that ``emit(text)`` gives per row of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, size = [], [], 0
            for i, text in enumerate(batch.column(2)):
                found = emit(text.as_py())
                rows.append(np.full(len(found), i, np.int32))
                columns.append(found)
                size += len(found)
                if size > 500_000 or i == batch.num_rows - 1:
                    at = pa.array(np.concatenate(rows))
                    values = np.concatenate(columns)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(v) for v in values.T)],
                        ["id", "text_hash", *names],
                    )
                    rows, columns, size = [], [], 0

    schema = df.select("id", "text_hash").schema
    for name in names:
        schema = schema.add(name, "long")
    return df.mapInArrow(run, schema)


def _found_stretches(text: bytes, size: int) -> np.ndarray:
    rows = [
        (key, int.from_bytes(blake2b(text[a:b], digest_size=8).digest(), "little", signed=True), a, b)
        for key, a, b in stretches(text, size)
    ]
    return np.array(rows, np.int64).reshape(-1, 4)


def sorted_repeats(distinct: DataFrame, size: int) -> DataFrame:
    """(key, stretch, start, end): what is repeated in the stretches of ``distinct`` (key, stretch, bytes).

    The stretches of one key are sorted together, in the same task and block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        length = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:2] == held[-1][:2]:
                    continue  # cut from an equal row
                if length > BLOCK_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, length = [], 0
                held.append(row)
                length += len(row[2])
        if held:
            yield found(held)

    def found(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        repeated = repeated_strings([text for _, _, text in held], size)
        rows, at = [], 0
        for key, stretch, text in held:
            rows += [(key, stretch, a, b) for a, b in spans(repeated[at : at + len(text)], size)]
            at += len(text)
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "stretch", "start", "end"])

    dealt = distinct.select("key", "stretch", "bytes").repartition("key").sortWithinPartitions("key", "stretch")
    return dealt.mapInArrow(run, "key long, stretch long, start long, end long")


def hashed_repeats(distinct: DataFrame, size: int) -> DataFrame:
    """The same for keys with very many stretches: their strings are told apart by hashes of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, stretch, text in zip(*(c.to_pylist() for c in batch.columns)):
                strings = gram_hashes(np.frombuffer(text, np.uint8), size).view(np.int64)
                columns = [np.full(len(strings), key), np.full(len(strings), stretch), np.arange(len(strings)), strings]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "stretch", "start", "string"])

    strings = distinct.select("key", "stretch", "bytes").mapInArrow(run, "key long, stretch long, start long, string long")
    place = F.struct("key", "stretch", "start")
    twice = strings.groupBy("string").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    return strings.join(twice.select("string"), "string").select("key", "stretch", "start", (F.col("start") + size).alias("end"))


def drop_repeated_bytes(df: DataFrame, size: int = SIZE) -> DataFrame:
    """Replace ``text`` by its bytes that no repeated string covers; add ``n_removed`` and ``n_spans``.

    A string is repeated if its ``size`` bytes of UTF-8 start anywhere else too, in the same
    text or another; every occurrence goes, the first one too. ``text`` becomes binary,
    because a cut may fall inside a character. ``n_spans`` counts the runs of removed bytes.
    Rows equal in ``doc_id`` and text count as one and are treated alike. A null text is
    empty. Grams and stretches are told apart by 64-bit hashes.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "repeated-bytes")
    names = [c for c in df.columns if c not in ("n_removed", "n_spans")]

    def stored(rows: DataFrame, name: str) -> DataFrame:
        with freed_shuffles(spark):
            rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = df.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), text.alias("text"))

    keys = _per_text(docs, lambda t: gram_keys(t, size).reshape(-1, 1), ["key"])
    met = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "met")
    found = _per_text(docs, lambda t: _found_stretches(t, size), ["key", "stretch", "start", "end"])
    found = stored(found.join(met, "key"), "stretches")

    place = F.struct("id", "text_hash", "start", "end")
    distinct = found.groupBy("key", "stretch").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    distinct = distinct.select("key", "stretch", "first.*", (F.col("first") != F.col("last")).alias("copied"))
    crowded = distinct.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
    cuts = distinct.join(crowded, "key", "left").groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("key", "stretch", "start", "end", "copied", "crowded")).alias("cuts")
    )
    same_row = lambda other: docs["text_hash"].eqNullSafe(other["text_hash"]) & docs["id"].eqNullSafe(other["id"])
    pieces = docs.join(cuts, same_row(cuts)).select("text", F.explode("cuts").alias("cut"))
    pieces = stored(
        pieces.select("cut.*", F.expr("substring(text, cast(cut.start + 1 as int), cast(cut.end - cut.start as int))").alias("bytes")),
        "pieces",
    )
    repeats = sorted_repeats(pieces.where("crowded is null"), size).union(hashed_repeats(pieces.where("crowded"), size))
    whole = pieces.where("copied").select("key", "stretch", F.lit(0).cast("long").alias("start"), (F.col("end") - F.col("start")).alias("end"))
    repeats = stored(repeats.union(whole), "repeats")
    marked = (
        found.select("id", "text_hash", "key", "stretch", F.col("start").alias("offset"))
        .join(repeats, ["key", "stretch"])
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct(F.col("start") + F.col("offset"), F.col("end") + F.col("offset"))).alias("spans"))
        .toDF("__id", "__text", "__spans")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            texts, removed, runs = [], [], []
            for text, found in zip(batch.column(at), batch.column(len(names)).to_pylist()):
                text = text.as_py() or b""
                kept, n_runs = without_spans(text, [tuple(s.values()) for s in found or ()])
                texts.append(kept)
                removed.append(len(text) - len(kept))
                runs.append(n_runs)
            columns = [*batch.columns[: len(names)], pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            columns[at] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_removed", "n_spans"])

    rows = df.select(*[F.col(c).cast("binary") if c == "text" else F.col(c) for c in names], F.xxhash64("text").alias("__hash"))
    rows = rows.join(marked, F.col("__hash").eqNullSafe(F.col("__text")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    schema = rows.select(*names).schema.add("n_removed", "long").add("n_spans", "long")
    return rows.select(*names, "__spans").mapInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the bytes that strings of 200 repeated bytes cover."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_bytes(docs)
    return kept.select(
        "doc_id",
        (F.length("text") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("text", 256).alias("kept_sha256"),
    )
