"""Token ids as length-delimited binary records with an offset index.

A record is framed as: payload length (8 bytes), masked checksum of those 8 bytes (4), the
payload, masked checksum of the payload (4). All numbers are little-endian, checksums are
CRC-32. The payload holds the row's key (8 bytes) and its ids (2 bytes each, or 4 where the
vocabulary needs them; the table of shards tells which). Beside every
record file lies an index file of record offsets (8 bytes each), so that a reader can visit
records in any order.

Each task writes files under a fresh name and reports them in one row. That table of shards
is written last and is what readers go by, so files of failed or repeated tasks are ignored.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattica.context import new_run_dir
from lattica.llm.byte_pairs import byte_symbols
from lattica.llm.text import read_table, whole_text

CACHED_CHUNKS = 300_000
BATCH_BYTES = 8 << 20
NO_KEY = -(2**63)
SHARDS = "path string, first_key long, n_records long, n_ids long, id_bytes int"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and offset, so that a checksum over data holding checksums stays sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload)))
    )


def unframe(data: bytes | memoryview, at: int) -> bytes:
    """The payload of the record at an offset; a ValueError if either checksum fails."""
    length, length_crc = struct.unpack_from("<QI", data, at)
    payload = bytes(data[at + 12 : at + 12 + length])
    stored = data[at + 12 + length : at + 16 + length]
    if masked_crc(struct.pack("<Q", length)) != length_crc or struct.pack("<I", masked_crc(payload)) != bytes(stored):
        raise ValueError(f"damaged record at offset {at}")
    return payload


def _open(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return pyarrow.fs.FileSystem.from_uri(uri if "://" in uri else os.path.abspath(uri))


class ChunkEncoder:
    """Encodes texts with a tokenizer whose pieces never cross white space.

    The tokenizer is byte-level and lower-cases. It gives every chunk between spaces the same ids wherever it stands, so
    each distinct chunk is encoded once and its ids are reused.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces_of = self.tokenizer.model.tokenize
        # Ids are kept as 2 bytes each where the vocabulary allows it.
        self.id_type = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.known: dict[str, bytes] = {}
        # In a byte-level vocabulary these stand for the bytes that aren't printable.
        self.byte_characters = {b: c for c, b in byte_symbols().items()}

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks.

        A word of Latin letters is a single piece that normalising only lower-cases, so the
        tokenizer's model alone encodes it, also before a full stop or comma.
        """
        known = self.known
        for end in (".", ","):
            known[end] = self._whole(end)
        for chunk in chunks:
            end = chunk[-1:] if chunk[-1:] in (".", ",") else ""
            stem = chunk[:-1] if end else chunk
            if stem.isalpha() and (stem.isascii() or (max(stem) < "\u0250" and "\u0130" not in stem)):
                lower = stem.lower()
                ids = known.get(lower)
                if ids is None:
                    symbols = lower
                    if not lower.isascii():
                        symbols = lower.encode().decode("latin-1").translate(self.byte_characters)
                    ids = known[lower] = array(self.id_type, [t.id for t in self.pieces_of(symbols)]).tobytes()
                known[chunk] = ids + known[end] if end else ids
            else:
                known[chunk] = self._whole(chunk)

    def _whole(self, chunk: str) -> bytes:
        return array(self.id_type, self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text as integers of ``id_type``."""
        chunks = text.replace("\n", " ").split(" ")
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        new = set(chunks).difference(self.known)
        if new:
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(tokenizer_file)


def write_token_records(
    df: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode the texts, write them as records in ascending key order, return the table of shards.

    Every text is followed by ``end_id``; a null or empty one is that id alone. Null keys
    come first, and rows that share a key stay together, in the order of their texts. An
    empty table gives no shard.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = array(encoder.id_type, [end_id]).tobytes()
        name = f"{path}/{uuid.uuid4().hex}.records"
        offsets, at, n_ids, first, out = [], 0, 0, None, None
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    fs, local = _open(name)
                    fs.create_dir(os.path.dirname(local), recursive=True)
                    out, first = fs.open_output_stream(local), k
                record = frame(struct.pack("<q", NO_KEY if k is None else k) + encoder.encode(t.as_py()) + end)
                out.write(record)
                offsets.append(at)
                at += len(record)
                n_ids += (len(record) - 24) // len(end)
        if out is not None:
            out.close()
            with fs.open_output_stream(f"{local}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pa.RecordBatch.from_pydict(
                {"path": [name], "first_key": pa.array([first], pa.int64()), "n_records": [len(offsets)], "n_ids": [n_ids],
                 "id_bytes": pa.array([len(end)], pa.int32())}
            )

    rows = df.select(F.col(key).cast("long").alias("key"), whole_text(text).alias("text"))
    shards = rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(write, SHARDS)
    shards.write.parquet(f"{path}/shards")
    return df.sparkSession.read.schema(SHARDS).parquet(f"{path}/shards")


def read_token_records(spark: SparkSession, path: str, shuffle_seed: int | None = None) -> DataFrame:
    """Records as (key, start, ids): ``start`` counts the ids of all records before this one.

    ``ids`` is binary, 4 bytes each. With a seed, the records of a shard are visited in a
    random order through its index. A damaged record fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                fs, local = _open(shard["path"])
                with fs.open_input_stream(f"{local}.index") as index:
                    offsets = np.frombuffer(index.read(), "<u8").astype(np.int64)
                # A record is its ids and 24 bytes more, so offsets also tell the ids before it.
                starts = shard["start"] + (offsets - 24 * np.arange(len(offsets))) // shard["id_bytes"]
                order = np.arange(len(offsets))
                if shuffle_seed is not None:
                    np.random.default_rng([shuffle_seed, shard["start"]]).shuffle(order)
                with fs.open_input_file(local) as file:
                    ends = np.append(offsets[1:], file.size())
                    rows: list[tuple] = []
                    size = 0
                    for i in order:
                        payload = unframe(file.read_at(int(ends[i] - offsets[i]), int(offsets[i])), 0)
                        k = struct.unpack_from("<q", payload)[0]
                        ids = np.frombuffer(payload, f"<u{shard['id_bytes']}", offset=8).astype("<u4").tobytes()
                        rows.append((None if k == NO_KEY else k, int(starts[i]), ids))
                        size += len(ids)
                        if size > BATCH_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows)
        kinds = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "start", "ids"])

    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    # One row per shard: a running sum over them is small at any size of the records.
    before = Window.orderBy(F.col("first_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    return placed.repartition(max(1, shards.count()), "path").mapInArrow(read, "key long, start long, ids binary")


def tokenized_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write every document as token records, read them back, and report ids per document."""
    path = new_run_dir(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_records(read_table(spark, table_dir, "documents"), path, tokenizer, end_id=2)
    return read_token_records(spark, path).select(
        F.col("key").alias("doc_id"),
        "start",
        F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
