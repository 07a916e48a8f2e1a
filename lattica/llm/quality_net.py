"""Byte-level convolutional network, in NumPy, that scores the quality of whole texts.

Learned filters slide over the bytes of a text. Their strongest responses are pooled per
chunk, chunks overlap by half and cover the whole text, and the strongest chunk signals
give one probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lattica.llm.text import read_table, whole_text, with_own_columns

WIDTH, STRIDE = 8, 4  # bytes a filter sees, and how far it moves
BLOCK = 256  # bytes; a chunk is two neighbouring blocks
GROUP_BYTES = 1 << 20
SLICE = 512 * BLOCK  # bytes that the filters see at once when scoring
KEEP_SCORE = 0.7

# Bounds of the labelled sample that the network is fitted on.
SAMPLE_ROWS_PER_CLASS = 1500
SAMPLE_MAX_CHARS = 20_000


@dataclass
class QualityNet:
    weights: dict[str, np.ndarray]
    prior_shift: float = 0.0  # log odds of the classes at large, against those of the sample

    @classmethod
    def fresh(cls, seed: int = 0, embed: int = 4, filters: int = 24, hidden: int = 16) -> QualityNet:
        r = np.random.default_rng(seed)
        normal = lambda *shape, scale: r.normal(0, scale, shape).astype(np.float32)
        return cls(
            {
                "embed": normal(256, embed, scale=0.5),
                "filters": normal(WIDTH * embed, filters, scale=(2 / (WIDTH * embed)) ** 0.5),
                "filter_bias": np.zeros(filters, np.float32),
                "mix": normal(filters, hidden, scale=(2 / filters) ** 0.5),
                "mix_bias": np.zeros(hidden, np.float32),
                "out": normal(hidden, scale=0.1),
                "out_bias": np.zeros(1, np.float32),
            }
        )

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the filters see in whole blocks of bytes, and their responses per block.

        ``WIDTH`` more bytes follow the last block.
        """
        x = self.weights["embed"][codes]
        seen = np.lib.stride_tricks.as_strided(
            x,
            ((len(codes) - WIDTH) // STRIDE, WIDTH * x.shape[1]),
            (STRIDE * x.strides[0], x.itemsize),
            writeable=False,
        )
        return seen, (seen @ self.weights["filters"]).reshape(-1, BLOCK // STRIDE, self.weights["filters"].shape[1])

    def forward(self, texts: list[bytes], training: bool = False) -> dict[str, np.ndarray]:
        """All layers for some texts; ``training`` also keeps what the filters saw."""
        w, first = self.weights, {}
        # Zero bytes between texts keep every filter inside its own text.
        blocks = np.array([(len(t) + WIDTH) // BLOCK + 1 for t in texts])
        flat = b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, blocks.tolist())) + bytes(WIDTH)
        codes = np.frombuffer(flat, np.uint8)
        if training:
            first["seen"], first["responses"] = self.respond(codes)
            highest = first["responses"].max(axis=1)
        else:
            # In slices, so that memory doesn't grow with the length of a text.
            slices = (codes[i : i + SLICE + WIDTH] for i in range(0, len(codes) - WIDTH, SLICE))
            highest = np.concatenate([self.respond(s)[1].max(axis=1) for s in slices])
        pooled = np.maximum(highest + w["filter_bias"], 0)
        text_of = np.repeat(np.arange(len(texts)), blocks)
        has_next = np.append(text_of[1:] == text_of[:-1], False)
        following = np.where(has_next[:, None], np.roll(pooled, -1, axis=0), 0)
        chunks = np.maximum(pooled, following)
        signals = np.maximum(chunks @ w["mix"] + w["mix_bias"], 0)
        strongest = np.maximum.reduceat(signals, np.cumsum(blocks) - blocks, axis=0)
        return first | {
            "codes": codes, "pooled": pooled, "chunks": chunks,
            "from_next": following > pooled, "signals": signals, "strongest": strongest, "text_of": text_of,
            "logits": strongest @ w["out"] + w["out_bias"][0],
        }

    def scores(self, texts: list[bytes]) -> np.ndarray:
        logits = self.forward(texts)["logits"].astype(np.float64) + self.prior_shift
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; they follow the maxima back to single positions."""
        w, f = self.weights, self.forward(texts, training=True)
        error = ((1 / (1 + np.exp(-f["logits"])) - labels) / len(texts)).astype(np.float32)
        top = (f["signals"] == f["strongest"][f["text_of"]]) & (f["signals"] > 0)
        d_signals = np.where(top, (error[:, None] * w["out"])[f["text_of"]], 0)
        d_chunks = d_signals @ w["mix"].T
        moved = np.where(f["from_next"], d_chunks, 0)
        d_pooled = np.where(f["from_next"], 0, d_chunks) + np.roll(moved, 1, axis=0)
        d_pooled = np.where(f["pooled"] > 0, d_pooled, 0)
        block, which = np.nonzero(d_pooled)
        g = d_pooled[block, which]
        at = block * (BLOCK // STRIDE) + f["responses"].argmax(axis=1)[block, which]
        d_filters = np.zeros_like(w["filters"].T)
        np.add.at(d_filters, which, f["seen"][at] * g[:, None])
        d_embed = np.zeros_like(w["embed"])
        into = f["codes"][at[:, None] * STRIDE + np.arange(WIDTH)]
        np.add.at(d_embed, into, (w["filters"].T[which] * g[:, None]).reshape(len(g), WIDTH, -1))
        return {
            "embed": d_embed, "filters": d_filters.T, "filter_bias": d_pooled.sum(0), "mix": f["chunks"].T @ d_signals,
            "mix_bias": d_signals.sum(0), "out": f["strongest"].T @ error, "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 10, batch: int = 32, rate: float = 4e-3) -> None:
        """Adam over shuffled batches, with a rate that falls to zero."""
        r, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = r.permutation(len(texts))
            for i in range(0, len(order), batch):
                step += 1
                now = order[i : i + batch]
                for k, g in self.gradients([texts[j] for j in now], labels[now]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                    self.weights[k] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)


def held_out(key: str = "doc_id") -> F.Column:
    """Rows never learned from: a quarter, chosen by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> QualityNet:
    """Fit a network on a bounded, balanced sample of the labelled documents.

    Documents labelled both ways, without a label or longer than ``SAMPLE_MAX_CHARS`` are
    not learned from. Without examples of both classes the network scores every text by
    the share of good labels.
    """
    known = (
        labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other")
    )
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    shift = float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    picked = [
        known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS_PER_CLASS) for q in (0, 1)
    ]
    # At most 2 * SAMPLE_ROWS_PER_CLASS ids are broadcast.
    sample = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= SAMPLE_MAX_CHARS)
        .join(F.broadcast(picked[0].union(picked[1]).select("doc_id", "quality")), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(2 * SAMPLE_ROWS_PER_CLASS)
        .collect()
    )
    net, y = QualityNet.fresh(), np.array([r["quality"] for r in sample], np.float32)
    if len(set(y.tolist())) == 2:
        net.fit([r["text"].encode() for r in sample], y)
        net.prior_shift = shift - float(np.log(y.sum() / (len(y) - y.sum())))
    else:
        net.weights["out"][:] = 0
        net.prior_shift = shift
    return net


def score(df: DataFrame, net: QualityNet, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good. A null text counts as empty."""
    names = [c for c in df.columns if c != "score"]
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, group, size = [np.zeros(0)], [], 0
            for i, value in enumerate(batch.column(at)):
                group.append((value.as_py() or "").encode())
                size += len(group[-1])
                if size >= GROUP_BYTES or i == batch.num_rows - 1:
                    found.append(net.scores(group))
                    group, size = [], 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*names, "score"])

    rows = df.select(*names)
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def document_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document by a network fitted on the labelled ones."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", whole_text("text").alias("text"))
    net = train(docs, read_table(spark, table_dir, "labels"))
    return score(docs, net).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The documents that the network does not reject, with all their columns."""
    net = train(docs, read_table(spark, table_dir, "labels"))
    return with_own_columns(docs, lambda rows: score(rows, net).where(F.col("score") >= KEEP_SCORE), ["score"])
