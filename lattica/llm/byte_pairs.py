"""Byte-pair encoding in batched NumPy merge rounds, and its inverse.

The words of a batch lie as symbols in one flat array. The rank of every neighbouring pair is
found by binary search over the sorted pair keys. Each round merges, in all words at once, the
pair of lowest rank and looks up only the pairs that this made. Distinct words are merged once
and remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lattica.llm.text import read_table, whole_text

# The split pattern published with the vocabulary.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPACE_THEN_SPACE = re.compile(r" \s")
CACHED_CHUNKS = 100_000
NO_RANK = np.int64(2**62)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary with its merges, read from a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, to_byte = spec["model"]["vocab"], byte_symbols()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.byte_ids[b] = vocab[c]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged_ids = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.spaced: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of each pair that starts ``at`` these places and lies within one word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = (symbols[at] << 32) | symbols[after]
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[place] == keys) & (owner[at] == owner[after]) & (at != after)
        return np.where(found, self.pair_ranks[place], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        out = [b""] * len(words)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = self._ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            done = best == NO_RANK
            keep = np.repeat(~done, sizes)
            ids, ends = symbols[~keep].astype("<u4").tobytes(), np.cumsum(4 * sizes[done])
            for word, low, high in zip(owner[starts[done]].tolist(), [0, *ends.tolist()], ends.tolist()):
                out[word] = ids[low:high]
            hits = np.flatnonzero((ranks == np.repeat(best, sizes)) & keep)
            # Of overlapping hits, as in a run of one letter, every second one merges.
            run = np.flatnonzero(np.append(True, np.diff(hits) != 1)) if len(hits) else hits
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) % 2 == 0]
            symbols[hits] = self.merged_ids[ranks[hits]]
            keep[hits + 1] = False
            merged = (np.cumsum(keep) - 1)[hits]
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self._ranks(symbols, owner, changed)
        return out

    def _learn(self, kept: dict[str, bytes], chunks: list[str], before: str = "") -> None:
        """Encode chunks, each with what stands ``before`` it, and keep their ids."""
        # A run of letters is one piece.
        pieces = [
            [(before + c).encode()] if c.isascii() and c.isalpha() else [p.encode() for p in PIECES.findall(before + c)]
            for c in chunks
        ]
        distinct = list({p for ps in pieces for p in ps})
        ids = dict(zip(distinct, self.merge(distinct)))
        for c, ps in zip(chunks, pieces):
            kept[c] = ids[ps[0]] if len(ps) == 1 else b"".join([ids[p] for p in ps])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        split = []
        for text in texts:
            parts = self.special_split.split(text) if self.special_split else [text]
            for i, part in enumerate(parts):
                if i % 2:
                    split.append((True, [part]))
                # A space before a word belongs to it, so such spaces are safe places to cut.
                elif SPACE_THEN_SPACE.search(part):
                    split.append((False, PIECES.findall(part)))
                else:
                    split.append((None, part.split(" ")))
            split.append(None)
        new_spaced, new_plain = set(), set()
        for x in split:
            if x and x[0] is None:
                new_plain.add(x[1][0])
                new_spaced.update(x[1][1:])
            elif x and not x[0]:
                new_plain.update(x[1])
        if len(self.spaced) + len(self.plain) > CACHED_CHUNKS:
            # What these texts use stays, as the next ones need most of it too.
            self.spaced = {c: self.spaced[c] for c in new_spaced & self.spaced.keys()}
            self.plain = {c: self.plain[c] for c in new_plain & self.plain.keys()}
        self._learn(self.spaced, [c for c in new_spaced if c not in self.spaced], " ")
        self._learn(self.plain, [c for c in new_plain if c not in self.plain])
        out, ids = [], []
        for x in split:
            if x is None:
                out.append(b"".join(ids))
                ids = []
            elif x[0]:
                ids.append(np.array([self.special[x[1][0]]], "<u4").tobytes())
            elif x[0] is None:
                ids.append(self.plain[x[1][0]])
                ids.extend(map(self.spaced.__getitem__, x[1][1:]))
            else:
                ids.extend(map(self.plain.__getitem__, x[1]))
        return out

    def decode(self, ids: bytes) -> str:
        tokens = self.token_bytes
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load(tokenizer_file: str) -> BytePairs:
    return BytePairs(tokenizer_file)


def encode_documents(df: DataFrame, tokenizer_file: str, text: str = "text", group_chars: int = 500_000) -> DataFrame:
    """Replace the text by its ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    A null or empty text has no tokens. Columns named like a result are replaced by it, and
    all others are kept. Texts are encoded in groups of about ``group_chars`` characters.
    """
    results = ("n_tokens", "ids_sha256", "decoded_sha256", "token_ids")
    rest = [c for c in df.columns if c not in (text, *results)]
    rows = df.select(*rest, whole_text(text).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(tokenizer_file)
        for batch in batches:
            texts, found, encoded, group, size = batch.column(len(rest)), [], [], [], 0
            for i in range(len(texts)):
                group.append(texts[i].as_py())
                size += len(group[-1])
                if size >= group_chars or i == len(texts) - 1:
                    for ids in pairs.encode(group):
                        encoded.append(ids)
                        found.append(
                            (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
                        )
                    group, size = [], 0
            columns = list(zip(*found)) or [(), (), ()]
            kinds = (pa.int64(), pa.string(), pa.string())
            ends = pa.array(np.cumsum([0, *columns[0]]), pa.int32())
            token_ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(rest)], *(pa.array(c, k) for c, k in zip(columns, kinds)), token_ids], [*rest, *results]
            )

    schema = rows.select(*rest).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return rows.mapInArrow(run, schema.add("token_ids", ArrayType(IntegerType())))


def encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read_table(spark, table_dir, "documents").select("doc_id", "text"), tokenizer).drop("token_ids")


def encode_stage(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The documents with token ids, their count and digests in place of their texts."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
