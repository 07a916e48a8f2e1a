"""Sampling by likeness to a target, against a plain version that reads one document at a time."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from lattica.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [*words, *map(" ".join, zip(words, words[1:]))]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _plain(docs: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    found = {i: _features(t) for i, t in docs.items()}
    s = Counter(b for _, f in found.values() for b in f)
    t = Counter(b for x in target for b in _features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = {}
    for i, (n_words, features) in found.items():
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    ranks = {i: r for r, i in enumerate(long[: 25 * len(long) // 100], 1)}
    return {i: (*r[1:], ranks.get(i)) for i, r in rows.items()}


def _texts() -> list[str | None]:
    r = random.Random(2)
    words = ["".join(r.choice("abcdÉé9") for _ in range(r.randint(1, 5))) for _ in range(80)]
    long = [r.choice([" ", "-", "\n", "\x00"]).join(r.choice(words) for _ in range(r.randint(1, 60))) for _ in range(120)]
    return [None, "", " \n\t", "A", "a\n", "İstanbul ſ K", "x" * 3000, "one " * 30_000, *long, long[3], long[3]]


@pytest.mark.parametrize("joined_bytes", [1, 1 << 20])
def test_draw_matches_a_plain_version(spark, monkeypatch, joined_bytes):
    monkeypatch.setattr(target_sampling, "JOINED_BYTES", joined_bytes)
    docs, target = dict(enumerate(_texts())), [*_texts()[20:30], None, ""]
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, rank int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_sampling.draw_like_target(rows, wanted).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _plain(docs, target) and len(found) == len(docs)


def test_null_ids_repeats_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(None, "w " * 20), (1, "w " * 20), (1, "w " * 20), (1, None)], schema)
    none = spark.createDataFrame([], schema)
    assert target_sampling.draw_like_target(rows, none, percent=100).where("rank is not null").count() == 3
    assert target_sampling.draw_like_target(none, rows).count() == 0
