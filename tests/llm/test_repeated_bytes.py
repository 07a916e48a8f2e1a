"""Removal of repeated bytes and its suffix arrays, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lattica.llm import repeated_bytes


def _plain(texts: list[bytes], size: int) -> list[tuple[bytes, int, int]]:
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    rows = []
    for t in texts:
        covered = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                covered[i : i + size] = [True] * size
        runs = sum(c and (i == 0 or not covered[i - 1]) for i, c in enumerate(covered))
        rows.append((bytes(b for b, c in zip(t, covered) if not c), sum(covered), runs))
    return rows


def _texts() -> list[str | None]:
    r = random.Random(6)
    words = ["".join(r.choice("abcé") for _ in range(r.randint(1, 6))) for _ in range(50)]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(1, 80))) for _ in range(60)]
    passage = texts[0] + texts[1]
    texts += [a[:40] + passage[i : i + 30 + 3 * i] + b[:50] for i, (a, b) in enumerate(zip(texts[2:40], texts[3:]))]
    return [None, "", "x", "x" * 900, "ab" * 100, "abc" * 40 + "ab" * 40, texts[5], texts[5], *texts]


def test_two_stage_order_matches_sorted_suffixes():
    r = random.Random(1)
    for _ in range(200):
        text = bytes(r.choice(b"abc"[: r.randint(1, 3)]) for _ in range(r.randint(1, 90)))
        assert repeated_bytes.suffix_order(text, 1000).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("limits", [{}, {"SLAB": 50, "LONGEST_STRETCH": 7, "BLOCK_BYTES": 100}, {"CROWDED": 0}, {"CROWDED": 3}])
def test_removed_bytes_match_a_plain_version(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeated_bytes, name, value)
    texts = _texts()
    rows = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, id int")
    found = {r["doc_id"]: r for r in repeated_bytes.drop_repeated_bytes(rows, 30).collect()}
    for i, expected in enumerate(_plain([(t or "").encode() for t in texts], 30)):
        assert (bytes(found[i]["text"]), found[i]["n_removed"], found[i]["n_spans"]) == expected


def test_equal_rows_null_ids_and_empty_tables(spark):
    # Made-up texts: one is repeated under the same id, the other under no id.
    r = random.Random(8)
    once, twice = ("".join(r.choice("abcdefgh ") for _ in range(99)) for _ in range(2))
    rows = spark.createDataFrame([(1, once), (1, once), (None, twice), (2, twice)], "doc_id long, text string")
    kept = {(r["doc_id"], bytes(r["text"])) for r in repeated_bytes.drop_repeated_bytes(rows, 60).collect()}
    assert kept == {(1, once.encode()), (None, b""), (2, b"")}
    assert repeated_bytes.drop_repeated_bytes(rows.where("false")).count() == 0
