"""Phrase mining against a plain version that counts every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lattica.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows: list[tuple], longest: int, least: int, top: int) -> dict[tuple, tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    found = {}
    for lang, f in counts.items():
        inside = Counter()
        for p, a in f.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a if a >= least else 0)
        kept = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * inside[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            found[lang, rank] = (p.decode(), -a, l, r, n, -score)
    return found


def _rows() -> list[tuple]:
    r = random.Random(4)
    words = ["a", "B", "é", "É", "\x00", "new", "York", "'", " x", "z" * 50]
    texts = ["".join(r.choice(words) + r.choice(["  ", " ", " ", "\t", " ", ". ", ",", "\n", "\r\n"]) for _ in range(r.randint(1, 90))) for _ in range(150)]
    rows = [(r.choice(["en", "de", None]), t) for t in texts]
    return [*rows, ("en", None), ("en", ""), (None, " . ,\n"), ("xx", "one"), rows[0], rows[0]]


@pytest.mark.parametrize("longest,counted_bytes", [(3, 1 << 20), (3, 10), (2, 1 << 20), (4, 100)])
def test_phrases_match_a_plain_version(spark, monkeypatch, longest, counted_bytes):
    monkeypatch.setattr(phrases.text_blocks, "__defaults__", (counted_bytes,))
    table = spark.createDataFrame([(*row, 1) for row in _rows()], "lang string, text string, n int")
    found = phrases.mine_phrases(table, longest, least=4, top=40).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in found} == _plain(_rows(), longest, 4, 40)
    assert phrases.mine_phrases(table.where("false")).count() == 0


def test_texts_of_small_batches_are_counted_together(spark):
    # Made-up texts.
    rows = [("en" if i % 2 else "de", "one two three four") for i in range(40)]
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "3")
    try:
        lists = phrases.edge_lists(spark.createDataFrame(rows, "lang string, text string").coalesce(1), 3).collect()
    finally:
        spark.conf.set(batch_rows, before)
    ends = [("one two", "three\n20"), ("two three", "four\n20"), ("three four", "\n20"), ("four ", "\n20")]
    assert sorted(map(tuple, lists)) == sorted((lang, *e) for lang in ("de", "en") for e in ends)
