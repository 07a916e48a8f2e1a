"""Corpus jobs on small made-up rows: odd texts, repeats, nulls, empty tables, brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lattica.llm import (
    byte_pairs,
    line_windows,
    near_duplicates,
    quality_ledger,
    quality_net,
    secret_scan,
    source_mixing,
    token_records,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def _texts() -> list[str | None]:
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 6))) for _ in range(60)]
    base = [" ".join(r.choice(vocabulary) for _ in range(n)) for n in (1, 2, 3, 12, 80, 80, 400)]
    edited = base[4].split(" ")
    edited[40] = "other"
    odd = [None, "", " \n\t ", "a", "A  b\r\n c", "x" * 5000, "<|endoftext|> it's\n\n 12 ½ 😀", "one\ntwo\nthree\none\ntwo\nthree"]
    return base + [base[4], base[4].upper(), " ".join(edited)] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "src0" if i % 3 else None, 0, 0.0) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_rule_ledger_counts_like_brute_force(docs):
    for r in quality_ledger.ledger(docs).collect():
        text = _texts()[r["doc_id"]] or ""
        w = WORD.findall(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)),
        )


def test_ablation_counts_rows_that_one_rule_removes(spark):
    rows = spark.createDataFrame([(1,), (1,), (3,), (0,)], "failed_rules long")
    found = {r["rule"]: (r["n_failed"], r["n_only_this_rule"]) for r in quality_ledger.ablation(rows, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_phrases": (1, 0)}


def test_secrets_have_their_offsets(spark):
    # Made-up credentials.
    texts = ["é token = 'abc123XYZ' and AKIA" + "Z9" * 8, "deadbeef" * 3, "k Zx9Qw3Er7Ty1Ui5Op2As8Df4 k", None, "token: abc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in secret_scan.find_secrets(rows).select(
        "doc_id", secret_scan.span_list(F.concat("known", "random")).alias("s")).collect()}
    assert found == {0: "assign:2:20,access:26:46", 1: "hex:0:24", 2: "random_mixed:2:26", 3: "", 4: ""}


def test_random_keys_of_every_alphabet_are_found_and_names_are_not(spark):
    # Made-up credentials.
    r = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    base64 = letters + letters.upper() + "0123456789+"
    long_key = "/".join("".join(r.choice(base64) for _ in range(60)) for _ in range(9))
    texts = ["q7x2m9k4w8z3v6t1p5r0bnhj", "K7XQ2M5WZ3VTJ6RPBN4HYGDC", long_key, "/" + long_key[:50],
             "/usr/lib/python3/site/packages/Numpy", "data/year=2024/month=11/part_00017", "user_profile_image_2024", "MAX_RETRY_COUNT_2_SECONDS"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x["doc_id"]: x["s"] for x in secret_scan.find_secrets(rows).select("doc_id", secret_scan.span_list("random").alias("s")).collect()}
    assert found == {0: "random_lower:0:24", 1: "random_upper:0:24", 2: f"random_mixed:0:{len(long_key)}", 3: "random_mixed:0:51",
                     4: "", 5: "", 6: "", 7: ""}


def test_peak_entropy_matches_every_window(spark):
    value = "aaaabbbbccccddddeeeeffff0123456789"
    got = spark.range(1).select(secret_scan.peak_entropy(F.lit(value)).alias("e")).first()["e"]
    shares = [[n / 20 for n in Counter(value[i : i + 20]).values()] for i in range(len(value) - 19)]
    assert got == pytest.approx(max(-sum(p * np.log2(p) for p in s) for s in shares))


def test_shingle_hashes_tell_runs_of_words_apart():
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [*(t or "" for t in _texts()), "x" * 200_000 + " End " + "ab c " * 30_000, "\x00 \x00\x00 É é"]
    known = {}
    for text in texts:
        w = WORD.findall(text.translate(lower))
        hashes = near_duplicates.word_hashes(text.encode()).tolist()
        assert len(hashes) == len(w)
        assert all(known.setdefault(a, b) == b for a, b in zip(w, hashes))
        size = min(3, len(w))
        runs = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        assert len(near_duplicates.shingle_hashes(text.encode(), 3)) == len(runs)
    assert len(set(known.values())) == len(known)


def test_similarity_groups_match_all_pairs(spark, docs):
    def grams(text: str | None) -> frozenset:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        return frozenset(tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))) if w else frozenset()

    sets = [grams(t) for t in _texts()]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"), 3, 90).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.keep_one_of_each_group(spark, docs.union(docs.where("doc_id = 3")), "")
    assert kept.columns == docs.columns and kept.where("doc_id = 3").count() == 1


@pytest.mark.parametrize("cheap_sets,rounds,words,percent", [(0, 1, 3, 90), (0, 4, 5, 80), (2, 1, 5, 80), (16, 4, 5, 80)])
def test_groups_of_edited_copies_match_all_pairs(spark, monkeypatch, cheap_sets, rounds, words, percent):
    monkeypatch.setattr(near_duplicates, "CHEAP_SETS", cheap_sets)
    monkeypatch.setattr(near_duplicates, "STAR_ROUNDS", rounds)
    r = random.Random(7)
    texts = []
    for _ in range(9):
        base = [f"w{r.randint(0, 400)}" for _ in range(r.choice([20, 60, 150]))]
        for _ in range(r.randint(2, 25)):
            copy = list(base)
            for _ in range(r.randint(0, 1 + len(base) // 20)):
                copy[r.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
            base = copy if r.random() < 0.3 else base
    sets = [frozenset(zip(*(t.split()[i:] for i in range(words)))) for t in texts]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(rows, words, percent).collect()
    assert {x["doc_id"]: x["component_id"] for x in found} == {i: find(i) for i in range(len(sets))}


def test_a_repeated_id_does_not_take_another_text_along(spark):
    copied, unique = (" ".join(f"{name}{i}" for i in range(40)) for name in ("copied", "unique"))
    rows = spark.createDataFrame([(1, copied), (2, copied), (2, unique), (None, copied)], "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each_group(spark, rows, "").collect()
    assert {tuple(r) for r in kept} == {(1, copied), (2, unique), (None, copied)} and len(kept) == 3


def test_allocation_reaches_the_units_needed():
    r = np.random.default_rng(2)
    for _ in range(200):
        m = r.integers(1, 30)
        exact = r.integers(0, 50, m).astype(float)
        levels = near_duplicates.allocate(exact, exact + r.integers(0, 50, m), needed := int(r.integers(1, m + 1)))
        assert (levels + 1).sum() == needed and levels.min() >= -1 and levels.max() <= 1


def test_repeated_passages_go_and_every_line_stays_somewhere(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n\nb\n c\nd\ny"), (3, "a\na\na\na\na"), (4, None), (5, ""), (6, "b\nc")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("key", "id", "window", "spans")})
    result = line_windows.drop_repeated_lines(table)
    assert result.select("key", "id", "window", "spans").distinct().collect() == [("own",) * 4]
    found = {r["doc_id"]: r["text"] for r in result.collect()}
    assert found == {1: "a\nb\nc\nd", 2: "x\n\ny", 3: "a", 4: None, 5: "", 6: "b\nc"}


def test_passages_inside_lines_go_and_short_common_sentences_stay(spark):
    # Made-up texts.
    passage = " ".join(f"Sentence {i} of the passage has some words." for i in range(6))
    texts = [f"One begins here {passage} One goes on.", f"Two starts\nhalfway and then {passage} Thanks. Two ends.", "Thanks. Two ends.", passage]
    found = {r["doc_id"]: (r["n_removed_lines"], r["text"]) for r in line_windows.drop_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0] == (0, texts[0]) and found[2] == (0, texts[2])
    assert found[1] == (1, "Two starts\nhalfway and then Sentence 0 of the passage has some words. Thanks. Two ends.")
    assert found[3] == (1, "Sentence 0 of the passage has some words.")


def test_token_records_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    token_records.write_token_records(docs, f"file://{tmp_path}/r", file, end_id=2)
    for seed in (None, 4):
        rows = {r["key"]: r for r in token_records.read_token_records(spark, f"file://{tmp_path}/r", seed).collect()}
        start = 0
        for i, text in enumerate(_texts()):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert (rows[i]["start"], bytes(rows[i]["ids"])) == (start, np.array(ids, "<u4").tobytes())
            start += len(ids)


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.unframe(record, 0) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(record, 0)


def test_byte_pairs_match_the_tokenizer_and_decode_back(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    for r in byte_pairs.encode_documents(docs, file).collect():
        text = _texts()[r["doc_id"]] or ""
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_byte_pairs_keep_known_words_when_the_memory_is_full(monkeypatch):
    pairs = byte_pairs.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " ", "a  b", "aaaaaaa it's", "other words, l33t ü漢字\n x", "words again"]
    merged, merge = [], pairs.merge
    monkeypatch.setattr(byte_pairs, "CACHED_CHUNKS", 3)
    monkeypatch.setattr(pairs, "merge", lambda words: merged.extend(words) or merge(words))
    first = pairs.encode(texts)
    assert [pairs.decode(ids) for ids in first] == texts
    merged.clear()
    assert pairs.encode([*texts, "unseen"])[:-1] == first
    assert merged == [b"unseen"]
    pairs.encode(["new"])
    assert set(pairs.plain) == {"new"} and not pairs.spaced


def test_quality_net_learns_and_judges_unseen_rows(spark):
    r = random.Random(1)
    good = lambda: " ".join(r.choice(["the", "house", "stands", "on", "a", "hill,"]) for _ in range(60))
    rows = [(i, good() if i % 2 else good().replace(" ", "### "), i % 2) for i in range(400)]
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    table = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    scored = {x["doc_id"]: x["score"] for x in quality_net.score(table, quality_net.train(table, labels)).collect()}
    unseen = [(i, q) for i, _, q in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(scored[i] > 0.5) == bool(q) for i, q in unseen]) > 0.95 and 0 <= scored[900] <= 1


def test_urls_are_cut_and_ruled(spark):
    urls = ["http://A.www.EXAMPLE.com/en/x?q#f", "x://b.example.com/en/", "http://c.net/es/1", "http://com", None, "no scheme", "a://x.org?p=/a"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        "url", url_filter.host(F.col("url")).alias("host"), url_filter.path(F.col("url")).alias("path"))
    found = [tuple(r) for r in rows.select("host", "path", url_filter.matching_rule()["rule"]).collect()]
    assert found == [("a.www.example.com", "/en/x", "www.example.com/en/"), ("b.example.com", "/en/", "example.com/en/"),
                     ("c.net", "/es/1", "net/es/"), ("com", "", None), ("", "", None), ("", "", None), ("x.org", "", None)]


def test_url_trees_learn_held_out_labels(spark, tmp_path):
    r = random.Random(3)

    def url(site, bad):  # made-up addresses; bad ones are long, deep and full of digits
        words = [("".join(r.choice("0123456789" if bad else "abcdefgh") for _ in range(8))) for _ in range(5 if bad else 2)]
        return f"http://{site}/{'/'.join(words)}"

    rows = [(url(f"site{i % 40}.org", i % 2), float(i % 2)) for i in range(400)]
    table = spark.createDataFrame(rows, "url string, label double").select(
        "*", url_filter.host(F.col("url")).alias("host"), url_filter.path(F.col("url")).alias("path"))
    known, held_out = table.where(F.crc32("url") % 4 != 0), table.where(F.crc32("url") % 4 == 0)
    scored = url_filter.learned_verdicts(held_out, known).collect()
    assert sum((x["block_score"] >= 0.5) == (x["label"] == 1) for x in scored) > 0.95 * len(scored)

    pages = [(0, "http://a.net/es/1"), (1, "http://a.net/en/1"), (2, "http://b.com/"), (3, None), (4, ""), (4, "no scheme")]
    for name, some in (("full", pages), ("empty", [])):
        spark.createDataFrame(some, "page_id long, url string").write.parquet(f"{tmp_path}/{name}/pages.parquet")
        found = url_filter.page_verdicts(spark, f"{tmp_path}/{name}").collect()
        assert sorted(x["page_id"] for x in found) == [i for i, _ in some]
        assert {(x["page_id"], x["verdict"]) for x in found if x["rule"]} == ({(0, "block"), (2, "allow")} if some else set())


def test_raking_meets_the_shares_without_exceeding_cells():
    tokens = np.random.default_rng(0).integers(50, 1000, (3, 2, 2)).astype(float)
    shares = [np.array([0.4, 0.3, 0.3]), np.array([0.5, 0.5]), np.array([0.6, 0.4])]
    taken = source_mixing.rake(tokens, shares)
    assert (taken <= tokens + 1e-6).all()
    for axis, share in enumerate(shares):
        got = taken.sum(axis=tuple(i for i in range(3) if i != axis)) / taken.sum()
        np.testing.assert_allclose(got, share, atol=0.02)


def test_a_scarce_value_does_not_shrink_the_mix():
    shares = [np.array([0.5, 0.4, 0.1]), np.array([0.5, 0.5])]
    for scarce in (0, 1, 40):
        tokens = np.array([[3000.0, 3000], [2400, 2400], [scarce, 0]])
        taken = source_mixing.rake(tokens, shares, least=0.5)
        assert taken.sum() > 0.9 * tokens.sum()
        np.testing.assert_allclose(taken[:2].sum(axis=1) / taken.sum(), [5 / 9, 4 / 9], atol=0.02)


def test_scarce_and_hot_sources_reach_their_shares(spark):
    sources = ["src0"] * 50 + ["hot"] * 700 + ["cold"] * 250
    rows = spark.createDataFrame([(i, "word " * 20, "en", s) for i, s in enumerate(sources)], "doc_id long, text string, lang string, source string")
    targets = {"source": source_mixing.TARGETS["source"], "lang": {"en": 1.0, source_mixing.OTHER: 0.0}}
    mixed = source_mixing.mix(rows, targets)
    total = mixed.agg(F.sum("copies")).first()[0]
    found = {r["source"]: r for r in mixed.groupBy("source").agg(
        (F.sum("copies") / total).alias("share"), F.max("source_target").alias("target"), F.max("source_reached").alias("reached")).collect()}
    assert found["src0"]["target"] == 0.3 and total > 900
    assert found["hot"]["target"] / found["cold"]["target"] == pytest.approx((700 / 250) ** 0.5)
    for r in found.values():
        assert r["share"] == pytest.approx(r["target"], abs=0.04) and r["reached"] == pytest.approx(r["target"], abs=0.01)


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.where("false")
    tokenizers = os.environ["TOKENIZER_DIR"]
    token_records.write_token_records(none, f"file://{tmp_path}/e", f"{tokenizers}/word_bpe_49k.json", 2)
    results = [
        quality_ledger.ledger(none), secret_scan.find_secrets(none), line_windows.drop_repeated_lines(none),
        source_mixing.mix(none), byte_pairs.encode_documents(none, f"{tokenizers}/byte_bpe_50k.json"),
        near_duplicates.near_duplicate_groups(none.select("doc_id", "text")),
        quality_net.score(none, quality_net.QualityNet.fresh()),
        token_records.read_token_records(spark, f"file://{tmp_path}/e"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
