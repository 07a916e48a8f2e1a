"""Rule ledger: every quality rule is evaluated once and kept as a bit next to its measurements.

A policy is a set of rules with a version. Changing a policy, or asking what a rule costs,
reads the stored bits and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.llm.text import let, read_table, whole_text, words

SYMBOLS = "[#*$%&|<>]"
MEASURES = (
    "n_words", "word_chars", "n_repeat_words", "n_word_repeats", "n_lines", "n_dup_lines", "n_symbols",
    "n_exclamations",
)

# Bit order is part of the stored format: append new rules, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "exclamations": "100 * n_exclamations > 25 * n_words",
    "long_words": "word_chars > 40 * n_words",
    "repeated_words": "100 * n_word_repeats > 25 * n_words",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "2026-01": (
        "few_words", "repeated_phrases", "symbols", "repeated_lines", "exclamations", "long_words", "repeated_words",
    ),
}
CURRENT_POLICY = "2026-01"


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeated_window_words(hashes: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column, low: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return x.bitwiseXOR(other).between(F.lit(0), low)

        twice = F.filter(ordered, lambda x, k: same(x, F.get(ordered, k - 1)) | same(x, F.get(ordered, k + 1)))
        return let(F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low).cast("int"))), covered)

    def windows(h: Column) -> Column:
        # One sortable number holds a window's hash (high bits) and its position (low bits).
        low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(h)))) - 1

        def packed(mask: Column) -> Column:
            starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))
            return F.transform(
                starts,
                lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
                .bitwiseAND(F.bitwise_not(mask))
                .bitwiseOR(i.cast("long")),
            )

        return let(low, lambda mask: let(F.sort_array(packed(mask)), lambda ordered: repeated(ordered, mask)))

    return let(hashes, windows)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its measurements.

    They come out of a generator, which the optimizer never copies into the rules that use
    them, so each text is read once.
    """
    body = whole_text(text)

    def of_words(w: Column) -> Column:
        def of_hashes(h: Column) -> Column:
            return F.struct(
                F.size(h).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_window_words(h).cast("long").alias("n_repeat_words"),
                F.size(F.filter(h, lambda x, i: x == F.get(h, i - 1)))
                .cast("long")
                .alias("n_word_repeats"),
            )

        return let(F.transform(w, lambda x: F.xxhash64(x)), of_hashes)

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        let(words(text), of_words).alias("w"),
        let(lines, of_lines).alias("l"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit("!")).cast("long").alias("n_exclamations"),
    )
    return (
        df.select(*[c for c in df.columns if c not in (text, *MEASURES)], F.inline(F.array(counts)))
        .select("*", "w.*", "l.*")
        .drop("w", "l")
    )


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and failure bits of every row, beside its other columns but the text.

    Texts that are null or hold no word fail only ``few_words``. Repeated rows are judged
    each on its own. Columns named like a measurement are replaced by it.
    """
    bits = F.lit(0).cast("long")
    for bit, fails in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0))
    return measure(df, text).withColumn("failed_rules", bits)


def apply_policy(ledger_rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``: true where no rule of the policy failed."""
    return ledger_rows.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(ledger_rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: rows that fail it, and rows that only this rule removes.

    Rows are first counted per distinct bit pattern, so the work after the shuffle depends
    on the number of rules alone.
    """
    mask = policy_mask(policy)
    patterns = ledger_rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    names = list(RULES)
    rules = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
            for rule in POLICIES[policy]
        ]
    )
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    rows = apply_policy(ledger(read_table(spark, table_dir, "documents").select("doc_id", "text")))
    base = F.col("failed_rules").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        "kept", "failed_rules",
    )
