"""Finds credentials in texts: known formats by pattern, unknown ones by entropy.

Spans are code-point offsets with an exclusive end. A string that fits no known format is
still reported when some window of it is too random for its character class, unless the
allow-list names it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.llm.text import let, read_table, whole_text

# kind: (pattern, its group that must have the least length, that length), in report order
KINDS: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    # A run that is too short never holds a longer one, so the least length is in the pattern.
    "access": (r"(AKIA[A-Z0-9]{16,})", 1, 20),
    "hex": (r"([0-9a-f]{24,})", 1, 24),
}

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_="
CANDIDATE = rf"([A-Za-z0-9+/_=]{{{WINDOW},}})"
# Up to three words, abbreviations or numbers in a row; longer mixtures look random.
WORDY = "(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++){1,3}+"
NO_NAME = f"(?!(?=.*_)(?:{WORDY}(?:_++|$))++$)"  # no words joined by underscores
# character class: (what its strings look like, bits per character from which one is random)
CLASSES: dict[str, tuple[str, float]] = {
    "random_hex": (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    "random_mixed": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.7),
    "random_lower": (rf"^{NO_NAME}(?=.*[0-9])(?=.*[a-z])[^A-Z]+$", 3.5),
    "random_upper": (rf"^{NO_NAME}(?=.*[0-9])(?=.*[A-Z])[^a-z]+$", 3.4),
}
# strings that look random but are no secret: placeholders, alphabets, paths of words
PATH = f"^(?=/|.*/.*/)[/_=]*+(?:{WORDY}(?:[/_=]++|$))++$"
ALLOWED = rf"(?i:example|sample|placeholder|changeme|xxxx|abcdefgh|12345678)|{PATH}"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as (start, order, end, kind, value), in text order.

    The pieces between matches and the matches themselves add up to the text, which gives
    each match its offset.
    """
    order = [*KINDS, *CLASSES].index(kind) if kind in KINDS or kind in CLASSES else len(KINDS)

    def located(found: Column) -> Column:
        ends = F.aggregate(
            F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap")),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda s, x: F.struct(
                (s["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))).alias("at"),
                F.concat(s["starts"], F.array(s["at"] + F.length(x["gap"]))).alias("starts"),
            ),
        )["starts"]
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        return let(
            F.struct(ends.alias("starts"), values.alias("values")),
            lambda s: F.transform(
                found,
                lambda m, i: F.struct(
                    F.get(s["starts"], i).alias("start"),
                    F.lit(order).alias("order"),
                    (F.get(s["starts"], i) + F.length(m)).alias("end"),
                    F.lit(kind).alias("kind"),
                    F.get(s["values"], i).alias("value"),
                ),
            ),
        )

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    long_enough = F.filter(
        let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located), lambda x: F.length(x["value"]) >= least
    )
    return F.when(text.rlike(pattern), long_enough).otherwise(none)


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` neighbouring characters.

    One count per character of ``ALPHABET`` moves with the window: a step raises the count
    of the character that enters and lowers that of the one that leaves. A string shorter
    than the window has entropy 0.
    """
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def slide(codes: Column) -> Column:
        def step(s: Column, x: Column) -> Column:
            def change(counts: Column, code: Column, by: int) -> Column:
                before = F.get(counts, code)
                return F.get(weights, before + by) - F.get(weights, before)

            def count(counts: Column, code: Column, by: int) -> Column:
                return F.transform(counts, lambda n, k: F.when(k == code, n + by).otherwise(n))

            def leave(entered: Column) -> Column:
                old = F.get(codes, entered["at"] - window)
                full = F.struct(
                    (entered["at"] + 1).alias("at"),
                    count(entered["counts"], old, -1).alias("counts"),
                    (entered["sum"] + change(entered["counts"], old, -1)).alias("sum"),
                )
                return F.when(entered["at"] >= window, full).otherwise(
                    F.struct((entered["at"] + 1).alias("at"), entered["counts"].alias("counts"), entered["sum"].alias("sum"))
                )

            entered = F.struct(
                s["at"].alias("at"),
                count(s["counts"], x, 1).alias("counts"),
                (s["sum"] + change(s["counts"], x, 1)).alias("sum"),
            )
            return let(
                let(entered, leave),
                lambda now: F.struct(
                    now["at"].alias("at"),
                    now["counts"].alias("counts"),
                    now["sum"].alias("sum"),
                    F.when(now["at"] >= window, F.greatest(s["best"], math.log2(window) - now["sum"] / window))
                    .otherwise(s["best"])
                    .alias("best"),
                ),
            )

        start = F.struct(
            F.lit(0).alias("at"),
            F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
            F.lit(0.0).alias("sum"),
            F.lit(0.0).alias("best"),
        )
        return F.aggregate(codes, start, step)["best"]

    return let(codes, slide)


def _random_spans(text: Column, known: Column) -> Column:
    """Candidates too random for their character class, neither allowed nor known already."""

    def judged(x: Column) -> Column:
        kind, limit = F.lit(None).cast("string"), F.lit(None).cast("double")
        for name, (looks, bits) in reversed(CLASSES.items()):
            kind = F.when(x["value"].rlike(looks), F.lit(name)).otherwise(kind)
            limit = F.when(x["value"].rlike(looks), F.lit(bits)).otherwise(limit)
        return F.struct(x["start"].alias("start"), F.lit(len(KINDS)).alias("order"), x["end"].alias("end"),
                        kind.alias("kind"), x["value"].alias("value"), limit.alias("limit"))

    candidates = F.filter(
        F.transform(_spans(text, "candidate", CANDIDATE, 1, WINDOW), judged),
        lambda x: x["kind"].isNotNull()
        & ~x["value"].rlike(ALLOWED)
        & ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])),
    )
    return F.transform(
        F.filter(candidates, lambda x: peak_entropy(x["value"]) >= x["limit"]),
        lambda x: F.struct(*[x[c].alias(c) for c in ("start", "order", "end", "kind", "value")]),
    )


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``known`` and ``random``: arrays of the spans found in it.

    Texts that are null, empty or clean get empty arrays; repeated rows are scanned each.
    """
    rest = [c for c in df.columns if c not in (text, "known", "random")]
    body = whole_text(text)
    known = F.sort_array(F.concat(*[_spans(body, kind, *rule) for kind, rule in KINDS.items()]))
    both = let(known, lambda k: F.struct(k.alias("known"), _random_spans(body, k).alias("random")))
    return df.select(*rest, F.inline(F.array(both)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = find_secrets(read_table(spark, table_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
        span_list(F.sort_array(F.concat("known", "random"))).alias("spans"),
    )
