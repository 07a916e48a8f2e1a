"""URL verdicts: rules for known sites, boosted trees on lexical features for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import reliable_checkpoint
from lattica.llm.text import LOWER, UPPER, let, read_table

# (host, path start, verdict); a rule fits its host and all subdomains, the longest one wins
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
FEATURES = ("length", "depth", "digit_ratio", "entropy", "n_params", "n_labels", "site_blocked", "suffix_blocked")
TREES = {"maxIter": 8, "maxDepth": 3, "stepSize": 0.4, "seed": 7}
# Bound of the labelled sample that the trees are fitted on, and the tasks that share it.
SAMPLE_ROWS, SAMPLE_TASKS = 50_000, 6
SMOOTHING = 20.0


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits columns ``host`` and ``path``, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for site, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (F.col("host") == site) | F.col("host").endswith("." + site)
        found = F.when(
            fits & F.col("path").startswith(start), F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))
        ).otherwise(found)
    return found


def lexical_features(df: DataFrame, url: str = "url") -> DataFrame:
    """Add the features that a URL's characters give; a null URL counts as empty."""
    body = F.coalesce(F.col(url), F.lit(""))
    n = F.greatest(F.length(body), F.lit(1))

    def entropy(chars: Column) -> Column:
        def add(total: Column, c: Column) -> Column:
            share = (F.length(body) - F.length(F.replace(body, c, F.lit("")))) / n
            return total - share * F.log2(share)

        return F.aggregate(F.array_distinct(chars), F.lit(0.0), add)

    return df.select(
        "*",
        F.length(body).cast("double").alias("length"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (F.regexp_count(body, F.lit("[0-9]")) / n).alias("digit_ratio"),
        F.when(body == "", F.lit(0.0)).otherwise(let(F.split(body, ""), entropy)).alias("entropy"),
        F.regexp_count(body, F.lit("[?&][^?&#]")).cast("double").alias("n_params"),
        F.size(F.split("host", r"\.")).cast("double").alias("n_labels"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.substring_index("host", ".", -2).alias("site"),
    )


def add_block_shares(df: DataFrame, labelled: DataFrame, key: str) -> DataFrame:
    """Add the smoothed share of blocked URLs per value of ``key``; 0.5 for a value without labels."""
    share = (F.sum("label") + SMOOTHING / 2) / (F.count(F.lit(1)) + SMOOTHING)
    return df.join(labelled.groupBy(key).agg(share.alias(f"{key}_blocked")), key, "left").fillna(0.5, [f"{key}_blocked"])


def learned_verdicts(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``block_score`` (0 to 1) by boosted trees trained on the labelled URLs.

    Both tables hold ``url``, ``host`` and ``path``, the labelled one also ``label``, 1 for a
    blocked URL. If all labels agree, or there is none, their share of blocked URLs is the score.
    """
    known = lexical_features(labelled)

    def vectors(df: DataFrame) -> DataFrame:
        with_shares = add_block_shares(add_block_shares(df, known, "site"), known, "suffix")
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_shares)

    seen = labelled.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if seen["low"] == seen["high"]:
        return urls.withColumn("block_score", F.lit(float(seen["low"] or 0)))
    # Every level of every tree reads the sample again, so it is stored once, in few parts.
    sample = vectors(known).orderBy(F.xxhash64("url")).limit(SAMPLE_ROWS).select("features", "label")
    training = reliable_checkpoint(sample.repartition(SAMPLE_TASKS))
    model = GBTClassifier(featuresCol="features", labelCol="label", **TREES).fit(training)
    scored = model.transform(vectors(lexical_features(urls)))
    return scored.select(*urls.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("block_score"))


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page; trees trained on ruled URLs judge the others."""
    pages = (
        read_table(spark, table_dir, "pages")
        .select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
        .withColumn("match", matching_rule())
    )
    labelled = pages.where("match is not null").select(
        "url", "host", "path", (F.col("match.verdict") == "block").cast("double").alias("label")
    )
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return learned_verdicts(pages, labelled).select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", learned).alias("verdict"),
        "block_score",
    )
