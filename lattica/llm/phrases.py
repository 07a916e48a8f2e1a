"""Mines fixed phrases (collocations) from a weighted graph of overlapping word runs.

The longest runs are the edges of a de Bruijn graph: each leads from the node of its first
words to that of its last ones. Only edges are counted from the texts. What flows out of a
node, along its edges or by the end of a piece, is the count of the node's own words; the
same step leads from there to shorter runs. Every word of the corpus starts exactly one
edge, cut short where its piece ends, and an ended edge keeps empty places for the words it
lacks.

A node that passes most of its flow on to one edge is part of a path, not a phrase of its
own: the path is compacted into the longer phrase.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattica.context import freed_shuffles, new_run_dir
from lattica.llm.text import read_table

COUNTED_BYTES = 4 << 20
# Texts that a task gathers before it counts them, language by language.
GATHERED_BYTES = 12 << 20
# A-Z to a-z, white space to a space, and everything that ends a piece to a newline.
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
CLEANED = bytes.maketrans(UPPER + b"\t" + b".,;:!?\x0b\x0c\r", LOWER + b" " + b"\n" * 9)
WORD_OR_END = re.compile(rb"([^ \n]+)|\n")


def text_blocks(texts: Iterable[bytes], size: int = COUNTED_BYTES) -> Iterator[bytes]:
    """The cleaned texts joined to blocks of about ``size`` bytes that end where a piece ends."""
    block, length = [], 0
    for text in texts:
        text, at = text.translate(CLEANED), 0
        while at < len(text):
            end = text.find(b"\n", at + size)
            part = text[at : end if end >= 0 else len(text)]
            block.append(part)
            length += len(part)
            at += len(part) + 1
            if length > size:
                yield b"\n".join(block)
                block, length = [], 0
    if block:
        yield b"\n".join(block)


def count_edges(block: bytes, longest: int) -> Counter[tuple[bytes, bytes]]:
    """How often each (node, next word) stands in a cleaned block; a node has ``longest - 1`` words.

    Every word starts one edge. Where the piece ends too early, the places of the missing
    words are empty, so such a node or edge ends in a space.
    """
    words = WORD_OR_END.findall((block + b"\n").replace(b"\n", b"\n" * (longest - 1)))
    nodes = map(b" ".join, zip(*(words[i:] for i in range(longest - 1))))
    return Counter(compress(zip(nodes, words[longest - 1 :]), words))


def edge_lists(df: DataFrame, longest: int) -> DataFrame:
    """(lang, node, nexts) of ``df`` (lang, text): the edges that leave a node in one block of text.

    ``nexts`` joins the next words by spaces, each followed by a newline and its count if that
    isn't 1. A node's words and a row's overhead are then shuffled once for all its edges.
    """

    def counted(texts_of: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in texts_of.items():
            for block in text_blocks(texts):
                nexts = defaultdict(list)
                for (node, word), n in count_edges(block, longest).items():
                    nexts[node].append(word if n == 1 else b"%s\n%d" % (word, n))
                words = [pa.array(x, pa.binary()).cast(pa.string()) for x in (nexts, map(b" ".join, nexts.values()))]
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(nexts)), *words], ["lang", "node", "nexts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small batches are gathered first: the more text is counted at once, the fewer rows repeat a node.
        texts_of, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text:
                    texts_of[lang].append(text)
                    size += len(text)
            if size > GATHERED_BYTES:
                yield from counted(texts_of)
                texts_of, size = defaultdict(list), 0
        yield from counted(texts_of)

    return df.select("lang", F.col("text").cast("binary")).mapInArrow(run, "lang string, node string, nexts string")


def phrase_counts(df: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """Per length from ``longest`` down to 1: (lang, node, next, n, ahead) of ``df`` (lang, text).

    Phrases found at least ``least`` times have a row with their last word in ``next`` and the
    count of their most frequent continuation in ``ahead``. All others are summed per node in
    a row without ``next``, so that the rows of a node add up to its own count.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "phrases")

    def stored(counts: DataFrame, size: int) -> DataFrame:
        frequent = F.when((F.col("n") >= least) & (F.col("next") != ""), F.col("next"))
        flows = counts.groupBy("lang", "node", frequent.alias("next")).agg(
            F.sum("n").alias("n"), F.max("ahead").alias("ahead")
        )
        with freed_shuffles(spark):
            flows.write.option("compression", "zstd").parquet(f"{folder}/{size}")
        return spark.read.schema(flows.schema).parquet(f"{folder}/{size}")

    # One shuffle by node serves the sums of edges and of nodes. Tasks have counted their own
    # edges before, so a frequent one brings a row per block of text, not per occurrence.
    lists = edge_lists(df, longest).repartition("lang", "node")
    edge, count = F.substring_index("edge", "\n", 1), F.substring_index("edge", "\n", -1)
    edges = lists.select("lang", "node", F.explode(F.split("nexts", " ")).alias("edge")).select(
        "lang", "node", edge.alias("next"), F.when(F.contains("edge", F.lit("\n")), count.cast("long")).otherwise(1).alias("n")
    )
    counts = edges.groupBy("lang", "node", "next").agg(F.sum("n").alias("n"), F.lit(None).cast("long").alias("ahead"))
    levels = [stored(counts, longest)]
    for size in range(longest - 1, 0, -1):
        nodes = levels[-1].groupBy("lang", "node").agg(
            F.sum("n").alias("n"), F.max(F.when(F.col("next").isNotNull(), F.col("n"))).alias("ahead")
        )
        shorter = nodes.select(
            "lang",
            F.substring_index("node", " ", size - 1).alias("node"),
            F.substring_index("node", " ", -1).alias("next"),
            "n",
            "ahead",
        )
        levels.append(stored(shorter, size))
    return levels


def mine_phrases(
    docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2000
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of each language.

    ``docs`` has (lang, text); a null lang is ``und``. A phrase of 2 to ``longest`` words found
    ``a >= least`` times scores 1000000·a²/(l·r), floored, at the cut into two parts (found l
    and r times) where that is lowest. ``n`` counts the language's words. A phrase goes if a
    longer one that holds it has ``absorbed_percent`` % of its count. Repeated rows count as often
    as they stand; null and empty texts hold no words.
    """
    levels = phrase_counts(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), longest, least)
    phrase = F.when(F.col("node") == "", F.col("next")).otherwise(F.concat_ws(" ", "node", "next"))
    counted = [
        level.where("next is not null").select("lang", phrase.alias("phrase"), F.lit(longest - i).alias("size"), "n", "ahead")
        for i, level in enumerate(levels)
    ]
    known = counted[0]
    for level in counted[1:]:
        known = known.union(level)

    # Of all longer phrases that hold one, none is more frequent than the best with one word more.
    behind = (
        known.where("size > 2")
        .groupBy("lang", F.expr("substring_index(phrase, ' ', 1 - size)").alias("phrase"))
        .agg(F.max("n").alias("behind"))
    )
    longer = F.coalesce(F.greatest("ahead", "behind"), F.lit(0))
    phrases = (
        known.where("size > 1")
        .join(behind, ["lang", "phrase"], "left")
        .where(100 * longer < absorbed_percent * F.col("n"))
        .select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    )
    first = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    cuts = (
        phrases.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
        .join(first, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .withColumn("above", 1_000_000 * exact["a"] * exact["a"])
        .withColumn("below", exact["l"] * exact["r"])
        .withColumn("score", F.expr("above div below"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = levels[-1].groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def common_phrases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return mine_phrases(read_table(spark, table_dir, "documents"))
