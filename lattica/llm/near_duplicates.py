"""Exact similarity join on word shingles, by partitioning the universe of shingles.

Two sets whose Jaccard likeness reaches the threshold differ in at most H shingles, a bound
that their sizes give. Shingles are hashed into more than H segments, so such sets agree on
at least one whole segment. The number of segments depends on a band of set sizes. Each set
is indexed under the hash of every segment in its own band, and looks up smaller sets in
the bands where they may lie.

A lookup may pass over segments as long as the others still add up: an exact segment is
worth 1, one matched up to a deleted shingle is worth 2, and H + 1 are needed. Segments
with few shingles, which many sets share, are passed over first, then those counted to have
many partners. Sets whose segments are still frequent get one-deletion neighbourhoods, and take the segments that cost least by
their counted partners. A parity bitmap per set tells most false candidates at once: its bits
never differ in more places than the sets do. The others are verified on the whole sets.

Documents end in groups, so copies are joined once, and each set is first compared with the
one that stands for most of its segments. Only sets in different groups are then compared
with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattica.context import freed_shuffles, new_run_dir, reliable_checkpoint
from lattica.llm.text import let, read_table, with_own_columns

BAND_GROWTH = 1.3
SPARE_SEGMENTS = 0.15
BITS = ("bits_0", "bits_1", "bits_2", "bits_3")
STAR_ROUNDS = 4
CHEAP_SETS = 16  # sets on one segment up to which all their pairs are candidates

_bands = [1]
while _bands[-1] < 2**40:
    _bands.append(max(_bands[-1] + 1, int(_bands[-1] * BAND_GROWTH)))
BANDS = np.array(_bands)


def _most_differences(a: int, b: int, percent: int) -> int:
    """Largest symmetric difference of linked sets with ``a`` and ``b`` elements."""
    return (a + b) * (100 - percent) // (100 + percent)


def _segment_counts(band: int, percent: int) -> int:
    """Segments that sets of one band are cut into: more than linked sets of its size differ in."""
    top = int(BANDS[band + 1]) - 1
    needed = _most_differences(top, top * 100 // percent, percent) + 1
    return needed + int(np.ceil(needed * SPARE_SEGMENTS))


def _needed(n: int, band: int, percent: int) -> int:
    """Units that a set of ``n`` elements needs to find all linked sets of a band."""
    return _most_differences(n, min(n, int(BANDS[band + 1]) - 1), percent) + 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


WORD_BASE = 0x9E3779B97F4A7C13  # odd, so its powers have inverses in 64 bits
PIECE = 1 << 16  # bytes of a text hashed at once
SPACE_BYTES = [9, 10, 11, 12, 13, 32]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


WORD_INVERSE = pow(WORD_BASE, -1, 2**64)
POWERS, INVERSES = _powers(WORD_BASE, 2 * PIECE), _powers(WORD_INVERSE, 2 * PIECE)
# What each byte adds to its word: A-Z as much as a-z, white space nothing.
BYTE_TERMS = _mixed(np.arange(1, 257, dtype=np.uint64))
BYTE_TERMS[65:91] = BYTE_TERMS[97:123]
BYTE_TERMS[SPACE_BYTES] = 0
IN_WORD = BYTE_TERMS != 0


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word of a UTF-8 text, in order, with A-Z lower-cased.

    A word's bytes are the coefficients of a polynomial. Texts are hashed in pieces that end
    between words.
    """
    codes = np.frombuffer(text, np.uint8)
    inside = IN_WORD[codes]
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    if inside[:1].any():
        starts = np.append(0, starts)
    cuts = [*np.searchsorted(starts, np.arange(0, len(codes), PIECE)), len(starts)]
    hashes = [np.zeros(0, np.uint64)]
    for low, high in zip(cuts, cuts[1:]):
        if low == high:
            continue
        end = starts[high] if high < len(starts) else len(codes)
        piece, at = codes[starts[low] : end], starts[low:high] - starts[low]
        long = len(piece) > len(POWERS)
        powers = _powers(WORD_BASE, len(piece)) if long else POWERS[: len(piece)]
        inverses = _powers(WORD_INVERSE, len(piece)) if long else INVERSES
        hashes.append(np.add.reduceat(BYTE_TERMS[piece] * powers, at) * inverses[at])
    return _mixed(np.concatenate(hashes))


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if size == 0:
        return hashes
    runs = sum(hashes[i : len(hashes) - size + 1 + i] * POWERS[i] for i in range(size))
    found = np.sort(_mixed(runs).view(np.int64))
    return found[np.append(True, found[1:] != found[:-1])]


class Segments:
    """One set cut into the segments of one band: their sizes, hashes and shingles."""

    def __init__(self, shingles: np.ndarray, band: int, percent: int):
        self.count = _segment_counts(band, percent)
        mixed = _mixed(shingles)
        self.segment_of = ((mixed >> np.uint64(33)) % np.uint64(self.count)).astype(np.int64)
        self.sizes = np.bincount(self.segment_of, minlength=self.count)
        self.terms = _mixed(mixed + np.uint64(1))
        sums = np.zeros(self.count, np.uint64)
        np.add.at(sums, self.segment_of, self.terms)
        self.salt = _mixed(np.arange(self.count, dtype=np.uint64) + np.uint64(band << 40))
        self.sums = sums

    def exact(self) -> np.ndarray:
        return _mixed(self.sums + self.salt).view(np.int64)

    def without_one(self) -> np.ndarray:
        """Per shingle, the hash of its segment without it."""
        return _mixed(self.sums[self.segment_of] - self.terms + self.salt[self.segment_of]).view(np.int64)


def _lookups(n: int, percent: int) -> list[tuple[int, int]]:
    """(band, units needed) of every band that holds sets of at most ``n`` elements to compare with."""
    own, least = np.searchsorted(BANDS, [n, -(-n * percent // 100)], side="right") - 1
    return [(int(b), _needed(n, b, percent)) for b in range(least, own + 1)]


def _as_batch(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: np.concatenate(v) for k, v in columns.items()})


def _per_set(emit, names: list[str]):
    """A mapInArrow function that calls ``emit(sid, shingles)`` per set and gathers its columns.

    Copies of a set that a task has had before are passed over.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        had: set[int] = set()
        for batch in batches:
            out, size = {k: [] for k in names}, 0
            sets = batch.column(1)
            flat, ends = sets.values.to_numpy().view(np.uint64), sets.offsets.to_numpy()
            for i, sid in enumerate(batch.column(0).to_pylist()):
                if sid in had:
                    continue
                had.add(sid)
                for columns in emit(sid, flat[ends[i] : ends[i + 1]]):
                    for k, v in zip(names, columns):
                        out[k].append(v)
                    size += len(columns[0])
                if size > 500_000:
                    yield _as_batch(out)
                    out, size = {k: [] for k in names}, 0
            if size:
                yield _as_batch(out)

    return run


def segment_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, sid, n, band, spare): the index entries of every set, and those it looks others up by.

    A lookup has the ``band`` it is for, and ``spare`` tells how many of these may be passed over.
    An index entry that is no lookup has a band of -1.
    """

    def emit(sid: int, shingles: np.ndarray):
        n = len(shingles)
        own = int(np.searchsorted(BANDS, n, side="right") - 1)
        for band, needed in _lookups(n, percent):
            s = Segments(shingles, band, percent)
            looks = np.zeros(s.count, bool)
            # Half of the spare segments are the smallest, the other half depends on their partners.
            spare = (s.count - needed) // 2
            looks[np.argsort(-s.sizes, kind="stable")[: needed + spare]] = True
            keep = slice(None) if band == own else looks
            keys = s.exact()[keep]
            yield keys, *(np.full(len(keys), x) for x in (sid, n)), np.where(looks[keep], band, -1), np.full(len(keys), spare)

    names = ["key", "sid", "n", "band", "spare"]
    return sets.mapInArrow(_per_set(emit, names), ", ".join(f"{x} long" for x in names))


INDEXED, EXACT, SHORTENED = 0, 1, 2  # roles of a deletion key


def deletion_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Index entries and possible lookups with one-deletion neighbourhoods.

    An ``EXACT`` lookup finds equal segments. The ``SHORTENED`` ones of a segment find those
    that have one shingle more or less besides. Entries of shortened segments have their own
    kind of key, which only lookups by whole segments use.
    """
    shorter_kind = np.int64(0x5851F42D4C957F2D)

    def emit(sid: int, shingles: np.ndarray):
        n = len(shingles)
        own = int(np.searchsorted(BANDS, n, side="right") - 1)
        for band, _ in _lookups(n, percent):
            s = Segments(shingles, band, percent)
            whole, shorter, at = s.exact(), s.without_one(), np.arange(s.count)
            rows = [(whole, EXACT, at), (whole ^ shorter_kind, SHORTENED, at), (shorter, SHORTENED, s.segment_of)]
            if band == own:
                rows += [(whole, INDEXED, at), (shorter ^ shorter_kind, INDEXED, s.segment_of)]
            for keys, role, segment in rows:
                yield keys, *(np.full(len(keys), x) for x in (sid, n, role, band)), segment

    names = ["key", "sid", "n", "role", "band", "segment"]
    return sets.mapInArrow(_per_set(emit, names), ", ".join(f"{x} long" for x in names))


def meeting_keys(keys: DataFrame) -> DataFrame:
    """The ``deletion_keys`` by which some set may find another, with their count of index entries."""
    met = keys.groupBy("key").agg(
        F.count_if(F.col("role") == INDEXED).alias("partners"),
        F.max("role").alias("role"),
        F.min("sid").alias("low"),
        F.max("sid").alias("high"),
    )
    met = met.where((F.col("partners") > 0) & (F.col("role") != INDEXED) & (F.col("low") != F.col("high")))
    return keys.join(met.select("key", "partners"), "key")


def parity_bitmaps(sets: DataFrame) -> DataFrame:
    """(sid, bits_0 .. bits_3): 256 bits, each the parity of the shingles hashed to it."""

    def emit(sid: int, shingles: np.ndarray):
        odd = np.bincount((_mixed(shingles) >> np.uint64(17)) % np.uint64(256), minlength=256).astype(np.uint8) & 1
        words = np.packbits(odd).view(np.int64)
        yield np.array([sid]), *(words[i : i + 1] for i in range(4))

    return sets.mapInArrow(_per_set(emit, ["sid", *BITS]), ", ".join(f"{x} long" for x in ("sid", *BITS)))


def allocate(exact: np.ndarray, shortened: np.ndarray, needed: int) -> np.ndarray:
    """Per segment -1 (pass over), 0 (exact) or 1 (up to a deletion), worth ``needed`` in all.

    ``exact`` and ``shortened`` are the partners found by either lookup. The cheapest steps
    are taken; a second step is never cheaper than the first.
    """
    first = np.minimum(exact, shortened / 2)
    steps = np.concatenate([first, np.maximum(shortened - first, first)])
    taken = np.argsort(steps, kind="stable")[:needed] % len(exact)
    return np.bincount(taken, minlength=len(exact)) - 1


def costed_lookups(keys: DataFrame, percent: int) -> DataFrame:
    """The lookups of ``meeting_keys`` that each set's cheapest allocation makes.

    A segment without a row there finds no other set and costs nothing.
    """
    lookups = keys.where(F.col("role") != INDEXED)
    costs = (
        lookups.groupBy("sid", "n", "band", "segment")
        .agg(
            F.sum(F.when(F.col("role") == EXACT, F.col("partners")).otherwise(0)).alias("exact"),
            F.sum("partners").alias("shortened"),
        )
        .groupBy("sid", "n", "band")
        .agg(F.collect_list(F.struct("segment", "exact", "shortened")).alias("costs"))
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"sid": [], "band": [], "segment": [], "most": []}
            for r in batch.to_pylist():
                exact, shortened = np.zeros((2, _segment_counts(r["band"], percent)))
                for c in r["costs"]:
                    exact[c["segment"]], shortened[c["segment"]] = c["exact"], c["shortened"]
                most = allocate(exact, shortened, _needed(r["n"], r["band"], percent))
                for c in r["costs"]:
                    for k, v in zip(rows, (r["sid"], r["band"], c["segment"], int(most[c["segment"]]))):
                        rows[k].append(v)
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in rows.items()})

    chosen = costs.mapInArrow(choose, "sid long, band long, segment long, most long").where("most >= 0")
    return lookups.join(chosen, ["sid", "band", "segment"]).where(F.col("role") - EXACT <= F.col("most"))


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    a = sets.select(F.col("sid").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("sid").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    links = let(shared, lambda i: 100 * i >= percent * (F.size("of_a") + F.size("of_b") - i))
    return pairs.select("a", "b").distinct().join(a, "a").join(b, "b").where(links).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node reaches.

    Alternates large and small stars: every node hands its neighbours the smallest one it
    sees, until all edges lead to roots. A node's neighbours are never gathered.
    """
    edges = reliable_checkpoint(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = reliable_checkpoint(
            moved.union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of every row of ``docs`` (doc_id, text); a null text has no shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: list[np.ndarray] = []
            first = size = 0
            for i, text in enumerate(batch.column(1), 1):
                sets.append(shingle_hashes(text.as_py() or b"", words))
                size += len(sets[-1])
                if size > 500_000 or i == batch.num_rows:
                    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), lists], ["doc_id", "shingles"])
                    sets, first, size = [], i, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, f"doc_id {kind}, shingles array<long>")


def _repeats_ids(members: DataFrame) -> bool:
    """Whether some doc_id stands in several rows."""
    ids = members.where("doc_id is not null").groupBy("doc_id").count()
    return not ids.where("count > 1").isEmpty()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Documents link when the Jaccard likeness of their shingles is at least ``percent`` %;
    ``component_id`` is the smallest doc_id that links lead to. A text with fewer words than
    a shingle is one shingle. Without words it links with nothing. Rows without a doc_id
    take no part and have no component. Sets are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        with freed_shuffles(spark):
            df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    cut = shingle_sets(docs, words)
    members = stored(
        cut.select("doc_id", F.size("shingles").cast("long").alias("n_shingles"), F.xxhash64("shingles").alias("sid")),
        "members",
    )
    some = (F.size("shingles") > 0) & F.col("doc_id").isNotNull()
    keys = segment_keys(cut.where(some).select(F.xxhash64("shingles").alias("sid"), "shingles"), percent)
    # Most keys belong to one set alone and go as soon as the entries of a key are together.
    same_key = Window.partitionBy("key")
    met = keys.select(
        "*",
        F.min("sid").over(same_key).alias("low"),
        F.max("sid").over(same_key).alias("high"),
        F.max("band").over(same_key).alias("top"),
    ).where("low != high and top >= 0")
    entries = met.groupBy("key", "sid", "n").agg(F.max("band").alias("band"), F.max("spare").alias("spare"))
    shared = stored(entries.withColumn("n_sets", F.count(F.lit(1)).over(same_key)), "shared")

    # One document stands for all with its set; only sets that share a segment are read again.
    one = members.join(shared.select("sid").distinct(), "sid").groupBy("sid").agg(F.min("doc_id").alias("doc_id"))
    again = shingle_sets(docs.join(one, "doc_id", "left_semi"), words)
    # An id that is repeated with other texts brings their sets along.
    sets = again.select(F.xxhash64("shingles").alias("sid"), "shingles")
    sets = stored(sets.join(one.select("sid"), "sid", "left_semi"), "sets")
    if _repeats_ids(members):
        sets = stored(sets.dropDuplicates(["sid"]), "distinct-sets")

    def near_sizes(a: Column | str, b: Column | str) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    # The set with most partners stands for a segment: in a group of edited copies, the original.
    # Sets that don't link with their best one may link with that of another segment, so this is
    # repeated while groups merge. Whatever is left is compared in pairs below.
    central = shared.groupBy("sid").agg(F.sum("n_sets").alias("partners"))
    ranked = stored(shared.select("key", "sid", "n").join(central, "sid"), "ranked")
    groups = ranked.select("sid", F.col("sid").alias("root")).distinct()
    tried = links = None
    for i in range(STAR_ROUNDS):
        placed = ranked.join(groups, "sid", "left").withColumn("root", F.coalesce("root", "sid"))
        hubs = placed.groupBy("key").agg(F.max(F.struct("partners", "sid", "n", "root")).alias("hub"))
        stars = (
            placed.join(hubs, "key")
            .where((F.col("root") != F.col("hub.root")) & near_sizes("n", "hub.n"))
            .groupBy(F.col("hub.sid").alias("a"), F.col("sid").alias("b"))
            .agg(F.count(F.lit(1)).alias("n_shared"))
        )
        if tried is not None:
            stars = stars.join(tried, ["a", "b"], "left_anti")
        best = stars.groupBy("b").agg(F.max(F.struct("n_shared", "a")).alias("best")).select("best.a", "b")
        best = stored(best, f"stars-{i}")
        found = stored(linked_pairs(best, sets, percent), f"star-links-{i}")
        tried = best if tried is None else tried.union(best)
        links = found if links is None else links.union(found)
        if found.isEmpty():
            break
        groups = components(links).select(F.col("node").alias("sid"), "root")
    about = stored(
        parity_bitmaps(sets.select("sid", "shingles"))
        .join(groups, "sid", "left")
        .select("sid", F.coalesce("root", "sid").alias("root"), *BITS),
        "about",
    )

    # Segments whose sets are still in several groups.
    placed = shared.join(about.select("sid", "root"), "sid")
    several = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    undecided = stored(placed.join(several.select("key"), "key", "left_semi").drop("root"), "undecided")

    def pairs(lookups: DataFrame, index: DataFrame) -> DataFrame:
        def side(df: DataFrame, name: str) -> DataFrame:
            told = df.select("key", "sid", "n").join(about, "sid")
            return told.select("key", *[F.col(c).alias(f"{c}_{name}") for c in ("sid", "n", "root", *BITS)])

        differing = sum(
            (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in BITS), F.lit(0)
        )
        near = (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
        return (
            side(lookups, "a")
            .join(side(index, "b"), "key")
            .where((F.col("root_a") != F.col("root_b")) & near_sizes("n_a", "n_b") & near)
            .select(F.col("sid_a").alias("a"), F.col("sid_b").alias("b"))
        )

    # Lookups by frequent segments are passed over as far as the others suffice.
    cheap = undecided.where(F.col("n_sets") <= CHEAP_SETS)
    frequent = undecided.where(F.col("n_sets") > CHEAP_SETS)
    short_of_others = (
        frequent.where("band >= 0")
        .groupBy("sid", "band")
        .agg(F.count(F.lit(1)).alias("n_frequent"), F.max("spare").alias("spare"))
        .where("n_frequent > spare")
    )
    # Sets that they may link with need index entries too; by any other segment they were found above.
    crowded = frequent.join(short_of_others.select("sid", "band"), ["sid", "band"], "left_semi").select("key").distinct()
    costly = frequent.join(crowded, "key", "left_semi").select("sid").distinct()
    deletions = deletion_keys(sets.join(costly, "sid", "left_semi").select("sid", "shingles"), percent)
    near = stored(meeting_keys(deletions), "deletions")
    found = pairs(cheap.where("band >= 0"), cheap).union(
        pairs(costed_lookups(near, percent), near.where(F.col("role") == INDEXED))
    )
    groups = components(links.union(linked_pairs(found, sets, percent)))

    placed = members.join(groups.withColumnRenamed("node", "sid"), "sid", "left").withColumn(
        "root", F.coalesce("root", "sid")
    )
    first = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    own = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return placed.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.when(own, F.col("doc_id")).otherwise(F.col("first")).alias("component_id")
    )


def document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents grouped where nine tenths of their three-word shingles are the same."""
    return near_duplicate_groups(read_table(spark, table_dir, "documents").select("doc_id", "text"), 3, 90)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all columns.

    Of rows that repeat an id and text, one stays. Rows that share an id but not the text are
    documents of their own. Rows without an id all stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()

    def keep(rows: DataFrame) -> DataFrame:
        kept = rows.select("*", key.alias("key")).join(others, "key", "left_anti").select(*rows.columns)
        return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id is null"))

    return with_own_columns(docs, keep, ["key"])
