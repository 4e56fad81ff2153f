"""Exact Jaccard self-join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order, from rare to common ones: n-grams are counted over
all documents, and the most frequent ones come last, by the power of two in their count.

*Candidates.* The first n-grams of a set are its prefix. Of two sets that link, the
smaller one's short prefix and the larger one's longer prefix have an n-gram in common,
and one is at most so much larger than the other, so sets only meet under an n-gram and
a range of sizes. Common passages stand behind the prefixes, so documents with no more
than these in common do not meet. The sizes of 64 fragments rule out most other pairs:
where these differ by more in total than two linking sets can, the pair is dropped. So do
the first n-grams of both sets, when too few of them are shared for a link.

*Counting.* Each fragment of a candidate pair is intersected by itself, and the
partial overlaps are summed per pair.

Documents with equal sets are one vertex, and sets are compared only while they are
not connected by other links. So a large group of copies never becomes all of its
pairs, and no component is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.batches import text_slices
from lakeshore.llm.word_hashes import mixed, word_hashes
from lakeshore.operators.graph import connected_components
from lakeshore.session import checkpoint_root

#: Fragments whose sizes make a set's profile; 64 takes the top six bits of a hash.
PROFILE = 64
#: First n-grams in the global order that are compared before a pair is counted.
HEAD = 32
#: Fragments into which candidate pairs are cut for counting.
COUNTED_FRAGMENTS = 8
#: Most document keys that are broadcast; beyond it, texts are fetched by a shuffle join.
BROADCAST_KEYS = 1_000_000
#: N-grams in fewer documents than this are all equally rare in the global order.
COMMON = 8
#: Most n-grams that are known as common, the most frequent ones. Any order gives the
#: same links; this one saves comparisons.
MOST_COMMON = 1_000_000
#: N-grams that are counted before they leave a task.
COUNTED_AT_ONCE = 500_000
#: New links that are worth another round of draws. Sets that are still apart after the last
#: round meet in all pairs, so even a few links to a large group of near copies save many.
FEW = 50
BATCH_ROWS = 4000
#: Bytes of text that are cut into n-grams at a time.
TEXT_AT_ONCE = 1 << 19

_STEP, _ABSENT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, and where each text's start.

    A-Z are lower-cased and words end at a space or one of the characters 9 to 13.
    A text with fewer than ``n`` words has its whole sequence as one n-gram; a null
    text or one without words has none.
    """
    hashes, counts = word_hashes(pc.ascii_lower(texts))
    sizes = np.diff(counts)
    words = np.concatenate([hashes, np.zeros(n, np.uint64)])
    position = np.arange(counts[-1]) - np.repeat(counts[:-1], sizes)
    left = np.repeat(sizes, sizes) - position
    starts = np.flatnonzero((left >= n) | (position == 0))
    grams = np.zeros(len(starts), np.uint64)
    for k in range(n):
        grams = grams * _STEP + np.where(left[starts] > k, words[starts + k], _ABSENT)
    grams = mixed(grams)
    bounds = np.searchsorted(starts, counts)
    for a, b in zip(bounds, bounds[1:], strict=False):
        grams[a:b].sort()
    fresh = np.ones(len(grams), bool)
    fresh[1:] = grams[1:] != grams[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return grams[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set."""
    raw = grams.tobytes()
    return np.array([int.from_bytes(hashlib.blake2b(raw[8 * a:8 * b], digest_size=8).digest(), "little", signed=True)
                     for a, b in zip(bounds, bounds[1:], strict=False)], np.int64)


def _counts(n: int, bits: int):
    """How often n-grams occur, by the first ``bits`` of their hashes; the next 32 tell them apart."""
    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        bounds = np.searchsorted(grams, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(32))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(1 << bits, dtype=np.int32)),
             pa.array([part.tobytes() for part in np.split(grams.astype("<u4"), bounds)], pa.binary()),
             pa.array([part.tobytes() for part in np.split(counts.astype("<u4"), bounds)], pa.binary())],
            ["bucket", "grams", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in text_slices(batches, size=TEXT_AT_ONCE):
            parts.append(gram_sets(batch["text"], n)[0] >> np.uint64(32 - bits))
            held += len(parts[-1])
            if held >= COUNTED_AT_ONCE:
                yield packed(parts)
                parts, held = [], 0
        if held:
            yield packed(parts)
    return run


def _summed(table: pa.Table) -> pa.Table:
    """The common n-grams of one bucket and the power of two in their counts."""
    grams, counts = (np.concatenate([np.frombuffer(part, "<u4") for part in table[name].to_pylist()]) for name in ("grams", "counts"))
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)])
    totals = np.add.reduceat(counts, starts) if len(starts) else counts
    common = totals >= COMMON
    bucket = np.int64(table["bucket"][0].as_py()) << 32
    return pa.table({"gram": grams[starts][common].astype(np.int64) + bucket,
                     "level": np.log2(totals[common]).astype(np.int32)})


def common_grams(docs: DataFrame, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in most documents, at most ``MOST_COMMON``, and their levels, in rising order."""
    counted = (docs.select("text").mapInArrow(_counts(n, bits), "bucket int, grams binary, counts binary")
               .groupBy("bucket").applyInArrow(_summed, "gram long, level int").checkpoint())
    lowest, total = 64, 0
    for level, number in sorted(counted.groupBy("level").count().collect(), reverse=True):
        total += number
        if total > MOST_COMMON:
            break
        lowest = level
    found = counted.where(F.col("level") >= lowest).toArrow()
    grams = found["gram"].to_numpy().astype(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["level"].to_numpy().astype(np.uint64)[order]


def in_global_order(grams: np.ndarray, bounds: np.ndarray, common: tuple[np.ndarray, np.ndarray], bits: int) -> np.ndarray:
    """The n-grams of each set as numbers that rise in the global order."""
    known, levels = common
    ranked = grams >> np.uint64(6)
    if len(known):
        names = grams >> np.uint64(32 - bits)
        at = np.minimum(np.searchsorted(known, names), len(known) - 1)
        ranked |= np.where(known[at] == names, levels[at], np.uint64(0)) << np.uint64(58)
    for a, b in zip(bounds, bounds[1:], strict=False):
        ranked[a:b].sort()
    return ranked


def prefix_lengths(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How long the prefix of a set is towards sets of its size or more, and towards
    smaller ones.

    Two sets of ``n`` and ``m`` that link share at least ``(n + m) * percent / (100 + percent)``
    n-grams; the first of them has all others behind it.
    """
    short = sizes + -2 * percent * sizes // (100 + percent) + 1
    return np.minimum(sizes, short), np.minimum(sizes, sizes + -percent * sizes // 100 + 1)


def _sketches(n: int, percent: int, common: Broadcast, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for whole in text_slices(batches, size=TEXT_AT_ONCE):
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                grams, bounds = gram_sets(batch["text"], n)
                keys = set_keys(grams, bounds)
                new = np.zeros(len(keys), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= ~np.fromiter((key in seen for key in keys.tolist()), bool, len(keys))
                seen = set() if len(seen) > 1_000_000 else seen | set(keys.tolist())
                short, lengths = prefix_lengths(np.diff(bounds), percent)
                position = np.arange(len(grams)) - np.repeat(bounds[:-1], np.diff(bounds))
                ranked = in_global_order(grams, bounds, common.value, bits)
                lists = []
                for taken in (lengths * new, np.minimum(np.diff(bounds), HEAD) * new):
                    first = ranked[position < np.repeat(taken, np.diff(bounds))]
                    ends = np.concatenate([[0], np.cumsum(taken)])
                    lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(first.view(np.int64))))
                places = np.repeat(np.arange(len(keys)), np.diff(bounds)) * PROFILE + (grams >> np.uint64(58)).astype(np.int64)
                profile = np.bincount(places, minlength=len(keys) * PROFILE).clip(max=32767).astype(np.int16)
                profiles = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * PROFILE, pa.int32()), pa.array(profile))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(keys), profiles, *lists, pa.array(short.astype(np.int32))],
                    ["doc_id", "n_grams", "set_key", "profile", "prefix", "head", "short"])
    return run


def _fragments(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in text_slices(batches, size=TEXT_AT_ONCE):
            for at in range(0, whole.num_rows, BATCH_ROWS):
                grams, bounds = gram_sets(whole["text"].slice(at, BATCH_ROWS), n)
                keys = set_keys(grams, bounds)
                owner = np.repeat(np.arange(len(keys)), np.diff(bounds))
                fragment = (grams >> np.uint64(61)).astype(np.int64)  # the top 3 bits: 8 fragments
                sizes = np.bincount(owner * COUNTED_FRAGMENTS + fragment, minlength=len(keys) * COUNTED_FRAGMENTS)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys, COUNTED_FRAGMENTS)),
                     pa.array(np.tile(np.arange(COUNTED_FRAGMENTS, dtype=np.int32), len(keys))), lists],
                    ["set_key", "fragment", "grams"])
    return run


def may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can link, by their sizes ``n_a`` and ``n_b`` and their profiles.

    No pair that links is lost: fragments differ in at least as many n-grams as in size.
    """
    total = F.col("n_a") + F.col("n_b")
    most = total - 2 * F.ceil(total * percent / (100 + percent) - 1e-9)
    apart = F.aggregate(F.zip_with("profile_a", "profile_b", lambda a, b: F.abs(a.cast("int") - b.cast("int"))), F.lit(0), lambda a, b: a + b)
    return (F.abs(F.col("n_a") - F.col("n_b")) <= most) & (apart <= most)


def size_range(size: Column, percent: int) -> Column:
    """The range of sizes that a set falls into; the largest size of a range is
    100 / percent times the smallest."""
    return F.floor(F.log(size.cast("double")) / math.log(100 / percent) + 1e-9)


def meeting_pairs(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets of different classes that meet in ``groups`` and may link.

    ``groups`` has ``gram`` (the hash of an n-gram and a range of sizes), ``set_key``,
    ``smaller`` (whether the n-gram is in the short prefix) and ``class``; ``sets`` has
    ``set_key``, ``n``, ``profile`` and ``head``. The largest class under an n-gram is not
    paired with itself. Sets whose heads have n-grams in common meet under the first one
    alone, so near copies do not meet once for each n-gram that they share.
    """
    largest = groups.groupBy("gram", "class").count().groupBy("gram").agg(F.max(F.struct("count", "class"))["class"].alias("largest"))
    rows = groups.join(sets, "set_key")
    left, right = (rows.select("gram", F.col("set_key").alias(end), *(
        F.col(name).alias(f"{name}_{end}") for name in ("smaller", "class", "n", "profile", "head"))) for end in "ab")
    common = F.array_intersect("head_a", "head_b")
    first = F.xxhash64(F.get(common, F.lit(0)), size_range(F.greatest("n_a", "n_b"), percent))
    # All that is shared up to the end of the head that ends first is known; what follows may be shared.
    after = F.when(F.element_at("head_a", -1) <= F.element_at("head_b", -1), F.col("n_a") - F.size("head_a")).otherwise(
        F.col("n_b") - F.size("head_b"))
    enough = (100 + percent) * (F.size(common) + after) >= percent * (F.col("n_a") + F.col("n_b"))
    return left.join(largest, "gram").where("class_a <> largest").join(right, "gram").where(
        F.expr("class_a <> class_b and (class_b = largest or a < b) and (smaller_a and n_a <= n_b or smaller_b and n_b <= n_a)")
        & enough & ((F.size(common) == 0) | (F.col("gram") == first)) & may_link(percent)).select("a", "b")


def counted_links(docs: DataFrame, members: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose Jaccard similarity reaches ``percent``."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    wanted = members.join(ends, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    wanted = wanted.checkpoint()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted
    parts = (docs.join(wanted, "doc_id", "left_semi").select("text")
             .mapInArrow(_fragments(n), "set_key long, fragment int, grams array<long>")
             .groupBy("set_key", "fragment").agg(F.first("grams").alias("grams")))
    sides = [parts.select(F.col("set_key").alias(side), "fragment", F.col("grams").alias(f"grams_{side}")) for side in "ab"]
    cut = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(COUNTED_FRAGMENTS - 1))))
    partial = cut.join(sides[0], ["a", "fragment"]).join(sides[1], ["b", "fragment"]).select(
        "a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"),
        (F.size("grams_a") + F.size("grams_b")).alias("sizes"))
    total = partial.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.sum("sizes").alias("sizes"))
    return total.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_grams`` (the size of its set) and ``component_id`` of every
    row of ``docs``, which has ``doc_id`` and ``text``.

    Two documents link when their sets of distinct word n-grams have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    ``doc_id`` reachable by links, itself included. Null texts and texts without
    words link with nothing. Repeated rows give repeated results; rows that share an
    id but not a text are documents of their own. A row with a null id can join
    others but never names a component unless all its members' ids are null. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text")
    bits = min(24, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2)
    common = spark.sparkContext.broadcast(common_grams(docs, n, bits))
    sketches = docs.mapInArrow(
        _sketches(n, percent, common, bits),
        "doc_id long, n_grams long, set_key long, profile array<short>, prefix array<long>, head array<long>, short int").checkpoint()
    members = sketches.select("doc_id", "n_grams", "set_key")
    sets = sketches.where(F.size("prefix") > 0).groupBy("set_key").agg(F.first("n_grams").alias("n"), F.first("profile").alias("profile")).checkpoint()
    side_a, side_b = (sets.toDF(side, f"n_{side}", f"profile_{side}") for side in "ab")

    # A set meets larger ones in its own range of sizes and the next one, by its short prefix.
    by_gram = Window.partitionBy("gram")
    met = (sketches.select("set_key", "short", size_range(F.col("n_grams"), percent).alias("range"), F.posexplode("prefix").alias("at", "gram"))
           .select("set_key", (F.col("at") < F.col("short")).alias("smaller"), "range", "gram"))
    met = met.select("set_key", "smaller", F.explode(F.when(F.col("smaller"), F.array(
        F.xxhash64("gram", "range"), F.xxhash64("gram", F.col("range") + 1))).otherwise(F.array(F.xxhash64("gram", "range")))).alias("gram"))
    shared = (met.select("*", F.min("set_key").over(by_gram).alias("low"), F.max("set_key").over(by_gram).alias("high"), F.max("smaller").over(by_gram).alias("useful"))
              .where("low < high and useful").select("gram", "set_key", "smaller").distinct().checkpoint())

    def likely(pairs: DataFrame) -> DataFrame:
        """Distinct pairs whose sizes allow a link."""
        return pairs.distinct().join(side_a, "a").join(side_b, "b").where(may_link(percent)).select("a", "b").checkpoint()

    def connected(links: DataFrame) -> DataFrame:
        ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        return connected_components(ends, links.toDF("src", "dst")).toDF("set_key", "class")

    tested = links = spark.createDataFrame([], "a long, b long")
    classes = spark.createDataFrame([], "set_key long, class long")

    def compared(pairs: DataFrame) -> tuple[int, int]:
        """Count the pairs that are new; how many these are, and how many of them link."""
        nonlocal tested, links
        pairs = likely(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).join(tested, ["a", "b"], "left_anti"))
        number = pairs.count()
        if not number:
            return 0, 0
        tested = tested.union(pairs)
        more = counted_links(docs, members, pairs, n, percent).checkpoint()
        links = links.union(more)
        return number, more.count()

    def unconnected() -> DataFrame:
        """The sets under each n-gram where these are not all connected yet."""
        classed = shared.join(classes, "set_key", "left").select("gram", "set_key", "smaller", F.coalesce("class", "set_key").alias("class"))
        return (classed.select("*", F.min("class").over(by_gram).alias("low"), F.max("class").over(by_gram).alias("high"))
                .where("low < high").select("gram", "set_key", "smaller", "class").distinct().checkpoint())

    # Sets under an n-gram are put in random order and each is compared with the next one.
    # While that connects many, it is repeated with other orders; then all pairs that are
    # not connected are compared.
    turn, going, groups = 0, True, shared.withColumn("class", F.col("set_key"))
    while going:
        mixed_up = Window.partitionBy("gram").orderBy(F.xxhash64("set_key", "gram", F.lit(turn)))
        number, found = compared(groups.select("set_key", "class", F.lead(F.struct("set_key", "class")).over(mixed_up).alias("next"))
                                 .where("next.class <> class").select(F.col("set_key").alias("a"), F.col("next.set_key").alias("b")))
        turn, going = turn + 1, found > max(FEW, number // 20)
        if found > FEW:
            classes = connected(links).checkpoint()
            groups = unconnected()
    # Two sets alone under an n-gram have been compared by then.
    groups = groups.withColumn("met", F.count("*").over(by_gram)).where("met > 2").drop("met").checkpoint()
    heads = (sketches.where(F.size("prefix") > 0).join(groups.select("set_key").distinct(), "set_key", "left_semi")
             .groupBy("set_key").agg(F.first("n_grams").alias("n"), F.first("profile").alias("profile"), F.first("head").alias("head")))
    compared(meeting_pairs(groups, heads, percent))
    if not links.isEmpty():
        classes = connected(links).checkpoint()

    joined = members.join(classes, "set_key", "left").withColumn("class", F.coalesce("class", "set_key")).checkpoint()
    names = joined.where("n_grams > 0").groupBy("class").agg(F.min("doc_id").alias("name"))
    return joined.join(names, "class", "left").select(
        "doc_id", "n_grams", F.when(F.col("n_grams") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at similarity 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, n=4, percent=85).withColumnRenamed("n_grams", "n_shingles")
