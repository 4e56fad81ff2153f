"""Order MinHash fingerprints: sketches of a text whose likeness follows edit
distance, because they keep which word pairs occur and in which order.

Every word with its successor is a k-mer, numbered by its occurrence in the
text so that repeats count. Very long words, as in encoded data or scripts without
spaces, are read as overlapping pieces, so that an edit changes only those near it.
Each component selects the two minimal k-mers of the whole text in an order of its own:
all components share one circle of hashes and start at different points of it. The two
are hashed in the order in which they stand in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components of a fingerprint.
COMPONENTS = 64
#: Ideographs count as words of their own; other words end at white space.
WORD = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]+"

#: Most characters of a word that is kept whole, and the pieces of longer ones, one from each character on.
LONGEST = 64
PIECE = r"(?s)(?=(.{8}))."

#: Low bits that hold a position in the text; the bits above hold a hash.
POSITION_BITS = 28
#: Shift of a 63-bit selection entry that leaves the component whose start it follows.
COMPONENT_SHIFT = 57


def fingerprint(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """``docs`` with the Order MinHash of ``text`` in ``output``.

    A fingerprint is a string of four hexadecimal digits for each component. Equal texts have equal
    fingerprints; texts that differ in white space alone do too. A null text, or
    one without words, has the empty fingerprint. Each row is worked on by
    itself in linear space, so nothing is shuffled. Columns starting with
    ``_omh_`` are dropped.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    frame = docs.withColumn("_omh_words", words)
    cut = F.flatten(F.transform("_omh_words", lambda word: F.when(
        F.length(word) > LONGEST, F.regexp_extract_all(word, F.lit(PIECE), F.lit(1))).otherwise(F.array(word))))
    frame = frame.withColumn("_omh_words", F.when(
        F.exists("_omh_words", lambda word: F.length(word) > LONGEST), cut).otherwise(F.col("_omh_words")))
    # The last word starts no pair, unless it is the only one.
    leading = F.slice("_omh_words", F.lit(1), F.greatest(F.size("_omh_words") - 1, F.lit(1)))
    pairs = F.transform(leading, lambda word, i: F.shiftleft(
        F.xxhash64(word, F.get("_omh_words", i + 1)), POSITION_BITS).bitwiseOR(i.cast("long")))
    frame = frame.withColumn("_omh_pairs", F.sort_array(pairs))

    def same_before(column: str, value: Column, i: Column, shift: int) -> Column:
        return (i > 0) & (F.shiftrightunsigned(value, shift) == F.shiftrightunsigned(F.get(column, i - 1), shift))

    # Equal k-mers are neighbours now, so the distance to the first of them numbers an occurrence.
    firsts = F.filter(F.transform("_omh_pairs", lambda p, i: F.when(
        ~same_before("_omh_pairs", p, i, POSITION_BITS), i)), lambda i: i.isNotNull())
    frame = frame.withColumn("_omh_firsts", firsts)
    groups = F.transform("_omh_firsts", lambda start, i: F.sequence(
        F.lit(0), F.coalesce(F.get("_omh_firsts", i + 1), F.size("_omh_pairs")) - start - 1))
    mask = (1 << POSITION_BITS) - 1
    numbered = F.zip_with("_omh_pairs", F.flatten(groups), lambda p, occurrence: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(F.shiftrightunsigned(p, POSITION_BITS), occurrence), POSITION_BITS + 1),
        POSITION_BITS).bitwiseOR(p.bitwiseAND(F.lit(mask))))
    frame = frame.withColumn("_omh_order", F.sort_array(numbered))

    def start(value: Column) -> Column:
        return F.shiftrightunsigned(value, COMPONENT_SHIFT).cast("int")

    # The first k-mer from each component's start on; after the last k-mer the circle begins again.
    chosen = F.flatten(F.transform("_omh_order", lambda v, i: F.array_repeat(
        i, start(v) - F.when(i > 0, start(F.get("_omh_order", i - 1))).otherwise(-1))))
    frame = frame.withColumn("_omh_chosen", chosen)

    def component(number: Column) -> Column:
        at = F.coalesce(F.get("_omh_chosen", number), F.lit(0))
        first, second = F.get("_omh_order", at), F.get("_omh_order", (at + 1) % F.size("_omh_order"))
        a, b = (F.shiftrightunsigned(v, POSITION_BITS) for v in (first, second))
        in_order = first.bitwiseAND(F.lit(mask)) <= second.bitwiseAND(F.lit(mask))
        joint = F.when(in_order, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        return F.lpad(F.hex(joint.bitwiseAND(F.lit(0xFFFF))), 4, "0")

    joined = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(COMPONENTS - 1)), component), "")
    return frame.withColumn(output, F.when(F.size("_omh_order") > 0, joined).otherwise("")).drop(
        "_omh_words", "_omh_pairs", "_omh_firsts", "_omh_order", "_omh_chosen")


def likeness(left: Column, right: Column) -> Column:
    """Share of the components that are equal in two fingerprints, from 0 to 1. Two
    empty fingerprints are alike (1); a null one gives null."""
    def parts(fingerprint: Column) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit("[0-9A-F]{4}"), F.lit(0))

    same = F.size(F.filter(F.zip_with(parts(left), parts(right), lambda a, b: a == b), lambda equal: equal))
    return F.when(left == right, 1.0).when(left.isNotNull() & right.isNotNull(), same / COMPONENTS)


def with_next(docs: DataFrame, columns: list[str], order: str = "doc_id", stretches: int = 200) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows in the order of an integer
    column. The last row is followed by the first, rows without a number by none.

    Numbers are cut at their quantiles, and between these into equal widths, so that a
    task gets few rows whatever gaps there are. The first row of a stretch also goes to
    the stretch before, so each row finds the next one at home and all rows are shuffled
    once.
    """
    steps = [i / stretches for i in range(stretches + 1)]
    found, high, number = docs.agg(F.percentile_approx(order, steps, 10_000), F.max(order), F.count(order)).first()
    if not number:
        return docs.withColumns({f"next_{c}": F.lit(None).cast(docs.schema[c].dataType) for c in columns})
    bounds = sorted(set(found))
    # About as many stretches as each has rows.
    parts = max(1, round(number ** 0.5 / len(bounds)))
    lows, at = F.array(*map(F.lit, bounds)), F.col(order)
    interval = F.greatest(F.size(F.filter(lows, lambda low: low <= at)), F.lit(1))
    low, after = F.get(lows, interval - 1), F.coalesce(F.get(lows, interval), F.lit(high + 1))
    part = F.greatest(F.lit(0), F.floor((at - low) / F.greatest((after - low) / parts, F.lit(1))))
    stretch = F.when(at.isNull(), -1 - F.pmod(F.xxhash64(*columns), F.lit(1000))).otherwise(interval * (parts + 1) + part)
    firsts = docs.where(at.isNotNull()).groupBy(stretch.alias("_stretch")).agg(F.min(order).alias("_first"))
    before = F.lag("_stretch").over(Window.orderBy("_stretch"))  # one row for each stretch
    guests = firsts.select("_first", F.coalesce(before, F.max("_stretch").over(Window.partitionBy())).alias("_guest"))
    homes = F.when(F.col("_guest").isNotNull(), F.array(F.struct(stretch.alias("at"), F.lit(False).alias("is_guest")), F.struct(
        F.col("_guest").alias("at"), F.lit(True).alias("is_guest")))).otherwise(F.array(F.struct(stretch.alias("at"), F.lit(False).alias("is_guest"))))
    # There are about as many guests as the square root of the number of rows.
    placed = docs.join(F.broadcast(guests), at == F.col("_first"), "left").withColumn("_home", F.explode(homes))
    following = Window.partitionBy("_home.at").orderBy("_home.is_guest", order)
    return placed.withColumns({f"next_{c}": F.when(at.isNotNull(), F.lead(c).over(following)) for c in columns}).where(
        "not _home.is_guest").drop("_first", "_guest", "_home")
