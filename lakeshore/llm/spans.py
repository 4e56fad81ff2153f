"""Positions of regular-expression matches as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,value:string>>"


def match_texts(text: Column, pattern: str) -> Column:
    """The texts of all leftmost, non-overlapping matches, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, pattern: str, found: Column) -> Column:
    """Start, end (exclusive) and text of each match in ``found``, the column
    holding ``match_texts(text, pattern)``. Positions count code points.

    The text between matches is split off and its lengths are summed, so a row
    without a match costs nothing more than the search itself.
    """
    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pieces = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast(SPAN_TYPE)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, step)["spans"]).otherwise(none)
