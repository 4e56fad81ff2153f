"""Ranked search with nested expressions.

An expression is a clause (``Term``, ``Phrase``, ``Fuzzy`` or ``Range``) or a group
(``AllOf``, ``AnyOf``) of expressions. For example, ``name:2 AND (date:2005~0.75 OR
date:2005^1.5)`` is::

    AllOf(Term("name", "2"), AnyOf(Fuzzy("date", "2005", 0.75), Term("date", "2005", boost=1.5)))

All clauses are answered in one pass over the postings and, if there are ranges, one
over the documents. Each document becomes one row with a score for every clause, from
which the groups are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.search import adjacent, document_count, query_tokens, within_edits, word_score


@dataclass(frozen=True)
class Term:
    """Documents whose field holds a word."""
    field: str
    word: str
    boost: float = 1.0

    def matches(self) -> Column:
        words = query_tokens(self.word)
        return (F.col("field") == self.field) & (F.col("term") == words[0]) if len(words) == 1 else F.lit(False)


@dataclass(frozen=True)
class Phrase:
    """Documents where one value of a field holds the words side by side, in order."""
    field: str
    text: str
    boost: float = 1.0

    def matches(self) -> Column:
        return (F.col("field") == self.field) & F.col("term").isin(*query_tokens(self.text))


@dataclass(frozen=True)
class Fuzzy:
    """Documents whose field holds words within the edits that ``similarity`` allows."""
    field: str
    word: str
    similarity: float = 0.75
    boost: float = 1.0

    def matches(self) -> Column:
        words = query_tokens(self.word)
        return (F.col("field") == self.field) & within_edits("term", words[0], self.similarity) if len(words) == 1 else F.lit(False)


@dataclass(frozen=True)
class Range:
    """Documents whose column lies between two values, both included; ``None`` leaves an
    end open. Null never matches."""
    column: str
    low: float | None = None
    high: float | None = None
    boost: float = 1.0

    def holds(self) -> Column:
        inside = F.col(self.column).isNotNull()
        if self.low is not None:
            inside &= F.col(self.column) >= F.lit(self.low)
        return inside if self.high is None else inside & (F.col(self.column) <= F.lit(self.high))


Clause = Term | Phrase | Fuzzy | Range


class _Group:
    def __init__(self, *members: Clause | AllOf | AnyOf):
        if not members:
            raise ValueError("an empty group matches nothing")
        self.members = members


class AllOf(_Group):
    """Documents that satisfy every member."""


class AnyOf(_Group):
    """Documents that satisfy at least one member."""


Expression = Clause | AllOf | AnyOf


def clauses_of(expression: Expression) -> list[Clause]:
    """The clauses from left to right."""
    if isinstance(expression, _Group):
        return [clause for member in expression.members for clause in clauses_of(member)]
    return [expression]


def _score(expression: Expression, clauses: Iterator[Column]) -> Column:
    """A document's score, null where it does not satisfy the expression."""
    if not isinstance(expression, _Group):
        return next(clauses)
    members = F.array(*[_score(member, clauses) for member in expression.members])
    if isinstance(expression, AllOf):
        return F.aggregate(members, F.lit(0.0), lambda total, score: total + score)
    return F.aggregate(members, F.lit(None).cast("double"), lambda total, score: F.coalesce(total + score, total, score))


def expression_search(postings: DataFrame, docs: DataFrame, id_col: str, expression: Expression) -> DataFrame:
    """``(doc_id, score)`` of the documents that satisfy an expression.

    ``postings`` are those of ``docs``, whose other columns serve ranges. A clause
    scores its boost times the sum over the distinct words that it matched, a range its
    boost alone. A satisfied group adds up its satisfied members; any other adds nothing.
    """
    clauses = clauses_of(expression)
    worded = {i: c for i, c in enumerate(clauses) if not isinstance(c, Range)}
    phrases = {i: query_tokens(c.text) for i, c in worded.items() if isinstance(c, Phrase)}
    parts = []
    if worded:
        found = postings.select("*", *[c.matches().alias(f"is_{i}") for i, c in worded.items()]).where(
            reduce(Column.__or__, [F.col(f"is_{i}") for i in worded]))
        holders = found.groupBy("field", "term").agg(F.count("*").alias("df"))
        scored = found.join(holders, ["field", "term"]).withColumn("score", word_score(document_count(docs)))
        parts.append(scored.select(
            "doc_id", *[F.when(F.col(f"is_{i}"), F.col("score")).alias(f"score_{i}") for i in worded],
            *[F.when(F.col(f"is_{i}"), F.struct("term", "positions")).alias(f"word_{i}") for i in phrases]))
    ranges = {i: c for i, c in enumerate(clauses) if isinstance(c, Range)}
    if ranges:
        inside = docs.where(reduce(Column.__or__, [c.holds() for c in ranges.values()]))
        parts.append(inside.select(F.col(id_col).alias("doc_id"), *[F.when(c.holds(), 1.0).alias(f"score_{i}") for i, c in ranges.items()]))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    per_doc = rows.groupBy("doc_id").agg(
        *[F.sum(f"score_{i}").alias(f"score_{i}") for i in range(len(clauses))],
        *[F.map_from_entries(F.collect_list(f"word_{i}")).alias(f"words_{i}") for i in phrases])
    scores = []
    for i, clause in enumerate(clauses):
        score = F.lit(float(clause.boost)) * F.col(f"score_{i}")
        scores.append(F.when(adjacent(F.col(f"words_{i}"), phrases[i]), score) if i in phrases else score)
    return per_doc.select("doc_id", _score(expression, iter(scores)).alias("score")).where("score is not null")
