"""Full-text search as batch jobs over a positional postings table.

``postings`` turns a document table into rows ``(field, term, doc_id,
positions, tf, field_len)``. Tokens are maximal runs of Unicode letters and
digits, lower-cased; stop words are kept. A multi-valued field's values are
numbered on from one another with a gap of 100 positions, so a phrase never
spans two values. Stored sorted by ``(field, term)``, the table lets a search
read only the row groups of its terms through Parquet filter pushdown.

Matchers return ``(doc_id, ...)`` DataFrames and compose by joins and unions.
Relevance is classic TF-IDF: a clause adds ``boost * sqrt(tf) * idf^2 /
sqrt(field_len)`` with ``idf = 1 + ln(N / (df + 1))``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.columns import split_list
from lakeshore.functions.text import SEARCH_TOKEN, search_tokens

# Positions skipped between two values of a multi-valued field.
VALUE_GAP = 100

# Characters of a term that the index of shortened starts looks at.
START = 8

_TOKEN_RE = regex.compile(SEARCH_TOKEN)


def query_tokens(text: str) -> list[str]:
    """Tokenise a query string the way fields are tokenised."""
    return [t.lower() for t in _TOKEN_RE.findall(text or "")]


def _field_entries(name: str, values: Column) -> Column:
    """Array of ``struct(field, term, pos, field_len)`` for one field."""
    per_value = F.transform(values, lambda v: search_tokens(v))
    sizes = F.transform(per_value, lambda t: F.size(t))
    field_len = F.aggregate(sizes, F.lit(0), lambda acc, x: acc + x)

    def value_entries(toks: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda acc, x: acc + x)
        base = before + i * F.lit(VALUE_GAP)
        return F.transform(toks, lambda t, j: F.struct(
            F.lit(name).alias("field"), t.alias("term"), (base + j).alias("pos"), field_len.alias("field_len")))

    return F.coalesce(F.flatten(F.transform(per_value, value_entries)),
                      F.array().cast("array<struct<field:string,term:string,pos:int,field_len:int>>"))


def postings(docs: DataFrame, id_col: str, fields: Mapping[str, str | None]) -> DataFrame:
    """Positional postings of the listed fields.

    ``fields`` maps a field name to its value separator (``None`` for a
    single-valued field). One scan of ``docs`` explodes every field at once.
    """
    parts = []
    for name, sep in fields.items():
        values = split_list(name, sep) if sep else F.array(F.col(name))
        parts.append(_field_entries(name, values))
    entries = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.concat(*parts)).alias("e"))
    grouped = entries.groupBy("e.field", "e.term", "doc_id", "e.field_len").agg(
        F.sort_array(F.collect_list("e.pos")).alias("positions"))
    return grouped.select("field", "term", "doc_id", "positions",
                          F.size("positions").cast("int").alias("tf"), F.col("field_len").cast("int"))


def term(p: DataFrame, field: str, word: str) -> DataFrame:
    """Documents whose field holds the word as one whole token: ``(doc_id, tf, field_len)``."""
    toks = query_tokens(word)
    if len(toks) != 1:
        return p.filter(F.lit(False)).select("doc_id", "tf", "field_len")
    return p.filter((F.col("field") == field) & (F.col("term") == toks[0])).select("doc_id", "tf", "field_len")


def _positions_by_term(p: DataFrame, field: str, words: Sequence[str]) -> DataFrame:
    """Per document, a map from each of ``words`` it holds in ``field`` to its positions.

    One filtered pass over the postings and one grouping per document.
    """
    hits = p.filter((F.col("field") == field) & F.col("term").isin(*sorted(set(words))))
    return hits.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("pos"))


def adjacent(positions: Column, words: Sequence[str]) -> Column:
    """True where ``positions``, a map from words to their positions, has all ``words``
    side by side and in order. No words are never adjacent."""
    if not words:
        return F.lit(False)
    nowhere = F.array().cast("array<int>")

    def continues(start: Column) -> Column:
        ok = F.lit(True)
        for i, w in enumerate(words[1:], start=1):
            ok = ok & F.array_contains(F.coalesce(positions[w], nowhere), start + F.lit(i))
        return ok

    return F.exists(F.coalesce(positions[words[0]], nowhere), continues)


def phrase(p: DataFrame, field: str, text: str) -> DataFrame:
    """Documents holding the phrase's tokens at consecutive positions: ``(doc_id)``."""
    words = query_tokens(text)
    if not words:
        return p.filter(F.lit(False)).select("doc_id")
    return _positions_by_term(p, field, words).filter(adjacent(F.col("pos"), words)).select("doc_id")


def near(p: DataFrame, field: str, first: str, second: str, slop: int = 2) -> DataFrame:
    """Documents with ``first`` at p and ``second`` at q, ``|q - p - 1| <= slop``, p != q."""
    a, b = query_tokens(first), query_tokens(second)
    if len(a) != 1 or len(b) != 1:
        return p.filter(F.lit(False)).select("doc_id")
    per_doc = _positions_by_term(p, field, [a[0], b[0]])
    pa = F.coalesce(F.col("pos")[a[0]], F.array().cast("array<int>"))
    pb = F.coalesce(F.col("pos")[b[0]], F.array().cast("array<int>"))
    close = F.exists(pa, lambda x: F.exists(pb, lambda y: (x != y) & (F.abs(y - x - 1) <= slop)))
    return per_doc.filter(close).select("doc_id")


def fuzzy_edits(word: str, similarity: float) -> int:
    """Edits allowed for a fuzzy word: ``min(2, floor((1 - similarity) * length))``."""
    return min(2, math.floor((1 - Decimal(str(similarity))) * len(word)))


def _swaps(word: str) -> list[str]:
    return sorted({word[:i] + word[i + 1] + word[i] + word[i + 2:] for i in range(len(word) - 1)} - {word})


def within_edits(c: Column | str, word: str, similarity: float) -> Column:
    """True where a term is within the edits that ``similarity`` allows for ``word``.

    Edits are insertions, deletions and substitutions; swapping two neighbouring
    characters of the word costs one.
    """
    k = fuzzy_edits(word, similarity)
    d = F.levenshtein(c, F.lit(word), k)
    ok = (d >= 0) & (d <= k)
    if k >= 1:
        for s in _swaps(word):
            ds = F.levenshtein(c, F.lit(s), k - 1)
            ok = ok | ((ds >= 0) & (ds <= k - 1))
    return ok


def _shortened(terms: Column) -> Column:
    """Every term of an array, and each with one character left out."""
    def without_one(t: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.char_length(t)), lambda i: i < F.char_length(t))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.char_length(t))))

    return F.array_distinct(F.concat(terms, F.flatten(F.transform(terms, without_one))))


def shortened_starts(term: Column) -> Column:
    """The start of a term, also with one or two characters left out. Terms within two
    edits of each other have one of these in common."""
    return _shortened(_shortened(F.array(F.substring(term, 1, START))))


def fuzzy_index(p: DataFrame) -> DataFrame:
    """``(field, start, term)`` for the shortened starts of all terms. Stored in this
    order, it lets a fuzzy search read a few row groups instead of comparing all terms."""
    terms = p.select("field", "term").distinct()
    return terms.select("field", F.explode(shortened_starts(F.col("term"))).alias("start"), "term")


def fuzzy_terms(p: DataFrame, field: str, word: str, similarity: float = 0.75, index: DataFrame | None = None) -> DataFrame:
    """Distinct terms of a field within the allowed edits of ``word``: ``(term)``.

    With a ``fuzzy_index``, only terms that share a shortened start with the word are
    compared; without one, all distinct terms of the field.
    """
    toks = query_tokens(word)
    if len(toks) != 1:
        return p.filter(F.lit(False)).select("term")
    if index is not None:
        starts = p.sparkSession.range(1).select(shortened_starts(F.lit(toks[0]))).first()[0]
        near = index.filter((F.col("field") == field) & F.col("start").isin(starts))
        return near.filter(within_edits("term", toks[0], similarity)).select("term").distinct()
    return p.filter(F.col("field") == field).select("term").distinct().filter(within_edits("term", toks[0], similarity))


def fuzzy(p: DataFrame, field: str, word: str, similarity: float = 0.75, index: DataFrame | None = None) -> DataFrame:
    """Documents whose field holds a token within the allowed edits of ``word``: ``(doc_id)``."""
    terms = fuzzy_terms(p, field, word, similarity, index)
    hits = p.filter(F.col("field") == field).join(terms, "term", "left_semi")
    return hits.select("doc_id").distinct()


def value_range(docs: DataFrame, id_col: str, value: Column, lo: float | None = None,
                hi: float | None = None) -> DataFrame:
    """Documents whose value lies in ``[lo, hi]``; a missing end is open; NULL never matches."""
    cond = value.isNotNull()
    if lo is not None:
        cond = cond & (value >= F.lit(lo))
    if hi is not None:
        cond = cond & (value <= F.lit(hi))
    return docs.filter(cond).select(F.col(id_col).alias("doc_id"))


Clause = tuple[str, str]


def clause_hits(p: DataFrame, clauses: Sequence[tuple]) -> DataFrame:
    """Postings rows matching any of the clauses, tagged with the clause.

    ``clauses`` holds ``(index, group, field, word, boost)`` tuples. The
    clause table is a literal whose size is bounded by the query, so it is
    broadcast, and the postings are read once whatever the clause count.
    Output: ``(doc_id, idx, grp, boost, tf, field_len)``, a row per clause a
    document matches (a repeated clause matches twice).
    """
    spark = p.sparkSession
    rows = []
    for idx, grp, field, word, boost in clauses:
        toks = query_tokens(word)
        rows.append((idx, grp, field, toks[0] if len(toks) == 1 else None, float(boost)))
    table = spark.createDataFrame(rows, "idx int, grp int, field string, term string, boost double")
    return p.join(F.broadcast(table), ["field", "term"]).select("doc_id", "idx", "grp", "boost", "tf", "field_len")


def boolean(p: DataFrame, clauses: Sequence[Clause | Sequence[Clause]], mode: str = "all") -> DataFrame:
    """Documents satisfying an all-of (or any-of) expression of term clauses.

    Each member is a ``(field, word)`` clause or a list of clauses forming an
    any-of group. Output ``(doc_id, matched)``: the number of leaf clauses the
    document matches (a repeated clause counts twice).
    """
    leaves = []
    for g, member in enumerate(clauses):
        group = [member] if isinstance(member, tuple) else list(member)
        for field, word in group:
            leaves.append((len(leaves), g, field, word, 1.0))
    if not leaves:
        raise ValueError("no clauses")
    hits = clause_hits(p, leaves)
    per_doc = hits.groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("matched"),
                                         F.count_distinct("grp").alias("_groups"))
    need = len(clauses) if mode == "all" else 1
    return per_doc.filter(F.col("_groups") >= need).select("doc_id", "matched")


def document_count(docs: DataFrame) -> Column:
    """The number of documents, as a subquery."""
    return docs.select(F.count(F.lit(1)).cast("double")).scalar()


def word_score(n_docs: Column) -> Column:
    """TF-IDF of a word in a field, from ``tf``, ``df`` and ``field_len``."""
    idf = F.lit(1.0) + F.log(n_docs / (F.col("df") + F.lit(1.0)))
    return F.sqrt(F.col("tf").cast("double")) * idf * idf / F.sqrt(F.col("field_len").cast("double"))


def boosted(p: DataFrame, docs: DataFrame, clauses: Sequence[tuple[str, str, float]]) -> DataFrame:
    """Relevance over weighted term clauses; scores add. Ordered by score, then id.

    Document frequencies come from the same single pass over the postings.
    """
    hits = clause_hits(p, [(i, i, f, w, b) for i, (f, w, b) in enumerate(clauses)])
    dfs = hits.groupBy("idx").agg(F.count(F.lit(1)).alias("df"))  # one row for each clause
    scored = hits.join(F.broadcast(dfs), "idx").select(
        "doc_id", (F.col("boost") * word_score(document_count(docs))).alias("score"))
    return (scored.groupBy("doc_id").agg(F.sum("score").alias("score"))
            .orderBy(F.desc("score"), F.asc("doc_id")))


def scored_term(p: DataFrame, docs: DataFrame, field: str, word: str, boost: float = 1.0) -> DataFrame:
    """``(doc_id, score)`` of one clause under TF-IDF."""
    hits = term(p, field, word)
    df = hits.select(F.count(F.lit(1)).cast("double")).scalar()
    score = F.lit(float(boost)) * word_score(document_count(docs))
    return hits.withColumn("df", df).select("doc_id", score.alias("score"))


def page(hits: DataFrame, start: int = 0, rows: int = 10) -> DataFrame:
    """One ranked page of ``(doc_id, score)`` hits plus ``num_found`` on every row."""
    total = hits.select(F.count(F.lit(1))).scalar()
    ranked = hits.orderBy(F.desc("score"), F.asc("doc_id")).offset(start).limit(rows)
    return ranked.withColumn("num_found", total.cast("bigint"))
