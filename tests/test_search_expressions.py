"""Nested search expressions against a plain evaluation of every document."""

import math
import random
import re
from functools import lru_cache

import pytest

from lakeshore.operators import search
from lakeshore.operators.search_expressions import AllOf, AnyOf, Fuzzy, Phrase, Range, Term, expression_search

FIELDS = {"name": None, "genre": "|"}


def edits(a, b):
    """Edit distance where swapping two neighbouring characters of ``b`` costs one."""
    @lru_cache(None)
    def plain(i, j, word):
        if not i or not j:
            return i + j
        return min(plain(i - 1, j, word) + 1, plain(i, j - 1, word) + 1, plain(i - 1, j - 1, word) + (a[i - 1] != word[j - 1]))

    swapped = [b[:i] + b[i + 1] + b[i] + b[i + 2:] for i in range(len(b) - 1)]
    return min([plain(len(a), len(b), b)] + [1 + plain(len(a), len(b), s) for s in swapped])


def plain_search(docs, expression):
    """Scores of satisfying documents; ``docs`` maps ids to (name, genre, price)."""
    words = {i: {"name": [re.findall(r"\w+", name.lower())], "genre": [re.findall(r"\w+", v.lower()) for v in (genre or "").split("|")]}
             for i, (name, genre, _) in docs.items()}

    def word(i, field, w):
        flat = [t for value in words[i][field] for t in value]
        df = sum(any(w in value for value in other[field]) for other in words.values())
        return math.sqrt(flat.count(w)) * (1 + math.log(len(docs) / (df + 1))) ** 2 / math.sqrt(len(flat))

    def score(i, e):
        if isinstance(e, (AllOf, AnyOf)):
            members = [score(i, m) for m in e.members]
            held = [m for m in members if m is not None]
            return sum(held) if held and (isinstance(e, AnyOf) or len(held) == len(members)) else None
        if isinstance(e, Range):
            value = docs[i][2]
            return e.boost if value is not None and (e.low is None or value >= e.low) and (e.high is None or value <= e.high) else None
        values = words[i][e.field]
        if isinstance(e, Phrase):
            asked = e.text.lower().split()
            found = set(asked) if any(v[k:k + len(asked)] == asked for v in values for k in range(len(v))) else ()
        elif isinstance(e, Fuzzy):
            found = {t for v in values for t in v if edits(t, e.word) <= search.fuzzy_edits(e.word, e.similarity)}
        else:
            found = {t for v in values for t in v if t == e.word}
        return e.boost * sum(word(i, e.field, w) for w in found) if found else None

    return {i: s for i in docs if (s := score(i, expression)) is not None}


@pytest.fixture(scope="module")
def collection(spark):
    rng = random.Random(5)
    words = ["the", "lord", "rings", "ring", "2005", "2050", "2006", "true", "of"]
    docs = {str(i): (" ".join(rng.choices(words, k=rng.randint(1, 7))),
                     "|".join(" ".join(rng.choices(words, k=rng.randint(1, 2))) for _ in range(rng.randint(1, 3))) if i % 9 else None,
                     rng.choice([None, 1, 5, 7, 7.5, 20])) for i in range(80)}
    table = spark.createDataFrame([(i, *map(lambda v: float(v) if isinstance(v, int) else v, d)) for i, d in docs.items()],
                                  "id string, name string, genre string, price double").cache()
    return docs, table, search.postings(table, "id", FIELDS).cache()


def random_expression(rng, depth):
    if depth and rng.random() < 0.6:
        return rng.choice([AllOf, AnyOf])(*[random_expression(rng, depth - 1) for _ in range(rng.randint(1, 3))])
    field, boost = rng.choice(["name", "genre"]), rng.choice([0.0, 1.0, 1.5, 5.0])
    return rng.choice([Term(field, rng.choice(["the", "2005", "missing"]), boost), Phrase(field, rng.choice(["the lord", "of the", "of of", "ring"]), boost),
                       Fuzzy(field, rng.choice(["2005", "rings", "ture"]), rng.choice([0.75, 0.5]), boost), Range("price", *rng.choice([(None, 7), (5, None), (2, 7)]), boost)])


@pytest.mark.parametrize("seed", range(12))
def test_random_expressions_equal_plain_evaluation(collection, seed):
    docs, table, postings = collection
    expression = random_expression(random.Random(seed), 3)
    got = {r.doc_id: r.score for r in expression_search(postings, table, "id", expression).collect()}
    assert got == pytest.approx(plain_search(docs, expression))


def test_fuzzy_and_boosted_clauses_within_all_of(collection):
    docs, table, postings = collection
    expression = AllOf(Term("name", "the"), AnyOf(Fuzzy("genre", "2005", 0.75), Term("genre", "2005", 1.5)))
    got = {r.doc_id: r.score for r in expression_search(postings, table, "id", expression).collect()}
    assert got and got == pytest.approx(plain_search(docs, expression))


def test_range_within_all_of(collection):
    docs, table, postings = collection
    expression = AllOf(Term("genre", "true"), Range("price", None, 7))
    got = {r.doc_id: r.score for r in expression_search(postings, table, "id", expression).collect()}
    assert got and got == pytest.approx(plain_search(docs, expression))


def test_words_without_one_token_match_nothing(collection):
    _, table, postings = collection
    assert expression_search(postings, table, "id", AnyOf(Term("name", "the lord"), Fuzzy("name", ""), Phrase("name", "-"))).count() == 0
    with pytest.raises(ValueError):
        AllOf()
