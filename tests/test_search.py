import math
import random

from lakeshore.operators import search

FIELDS = {"name": None, "genre": "|", "date": None}


def docs(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, genre string, date string")


def test_postings_positions_gap_and_lengths(spark):
    d = docs(spark, [("1", "The Chronicles of the Deep", "Drama|Sci-Fi Drama", "2005-10-18")])
    p = {(r.field, r.term): (list(r.positions), r.tf, r.field_len)
         for r in search.postings(d, "id", FIELDS).collect()}
    assert p[("name", "the")] == ([0, 3], 2, 5)
    assert p[("genre", "drama")] == ([0, 103], 2, 4)
    assert p[("genre", "sci")] == ([101], 1, 4)
    assert p[("date", "2005")] == ([0], 1, 3)


def test_term_matches_whole_tokens_case_insensitive(spark):
    d = docs(spark, [("1", "x", "Drama", None), ("2", "x", "Dramas", None), ("3", "x", None, None)])
    p = search.postings(d, "id", FIELDS)
    assert [r.doc_id for r in search.term(p, "genre", "DRAMA").collect()] == ["1"]
    assert search.term(p, "genre", "dra ma").count() == 0


def test_phrase_needs_adjacent_in_order(spark):
    d = docs(spark, [("1", "Lord of the Rings", None, None), ("2", "the lord, of: rings", None, None),
                     ("3", "of x the", None, None)])
    p = search.postings(d, "id", FIELDS)
    assert sorted(r.doc_id for r in search.phrase(p, "name", "Lord of").collect()) == ["1", "2"]
    assert [r.doc_id for r in search.phrase(p, "name", "of the").collect()] == ["1"]


def test_phrase_never_spans_values(spark):
    d = docs(spark, [("1", "n", "Action|Drama", None)])
    p = search.postings(d, "id", FIELDS)
    assert search.phrase(p, "genre", "action drama").count() == 0


def test_near_reversed_pair_costs_two(spark):
    # Made-up film names for the test.
    d = docs(spark, [("1", "The Chronicles of Prydain", None, None), ("2", "A Song of Ice and Fire", None, None),
                     ("3", "of the", None, None)])
    p = search.postings(d, "id", FIELDS)
    assert sorted(r.doc_id for r in search.near(p, "name", "the", "of", 2).collect()) == ["1", "3"]
    assert [r.doc_id for r in search.near(p, "name", "the", "of", 1).collect()] == ["1"]
    assert search.near(p, "name", "of", "of", 2).count() == 0


def test_fuzzy_edit_budget_and_swaps(spark):
    assert search.fuzzy_edits("2005", 0.75) == 1
    d = docs(spark, [("1", "n", None, "2015"), ("2", "n", None, "2009"), ("3", "n", None, "2050"),
                     ("4", "n", None, "1999"), ("5", "n", None, "2005-01-01")])
    p = search.postings(d, "id", FIELDS)
    assert sorted(r.doc_id for r in search.fuzzy(p, "date", "2005", 0.75).collect()) == ["1", "2", "3", "5"]
    d2 = docs(spark, [("1", "abcd", None, None), ("2", "bacd", None, None), ("3", "badc", None, None),
                      ("4", "abxy", None, None)])
    p2 = search.postings(d2, "id", FIELDS)
    assert sorted(r.doc_id for r in search.fuzzy(p2, "name", "abcd", 0.5).collect()) == ["1", "2", "4"]
    assert sorted(r.doc_id for r in search.fuzzy(p2, "name", "abcd", 0.75).collect()) == ["1", "2"]


def test_boolean_all_any_and_repeated_clause(spark):
    d = docs(spark, [("1", "the one", "Drama", None), ("2", "one", "Drama", None), ("3", "the", "Comedy", None)])
    p = search.postings(d, "id", FIELDS)
    got = {r.doc_id: r.matched for r in search.boolean(p, [("genre", "drama"), ("name", "the")]).collect()}
    assert got == {"1": 2}
    anyof = {r.doc_id: r.matched for r in search.boolean(p, [("genre", "drama"), ("name", "the")], "any").collect()}
    assert anyof == {"1": 2, "2": 1, "3": 1}
    nested = search.boolean(p, [[("genre", "drama"), ("genre", "comedy")], ("name", "the"), ("name", "the")])
    assert {r.doc_id: r.matched for r in nested.collect()} == {"1": 3, "3": 3}


def test_boosted_scores_follow_tf_idf(spark):
    rows = [(str(i), "book", "true" if i < 8 else "false", None) for i in range(10)]
    d = docs(spark, rows)
    p = search.postings(d, "id", FIELDS)
    ranked = search.boosted(p, d, [("genre", "true", 5.0), ("genre", "false", 1.0)]).collect()
    assert len(ranked) == 10 and all(r.doc_id in {str(i) for i in range(8)} for r in ranked[:8])
    idf = 1 + math.log(10 / 9)
    assert abs(ranked[0].score - 5 * idf * idf) < 1e-9


def test_page_counts_all_hits(spark):
    d = docs(spark, [(str(i), "x", "Drama", None) for i in range(25)])
    p = search.postings(d, "id", FIELDS)
    page = search.page(search.scored_term(p, d, "genre", "drama"), start=20, rows=10).collect()
    assert len(page) == 5 and all(r.num_found == 25 for r in page)


def test_fuzzy_index_gives_the_same_hits_without_comparing_every_term(spark):
    rng = random.Random(4)
    near = ["2005", "ab", "a", "superman", "supermarket", "extraordinarily"]
    words = {"".join(rng.choices("ab25", k=rng.randint(1, 5))) for _ in range(300)}
    for word in near * 60:
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(word) + 1)
            word = rng.choice([word[:i] + "x" + word[i:], word[:i] + word[i + 1:], word[:i] + "y" + word[i + 1:], word[:i] + word[i:i + 2][::-1] + word[i + 2:]])
        words.add(word or "a")
    p = spark.createDataFrame([("name", w) for w in words] + [("genre", "2005")], "field string, term string").cache()
    index = search.fuzzy_index(p).cache()
    for word in near:
        for similarity in (0.5, 0.75):
            plain, indexed = ({r.term for r in search.fuzzy_terms(p, "name", word, similarity, i).collect()} for i in (None, index))
            assert plain == indexed and plain
