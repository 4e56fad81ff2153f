import itertools
import random

from pyspark.sql import functions as F

from lakeshore.operators import relational
from lakeshore.operators.matrix import matmul
from lakeshore.operators.relational import (duplicate_report, has_items, latest_by_key, nth_row, secondary_sort,
                                            sum_by, top_k)
from lakeshore.sources.keyed import upsert


def test_sum_by_null_group_and_all_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("b", None)], "k string, v int")
    got = {r.k: r.s for r in sum_by(df, "k", "v", "s").collect()}
    assert got == {"a": 1, None: 2, "b": None}


def test_top_k_is_planned_as_per_task_top_k(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    out = top_k(df, [F.desc("v"), F.asc("id")], 3)
    assert [r.id for r in out.collect()] == [6, 13, 20]
    assert "TakeOrderedAndProject" in out._jdf.queryExecution().executedPlan().toString()


def test_nth_row_and_short_table(spark):
    df = spark.createDataFrame([(i,) for i in range(20)], "x int")
    assert nth_row(df, 13, [F.asc("x")]).first().x == 12
    assert nth_row(df, 30, [F.asc("x")]).count() == 0


def test_duplicate_report_treats_nulls_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "c")], "x string, y string")
    r = duplicate_report(df).first()
    assert (r.n_rows, r.n_distinct, r.has_duplicates) == (3, 2, True)


def test_latest_by_key_is_order_independent(spark):
    rows = [(1, 1, "a"), (1, 2, None), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")]
    want = {1: (2, "b"), 2: (5, "x")}
    for perm in itertools.islice(itertools.permutations(rows), 0, 120, 29):
        df = spark.createDataFrame(list(perm), "k int, t int, v string").repartition(3)
        got = {r.k: (r.t, r.v) for r in latest_by_key(df, ["k"], ["t", "v"], ["t", "v"]).collect()}
        assert got == want


def test_upsert_second_write_wins(spark):
    base = spark.createDataFrame([(1, 1, "old")], "k int, t int, v string")
    new = spark.createDataFrame([(1, 2, "new"), (2, 1, "other")], "k int, t int, v string")
    got = sorted(tuple(r) for r in upsert(base, new, ["k"], ["t"]).collect())
    assert got == [(1, 2, "new"), (2, 1, "other")]


def test_secondary_sort_keeps_duplicates(spark):
    df = spark.createDataFrame([("2012-01", 5), ("2012-01", 45), ("2012-01", 35), ("2012-01", 10), ("2012-01", 10),
                                ("2011-12", 3)], "k string, v int")
    got = [tuple(r) for r in secondary_sort(df, F.col("k"), "v", "key", "values").collect()]
    assert got == [("2011-12", [3]), ("2012-01", [5, 10, 10, 35, 45])]


def test_has_items_whole_items(spark):
    df = spark.createDataFrame([(["Action", "Drama"],), (["Action"],), (["Dramas", "Action"],)], "g array<string>")
    assert df.filter(has_items("g", ["Action", "Drama"], "all")).count() == 1
    assert df.filter(has_items("g", ["Drama", "Comedy"], "any")).count() == 1


def test_matmul_known_answer(spark):
    a = spark.createDataFrame([(i, j, float(v)) for i, row in enumerate([[1, 2, 3], [4, 5, 6]])
                               for j, v in enumerate(row)], "i long, j long, v double")
    b = spark.createDataFrame([(j, k, float(v)) for j, row in enumerate([[1, 2], [3, 4], [5, 6]])
                               for k, v in enumerate(row)], "j long, k long, v double")
    got = {(r.i, r.k): r.v for r in matmul(a, b).collect()}
    assert got == {(0, 0): 22.0, (0, 1): 28.0, (1, 0): 49.0, (1, 1): 64.0}


def test_matmul_drops_zero_cells(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, -1.0)], "i long, j long, v double")
    b = spark.createDataFrame([(0, 0, 1.0), (1, 0, 1.0)], "j long, k long, v double")
    assert matmul(a, b).count() == 0


def test_matmul_matches_brute_force_with_repeated_cells(spark):
    rnd = random.Random(7)
    a_cells = [(rnd.randrange(5), rnd.randrange(4), float(rnd.randint(-3, 3))) for _ in range(30)]
    b_cells = [(rnd.randrange(4), rnd.randrange(6), float(rnd.randint(-3, 3))) for _ in range(30)]
    dense_a = [[0.0] * 4 for _ in range(5)]
    dense_b = [[0.0] * 6 for _ in range(4)]
    for i, j, v in a_cells:
        dense_a[i][j] += v
    for j, k, v in b_cells:
        dense_b[j][k] += v
    want = {}
    for i in range(5):
        for k in range(6):
            s = sum(dense_a[i][j] * dense_b[j][k] for j in range(4))
            if s != 0:
                want[(i, k)] = s
    a = spark.createDataFrame(a_cells, "i long, j long, v double")
    b = spark.createDataFrame(b_cells, "j long, k long, v double")
    assert {(r.i, r.k): r.v for r in matmul(a, b).collect()} == want


def test_a_row_far_down_is_found_by_counting_ranges(spark, monkeypatch):
    monkeypatch.setattr(relational, "NEAR_TOP", 5)
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS x", "id", "if(id % 50 = 0, null, id % 3) AS y").repartition(6)
    order = [F.asc_nulls_first("y"), F.desc("x")]
    wanted = df.orderBy(*order).collect()
    for n in (6, 101, 2500, 5000):
        assert nth_row(df, n, order).collect() == [wanted[n - 1]]
    assert nth_row(df, 5001, order).count() == 0
