"""Operators on data where one key holds a third of all rows."""

from pyspark.sql import functions as F

from lakeshore.operators.matrix import matmul
from lakeshore.operators.relational import latest_by_key, secondary_sort
from lakeshore.operators.text import word_count


def skewed(spark, n=30000):
    return (spark.range(n).repartition(8)
            .withColumn("k", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997 + 1))
            .withColumn("t", F.col("id") % 101))


def test_latest_by_key_with_a_hot_key(spark):
    df = skewed(spark)
    got = {r.k: (r.t, r.id) for r in latest_by_key(df, ["k"], ["t", "id"], ["t", "id"]).collect()}
    hot = max(((i % 101), i) for i in range(0, 30000, 3))
    assert got[0] == hot and len(got) == 998


def test_matrix_product_with_a_hot_column(spark):
    a = skewed(spark).select(F.col("id").alias("i"), F.col("k").alias("j"), F.lit(1.0).alias("v"))
    b = spark.createDataFrame([(0, 0, 2.0), (0, 1, 3.0), (5, 0, 1.0)], "j long, k long, v double")
    got = matmul(a, b).groupBy("k").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
    rows = {r.k: (r.s, r.n) for r in got.collect()}
    n_hot = 10000
    n5 = sum(1 for i in range(30000) if i % 3 and i % 997 + 1 == 5)
    assert rows[1] == (3.0 * n_hot, n_hot) and rows[0] == (2.0 * n_hot + n5, n_hot + n5)


def test_word_count_and_secondary_sort_with_a_hot_value(spark):
    lines = spark.range(20000).select(F.when(F.col("id") % 3 == 0, F.lit("the the")).otherwise(
        F.concat(F.lit("w"), (F.col("id") % 50).cast("string"))).alias("line"))
    counts = {r.word: r["count"] for r in word_count(lines, "line").collect()}
    assert counts["the"] == 2 * len(range(0, 20000, 3))
    readings = spark.range(20000).select(F.when(F.col("id") % 3 == 0, F.lit("2020-01")).otherwise(
        F.lit("2020-02")).alias("k"), (F.col("id") % 7).cast("int").alias("v"))
    out = {r.key: r["values"] for r in secondary_sort(readings, F.col("k"), "v", "key", "values").collect()}
    assert out["2020-01"] == sorted(i % 7 for i in range(0, 20000, 3))


def test_salted_matrix_product_equals_the_plain_one(spark):
    a = skewed(spark, 6000).select(F.col("id").alias("i"), F.col("k").alias("j"), (F.col("t") - 50.0).alias("v"))
    b = spark.range(1000).select((F.col("id") % 20).alias("j"), (F.col("id") % 13).alias("k"),
                                 (F.col("id") % 5 - 2.0).alias("v"))
    plain = {(r.i, r.k): r.v for r in matmul(a, b).collect()}
    salted = {(r.i, r.k): r.v for r in matmul(a, b, salt=7).collect()}
    assert plain == salted and len(plain) > 1000
