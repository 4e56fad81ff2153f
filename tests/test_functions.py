from pyspark.sql import functions as F

from lakeshore.functions import (join_fields, ratio, to_int,
                                 )


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_to_int_is_lenient(spark):
    df = spark.createDataFrame([("20",), ("40",), ("99999999999",), (" 31",), ("3.7",), ("",), ("NA",), ("-1500",)],
                               "s string")
    got = [r[0] for r in df.select(to_int("s")).collect()]
    assert got == [20, 40, None, 31, None, None, None, -1500]
    tail = spark.createDataFrame([("12\n",), ("7\n8",)], "s string").select(to_int("s", trim=False)).collect()
    assert [r[0] for r in tail] == [None, None]
    mean = df.limit(3).select(F.avg(to_int("s")), F.count(F.lit(1))).first()
    assert mean[0] == 30 and mean[1] == 3


def test_join_fields_null_gives_null(spark):
    df = spark.createDataFrame([(1.5, 2.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(join_fields(",", "a", "b")).collect()] == ["1.5,2.0", None]


def test_ratio_true_and_truncating(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (1, 0)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [3.5, -3.5, None]
    assert [r[0] for r in df.select(ratio("a", "b", integer=True)).collect()] == [3, -3, None]


def test_truncating_division_is_exact_beyond_doubles(spark):
    row = spark.sql("SELECT 9007199254740993L AS a, 1L AS b").select(ratio("a", "b", integer=True)).first()
    assert row[0] == 9007199254740993
