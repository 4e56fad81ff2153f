"""Sparse matrix product over coordinate tables.

A matrix is a DataFrame of non-zero cells ``(row, col, v)``. The product joins
the cells of A and B on the shared index and sums the partial products per
output cell, so the work grows with the matching pairs of non-zero cells, not
with the matrix sizes. Missing cells are zero and zero results are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matmul(a: DataFrame, b: DataFrame, i: str = "i", j: str = "j", k: str = "k",
           v: str = "v", salt: int = 1) -> DataFrame:
    """``A (i, j, v) x B (j, k, v) -> (i, k, v)``; repeated cells add up.

    Adaptive execution splits a hot shared index ``j`` on its own. Where it is
    off, ``salt > 1`` spreads A's cells of every ``j`` over ``salt`` buckets
    (by a hash of ``i``) and copies B's cells into each bucket, so one hot
    column of A is joined by ``salt`` tasks; B grows ``salt``-fold, so salt
    the side whose rows per index are few.
    """
    left = a.select(F.col(i).alias("_i"), F.col(j).alias("_j"), F.col(v).cast("double").alias("_a"))
    right = b.select(F.col(j).alias("_j"), F.col(k).alias("_k"), F.col(v).cast("double").alias("_b"))
    # Repeated cells add up; summing them first keeps the join input small.
    left = left.groupBy("_i", "_j").agg(F.sum("_a").alias("_a"))
    right = right.groupBy("_j", "_k").agg(F.sum("_b").alias("_b"))
    on = ["_j"]
    if salt > 1:
        left = left.withColumn("_s", F.pmod(F.xxhash64("_i"), F.lit(salt)))
        right = right.withColumn("_s", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt - 1).cast("bigint"))))
        on = ["_j", "_s"]
    prod = (left.join(right, on)
            .groupBy("_i", "_k").agg(F.sum(F.col("_a") * F.col("_b")).alias(v)))
    return prod.filter(F.col(v) != 0).select(F.col("_i").alias(i), F.col("_k").alias(k), v)
