"""Relational building blocks: grouped sums, counts and summaries, top-k,
n-th row, secondary sort, duplicate reports and latest-write-wins reduction.

Every grouped operator here is a plain ``groupBy().agg()``, so Spark
aggregates partially inside each task before the shuffle: a key that holds a
large share of the rows reaches the exchange as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.numbering import numbered

#: Last row that ``nth_row`` finds by gathering all rows before it.
NEAR_TOP = 10_000


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def sum_by(df: DataFrame, keys: str | Sequence[str], value: str, alias: str,
           where: Column | None = None) -> DataFrame:
    """Sum of ``value`` per group (NULLs ignored; NULL when all are NULL).

    A NULL key forms its own group. Integer sums are 64-bit.
    """
    if where is not None:
        df = df.filter(where)
    total = F.sum(value)
    return df.groupBy(*_cols(keys)).agg(total.cast("bigint").alias(alias))


def count_by(df: DataFrame, keys: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(alias))


def summarize_by(df: DataFrame, keys: str | Sequence[str], value: Column | str, prefix: str,
                 count_alias: str) -> DataFrame:
    """Row count (all rows) plus minimum, maximum and mean of the non-NULL values."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*_cols(keys)).agg(
        F.count(F.lit(1)).alias(count_alias),
        F.min(v).alias(f"min_{prefix}"),
        F.max(v).alias(f"max_{prefix}"),
        F.avg(v.cast("double")).alias(f"mean_{prefix}"),
    )


def distinct_by(df: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct combinations of some columns; NULLs compare equal."""
    if where is not None:
        df = df.filter(where)
    return df.select(*columns).distinct()


def duplicate_report(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_distinct`` and ``has_duplicates``.

    Rows are compared on all columns, NULLs equal to each other.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                        F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("has_duplicates", F.col("n_rows") > F.col("n_distinct")))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order (planned as a per-task top-k)."""
    return df.orderBy(*order).limit(k)


def nth_row(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The ``n``-th row (1-based) in the given order; empty when there are fewer.

    Near the top, every task sends its first ``n`` rows. Further down, rows are sorted
    by ranges and only the ranges' sizes are gathered, so no task sees ``n`` rows.
    """
    if n < 1:
        raise ValueError("n counts from 1")
    if n <= NEAR_TOP:
        return df.orderBy(*order).offset(n - 1).limit(1)
    return numbered(df, *order, name="_place").where(F.col("_place") == n - 1).select(df.columns)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order``, compared column by column.

    NULLs are lowest. The reduction is a ``max`` over a struct, which Spark
    computes partially before the shuffle, so a hot key never gathers its rows
    in one task. ``keep`` lists the columns to return besides the keys.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._k{i}").alias(c) for i, c in enumerate(keep)])


def secondary_sort(df: DataFrame, key: Column, value: str, key_alias: str, values_alias: str) -> DataFrame:
    """Per key, every value in ascending order (duplicates kept); keys ascending.

    Values are first counted per (key, value) inside each task, so the shuffle
    and the final gathering carry distinct values with their multiplicity
    rather than every row; the list is expanded only at the end.
    """
    counted = (df.select(key.alias(key_alias), F.col(value).alias("_v"))
               .groupBy(key_alias, "_v").agg(F.count(F.lit(1)).alias("_n")))
    grouped = counted.groupBy(key_alias).agg(
        F.sort_array(F.collect_list(F.struct("_v", "_n"))).alias("_vn"))
    values = F.flatten(F.transform("_vn", lambda x: F.array_repeat(x["_v"], x["_n"].cast("int"))))
    return grouped.select(key_alias, values.alias(values_alias)).orderBy(key_alias)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column position, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def has_items(c: Column | str, items: Sequence[str], mode: str = "all") -> Column:
    """True when a list column holds all (or any) of the items, as whole items."""
    col = F.col(c) if isinstance(c, str) else c
    tests = [F.array_contains(col, i) for i in items]
    out = tests[0]
    for t in tests[1:]:
        out = (out & t) if mode == "all" else (out | t)
    return out
