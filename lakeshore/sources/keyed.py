"""Keyed tables: one row per primary key, where the latest write wins.

A write replaces every non-key column, NULLs included. Reduction is
order-independent (a ``max`` over the ordering columns, ties broken column by
column), so replaying the same writes, or applying them in another order,
gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.relational import latest_by_key


def upsert(base: DataFrame | None, updates: DataFrame, keys: Sequence[str],
           order: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``base`` by key and keep the latest row per key.

    ``order`` lists the columns that decide which write is latest, compared in
    turn (NULLs lowest); the result keeps all columns of ``updates``.
    """
    rows = updates if base is None else base.unionByName(updates)
    keys = list(keys)
    keep = [c for c in updates.columns if c not in keys]
    return latest_by_key(rows, keys, order, keep).select(*updates.columns)


def write_keyed(df: DataFrame, path: str) -> None:
    """Store a keyed table as Parquet, replacing the folder."""
    df.write.mode("overwrite").parquet(path)


def save_keyed_table(df: DataFrame, name: str, keys: Sequence[str], buckets: int,
                     location: str | None = None) -> DataFrame:
    """Store a keyed table as a catalog table bucketed and sorted by its key.

    Later merges join new writes to it bucket by bucket, so the stored rows
    are never shuffled again.
    """
    w = df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).mode("errorifexists")
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def merged_rows(table: str, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows of a bucketed keyed table after merging ``updates`` (not yet stored).

    The writes are first reduced to one row per key (only they are shuffled),
    then full-outer-joined to the stored table on the key; per key the row
    that is greater in ``order`` and then in the other columns wins, exactly
    as ``upsert`` decides.
    """
    spark = updates.sparkSession
    base = spark.table(table)
    cols = base.columns
    keys = list(keys)
    rest = [c for c in cols if c not in keys]
    latest = upsert(None, updates.select(*cols), keys, order)
    rank = [*order, *[c for c in rest if c not in order]]
    sb = F.struct(*[F.col(f"b.{c}") for c in rank])
    su = F.struct(*[F.col(f"u.{c}") for c in rank])
    take_u = F.col("b._present").isNull() | (F.col("u._present").isNotNull() & (su > sb))
    joined = base.withColumn("_present", F.lit(True)).alias("b").join(
        latest.withColumn("_present", F.lit(True)).alias("u"), keys, "full_outer")
    return joined.select(*keys, *[F.when(take_u, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
                                  for c in rest]).select(*cols)


def merge_keyed_table(table: str, updates: DataFrame, keys: Sequence[str], order: Sequence[str],
                      new_name: str, buckets: int, location: str | None = None) -> DataFrame:
    """Merge new writes into a bucketed keyed table, storing the result as ``new_name``
    bucketed the same way (see ``merged_rows``)."""
    return save_keyed_table(merged_rows(table, updates, keys, order), new_name, keys, buckets, location)


def _sliced(df: DataFrame, keys: Sequence[str], slices: int) -> DataFrame:
    """``df`` with the partition columns of a sliced table: how many slices there are,
    and which one a key is in."""
    return df.withColumn("slices", F.lit(slices)).withColumn("slice", F.pmod(F.xxhash64(*keys), F.lit(slices)).cast("int"))


def save_slices(df: DataFrame, path: str, keys: Sequence[str], slices: int) -> None:
    """Store a keyed table in a new folder, cut into ``slices`` by a hash of its key, so
    that ``merge_slices`` can change it in place."""
    sliced = _sliced(df, keys, slices)
    sliced.repartition("slice").write.partitionBy("slices", "slice").parquet(path)


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a sliced table."""
    return spark.read.parquet(path).drop("slices", "slice")


def merge_slices(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> int:
    """Merge new writes into a sliced table; returns how many slices they touched.

    Only touched slices are read and written again, so a small batch costs as much as
    the slices it falls into. A merge that was cut short can be repeated: the latest
    write wins, however often it is merged.
    """
    stored = spark.read.parquet(path)
    slices = stored.select("slices").first()
    if slices is None:
        raise ValueError(f"{path} holds no rows, so its number of slices is unknown")
    new = _sliced(updates.select(*[c for c in stored.columns if c not in ("slices", "slice")]), keys, slices[0])
    touched = [row.slice for row in new.select("slice").distinct().collect()]
    if touched:
        old = stored.where(F.col("slice").isin(touched))
        merged = upsert(old, new, [*keys, "slices", "slice"], order)
        merged.repartition("slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "slices", "slice").parquet(path)
    return len(touched)
