"""Numbering all rows of a table in a total order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root

#: Bits of ``monotonically_increasing_id`` that count within a partition.
ROW_BITS = 33


def numbered(rows: DataFrame, *order: Column | str, name: str = "place") -> DataFrame:
    """``rows`` with their position, from 0 and without gaps, in the given order.

    Rows are sorted by ranges of the order, and each range starts where those before
    it end; only one count for each partition reaches the driver. Rows equal in the
    order keep the order they were stored in, which also lets a range boundary fall
    between them, so that many equal rows spread over many tasks.
    """
    checkpoint_root(rows.sparkSession)
    stored = rows.withColumn("_stored", F.monotonically_increasing_id()).checkpoint()
    held = stored.orderBy(*order, "_stored").drop("_stored").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftrightunsigned("_at", ROW_BITS)
    sizes = held.groupBy(part.alias("_part")).count().orderBy("_part").toPandas()
    starts = sizes.assign(_start=np.cumsum(sizes["count"]) - sizes["count"])[["_part", "_start"]]
    starts = rows.sparkSession.createDataFrame(starts.astype("int64"), "_part long, _start long")
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return held.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(name, place).drop("_part", "_start", "_at")
