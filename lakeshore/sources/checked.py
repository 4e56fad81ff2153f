"""Checked bulk load of delimited lines: well-formed lines become typed rows,
malformed ones are set aside with a reason, and neither stops the load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.columns import split_list


def read_lines_after_header(spark: SparkSession, path: str) -> DataFrame:
    """Lines (``value``) of text files, whole and with blank ones, the first line of each file dropped as its header.

    Rows of a scan are numbered in reading order, so a file's header is the
    lowest number in the block at its start, and large files still split
    across tasks.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    headers = lines.groupBy("_file").agg(F.min(F.when(F.col("_block") == 0, F.col("_row"))).alias("_row"))
    return lines.join(headers, ["_file", "_row"], "left_anti").select("value")


def _parse(cell: Column, dt: T.DataType) -> tuple[Column, Column]:
    """(typed value, is-valid) for one non-empty cell."""
    if isinstance(dt, (T.LongType, T.IntegerType)):
        v = F.when(cell.rlike(r"^[+-]?[0-9]+\z"), cell.try_cast(dt))
        return v, v.isNotNull()
    if isinstance(dt, T.DateType):
        v = F.to_date(F.try_to_timestamp(cell, F.lit("yyyy-MM-dd")))
        return v, v.isNotNull() & cell.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    if isinstance(dt, T.DecimalType):
        digits = dt.precision - dt.scale
        ok = cell.rlike(rf"^[+-]?[0-9]{{1,{digits}}}\z") if dt.scale == 0 else cell.try_cast(dt).isNotNull()
        return F.when(ok, cell.try_cast(dt)), ok
    return cell, F.lit(True)


def load_checked(lines: DataFrame, schema: T.StructType, sep: str = "|",
                 required: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Parse lines into ``schema`` columns plus ``reason`` (NULL when accepted).

    A line is accepted when it has exactly as many fields as the schema, every
    required field is present and every other field is empty or parses as its
    type. Empty text is NULL. Rejected lines keep their text in ``line``.
    """
    fields = split_list(F.col(value), sep)
    n = len(schema.fields)
    reasons: list[tuple[Column, str]] = [(F.size(fields) != n, f"expected {n} fields")]
    cols: list[Column] = []
    for i, f in enumerate(schema.fields):
        cell = F.get(fields, i)
        empty = cell.isNull() | (cell == "")
        v, ok = _parse(cell, f.dataType)
        if f.name in required:
            reasons.append((empty | ~ok, f"{f.name}: missing or not a valid {f.dataType.simpleString()}"))
        else:
            reasons.append((~empty & ~ok, f"{f.name}: not a valid {f.dataType.simpleString()}"))
        cols.append(F.when(~empty, v).cast(f.dataType).alias(f.name))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(reasons):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return lines.select(*cols, reason.alias("reason"), F.col(value).alias("line"))


def accepted(parsed: DataFrame) -> DataFrame:
    """The accepted rows of ``load_checked``, without the bookkeeping columns."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line")


def rejected(parsed: DataFrame) -> DataFrame:
    """The rejected lines of ``load_checked`` with their reasons."""
    return parsed.filter(F.col("reason").isNotNull()).select("line", "reason")


def load_report(parsed: DataFrame) -> DataFrame:
    """One row with the numbers of accepted and rejected lines."""
    return parsed.agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                      F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def store_checked(parsed: DataFrame, out: str) -> DataFrame:
    """Store parsed lines and return the accepted rows.

    The lines are parsed and written once, to ``<out>/lines``, where the folders
    ``outcome=accepted`` and ``outcome=rejected`` keep them apart. ``<out>/report`` gets
    the numbers of both, counted on the way.
    """
    counts = Observation()
    good = F.col("reason").isNull()
    (parsed.observe(counts, F.count_if(good).alias("accepted"), F.count_if(~good).alias("rejected"))
        .withColumn("line", F.when(~good, F.col("line")))
        .withColumn("outcome", F.when(good, "accepted").otherwise("rejected"))
        .write.partitionBy("outcome").parquet(f"{out}/lines"))
    spark = parsed.sparkSession
    spark.createDataFrame([(counts.get["accepted"], counts.get["rejected"])], "accepted bigint, rejected bigint").coalesce(1).write.parquet(f"{out}/report")
    return spark.read.schema(parsed.schema).parquet(f"{out}/lines/outcome=accepted").drop("reason", "line")
