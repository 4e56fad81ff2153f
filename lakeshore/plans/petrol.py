"""Fuel-distribution reports over a petrol table.

The petrol table has one row per delivery: ``distributer_id bigint,
distributer_name string, vol_in bigint, vol_out bigint, year int``.
Each job takes that table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.relational import sum_by, top_k
from lakeshore.sources.files import write_delimited


def _write(df: DataFrame, out: str | None) -> DataFrame:
    if out:
        write_delimited(df, out, sep=",")
    return df


def _totals(petrol: DataFrame, names: DataFrame | None) -> DataFrame:
    """Outgoing volume per name. With ``names``, volumes are summed per id before they are joined."""
    if names is not None:
        petrol = sum_by(petrol, "distributer_id", "vol_out", "vol_out").join(names, "distributer_id")
    return sum_by(petrol, "distributer_name", "vol_out", "total_vol_out")


def volume_by_distributor(petrol: DataFrame, out: str | None = None, names: DataFrame | None = None) -> DataFrame:
    """Total outgoing volume per distributor name; suppliers sharing a name are one group.

    Where ``petrol`` lacks the names, ``names`` gives the ``distributer_name`` of each ``distributer_id``.
    """
    return _write(_totals(petrol, names), out)


def top_distributors(petrol: DataFrame, k: int = 10, out: str | None = None,
                     names: DataFrame | None = None) -> DataFrame:
    """The ``k`` names with the largest total outgoing volume (NULL totals last, ties by name).

    ``names`` is as in ``volume_by_distributor``.
    """
    best = top_k(_totals(petrol, names), [F.desc_nulls_last("total_vol_out"), F.asc_nulls_last("distributer_name")], k)
    return _write(best, out)


def top_volume_out(petrol: DataFrame, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest outgoing volume; NULL volumes rank lowest."""
    rows = petrol.select("distributer_id", "vol_out")
    return _write(top_k(rows, [F.desc_nulls_last("vol_out"), F.asc_nulls_last("distributer_id")], k), out)


def bottom_volume_out(petrol: DataFrame, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` rows with the smallest outgoing volume; NULL volumes come first."""
    rows = petrol.select("distributer_id", "vol_out")
    return _write(top_k(rows, [F.asc_nulls_first("vol_out"), F.asc_nulls_last("distributer_id")], k), out)


def net_volume_above(petrol: DataFrame, threshold: int = 400, out: str | None = None) -> DataFrame:
    """Rows whose incoming minus outgoing volume is strictly above ``threshold``."""
    net = (F.col("vol_in") - F.col("vol_out")).cast("bigint")
    rows = petrol.select("distributer_name", F.col("year").cast("int").alias("year"), net.alias("net"))
    return _write(rows.filter(F.col("net") > F.lit(threshold)), out)
