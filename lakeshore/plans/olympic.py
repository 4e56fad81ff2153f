"""Medal-table reports over ``olympic`` (one athlete's medals at one games).

Text matches are exact and case-sensitive; repeated rows each count; totals
are taken as recorded, not recomputed from gold, silver and bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.relational import distinct_by, sum_by
from lakeshore.sources.files import write_delimited
from lakeshore.tables import read_table


def _olympic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "olympic")


def _write(df: DataFrame, out: str | None) -> DataFrame:
    if out:
        write_delimited(df, out, sep=",")
    return df


def swimming_medals_by_country(spark: SparkSession, data_dir: str, sport: str = "Swimming",
                               out: str | None = None) -> DataFrame:
    """Total medals per country in one sport."""
    df = _olympic(spark, data_dir)
    return _write(sum_by(df, "country", "total", "medals", where=F.col("sport") == sport), out)


def country_medals_by_year(spark: SparkSession, data_dir: str, country: str = "India",
                           out: str | None = None) -> DataFrame:
    """Total medals of one country per games year."""
    df = _olympic(spark, data_dir)
    return _write(sum_by(df, "year", "total", "medals", where=F.col("country") == country), out)


def medals_by_country(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Total medals per country over all sports and games."""
    return _write(sum_by(_olympic(spark, data_dir), "country", "total", "medals"), out)


def golds_by_country(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Gold medals per country."""
    return _write(sum_by(_olympic(spark, data_dir), "country", "gold", "golds"), out)


def shooting_triples(spark: SparkSession, data_dir: str, sport: str = "Shooting",
                     out: str | None = None) -> DataFrame:
    """Distinct (country, year, total) combinations within one sport."""
    df = _olympic(spark, data_dir)
    return _write(distinct_by(df, ["country", "year", "total"], where=F.col("sport") == sport), out)


def medal_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Gold, silver, bronze and recorded total per country, ordered like a medal
    table: golds, then silvers, then bronzes, descending; then country."""
    df = _olympic(spark, data_dir).groupBy("country").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("gold", "silver", "bronze", "total")])
    ordered = df.orderBy(F.desc_nulls_last("gold"), F.desc_nulls_last("silver"), F.desc_nulls_last("bronze"),
                         F.asc_nulls_last("country"))
    return _write(ordered, out)


MEDAL_TABLE_SQL = """
SELECT country, CAST(SUM(gold) AS BIGINT) AS gold, CAST(SUM(silver) AS BIGINT) AS silver,
       CAST(SUM(bronze) AS BIGINT) AS bronze, CAST(SUM(total) AS BIGINT) AS total
FROM olympic GROUP BY country
"""

SWIMMING_MEDALS_BY_COUNTRY_SQL = """
SELECT country, CAST(SUM(total) AS BIGINT) AS medals
FROM olympic WHERE sport = 'Swimming' GROUP BY country
"""

INDIA_MEDALS_BY_YEAR_SQL = """
SELECT year, CAST(SUM(total) AS BIGINT) AS medals
FROM olympic WHERE country = 'India' GROUP BY year
"""

MEDALS_BY_COUNTRY_SQL = """
SELECT country, CAST(SUM(total) AS BIGINT) AS medals FROM olympic GROUP BY country
"""

GOLDS_BY_COUNTRY_SQL = """
SELECT country, CAST(SUM(gold) AS BIGINT) AS golds FROM olympic GROUP BY country
"""

SHOOTING_TRIPLES_SQL = """
SELECT DISTINCT country, year, total FROM olympic WHERE sport = 'Shooting'
"""
