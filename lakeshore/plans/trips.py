"""Bike-share trip reports over ``trips``.

Trips carry text dates ``M/D/YYYY H:MM``. Exact repeats are removed where a
job counts trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.relational import count_by, secondary_sort, summarize_by
from lakeshore.session import work_dir
from lakeshore.sources.catalog import save_table
from lakeshore.sources.files import read_csv_typed, write_parquet
from lakeshore.streaming.batches import read_totals, running_counts, stream_files
from lakeshore.tables import read_table

# Month, day and year of an ``M/D/YYYY H:MM`` date.
_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})"


def date_part(date: Column | str, part: str) -> Column:
    """``month``, ``day`` or ``year`` of an ``M/D/YYYY`` text date, as an integer."""
    idx = {"month": 1, "day": 2, "year": 3}[part]
    c = F.col(date) if isinstance(date, str) else date
    return F.regexp_extract(c, _DATE, idx).try_cast("int")


def year_month(date: Column | str) -> Column:
    """``YYYY-MM`` of an ``M/D/YYYY H:MM`` text date."""
    return F.format_string("%04d-%02d", date_part(date, "year"), date_part(date, "month"))


def distinct_trips(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct trips, projected to ``columns``.

    Rows sharing a ``trip_id`` are exact copies, so de-duplicating on the id
    over the needed columns equals removing exact repeats, while the shuffle
    carries only those columns; copies collapse inside each task first.
    """
    return read_table(spark, data_dir, "trips").select("trip_id", *columns).dropDuplicates(["trip_id"])


def start_hour(date: Column | str) -> Column:
    """Hour (0-23) of an ``M/D/YYYY H:MM`` text date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.regexp_extract(c, r" (\d{1,2}):\d{2}\z", 1).try_cast("int")


def trip_time(date: Column | str) -> Column:
    """An ``M/D/YYYY H:MM`` text date as a time without a zone; NULL where it can't be read."""
    c = F.col(date) if isinstance(date, str) else date
    month, day, year, hour, minute = (
        F.regexp_extract(c, _DATE + r" (\d{1,2}):(\d{2})\z", i).try_cast("int") for i in range(1, 6))
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and their difference per station and day of distinct trips.

    An end without a terminal or a readable date drops out alone; the trip's other end counts.
    """
    df = distinct_trips(spark, data_dir, ["start_terminal", "start_date", "end_terminal", "end_date"])
    ends = [F.struct(F.col(f"{end}_terminal").alias("station_id"), trip_time(f"{end}_date").cast("date").alias("day"),
                     F.lit(out).alias("departures"), F.lit(1 - out).alias("arrivals"))
            for end, out in (("start", 1), ("end", 0))]
    flow = df.select(F.inline(F.array(*ends))).dropna().groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    return flow.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start at another terminal than the bike's previous trip ended at, so
    that somebody moved the bike in between, with the minutes that it was idle."""
    df = distinct_trips(spark, data_dir, ["bike_no", "start_date", "start_terminal", "end_date", "end_terminal"])
    timed = df.select("trip_id", "bike_no", "start_terminal", "end_terminal", trip_time("start_date").alias("started"),
                      trip_time("end_date").alias("ended")).where("started is not null")
    before = F.lag(F.struct("trip_id", "end_terminal", "ended")).over(
        Window.partitionBy("bike_no").orderBy("started", "trip_id"))
    return timed.withColumn("before", before).where("before.end_terminal <> start_terminal").select(
        "trip_id", "bike_no", F.col("before.trip_id").alias("previous_trip_id"),
        F.col("before.end_terminal").alias("moved_from"), F.col("start_terminal").alias("moved_to"),
        F.expr("cast(cast(started - before.ended as interval minute) as bigint)").alias("idle_minutes"))


TRIP_SCHEMA = """trip_id bigint, duration int, start_date string, start_station string, start_terminal bigint,
end_date string, end_station string, end_terminal bigint, bike_no int, subscriber_type string, zip_code string"""


def hourly_demand(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
                  files_per_batch: int = 1000) -> DataFrame:
    """Departures per station and clock hour, from Parquet files of trips arriving in a folder.

    Reads what has arrived since the last run with the same ``out`` and ``checkpoint``
    and returns the totals of all runs. Trips may arrive repeated, late and in any
    order. Those without a start terminal or a readable start date are left out. For a
    board that stays up to date, start ``running_counts`` over ``departures`` with an
    interval.
    """
    base = work_dir(spark, "hourly-demand")
    out, checkpoint = out or f"{base}/out", checkpoint or f"{base}/checkpoint"
    stream = departures(stream_files(spark, folder, TRIP_SCHEMA, "parquet", files_per_batch))
    running_counts(stream, ["station_id", "hour"], "trip_id", out, checkpoint).awaitTermination()
    totals = read_totals(spark, out, ["station_id", "hour"])
    return totals.select("station_id", "hour", F.col("total").alias("departures"))


def departures(trips: DataFrame) -> DataFrame:
    """``trip_id``, ``station_id`` and ``hour`` of every trip whose start is known."""
    started = trip_time("start_date")
    hour = F.make_timestamp_ntz(F.year(started), F.month(started), F.day(started), F.hour(started), F.lit(0), F.lit(0))
    return trips.select("trip_id", F.col("start_terminal").alias("station_id"), hour.alias("hour")).dropna()


HOURLY_DEMAND_SQL = """
SELECT start_terminal AS station_id, date_trunc('hour', strptime(start_date, '%-m/%-d/%Y %-H:%M')) AS hour,
       COUNT(DISTINCT trip_id) AS departures
FROM trips WHERE start_terminal IS NOT NULL AND TRY_STRPTIME(start_date, '%-m/%-d/%Y %-H:%M') IS NOT NULL GROUP BY ALL
"""


def hourly_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per start hour of day and subscriber type."""
    df = distinct_trips(spark, data_dir, ["start_date", "subscriber_type"])
    return count_by(df.withColumn("hour", start_hour("start_date")), ["hour", "subscriber_type"], "trips")


def deduplicated(spark: SparkSession, data_dir: str, out: str | None = None,
                 name: str | None = None) -> DataFrame:
    """One row per distinct trips row (all 11 columns compared, NULLs equal).

    With ``name`` the rows are stored as a catalog table (at ``out`` when
    given); with only ``out`` as a Parquet folder.
    """
    df = read_table(spark, data_dir, "trips").distinct()
    if name:
        save_table(df, name, out)
    elif out:
        write_parquet(df, out)
    return df


def duration_summary_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and minimum, maximum and mean duration per start terminal."""
    df = distinct_trips(spark, data_dir, ["start_terminal", "duration"])
    return summarize_by(df, "start_terminal", "duration", "duration", "n_trips")


def monthly_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per calendar month and subscriber type."""
    df = distinct_trips(spark, data_dir, ["start_date", "subscriber_type"])
    return count_by(df.withColumn("year_month", year_month("start_date")),
                    ["year_month", "subscriber_type"], "trips")


def total_sort(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every trip, repeats kept, ordered by duration then trip id.

    The sort range-partitions the rows, so part files written in order hold
    the rows in order.
    """
    df = read_table(spark, data_dir, "trips").orderBy("duration", "trip_id")
    if out:
        df.write.mode("overwrite").parquet(out)
    return df


# Declared schema of trip CSV files, applied by position.
TRIP_CSV_SCHEMA = ("trip_id bigint, duration int, start_date string, start_station string, start_terminal bigint, "
                   "end_date string, end_station string, end_terminal bigint, bike_no int, "
                   "subscriber_type string, zip_code int")


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Trip CSV files (header line, RFC 4180 quoting) read with the declared schema.

    Empty cells and cells that do not parse as their column's type are NULL;
    the rest of such a row is kept. Quoted cells may hold line breaks.
    """
    return read_csv_typed(spark, path, TRIP_CSV_SCHEMA, header=True, multi_line=True)


def monthly_sorted(readings: DataFrame, year: str = "year", month: str = "month", value: str = "value",
                   out: str | None = None) -> DataFrame:
    """Secondary sort: per ``YYYY-MM`` key, every value ascending; keys ascending.

    With ``out``, writes ``key<TAB>v1,v2,...`` text lines.
    """
    key = F.format_string("%04d-%02d", F.col(year).cast("int"), F.col(month).cast("int"))
    df = secondary_sort(readings, key, value, "year_month", "durations")
    if out:
        df.select(F.concat_ws("\t", "year_month", F.array_join(F.transform("durations", lambda x: x.cast("string")), ",")).alias("value")) \
            .write.mode("overwrite").text(out)
    return df


TRIPS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM trips"

DURATION_SUMMARY_SQL = """
SELECT start_terminal, COUNT(*) AS n_trips, MIN(duration) AS min_duration, MAX(duration) AS max_duration,
       AVG(duration) AS mean_duration FROM (SELECT DISTINCT * FROM trips) GROUP BY start_terminal
"""

MONTHLY_BY_SUBSCRIBER_SQL = """
SELECT printf('%04d-%02d', CAST(regexp_extract(start_date, '^(\\d{1,2})/(\\d{1,2})/(\\d{4})', 3) AS INT),
              CAST(regexp_extract(start_date, '^(\\d{1,2})/(\\d{1,2})/(\\d{4})', 1) AS INT)) AS year_month,
       subscriber_type, COUNT(*) AS trips
FROM (SELECT DISTINCT * FROM trips) GROUP BY 1, 2
"""

HOURLY_BY_SUBSCRIBER_SQL = r"""
SELECT TRY_CAST(NULLIF(regexp_extract(start_date, ' (\d{1,2}):\d{2}$', 1), '') AS INTEGER) AS hour,
       subscriber_type, COUNT(*) AS trips
FROM (SELECT DISTINCT * FROM trips) GROUP BY 1, 2
"""

TOTAL_SORT_SQL = "SELECT * FROM trips ORDER BY duration, trip_id"

DAILY_NET_FLOW_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
ends AS (SELECT start_terminal AS station_id, CAST(try_strptime(start_date, '%m/%d/%Y %H:%M') AS DATE) AS day, 1 AS d, 0 AS a FROM t
         UNION ALL SELECT end_terminal, CAST(try_strptime(end_date, '%m/%d/%Y %H:%M') AS DATE), 0, 1 FROM t)
SELECT station_id, day, CAST(SUM(d) AS BIGINT) AS departures, CAST(SUM(a) AS BIGINT) AS arrivals,
       CAST(SUM(a) - SUM(d) AS BIGINT) AS net_flow
FROM ends WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""

BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT *, try_strptime(start_date, '%m/%d/%Y %H:%M') AS started,
                  try_strptime(end_date, '%m/%d/%Y %H:%M') AS ended FROM trips),
chain AS (SELECT *, lag(trip_id) OVER w AS previous_trip_id, lag(end_terminal) OVER w AS moved_from, lag(ended) OVER w AS stopped
          FROM t WHERE started IS NOT NULL WINDOW w AS (PARTITION BY bike_no ORDER BY started, trip_id))
SELECT trip_id, bike_no, previous_trip_id, moved_from, start_terminal AS moved_to,
       date_diff('minute', stopped, started) AS idle_minutes
FROM chain WHERE moved_from <> start_terminal
"""
