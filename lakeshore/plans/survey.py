"""Workplace-survey reports over ``survey`` (27 text columns as answered)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.columns import to_int
from lakeshore.operators.relational import count_by, duplicate_report, nth_row, summarize_by
from lakeshore.sources.files import read_csv_by_name, split_delimited, write_csv
from lakeshore.tables import read_table

# The survey's columns in table order.
COLUMNS = ["timestamp", "age", "gender", "country", "state", "self_employed", "family_history",
           "treatment", "work_interfere", "no_employees", "remote_work", "tech_company", "benefits",
           "care_options", "wellness_program", "seek_help", "anonymity", "leave",
           "mental_health_consequence", "phys_health_consequence", "mental_health_interview",
           "phys_health_interview", "coworkers", "supervisor", "mental_vs_physical",
           "obs_consequence", "comments"]


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey")


def state_filter(spark: SparkSession, data_dir: str, state: str = "AL", out: str | None = None) -> DataFrame:
    """Answers from one state, exact match, repeats kept."""
    df = _survey(spark, data_dir).filter(F.col("state") == state)
    if out:
        write_csv(df, out, header=True)
    return df


def duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any survey row repeats exactly."""
    return duplicate_report(_survey(spark, data_dir))


def state_union_abroad(spark: SparkSession, data_dir: str, state: str = "AL",
                       home: str = "United States", out: str | None = None) -> DataFrame:
    """One state's rows followed by every row from outside ``home``, ordered by country."""
    df = _survey(spark, data_dir)
    both = df.filter(F.col("state") == state).union(df.filter(F.col("country") != home))
    # Order within a country is free; the extra keys let the range partitioner
    # split a country that holds most of the rows.
    ordered = both.orderBy("country", "timestamp", "age")
    if out:
        write_csv(ordered, out, header=True, single_file=True)
    return ordered


def treatment_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows per treatment answer."""
    df = count_by(_survey(spark, data_dir), "treatment", "count")
    if out:
        write_csv(df, out, header=True, single_file=True)
    return df


def treatment_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per country and the share of them who answered Yes to treatment."""
    number = F.count(F.lit(1))
    return _survey(spark, data_dir).groupBy("country").agg(
        number.alias("n_respondents"), (F.count_if(F.col("treatment") == "Yes") / number).alias("yes_share"))


# Questions whose answers may go together with treatment: all but free text and the time of answering.
QUESTIONS = [c for c in COLUMNS if c not in ("timestamp", "age", "comments", "treatment")]


def treatment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions by the strength of association (Cramer's V) of their answers with treatment.

    One pass counts every question's answers by treatment; all that follows works on those counts.
    """
    answers = F.array(*(F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in QUESTIONS))
    cells = _survey(spark, data_dir).select("treatment", F.inline(answers)).groupBy("question", "answer", "treatment").count()

    def total(*keys: str):
        return F.sum("count").over(Window.partitionBy("question", *keys))

    # The squared deviations of all cells, empty ones too, add up to n * (sum of count^2 / (row * column) - 1).
    part = F.col("count") * F.col("count") / (total("answer") * total("treatment"))
    per = cells.select("*", part.alias("part"), total().alias("n")).groupBy("question", "n").agg(
        F.sum("part").alias("parts"), F.count_distinct(F.struct("answer")).alias("a"), F.count_distinct(F.struct("treatment")).alias("t"))
    degrees = (F.col("a") - 1) * (F.col("t") - 1)
    chi_squared = F.when(degrees == 0, 0.0).otherwise(F.greatest(F.col("n") * (F.col("parts") - 1), F.lit(0.0)))
    return per.select("question", chi_squared.alias("chi_squared"), degrees.alias("degrees"), F.when(
        degrees > 0, F.sqrt(chi_squared / (F.col("n") * F.least(F.col("a") - 1, F.col("t") - 1)))).alias("cramers_v")).orderBy(
            F.desc_nulls_last("cramers_v"), "question")


def keyed_self_join(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Two column projections joined back on (timestamp, age, state).

    A key held by n rows yields n x n rows; NULL keys never join.
    """
    df = _survey(spark, data_dir)
    keys = ["timestamp", "age", "state"]
    left = df.select(*keys, "treatment", "work_interfere", "no_employees")
    right = df.select(*keys, "wellness_program", "seek_help", "anonymity")
    joined = left.join(right, keys, "inner")
    if out:
        write_csv(joined, out, header=True)
    return joined


def age_summary_by_treatment(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Row count and min, max and mean age per treatment, ages parsed leniently."""
    df = _survey(spark, data_dir).withColumn("_age", to_int("age"))
    out_df = summarize_by(df, "treatment", "_age", "age", "n_rows")
    if out:
        write_csv(out_df, out, header=True, single_file=True)
    return out_df


def nth(spark: SparkSession, data_dir: str, n: int = 13) -> DataFrame:
    """The ``n``-th row ordered by every column in table order, NULLs first."""
    return nth_row(_survey(spark, data_dir), n, [F.asc_nulls_first(c) for c in COLUMNS])


def parse_raw_lines(lines: DataFrame, header: str, value: str = "value") -> DataFrame:
    """Parse raw survey CSV lines by hand into the 27 text columns.

    Lines equal to the header are dropped, double quotes deleted and the rest
    split on every comma: extra fields are lost, missing ones are NULL.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS])
    rows = lines.filter(F.col(value) != header).select(F.translate(value, '"', "").alias("value"))
    return split_delimited(rows, schema, sep=",")


def load_exports(spark: SparkSession, path: str) -> DataFrame:
    """All survey CSV exports of a folder as one table of text columns, each value under
    the name that its own file's header gives it."""
    return read_csv_by_name(spark, path, COLUMNS)


ALL_ROWS_SQL = "SELECT * FROM survey"

STATE_FILTER_SQL = "SELECT * FROM survey WHERE state = 'AL'"

DUPLICATES_SQL = """
SELECT COUNT(*) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM survey)) AS n_distinct,
       COUNT(*) > (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM survey)) AS has_duplicates FROM survey
"""

STATE_UNION_ABROAD_SQL = """
SELECT * FROM survey WHERE state = 'AL'
UNION ALL SELECT * FROM survey WHERE country <> 'United States'
"""

TREATMENT_COUNTS_SQL = "SELECT treatment, COUNT(*) AS count FROM survey GROUP BY treatment"

KEYED_SELF_JOIN_SQL = """
SELECT l.timestamp, l.age, l.state, l.treatment, l.work_interfere, l.no_employees,
       r.wellness_program, r.seek_help, r.anonymity
FROM survey l JOIN survey r ON l.timestamp = r.timestamp AND l.age = r.age AND l.state = r.state
"""

AGE_SUMMARY_SQL = """
WITH t AS (SELECT treatment,
  CASE WHEN regexp_full_match(trim(age, ' \t\n\r'), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(age, ' \t\n\r') AS INTEGER) END AS a FROM survey)
SELECT treatment, COUNT(*) AS n_rows, MIN(a) AS min_age, MAX(a) AS max_age, AVG(a) AS mean_age
FROM t GROUP BY treatment
"""

NTH_ROW_SQL = "SELECT * FROM survey ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in COLUMNS) + \
    " LIMIT 1 OFFSET 12"

TREATMENT_SHARE_SQL = """
SELECT country, COUNT(*) AS n_respondents, COUNT(*) FILTER (treatment = 'Yes') / COUNT(*) AS yes_share
FROM survey GROUP BY country
"""

TREATMENT_DRIVERS_SQL = f"""
WITH answers AS (UNPIVOT (SELECT treatment AS sought, {", ".join(QUESTIONS)} FROM survey)
                 ON {", ".join(QUESTIONS)} INTO NAME question VALUE answer),
r AS (SELECT question, answer, COUNT(*) AS r FROM answers GROUP BY ALL),
c AS (SELECT question, sought, COUNT(*) AS c FROM answers GROUP BY ALL),
o AS (SELECT question, answer, sought, COUNT(*) AS o FROM answers GROUP BY ALL),
cells AS (SELECT question, answer, sought, COALESCE(o, 0) AS o, r * c / (SELECT COUNT(*) FROM survey) AS e
          FROM r JOIN c USING (question) LEFT JOIN o USING (question, answer, sought)),
sums AS (SELECT question, SUM((o - e) * (o - e) / e) AS x, COUNT(DISTINCT answer) - 1 AS a, COUNT(DISTINCT sought) - 1 AS t
         FROM cells GROUP BY question)
SELECT question, x AS chi_squared, a * t AS degrees,
       CASE WHEN a * t > 0 THEN sqrt(x / ((SELECT COUNT(*) FROM survey) * least(a, t))) END AS cramers_v
FROM sums ORDER BY cramers_v DESC NULLS LAST, question
"""
