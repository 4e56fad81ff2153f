"""Keyed employee store built from ``employee_writes``.

Every write gives all columns; the write with the latest ``written_at`` is the
current state of its key. Among different writes tied on ``written_at`` the
greatest, compared column by column in table order (NULLs lowest), wins, so
the result does not depend on the order in which writes arrive.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.relational import latest_by_key
from lakeshore.sources.checked import accepted, load_checked, read_lines_after_header, store_checked
from lakeshore.sources.keyed import merge_keyed_table, save_keyed_table, upsert, write_keyed
from lakeshore.tables import read_table

# Columns of an employee write, in table order.
WRITE_COLUMNS = ["employee_id", "department", "firstname", "lastname", "gender", "b_mon", "b_day",
                 "b_year", "years_with_company", "hiredate", "jobtitle", "salary", "managerid",
                 "written_at"]

# Columns of the current-state table.
STATE_COLUMNS = ["employee_id", "department", "lastname", "years_with_company", "hiredate",
                 "jobtitle", "salary", "managerid"]

COMPOUND_KEY = ["department", "lastname", "years_with_company"]


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_writes")


def current_writes(writes: DataFrame) -> DataFrame:
    """The latest write of every employee id (writes without an id are dropped)."""
    order = ["written_at"] + [c for c in WRITE_COLUMNS if c not in ("employee_id", "written_at")]
    keep = [c for c in WRITE_COLUMNS if c != "employee_id"]
    return latest_by_key(writes.filter(F.col("employee_id").isNotNull()), ["employee_id"], order, keep)


def merge_writes(state: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge new writes into a stored full-state table by employee id."""
    order = ["written_at"] + [c for c in WRITE_COLUMNS if c not in ("employee_id", "written_at")]
    return upsert(state.select(*WRITE_COLUMNS),
                  writes.filter(F.col("employee_id").isNotNull()).select(*WRITE_COLUMNS),
                  ["employee_id"], order)


# Order deciding the latest write: written_at, then the other columns in table order.
WRITE_ORDER = ["written_at"] + [c for c in WRITE_COLUMNS if c not in ("employee_id", "written_at")]


def store_state(spark: SparkSession, data_dir: str, name: str, buckets: int = 64,
                location: str | None = None) -> DataFrame:
    """Store the current writes as a catalog table bucketed by employee id."""
    state = current_writes(_writes(spark, data_dir)).select(*WRITE_COLUMNS)
    return save_keyed_table(state, name, ["employee_id"], buckets, location)


def merge_into_store(name: str, writes: DataFrame, new_name: str, buckets: int = 64,
                     location: str | None = None) -> DataFrame:
    """Merge new writes into a stored bucketed state table as ``new_name``.

    Only the new writes are shuffled; the stored table is joined bucket by
    bucket.
    """
    ok = writes.filter(F.col("employee_id").isNotNull()).select(*WRITE_COLUMNS)
    return merge_keyed_table(name, ok, ["employee_id"], WRITE_ORDER, new_name, buckets, location)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version of an employee, with the span of time in which it held.

    A write whose state columns equal those of the write before continues its version.
    """
    rest = [c for c in WRITE_COLUMNS if c not in ("employee_id", "written_at")]
    known = _writes(spark, data_dir).filter(F.col("employee_id").isNotNull())
    writes = latest_by_key(known, ["employee_id", "written_at"], rest, rest)
    by_time = Window.partitionBy("employee_id").orderBy("written_at")
    state = F.struct(*STATE_COLUMNS[1:])
    versions = writes.withColumn("_before", F.lag(state).over(by_time)).where(~F.col("_before").eqNullSafe(state))
    until = F.lead("written_at").over(by_time)
    return versions.select("employee_id", F.col("written_at").alias("valid_from"), until.alias("valid_to"),
                           until.isNull().alias("is_current"), *STATE_COLUMNS[1:])


def current_state(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per employee id with its current department, title, salary and so on.

    With ``out`` the full current writes are stored as the keyed table, so
    later writes can be merged into it with ``merge_writes``.
    """
    state = current_writes(_writes(spark, data_dir))
    if out:
        write_keyed(state.select(*WRITE_COLUMNS), out)
    return state.select(*STATE_COLUMNS)


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current employee with last name, job title and hire date."""
    return current_writes(_writes(spark, data_dir)).select("employee_id", "lastname", "jobtitle", "hiredate")


def salaries_for_title(spark: SparkSession, data_dir: str, title: str = "clerk") -> DataFrame:
    """Last names and salaries of current employees with exactly this job title."""
    cur = current_writes(_writes(spark, data_dir))
    return cur.filter(F.col("jobtitle") == title).select("lastname", "salary")


def hired_on(spark: SparkSession, data_dir: str, day: str = "2000-02-18") -> DataFrame:
    """Current employees hired on a given date."""
    cur = current_writes(_writes(spark, data_dir))
    when = datetime.date.fromisoformat(day)
    return cur.filter(F.col("hiredate") == F.lit(when)).select("lastname", "jobtitle", "salary")


def salary_equals(spark: SparkSession, data_dir: str, amount: int | str = 45000) -> DataFrame:
    """Current employees earning exactly ``amount`` (compared as a 38-digit decimal)."""
    cur = current_writes(_writes(spark, data_dir))
    target = F.lit(Decimal(str(amount))).cast("decimal(38,0)")
    return cur.filter(F.col("salary") == target).select("lastname", "salary", "managerid")


def lastname_prefix(spark: SparkSession, data_dir: str, prefix: str = "G") -> DataFrame:
    """Last names of current employees starting with ``prefix`` (case-sensitive)."""
    cur = current_writes(_writes(spark, data_dir))
    return cur.filter(F.col("lastname").startswith(prefix)).select("lastname")


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees per department (NULL department its own group), largest first."""
    cur = current_writes(_writes(spark, data_dir))
    return (cur.groupBy("department").agg(F.count(F.lit(1)).alias("employees"))
            .orderBy(F.desc("employees"), F.asc_nulls_last("department")))


def compound_key_table(writes: DataFrame) -> DataFrame:
    """Table keyed by (department, lastname, years_with_company).

    Writes with a NULL key part are rejected; per key the employee id of the
    latest write wins, ties to the greatest id.
    """
    ok = writes.filter(F.col("department").isNotNull() & F.col("lastname").isNotNull()
                       & F.col("years_with_company").isNotNull())
    return latest_by_key(ok, COMPOUND_KEY, ["written_at", "employee_id"], ["employee_id"])


def compound_key(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The compound-keyed employee table."""
    table = compound_key_table(_writes(spark, data_dir))
    if out:
        write_keyed(table, out)
    return table


def gender_key(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Personal data keyed by (gender, employee_id); an id written with two genders has two rows."""
    w = _writes(spark, data_dir).filter(F.col("gender").isNotNull() & F.col("employee_id").isNotNull())
    order = ["written_at"] + [c for c in WRITE_COLUMNS if c not in ("employee_id", "gender", "written_at")]
    keep = ["department", "firstname", "lastname", "b_mon", "b_day", "b_year"]
    table = latest_by_key(w, ["gender", "employee_id"], order, keep)
    if out:
        write_keyed(table, out)
    return table


def department_slice(spark: SparkSession, data_dir: str, department: str = "Engineering") -> DataFrame:
    """One department's rows of the compound-keyed table, by last name then tenure, descending.

    The department filter is on a grouping key, so Spark applies it before the
    reduction and reads only that department's writes.
    """
    table = compound_key_table(_writes(spark, data_dir))
    return (table.filter(F.col("department") == department)
            .orderBy(F.desc("lastname"), F.desc("years_with_company"))
            .select("department", "lastname", "years_with_company", "employee_id"))


# Columns of a bulk-loaded employee line, in file order.
LOAD_SCHEMA = ("employee_id bigint, department string, lastname string, years_with_company int, "
               "hiredate date, jobtitle string, salary decimal(38,0), managerid bigint")


def checked_load(spark: SparkSession, path: str, sep: str = "|", out: str | None = None) -> DataFrame:
    """Bulk-load delimited employee lines (first line of each file is the header).

    Returns the accepted rows. With ``out``, they are stored there beside the rejected
    lines with their reasons and a ``report`` of both counts (see ``store_checked``).
    """
    parsed = checked_load_parts(spark, path, sep)
    return store_checked(parsed, out) if out else accepted(parsed)


def checked_load_parts(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Every line parsed, with ``reason`` set on the rejected ones."""
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(LOAD_SCHEMA)
    return load_checked(read_lines_after_header(spark, path), schema, sep, required=["employee_id"])


_CURRENT_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY written_at DESC NULLS LAST,
     department DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST,
     gender DESC NULLS LAST, b_mon DESC NULLS LAST, b_day DESC NULLS LAST, b_year DESC NULLS LAST,
     years_with_company DESC NULLS LAST, hiredate DESC NULLS LAST, jobtitle DESC NULLS LAST,
     salary DESC NULLS LAST, managerid DESC NULLS LAST) AS rn
  FROM employee_writes WHERE employee_id IS NOT NULL) WHERE rn = 1
"""

CURRENT_STATE_SQL = f"""SELECT employee_id, department, lastname, years_with_company, hiredate,
  jobtitle, salary, managerid FROM ({_CURRENT_SQL})"""

LISTING_SQL = f"SELECT employee_id, lastname, jobtitle, hiredate FROM ({_CURRENT_SQL})"

CLERK_SALARIES_SQL = f"SELECT lastname, salary FROM ({_CURRENT_SQL}) WHERE jobtitle = 'clerk'"

HIRED_ON_SQL = f"SELECT lastname, jobtitle, salary FROM ({_CURRENT_SQL}) WHERE hiredate = DATE '2000-02-18'"

SALARY_EQUALS_SQL = f"SELECT lastname, salary, managerid FROM ({_CURRENT_SQL}) WHERE salary = 45000"

LASTNAME_PREFIX_SQL = f"SELECT lastname FROM ({_CURRENT_SQL}) WHERE starts_with(lastname, 'G')"

_COMPOUND_SQL = """
SELECT department, lastname, years_with_company, employee_id FROM (
  SELECT *, row_number() OVER (PARTITION BY department, lastname, years_with_company
     ORDER BY written_at DESC NULLS LAST, employee_id DESC NULLS LAST) AS rn
  FROM employee_writes
  WHERE department IS NOT NULL AND lastname IS NOT NULL AND years_with_company IS NOT NULL)
WHERE rn = 1
"""

COMPOUND_KEY_SQL = _COMPOUND_SQL

DEPARTMENT_SLICE_SQL = f"SELECT * FROM ({_COMPOUND_SQL}) WHERE department = 'Engineering'"

GENDER_KEY_SQL = """
SELECT gender, employee_id, department, firstname, lastname, b_mon, b_day, b_year FROM (
  SELECT *, row_number() OVER (PARTITION BY gender, employee_id ORDER BY written_at DESC NULLS LAST,
     department DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST,
     b_mon DESC NULLS LAST, b_day DESC NULLS LAST, b_year DESC NULLS LAST,
     years_with_company DESC NULLS LAST, hiredate DESC NULLS LAST, jobtitle DESC NULLS LAST,
     salary DESC NULLS LAST, managerid DESC NULLS LAST) AS rn
  FROM employee_writes WHERE gender IS NOT NULL AND employee_id IS NOT NULL) WHERE rn = 1
"""

DEPARTMENT_HEADCOUNT_SQL = f"SELECT department, COUNT(*) AS employees FROM ({_CURRENT_SQL}) GROUP BY department"

HISTORY_SQL = f"""
WITH writes AS (SELECT * FROM employee_writes WHERE employee_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY employee_id, written_at
                  ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in WRITE_COLUMNS[1:-1])}) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY written_at) AS place FROM writes),
versions AS (SELECT b.* FROM numbered b LEFT JOIN numbered a ON a.employee_id = b.employee_id AND a.place = b.place - 1
             WHERE a.place IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in STATE_COLUMNS[1:])})
SELECT employee_id, written_at AS valid_from, lead(written_at) OVER w AS valid_to, lead(written_at) OVER w IS NULL AS is_current,
       {", ".join(STATE_COLUMNS[1:])}
FROM versions WINDOW w AS (PARTITION BY employee_id ORDER BY written_at)
"""
