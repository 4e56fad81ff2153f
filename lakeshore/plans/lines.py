"""Reports over ``text_lines`` (lines of prose, 150 to a file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.text import keywords, ranked_word_count, word_count
from lakeshore.session import unique_name, work_dir
from lakeshore.sources.catalog import save_table, table_stats
from lakeshore.sources.files import write_pairs
from lakeshore.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("line")


def words(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whitespace-token frequencies over all lines."""
    df = word_count(_lines(spark, data_dir), "line")
    if out:
        write_pairs(df, out, "tab")
    return df


def a_initial_words(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Frequencies of tokens starting with ``A`` or ``a``, the two cases apart."""
    df = word_count(_lines(spark, data_dir), "line", initials=["A", "a"])
    if out:
        write_pairs(df, out, "tab")
    return df


def ranked_z_words(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Normalised words starting with ``z``, ranked by count."""
    df = ranked_word_count(_lines(spark, data_dir), "line", "z")
    if out:
        write_pairs(df, out, "paren")
    return df


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best characterise each text file: frequent in it, rare in others."""
    return keywords(read_table(spark, data_dir, "text_lines").select("file_name", "line"), "file_name", "line", k)


def he_she_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines holding both `` he `` and `` she `` (case-sensitive).

    Substring tests are pushed to the Parquet scan as filters.
    """
    df = _lines(spark, data_dir).filter(F.col("line").contains(" she ") & F.col("line").contains(" he "))
    return df.agg(F.count("line").alias("matches"))


def line_table_statistics(spark: SparkSession, data_dir: str, name: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Store the lines as a catalog table and report its statistics.

    Returns ``num_files``, ``num_rows``, ``raw_data_size`` (UTF-8 bytes of
    the lines, NULL counting 0) and ``total_size`` (bytes of the data files),
    after recording table statistics in the catalog.
    """
    name = name or unique_name("lines")
    location = location or work_dir(spark, name)
    save_table(_lines(spark, data_dir), name, location)
    return table_stats(spark, name, "line")


WORD_COUNT_SQL = r"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word
"""

A_INITIAL_SQL = r"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
WHERE substr(word, 1, 1) IN ('A', 'a') GROUP BY word
"""

RANKED_Z_SQL = r"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(translate(line, ',.|():''?-!;', '')), '[ \t]')) AS word
  FROM text_lines) WHERE word <> '' AND starts_with(word, 'z') GROUP BY word
"""

FILE_KEYWORDS_SQL = r"""
WITH words AS (SELECT file_name, unnest(regexp_split_to_array(lower(translate(line, ',.|():''?-!;', '')), '[ \t]')) AS word FROM text_lines),
counts AS (SELECT file_name, word, COUNT(*) AS tf FROM words WHERE word <> '' GROUP BY ALL),
scored AS (SELECT *, round(tf * ln((SELECT COUNT(DISTINCT file_name) FROM counts) / COUNT(*) OVER (PARTITION BY word)), 6) AS score FROM counts)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank, word, tf, score
FROM scored QUALIFY rank <= 10
"""

HE_SHE_SQL = """
SELECT COUNT(line) AS matches FROM text_lines WHERE contains(line, ' she ') AND contains(line, ' he ')
"""

LINE_STATS_ROWS_SQL = """
SELECT COUNT(*) AS num_rows, CAST(COALESCE(SUM(octet_length(encode(line))), 0) AS BIGINT) AS raw_data_size
FROM text_lines
"""
