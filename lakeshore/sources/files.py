"""File sources and sinks: lines, delimited text, CSV, JSON and pair text.

Writers take an output folder and replace it (``overwrite``); each task writes
its own part file, so writes are parallel unless a single file is requested.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator between the items of a list column in delimited text output.
ITEM_SEP = "\x02"
# Text written for a NULL value in delimited text output.
NULL_TEXT = "\\N"
# A code point that Unicode keeps from ever being a character, so no text holds it.
NO_CHARACTER = "\uffff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file or of every file in a folder."""
    return spark.read.text(path)


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV with a header line; every column is read as text.

    Without ``multi_line``, cells may not hold line breaks, and large files are read in
    parallel parts.
    """
    return spark.read.options(header=True, inferSchema=False, multiLine=multi_line, escape='"').csv(path)


def read_csv_by_name(spark: SparkSession, path: str, columns: Sequence[str], width: int | None = None) -> DataFrame:
    """The named columns of CSV files that each have a header line and an order of their own.

    Every value goes to the column that its own file's header names, whatever the
    name's case. All columns are text; an empty or missing cell is empty text. Cells may
    hold line breaks, so each file is read by one task. ``width`` is the most columns
    that a file has, if some have more than the named ones.
    """
    cells = [f"c{i}" for i in range(width or len(columns))]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in cells)).options(multiLine=True, escape='"').csv(path)
            .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")))
    headers = rows.groupBy("file").agg(F.min_by(F.transform("cells", F.lower), "row").alias("header"), F.min("row").alias("header_row"))
    found = [F.coalesce(F.try_element_at("cells", F.array_position("header", name.lower()).cast("int")), F.lit("")).alias(name)
             for name in columns]
    return rows.join(headers, "file").where("row > header_row").select(*found)


def read_partition_bytes(spark: SparkSession) -> int:
    """The most bytes of files that one task reads, from ``spark.sql.files.maxPartitionBytes``."""
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)b?", spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def files_to_read_whole(spark: SparkSession, path: str, larger_than: int = 0) -> list[str]:
    """CSV files that cannot be cut at line ends: quoted cells may hold line breaks, or
    lines are blank or end in different ways. Only files of more than ``larger_than``
    bytes are read and listed.

    Quotes come in pairs, so a line break inside a cell leaves a line with an odd number.
    """
    ends_in_return = F.endswith("value", F.lit("\r"))
    line = F.regexp_replace("value", "\r$", "")
    odd = F.length(F.regexp_replace(line, '[^"]+', "")) % 2 == 1
    unclear = F.bool_or(odd | line.rlike("^[\\x00-\\x20]+$") | line.contains("\r")) | (F.bool_or(ends_in_return) & ~F.bool_and(ends_in_return))
    lines = spark.read.text(path, lineSep="\n").where(F.col("_metadata.file_size") > larger_than)
    files = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(unclear.alias("unclear"))
    return [row.file for row in files.where("unclear").collect()]


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   header: bool = True, multi_line: bool = False) -> DataFrame:
    """CSV read with a declared schema applied by position.

    With ``multi_line``, quoted cells may hold line breaks. A file that fits in one
    partition is then read by one task. Larger files are searched for such cells first,
    and those without any are read in parts. A quoted cell that is never closed runs on
    to the next quote. An empty cell is NULL; a cell that does not parse as its column's
    type becomes NULL and the rest of the row is kept.
    """
    def read(whole: bool) -> DataFrame:
        return (spark.read.schema(schema)
                .options(header=header, multiLine=whole, enforceSchema=True, mode="PERMISSIVE", escape='"',
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                .csv(path))

    if not multi_line:
        return read(False)
    size = read_partition_bytes(spark)
    whole = files_to_read_whole(spark, path, larger_than=size)
    in_parts = (F.col("_metadata.file_size") > size) & ~F.col("_metadata.file_path").isin(whole)
    return read(True).where(~in_parts).union(read(False).where(in_parts))


def split_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",",
                    item_sep: str = "|", value: str = "value", is_cut: str | None = None) -> DataFrame:
    """Split unquoted delimited lines into typed columns by position.

    Every separator splits (there is no quoting), extra fields are lost and
    missing ones are NULL. Integer cells that are not whole numbers become
    NULL; list columns are split on ``item_sep``. With ``is_cut``, a column of
    that name tells whether a line had extra fields.
    """
    from lakeshore.functions.columns import split_list, whole_number

    fields = split_list(F.col(value), sep)
    cols: list[Column] = []
    for i, field in enumerate(schema.fields):
        cell = F.get(fields, i)
        dt = field.dataType
        if isinstance(dt, T.ArrayType):
            c = split_list(cell, item_sep)
        elif isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            c = F.when(whole_number(cell), cell.try_cast(dt))
        elif isinstance(dt, T.StringType):
            c = cell
        else:
            c = cell.try_cast(dt)
        cols.append(c.alias(field.name))
    if is_cut:
        cols.append((F.size(fields) > len(schema.fields)).alias(is_cut))
    return lines.select(*cols)


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line, without the first line of every file and without
    blank lines, in one scan. Large files are still read in parallel parts."""
    return (spark.read.schema("value string")
            .options(header=True, enforceSchema=True, sep=NO_CHARACTER, quote="", escape=NO_CHARACTER, nullValue=NO_CHARACTER,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   item_sep: str = "|", header: bool = False, is_cut: str | None = None) -> DataFrame:
    """Read unquoted delimited text with a declared schema (see ``split_delimited``).

    With ``header``, the first line of every file is skipped, and so are blank lines.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    lines = read_data_lines(spark, path) if header else spark.read.text(path)
    return split_delimited(lines, schema, sep, item_sep, is_cut=is_cut)


def _as_text(c: Column, dt: T.DataType, item_sep: str, null_text: str) -> Column:
    if isinstance(dt, T.ArrayType):
        text = F.array_join(F.transform(c, lambda x: F.coalesce(x.cast("string"), F.lit(null_text))), item_sep)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(null_text))


def delimited_lines(df: DataFrame, sep: str = ",", item_sep: str = ITEM_SEP,
                    null_text: str = NULL_TEXT) -> DataFrame:
    """Render every row as one unquoted delimited line (column ``value``)."""
    parts = [_as_text(F.col(f"`{f.name}`"), f.dataType, item_sep, null_text) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", item_sep: str = ITEM_SEP,
                    null_text: str = NULL_TEXT) -> None:
    """Replace a folder with unquoted delimited lines, no header.

    List items are joined by ``item_sep`` (character code 2 by default) and
    NULL is written as ``\\N``.
    """
    delimited_lines(df, sep, item_sep, null_text).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Replace a folder with RFC 4180 CSV; one file only when asked for.

    A single file funnels the last stage through one task, so it is meant for
    small results.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .options(header=header, escape='"', quoteAll=False, emptyValue='""',
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Replace a folder with JSON lines, keeping maps, structs and lists."""
    df.write.mode("overwrite").json(path)


def write_pairs(df: DataFrame, path: str, style: str = "tab") -> None:
    """Replace a folder with key-value text lines.

    ``style`` is ``tab`` (``key<TAB>value``), ``paren`` (``(key,value)``) or
    ``comma`` (all columns joined by commas, e.g. ``i,k,value``). NULL is
    written as empty text.
    """
    cols = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
    if style == "tab":
        line = F.concat_ws("\t", *cols)
    elif style == "paren":
        line = F.concat(F.lit("("), F.concat_ws(",", *cols), F.lit(")"))
    elif style == "comma":
        line = F.concat_ws(",", *cols)
    else:
        raise ValueError(f"unknown pair style {style!r}")
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a folder with Parquet files."""
    df.write.mode("overwrite").parquet(path)
