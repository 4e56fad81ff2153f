import os
import uuid

import pytest
from pyspark.sql import types as T
from lakeshore.sources import checked, files, keyed
from lakeshore.sources.checked import read_lines_after_header
from lakeshore.sources.files import read_csv_typed

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_delimited_round_trip_with_lists_and_nulls(spark, scratch):
    df = spark.createDataFrame([("A, B", ["x", "y"], None)], "t string, g array<string>, n int")
    files.write_delimited(df, f"{scratch}/out")
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["A, B,x\x02y,\\N"]


def test_read_delimited_has_no_quoting(spark, scratch):
    with open(f"{scratch}/m.txt", "w") as fh:
        fh.write('1,Name, The (1990),Drama|War\n2,"Quoted",Comedy\nx,Short\n')
    rows = files.read_delimited(spark, f"{scratch}/m.txt", "id bigint, title string, genres array<string>").collect()
    assert [tuple(r) for r in rows] == [(1, "Name", [" The (1990)"]), (2, '"Quoted"', ["Comedy"]),
                                        (None, "Short", None)]


def test_typed_csv_turns_bad_cells_into_nulls(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as fh:
        fh.write('id,name,zip\n1,"Main St, A ",94107\n2,,nil\n3,x,94107-1234\n')
    rows = files.read_csv_typed(spark, f"{scratch}/t.csv", "id bigint, name string, zip int").collect()
    assert [tuple(r) for r in rows] == [(1, "Main St, A ", 94107), (2, None, None), (3, "x", None)]


def test_checked_load_sets_aside_bad_lines(spark, scratch):
    # Made-up employee lines for the test, with a header broken over two lines.
    lines = ["employee_id|department|lastname|years_with_company", "|hiredate|jobtitle|salary|managerid"]
    lines += [f"{i}|Sales|smith|{i}|2000-02-18|clerk|45000|1" for i in range(8)]
    lines += ["x|Sales|smith|1|2000-02-18|clerk|45000|1", "9|Sales|smith|1|2000-02-30|clerk||",
              "10|||||||", "11|Sales|smith|1|2000-02-18|clerk|" + "9" * 39 + "|1"]
    with open(f"{scratch}/e.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    schema = T._parse_datatype_string("employee_id bigint, department string, lastname string, "
                                      "years_with_company int, hiredate date, jobtitle string, "
                                      "salary decimal(38,0), managerid bigint")
    parsed = checked.load_checked(checked.read_lines_after_header(spark, f"{scratch}/e.txt"), schema,
                                  required=["employee_id"])
    ok = checked.accepted(parsed)
    assert ok.count() == 9
    assert ok.filter("employee_id = 10").first().department is None
    bad = {r.line: r.reason for r in checked.rejected(parsed).collect()}
    assert set(bad) == {"|hiredate|jobtitle|salary|managerid", lines[10], lines[11], lines[13]}
    report = checked.load_report(parsed).first()
    assert (report.accepted, report.rejected) == (9, 4)
    stored = checked.store_checked(parsed, f"{scratch}/out")
    assert stored.schema == ok.schema and stored.exceptAll(ok).isEmpty() and stored.count() == 9
    assert spark.read.parquet(f"{scratch}/out/report").first() == report
    kept = spark.read.parquet(f"{scratch}/out/lines").where("outcome = 'rejected'")
    assert {r.line: r.reason for r in kept.collect()} == bad


def test_delimited_lines_for_null_lists_and_items(spark):
    df = spark.createDataFrame([(None, None), (["a", None], "x")], "g array<string>, t string")
    got = [r.value for r in files.delimited_lines(df).collect()]
    assert got == ["\\N,\\N", "a\x02\\N,x"]


def test_typed_csv_reads_quoted_multiline_values(spark, scratch):
    with open(f"{scratch}/q.csv", "w") as fh:
        fh.write('id,comment\n1,"two\nlines, and ""quotes"""\n2,\n')
    rows = spark.read.options(header=True, multiLine=True, escape='"').schema("id int, comment string") \
        .csv(f"{scratch}/q.csv").collect()
    assert [tuple(r) for r in rows] == [(1, 'two\nlines, and "quotes"'), (2, None)]
    strings = files.read_csv_strings(spark, f"{scratch}/q.csv").collect()
    assert [tuple(r) for r in strings] == [("1", 'two\nlines, and "quotes"'), ("2", None)]


def test_checked_lines_arrive_whole(spark, scratch):
    # Invented lines, one with a control character and one blank.
    with open(f"{scratch}/lines.txt", "w") as file:
        file.write("id|name\n1|a\x01b\n\n2|c\n")
    assert [r.value for r in read_lines_after_header(spark, f"{scratch}/lines.txt").collect()] == ["1|a\x01b", "", "2|c"]


def test_typed_csv_keeps_quoted_line_breaks(spark, scratch):
    with open(f"{scratch}/rows.csv", "w") as file:
        file.write('id,name\n1,"a\nb"\n2,c\n')
    rows = read_csv_typed(spark, f"{scratch}/rows.csv", "id int, name string", multi_line=True).collect()
    assert [tuple(r) for r in rows] == [(1, "a\nb"), (2, "c")]


def test_exports_with_their_own_column_order_load_by_name(spark, scratch):
    # Invented answers with quotes, commas and a line break.
    texts = {"a": 'Name,Note,Age\n"Lee, A","says ""hi""\nthere",3\n,NA, 4 \n', "b": "age,extra,name,note\n5,x,Kim,\n", "c": "Note,Name,Age\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    rows = files.read_csv_by_name(spark, scratch, ["name", "age", "note"], width=4).collect()
    assert sorted(map(tuple, rows)) == [("", " 4 ", "NA"), ("Kim", "5", ""), ("Lee, A", "3", 'says "hi"\nthere')]


def test_pair_text_keeps_the_place_of_nulls(spark, scratch):
    files.write_pairs(spark.createDataFrame([(1, None, 3)], "a int, b int, c int"), f"{scratch}/p", "comma")
    assert [r.value for r in spark.read.text(f"{scratch}/p").collect()] == ["1,,3"]


def test_merge_rewrites_only_the_slices_it_touches(spark, scratch):
    def stored_files():
        return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
                for folder, _, names in os.walk(f"{scratch}/t") for name in names if name.endswith(".parquet")}

    base = spark.range(4000).selectExpr("id AS k", "1 AS t", "'old' AS v")
    keyed.save_slices(base, f"{scratch}/t", ["k"], 64)
    before = stored_files()
    updates = spark.createDataFrame([(k, 2, "new") for k in [5, 5, 4000, 17]] + [(9, 0, "stale")], "k long, t int, v string")
    for _ in range(2):
        touched = keyed.merge_slices(spark, f"{scratch}/t", updates, ["k"], ["t"])
        after = stored_files()
        assert touched <= 4 and len(after) == 64 and sum(after.get(path) == time for path, time in before.items()) == 64 - touched
        wanted = keyed.upsert(base, updates, ["k"], ["t"])
        assert keyed.read_slices(spark, f"{scratch}/t").exceptAll(wanted).isEmpty() and wanted.count() == 4001


def test_only_csv_files_with_line_breaks_in_cells_are_read_whole(spark, scratch):
    # Files made up for the test, some with unusual line ends.
    files_of = {"plain [1] a": '\n'.join(["id,name", *(f'{i},"a ""b"", {i}"' for i in range(2000))]), "broken": 'id,name\n1,"two\nlines"\nx, y \n',
                "windows": 'id,name\r\n7,w\r\n8,\r\n', "blank": 'id,name\n5,"a\rb"\n', "empty": ""}
    os.makedirs(f"{scratch}/rows")
    for name, text in files_of.items():
        with open(f"{scratch}/rows/{name}.csv", "w", newline="") as file:
            file.write(text)
    assert sorted(path.rpartition("/")[2] for path in files.files_to_read_whole(spark, f"{scratch}/rows")) == ["blank.csv", "broken.csv"]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        parts = read_csv_typed(spark, f"{scratch}/rows/plain*", "id int, name string", multi_line=True)
        assert parts.rdd.getNumPartitions() > 4
        rows = read_csv_typed(spark, f"{scratch}/rows", "id int, name string", multi_line=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(i, f'a "b", {i}') for i in range(2000)] + [(1, "two\nlines"), (None, " y "), (7, "w"), (8, None), (5, "a\rb")], key=str)


def test_csv_files_that_fit_in_one_partition_are_read_once(spark, scratch):
    # Rows made up for the test, some with a line break in a cell.
    rows = {"small": [(1, "a\nb"), (2, None)], "long": [(i, f"row {i}") for i in range(100, 400)],
            "long_broken": [(i, f"row\n{i}") for i in range(400, 700)]}

    def read(name, partition, group):
        size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", partition)
        spark.sparkContext.setJobGroup(group, "CSV files")
        try:
            found = read_csv_typed(spark, f"{scratch}/{name}", "id int, name string", multi_line=True)
            status = spark.sparkContext.statusTracker()
            stages = [s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
            tasks = sum(status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s))
            return sorted(map(tuple, found.collect())), tasks
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)

    for name, cells in rows.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("id,name\n" + "".join(f'{i},"{text}"\n' if text else f"{i},\n" for i, text in cells))
    want = sorted(row for cells in rows.values() for row in cells)
    assert read("*.csv", "128MB", "fit") == (want, 0)
    found, tasks = read("*.csv", "1k", "do not fit")
    assert found == want and tasks > 0
