"""Jobs that write their results: formats, single files, order and merges."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import employees, olympic, stations, survey, trips


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def parts(folder, ext=""):
    return sorted(f for f in glob.glob(f"{folder}/part-*{ext}"))


def read_lines(folder):
    out = []
    for p in parts(folder):
        with open(p, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_delimited_output_without_header(spark, data, scratch):
    df = olympic.medals_by_country(spark, data, out=f"{scratch}/m")
    got = sorted(read_lines(f"{scratch}/m"))
    want = sorted(f"{r.country if r.country is not None else chr(92) + 'N'},"
                  f"{r.medals if r.medals is not None else chr(92) + 'N'}" for r in df.collect())
    assert got == want


def test_single_csv_file_with_header(spark, data, scratch):
    survey.treatment_counts(spark, data, out=f"{scratch}/t")
    files_ = parts(f"{scratch}/t", ".csv")
    assert len(files_) == 1
    with open(files_[0]) as fh:
        assert fh.readline().strip() == "treatment,count"
    stations.station_graph(spark, data, out=f"{scratch}/g")
    assert len(parts(f"{scratch}/g/vertices", ".csv")) == 1
    assert len(parts(f"{scratch}/g/edges", ".csv")) == 1
    edges = spark.read.options(header=True).csv(f"{scratch}/g/edges")
    assert "src" in edges.columns and "dst" in edges.columns
    assert edges.count() == spark.read.parquet(f"{data}/trips.parquet").distinct().count()


def test_csv_round_trip_keeps_commas_quotes_and_newlines(spark, data, scratch):
    df = survey.state_union_abroad(spark, data, out=f"{scratch}/u")
    back = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{scratch}/u")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_lines_keep_maps(spark, data, scratch):
    df = stations.shortest_paths(spark, data, out=f"{scratch}/sp")
    rows = [json.loads(ln) for ln in read_lines(f"{scratch}/sp")]
    got = {r["id"]: {int(k): v for k, v in r["distances"].items()} for r in rows}
    assert got == {r.id: dict(r.distances) for r in df.collect()}


def test_total_sort_order_survives_across_files(spark, data, scratch):
    trips.total_sort(spark, data, out=f"{scratch}/s")
    back = []
    for p in parts(f"{scratch}/s", ".parquet"):
        back.extend((r.duration, r.trip_id) for r in spark.read.parquet(p).collect())
    assert back == sorted(back) and len(back) == spark.read.parquet(f"{data}/trips.parquet").count()


def test_monthly_sorted_durations_text(spark, data, scratch):
    readings = spark.read.parquet(f"{data}/trips.parquet").select(
        trips.date_part("start_date", "year").alias("year"), trips.date_part("start_date", "month").alias("month"),
        F.col("duration").alias("value"))
    df = trips.monthly_sorted(readings, out=f"{scratch}/ms")
    got = sorted(read_lines(f"{scratch}/ms"))
    assert got == sorted(f"{r.year_month}\t{','.join(map(str, r.durations))}" for r in df.collect())


def test_deduplicated_trips_as_a_catalog_table(spark, data, scratch):
    import uuid

    name = f"trips_{uuid.uuid4().hex[:8]}"
    df = trips.deduplicated(spark, data, out=f"{scratch}/tt", name=name)
    assert spark.table(name).count() == df.count() == spark.read.parquet(f"{data}/trips.parquet").distinct().count()


def test_bucketed_store_merge_equals_a_full_upsert(spark, data, scratch):
    import uuid

    writes = spark.read.parquet(f"{data}/employee_writes.parquet")
    early = writes.filter(F.col("written_at") < F.lit("2020-07-01").cast("timestamp_ntz"))
    late = writes.filter(~(F.col("written_at") < F.lit("2020-07-01").cast("timestamp_ntz")))
    first, second = f"emp_{uuid.uuid4().hex[:8]}", f"emp_{uuid.uuid4().hex[:8]}"
    stored = employees.current_writes(early).select(*employees.WRITE_COLUMNS)
    from lakeshore.sources.keyed import save_keyed_table

    save_keyed_table(stored, first, ["employee_id"], 8, f"{scratch}/s1")
    merged = employees.merge_into_store(first, late.unionByName(early.limit(5)), second, 8, f"{scratch}/s2")
    want = employees.current_writes(writes).select(*employees.WRITE_COLUMNS)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))


def test_merge_shuffles_only_the_new_writes(spark, scratch):
    import uuid

    from lakeshore.sources.keyed import merged_rows, save_keyed_table

    name = f"kt_{uuid.uuid4().hex[:8]}"
    base = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("t"), F.lit("old").alias("v"))
    save_keyed_table(base, name, ["k"], 8, f"{scratch}/kt")
    upd = spark.range(40).select((F.col("id") * 3).alias("k"), F.lit(99).cast("long").alias("t"),
                                 F.lit("new").alias("v"))
    merged = merged_rows(name, upd, ["k"], ["t"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in plan.splitlines() if "FileScan" in ln][0]
    assert "Bucketed: true" in scan
    above_scan = plan.split(scan.strip())[0].splitlines()
    assert merged.filter("v = 'new'").count() == 40 and merged.count() == 5000
    assert sum("Exchange" in ln for ln in plan.splitlines()) >= 1
    assert not any("Exchange" in ln and "k#" in ln for ln in above_scan[-2:])


def test_command_line_runner_writes_a_job(spark, data, scratch):
    from lakeshore.__main__ import main

    main(["olympic.country_medals_by_year", data, "--out", f"{scratch}/cli", "country='India'"])
    got = sorted(read_lines(f"{scratch}/cli"))
    want = sorted(f"{r.year},{r.medals if r.medals is not None else chr(92) + 'N'}"
                  for r in olympic.country_medals_by_year(spark, data, country="India").collect())
    assert got == want
