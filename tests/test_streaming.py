import os
import random
import time
from collections import Counter
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeshore.plans import trips


def stage(folder, files):
    """Write one Parquet file per (name, lines) in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(files):
        t = pa.table({"line_id": pa.array(range(len(lines)), pa.int64()), "file_name": [name] * len(lines),
                      "written_at": pa.array([pd.Timestamp("2020-01-01") + pd.Timedelta(days=i)] * len(lines),
                                             pa.timestamp("us")),
                      "line": lines})
        path = f"{folder}/{i:05d}.parquet"
        pq.write_table(t, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def invented_trips(n, seed=3):
    rng = random.Random(seed)
    rows = [(i, f"{rng.randint(1, 2)}/{rng.randint(28, 30)}/2020 {rng.randint(8, 9)}:{rng.randint(0, 59):02d}", rng.choice([70, 70, 5, None])) for i in range(n)]
    rows[3] = (3, "soon", 70)
    return rows + rng.choices(rows, k=n // 3)


def plain_demand(rows):
    counts = Counter()
    for _, date, station in set(rows):
        try:
            counts[station, datetime.strptime(date, "%m/%d/%Y %H:%M").replace(minute=0)] += station is not None
        except ValueError:
            pass
    return {key: n for key, n in counts.items() if n}


def drop_trips(spark, folder, rows, files):
    table = spark.createDataFrame(rows, "trip_id long, start_date string, start_terminal long")
    table.repartition(files).write.mode("append").parquet(folder)


def test_station_demand_does_not_depend_on_order_batches_or_restarts(spark, scratch):
    rows = invented_trips(300)
    results = []
    for run, (per_batch, pauses) in enumerate([(100, [0, 400]), (1, [0, 400]), (2, [0, 90, 100, 400])]):
        shuffled = random.Random(run).sample(rows, len(rows))
        folder, out, checkpoint = (f"{scratch}/{run}/{name}" for name in ("in", "out", "checkpoint"))
        for start, end in zip(pauses, pauses[1:]):
            drop_trips(spark, folder, shuffled[start:end], 3)
            board = trips.hourly_demand(spark, folder, out, checkpoint, per_batch)
        results.append({(r.station_id, r.hour): r.departures for r in board.collect()})
    assert results == [plain_demand(rows)] * 3
