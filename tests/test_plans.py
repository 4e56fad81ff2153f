"""Named jobs compared with their reference SQL run by DuckDB on the same tables."""

import decimal
import math
import os

import duckdb
import pytest

from lakeshore.plans import cars, lines


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    return v


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def _folders():
    return ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=_folders())
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


def test_line_table_statistics_rows_and_raw_size(spark, tables):
    folder, con = tables
    r = lines.line_table_statistics(spark, folder).first()
    want = con.execute(lines.LINE_STATS_ROWS_SQL).fetchone()
    assert (r.num_rows, r.raw_data_size) == want and r.num_files >= 1 and r.total_size > 0


def test_price_summary_rows(spark, tables):
    folder, con = tables
    assert cars.price_regression_summary(spark, folder).first().n_rows == con.execute(
        cars.PRICE_SUMMARY_ROWS_SQL).fetchone()[0]
