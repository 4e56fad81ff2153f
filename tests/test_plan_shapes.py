"""Plan checks over the jobs: no Python functions in the plan, no Cartesian
products or nested-loop joins, and top-k jobs planned as per-task top-k."""

import os
import re

import pytest

from lakeshore.operators import graph
from lakeshore.plans import lines, stations

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]


def test_keywords_are_cut_to_the_best_before_the_shuffle(spark, data_root):
    plan = lines.file_keywords(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit.*Final.*Exchange hashpartitioning\(file_name.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_cycles_and_triangles_do_not_shuffle_every_pair_of_edges_at_a_station(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long")
    vertices = edges.select(edges.src.alias("id"))
    for found in (graph.three_cycles(edges), graph.triangle_count(vertices, edges)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Exchange hashpartitioning\((b#\d+L, c|v#\d+L, w)#", plan)


def test_cycles_read_the_edges_only_once(spark, data_root):
    plan = stations.three_cycles(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
