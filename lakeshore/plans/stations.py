"""Bike-share station graph: stations are vertices, trips are directed edges.

Edges are the distinct trips rows, from ``start_terminal`` to
``end_terminal``; parallel trips stay. Rows of ``trips`` that share a
``trip_id`` are exact copies, so edges are de-duplicated on ``trip_id`` over
the three columns the graph needs, which keeps the shuffle narrow.
Degree reports use the edges as they are; the algorithms first drop edges
whose ends are NULL or not stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import double_text, join_fields
from lakeshore.operators import graph
from lakeshore.sources.files import write_csv, write_json
from lakeshore.tables import read_table


def station_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station ids as vertices ``id``."""
    return read_table(spark, data_dir, "stations").select(F.col("station_id").alias("id")).distinct()


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge ``(trip_id, src, dst)`` per distinct trip."""
    t = read_table(spark, data_dir, "trips").select(
        "trip_id", F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst"))
    return t.dropDuplicates(["trip_id"])


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    v = station_vertices(spark, data_dir)
    return v, graph.valid_edges(v, trip_edges(spark, data_dir))


def _csv(df: DataFrame, out: str | None) -> DataFrame:
    if out:
        write_csv(df, out, header=True, single_file=True)
    return df


def station_graph(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Vertex table (distinct stations with ``coords`` text) and edge table of trips.

    With ``out``, writes ``out/vertices`` and ``out/edges``, each one CSV file
    with a header. Returns the vertex table.
    """
    v, e = graph.build_graph(read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "trips"),
                             "station_id", "start_terminal", "end_terminal")
    vertices = v.select("id", "name", join_fields(",", double_text("lat"), double_text("long")).alias("coords"),
                        "dockcount", "landmark", "installation")
    if out:
        write_csv(vertices, f"{out}/vertices", header=True, single_file=True)
        write_csv(e, f"{out}/edges", header=True, single_file=True)
    return vertices


def in_degrees(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trips arriving at each terminal, largest first."""
    return _csv(graph.in_degrees(trip_edges(spark, data_dir)), out)


def out_degrees(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trips leaving each terminal, largest first."""
    return _csv(graph.out_degrees(trip_edges(spark, data_dir)), out)


def degrees(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Arrivals plus departures per terminal, largest first."""
    return _csv(graph.degrees(trip_edges(spark, data_dir)), out)


def top_destinations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trip count per destination terminal, most popular first."""
    d = graph.in_degrees(trip_edges(spark, data_dir))
    return _csv(d.select(F.col("id").alias("dst"), F.col("in_degree").alias("count")).orderBy(F.desc("count")), out)


def sink_ratio(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Arrivals over departures per terminal having both, highest first."""
    return _csv(graph.sink_ratio(trip_edges(spark, data_dir)), out)


def busiest_routes(spark: SparkSession, data_dir: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` busiest (start, end) station pairs by distinct trips, ties by ids.

    Trips are counted per pair inside each task before the shuffle, and only
    ``k`` pairs per task reach the final merge.
    """
    pairs = graph.weighted_pairs(trip_edges(spark, data_dir).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()))
    best = (pairs.select(F.col("src").alias("start_terminal"), F.col("dst").alias("end_terminal"),
                         F.col("w").alias("trips"))
            .orderBy(F.desc("trips"), "start_terminal", "end_terminal").limit(k))
    return _csv(best, out)


def three_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed three-trip walks among stations with their multiplicity."""
    _, e = _graph(spark, data_dir)
    return graph.three_cycles(e)


def triangle_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Triangles through each station in the simple undirected trip graph."""
    v, e = _graph(spark, data_dir)
    return _csv(graph.triangle_count(v, e), out)


def shortest_paths(spark: SparkSession, data_dir: str, landmarks: Sequence[int] = (50, 76),
                   out: str | None = None) -> DataFrame:
    """Hops from every station to each landmark station, following trip direction."""
    v, e = _graph(spark, data_dir)
    df = graph.shortest_paths(v, e, landmarks)
    if out:
        write_json(df, out)
    return df


def pagerank(spark: SparkSession, data_dir: str, reset: float = 0.15, iterations: int = 3,
             out: str | None = None) -> DataFrame:
    """Fixed-iteration PageRank of stations over the trip multigraph."""
    v, e = _graph(spark, data_dir)
    return _csv(graph.pagerank(v, e, reset, iterations), out)


def label_propagation(spark: SparkSession, data_dir: str, rounds: int = 5, out: str | None = None) -> DataFrame:
    """Station communities from synchronous label propagation."""
    v, e = _graph(spark, data_dir)
    return _csv(graph.label_propagation(v, e, rounds), out)


def bfs_paths(spark: SparkSession, data_dir: str, source: int = 50, target: int = 76, max_length: int = 3,
              out: str | None = None) -> DataFrame:
    """All shortest trip paths from one station to another, up to ``max_length`` hops."""
    v, e = _graph(spark, data_dir)
    df = graph.bfs_paths(v, e, source, target, max_length, edge_id="trip_id")
    df = df.select("vertices", F.col("edge_ids").alias("trip_ids"))
    if out:
        write_json(df, out)
    return df


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of stations (trip direction ignored): each station's
    group, named by its smallest id, and the group's size."""
    v, e = _graph(spark, data_dir)
    return graph.component_sizes(v, e)


def spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A breadth-first spanning tree over each connected group of stations."""
    v, e = _graph(spark, data_dir)
    return graph.spanning_forest(v, e)


_EDGES = "(SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst FROM trips)"
_VALID = f"""(SELECT * FROM {_EDGES} e WHERE src IN (SELECT station_id FROM stations)
              AND dst IN (SELECT station_id FROM stations))"""

STATION_GRAPH_SQL = """
SELECT station_id AS id, name, CAST(lat AS VARCHAR) || ',' || CAST(long AS VARCHAR) AS coords,
       dockcount, landmark, installation FROM (SELECT DISTINCT * FROM stations)
"""
IN_DEGREES_SQL = f"SELECT dst AS id, COUNT(*) AS in_degree FROM {_EDGES} GROUP BY dst"
OUT_DEGREES_SQL = f"SELECT src AS id, COUNT(*) AS out_degree FROM {_EDGES} GROUP BY src"
DEGREES_SQL = f"""SELECT id, COUNT(*) AS degree FROM (SELECT src AS id FROM {_EDGES}
                  UNION ALL SELECT dst FROM {_EDGES}) GROUP BY id"""
TOP_DESTINATIONS_SQL = f"SELECT dst, COUNT(*) AS count FROM {_EDGES} GROUP BY dst"
SINK_RATIO_SQL = f"""
SELECT i.id, i.in_degree, o.out_degree, i.in_degree / o.out_degree AS sink_ratio
FROM (SELECT dst AS id, COUNT(*) AS in_degree FROM {_EDGES} WHERE dst IS NOT NULL GROUP BY dst) i
JOIN (SELECT src AS id, COUNT(*) AS out_degree FROM {_EDGES} WHERE src IS NOT NULL GROUP BY src) o ON i.id = o.id
"""
THREE_CYCLES_SQL = f"""
WITH m AS (SELECT src, dst, COUNT(*) AS w FROM {_VALID} GROUP BY src, dst)
SELECT x.src AS a, y.src AS b, z.src AS c, x.w * y.w * z.w AS walks
FROM m x JOIN m y ON x.dst = y.src JOIN m z ON y.dst = z.src AND z.dst = x.src
"""
TRIANGLE_COUNT_SQL = f"""
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {_VALID} WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.a = y.a AND x.b < y.b
      JOIN u z ON z.a = x.b AND z.b = y.b),
c AS (SELECT v, COUNT(*) AS n FROM (SELECT p AS v FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t)
      GROUP BY v)
SELECT s.id, COALESCE(c.n, 0) AS count FROM (SELECT DISTINCT station_id AS id FROM stations) s
LEFT JOIN c ON s.id = c.v
"""


def _pagerank_sql(reset: float = 0.15, iterations: int = 3) -> str:
    steps = []
    for i in range(1, iterations + 1):
        steps.append(f"""r{i} AS (SELECT v.id, {reset} + {1 - reset} * COALESCE(x.s, 0) AS r FROM v LEFT JOIN
      (SELECT p.dst, SUM(p.p * r{i - 1}.r) AS s FROM p JOIN r{i - 1} ON p.src = r{i - 1}.id GROUP BY p.dst) x
      ON v.id = x.dst)""")
    return f"""
WITH v AS (SELECT DISTINCT station_id AS id FROM stations),
e AS (SELECT src, dst, COUNT(*) AS w FROM {_VALID} GROUP BY src, dst),
o AS (SELECT src, SUM(w) AS n FROM e GROUP BY src),
p AS (SELECT e.src, e.dst, e.w / o.n AS p FROM e JOIN o ON e.src = o.src),
r0 AS (SELECT id, 1.0 AS r FROM v),
{", ".join(steps)}
SELECT id, r * (SELECT COUNT(*) FROM v) / (SELECT SUM(r) FROM r{iterations}) AS pagerank FROM r{iterations}
"""


def _label_propagation_sql(rounds: int = 5) -> str:
    steps = []
    for i in range(1, rounds + 1):
        steps.append(f"""l{i} AS (SELECT l.id, COALESCE(b.label, l.label) AS label FROM l{i - 1} l LEFT JOIN (
      SELECT v2, label FROM (SELECT v2, label, row_number() OVER (PARTITION BY v2 ORDER BY n DESC, label) AS rn
        FROM (SELECT s.v2, x.label, SUM(s.w) AS n FROM s JOIN l{i - 1} x ON s.u = x.id GROUP BY s.v2, x.label))
      WHERE rn = 1) b ON l.id = b.v2)""")
    return f"""
WITH v AS (SELECT DISTINCT station_id AS id FROM stations),
e AS (SELECT src, dst, COUNT(*) AS w FROM {_VALID} GROUP BY src, dst),
s AS (SELECT src AS u, dst AS v2, w FROM e UNION ALL SELECT dst, src, w FROM e),
l0 AS (SELECT id, id AS label FROM v),
{", ".join(steps)}
SELECT id, label FROM l{rounds}
"""


PAGERANK_SQL = _pagerank_sql()
LABEL_PROPAGATION_SQL = _label_propagation_sql()

SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE v AS (SELECT DISTINCT station_id AS id FROM stations),
pairs AS (SELECT DISTINCT src, dst FROM {_VALID}),
d(x, landmark, dist) AS (
  SELECT id, id, 0 FROM v WHERE id IN (50, 76)
  UNION
  SELECT pairs.src, d.landmark, d.dist + 1 FROM d JOIN pairs ON pairs.dst = d.x
  WHERE d.dist < (SELECT COUNT(*) FROM v)),
best AS (SELECT x, landmark, MIN(dist) AS dist FROM d GROUP BY x, landmark)
SELECT v.id, COALESCE(map_from_entries(list(struct_pack(k := best.landmark, v := CAST(best.dist AS INTEGER)))
         FILTER (WHERE best.landmark IS NOT NULL)), MAP {{}}) AS distances
FROM v LEFT JOIN best ON v.id = best.x GROUP BY v.id
"""

BFS_PATHS_SQL = f"""
WITH e AS (SELECT trip_id, src, dst FROM {_VALID} WHERE src <> dst),
p1 AS (SELECT [a.src, a.dst] AS vertices, [a.trip_id] AS trip_ids FROM e a WHERE a.src = 50 AND a.dst = 76),
p2 AS (SELECT [a.src, a.dst, b.dst] AS vertices, [a.trip_id, b.trip_id] AS trip_ids
       FROM e a JOIN e b ON a.dst = b.src WHERE a.src = 50 AND b.dst = 76),
p3 AS (SELECT [a.src, a.dst, b.dst, c.dst] AS vertices, [a.trip_id, b.trip_id, c.trip_id] AS trip_ids
       FROM e a JOIN e b ON a.dst = b.src JOIN e c ON b.dst = c.src WHERE a.src = 50 AND c.dst = 76)
SELECT * FROM p1
UNION ALL SELECT * FROM p2 WHERE NOT EXISTS (SELECT 1 FROM p1)
UNION ALL SELECT * FROM p3 WHERE NOT EXISTS (SELECT 1 FROM p1) AND NOT EXISTS (SELECT 1 FROM p2)
"""

COMPONENTS_SQL = f"""
WITH RECURSIVE v AS (SELECT DISTINCT station_id AS id FROM stations),
u AS (SELECT src AS a, dst AS b FROM {_VALID} WHERE src <> dst UNION SELECT dst, src FROM {_VALID} WHERE src <> dst),
r(x, y) AS (SELECT id, id FROM v UNION SELECT r.x, u.b FROM r JOIN u ON u.a = r.y),
c AS (SELECT x AS id, MIN(y) AS component FROM r GROUP BY x)
SELECT id, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM c
"""

BUSIEST_ROUTES_SQL = f"""
SELECT src AS start_terminal, dst AS end_terminal, COUNT(*) AS trips FROM {_EDGES}
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
ORDER BY trips DESC, start_terminal, end_terminal LIMIT 10
"""
