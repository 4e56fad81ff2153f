"""Graph algorithms as DataFrame jobs.

A graph is a vertex DataFrame with column ``id`` and an edge DataFrame with
``src`` and ``dst`` (plus any edge attributes, e.g. an edge id). Algorithms
that only need the multigraph's structure first collapse parallel edges into
weighted pairs ``(src, dst, w)``, so their joins grow with the distinct pairs
rather than with the edge rows.

Iterative algorithms cut their lineage every round with a reliable
``checkpoint()`` in the session's checkpoint folder, so a lost executor costs
one round, not the whole job, and the plan stays the same size each round.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root

#: Levels of a search that are kept apart before they are merged into one table.
MERGE_LEVELS = 16


def _freeze(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


# ---------------------------------------------------------------- building


def build_graph(vertices: DataFrame, edges: DataFrame, id_col: str = "id", src: str = "src",
                dst: str = "dst") -> tuple[DataFrame, DataFrame]:
    """Vertex and edge tables with keys renamed to ``id``, ``src`` and ``dst``.

    Exact duplicate rows are removed from both; parallel edges that differ in
    any attribute remain.
    """
    v = vertices.withColumnRenamed(id_col, "id").distinct()
    e = edges.withColumnsRenamed({src: "src", dst: "dst"}).distinct()
    return v, e


def valid_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose two ends are both vertices (NULL ends dropped)."""
    ids = vertices.select(F.col("id").alias("_id")).distinct()
    e = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    e = e.join(ids, e.src == ids._id, "left_semi")
    return e.join(ids, e.dst == ids._id, "left_semi")


def weighted_pairs(edges: DataFrame) -> DataFrame:
    """Parallel edges collapsed into ``(src, dst, w)``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """The simple undirected graph: ``(a, b)`` in both directions, no self-loops."""
    both = edges.select(F.inline(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                         F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))))
    return both.filter(F.col("a") != F.col("b")).distinct()


# ---------------------------------------------------------------- degrees


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edges ending at each ``dst`` (NULL its own row), largest first."""
    return (edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
            .orderBy(F.desc("in_degree")))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edges leaving each ``src`` (NULL its own row), largest first."""
    return (edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
            .orderBy(F.desc("out_degree")))


def degrees(edges: DataFrame) -> DataFrame:
    """Edges touching each vertex; a self-loop counts twice. Largest first."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")).orderBy(F.desc("degree"))


def sink_ratio(edges: DataFrame) -> DataFrame:
    """In-degree over out-degree for vertices having both; highest first."""
    ins = edges.filter(F.col("dst").isNotNull()).groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"))
    outs = edges.filter(F.col("src").isNotNull()).groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"))
    both = ins.join(outs, "id")
    ratio = F.col("in_degree").cast("double") / F.col("out_degree").cast("double")
    return both.select("id", "in_degree", "out_degree", ratio.alias("sink_ratio")).orderBy(F.desc("sink_ratio"))


# ---------------------------------------------------------------- motifs


def _ranked_pairs(pairs: DataFrame) -> DataFrame:
    """Attach each end's rank ``(undirected degree, id)`` to weighted pairs."""
    und = undirected_pairs(pairs)
    deg = und.groupBy(F.col("a").alias("_v")).agg(F.count(F.lit(1)).alias("_d"))
    p = pairs.join(deg.select(F.col("_v").alias("src"), F.col("_d").alias("_ds")), "src", "left")
    p = p.join(deg.select(F.col("_v").alias("dst"), F.col("_d").alias("_dd")), "dst", "left")
    return p.select("src", "dst", "w",
                    F.struct(F.coalesce("_ds", F.lit(0)).alias("d"), F.col("src").alias("v")).alias("rs"),
                    F.struct(F.coalesce("_dd", F.lit(0)).alias("d"), F.col("dst").alias("v")).alias("rd"))


def _cycles_of_three(ranked: DataFrame) -> DataFrame:
    """Cycles ``a -> b -> c -> a`` on three distinct vertices, each once, from its lowest-ranked vertex.

    For each of its higher-ranked neighbours ``x``, a vertex sends ``x`` the list of those
    ranked above ``x``, and ``x`` keeps the ones that it has an edge with. So one row per
    vertex pair is shuffled, not one per pair of edges, and the ranks keep lists shorter
    than the square root of twice the number of pairs.
    """
    # Half of the cycles rise in rank from b to c, the others do when all edges are turned around.
    both_ways = ranked.select(F.inline(F.array(
        F.struct(F.lit(False).alias("turned"), F.col("rs").alias("x"), F.col("rd").alias("y"), "w"),
        F.struct(F.lit(True).alias("turned"), F.col("rd").alias("x"), F.col("rs").alias("y"), "w"))))
    rises = F.col("x") < F.col("y")
    pairs = both_ways.select("turned", F.least("x", "y")["v"].alias("low"), F.greatest("x", "y").alias("high"),
                             F.when(rises, F.col("w")).alias("w_up"), F.when(~rises, F.col("w")).alias("w_down"))

    def neighbours(w: str) -> Column:
        return F.collect_list(F.when(F.col(w).isNotNull(), F.struct("high.v", w)))

    from_the_top = Window.partitionBy("turned", "low").orderBy(F.desc("high"))
    sent = (pairs.withColumn("back", neighbours("w_down").over(from_the_top))
            .filter(F.col("w_up").isNotNull() & (F.size("back") > 0))
            .select("turned", F.col("low").alias("a"), F.col("high.v").alias("b"), "w_up",
                    F.map_from_entries("back").alias("back")))
    onward = pairs.filter(F.col("w_up").isNotNull()).groupBy("turned", F.col("low").alias("b")).agg(
        F.map_from_entries(neighbours("w_up")).alias("onward"))
    closed = F.map_zip_with("back", "onward", lambda c, w_ca, w_bc: w_ca * w_bc)
    found = (sent.join(onward, ["turned", "b"]).select("turned", "a", "b", "w_up", F.explode(closed).alias("c", "w"))
             .filter(F.col("w").isNotNull()))
    return found.select("a", F.when(F.col("turned"), F.col("c")).otherwise(F.col("b")).alias("b"),
                        F.when(F.col("turned"), F.col("b")).otherwise(F.col("c")).alias("c"),
                        (F.col("w_up") * F.col("w")).alias("walks"))


def three_cycles(edges: DataFrame) -> DataFrame:
    """Closed directed walks ``a -> b -> c -> a`` with their multiplicity.

    One row per ordered triple (each rotation its own row); vertices need not
    differ. ``walks = m(a,b) * m(b,c) * m(c,a)`` where ``m`` counts parallel
    edges. Cycles on three distinct vertices are listed once, from their
    lowest-ranked vertex (rank = undirected degree, then id), so the edge pairs
    examined per vertex are bounded by its higher-ranked neighbours; the
    rotations are added afterwards.
    """
    # Ranks, cycles and self-loops all start from these pairs, so the edges are collapsed only once.
    pairs = _freeze(weighted_pairs(edges))
    loops = pairs.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("x"), F.col("w").alias("wl"))
    proper = pairs.filter(F.col("src") != F.col("dst"))

    cycles = _cycles_of_three(_ranked_pairs(proper))

    # Two vertices: a self-loop at x and edges both ways between x and y.
    two = proper.alias("p").join(
        proper.select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("w").alias("w_back")),
        ["src", "dst"]).join(loops, F.col("src") == F.col("x")).select(
        F.col("src").alias("x"), F.col("dst").alias("y"),
        (F.col("wl") * F.col("w") * F.col("w_back")).alias("walks"))
    two_rows = two.select(F.explode(F.array(
        F.struct(F.col("x").alias("a"), F.col("x").alias("b"), F.col("y").alias("c")),
        F.struct(F.col("x").alias("a"), F.col("y").alias("b"), F.col("x").alias("c")),
        F.struct(F.col("y").alias("a"), F.col("x").alias("b"), F.col("x").alias("c")))).alias("t"), "walks")
    one = loops.select(F.col("x").alias("a"), F.col("x").alias("b"), F.col("x").alias("c"),
                       (F.col("wl") * F.col("wl") * F.col("wl")).alias("walks"))

    rotated = cycles.select(F.explode(F.array(
        F.struct("a", "b", "c"),
        F.struct(F.col("b").alias("a"), F.col("c").alias("b"), F.col("a").alias("c")),
        F.struct(F.col("c").alias("a"), F.col("a").alias("b"), F.col("b").alias("c")))).alias("t"), "walks")
    out = rotated.union(two_rows).select("t.a", "t.b", "t.c", "walks").union(one)
    return out.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"), F.col("c").cast("bigint"),
                      F.col("walks").cast("bigint"))


def triangle_count(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph.

    Edges are oriented from lower to higher rank (degree, then id). For each
    of its higher-ranked neighbours ``v``, a vertex sends ``v`` the list of
    those ranked above ``v``, and ``v`` keeps the ones that it has an edge
    with, so each triangle is found once. One row per edge is shuffled, not
    one per pair of edges, and the ranks keep lists shorter than the square
    root of twice the number of edges. Vertices without triangles get 0.
    """
    und = undirected_pairs(edges)
    deg = und.groupBy(F.col("a").alias("v")).agg(F.count(F.lit(1)).alias("d"))
    rank_a = deg.select(F.col("v").alias("a"), F.struct(F.col("d"), F.col("v")).alias("ra"))
    rank_b = deg.select(F.col("v").alias("b"), F.struct(F.col("d"), F.col("v")).alias("rb"))
    oriented = (und.join(rank_a, "a").join(rank_b, "b").filter(F.col("ra") < F.col("rb"))
                .select("a", "b", "rb"))
    from_the_top = Window.partitionBy("a").orderBy(F.desc("rb"))
    sent = oriented.select(F.col("a").alias("u"), F.col("b").alias("v"), F.collect_list("b").over(from_the_top).alias("higher"))
    above = oriented.groupBy(F.col("a").alias("v")).agg(F.collect_list("b").alias("above"))
    found = sent.join(above, "v").select("u", "v", F.array_intersect("higher", "above").alias("ws"))
    n = F.size("ws").cast("bigint")
    corners = F.concat(F.array(F.struct(F.col("u").alias("id"), n.alias("n")), F.struct(F.col("v").alias("id"), n.alias("n"))),
                       F.transform("ws", lambda w: F.struct(w.alias("id"), F.lit(1).cast("bigint").alias("n"))))
    per_vertex = found.select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("count"))
    return (vertices.select("id").distinct().join(per_vertex, "id", "left")
            .select("id", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


# ---------------------------------------------------------------- traversals


def shortest_paths(vertices: DataFrame, edges: DataFrame, landmarks: Sequence[int]) -> DataFrame:
    """Hop distance from every vertex to each landmark, following edge direction.

    Breadth-first search runs backwards from all landmarks at once, one round
    per hop, over distinct vertex pairs. One row per vertex: ``distances``, a
    map from landmark to hops with only the reachable landmarks.
    """
    spark = vertices.sparkSession
    ids = vertices.select("id").distinct()
    pairs = edges.select("src", "dst").distinct()
    marks = spark.createDataFrame([(int(x),) for x in landmarks], "landmark bigint")
    level = ids.join(marks, ids.id == marks.landmark).select(
        F.col("id").alias("v"), "landmark", F.lit(0).alias("d"))
    levels = [_freeze(level)]
    for step in count(1):
        # Every level is a checkpoint; they are merged now and then, so the plan stays short.
        seen = _union(levels).select("v", "landmark")
        frontier = levels[-1]
        nxt = (frontier.join(pairs, frontier.v == pairs.dst).select(F.col("src").alias("v"), "landmark")
               .distinct().join(seen, ["v", "landmark"], "left_anti").withColumn("d", F.lit(step)))
        nxt = _freeze(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        if len(levels) > MERGE_LEVELS:
            levels = [_freeze(_union(levels[:-1])), nxt]
    dist = _union(levels)
    entries = F.collect_list(F.when(F.col("landmark").isNotNull(),
                                    F.struct(F.col("landmark").cast("bigint"), F.col("d").cast("int"))))
    per = ids.join(dist, ids.id == dist.v, "left").groupBy("id").agg(entries.alias("_e"))
    return per.select("id", F.map_from_entries("_e").alias("distances"))


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, iterations: int = 3) -> DataFrame:
    """Fixed-iteration PageRank over a multigraph, rescaled to sum to the vertex count.

    Every vertex starts at 1; each round ``r(v) = reset + (1 - reset) *
    sum(r(u) * m(u, v) / out(u))``. Vertices without out-edges pass nothing on.
    """
    ids = vertices.select("id").distinct()
    pairs = weighted_pairs(edges)
    outs = pairs.groupBy("src").agg(F.sum("w").alias("_out"))
    share = pairs.join(outs, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    share = _freeze(share)
    ranks = _freeze(ids.select("id", F.lit(1.0).alias("r")))
    for _ in range(iterations):
        got = (share.join(ranks, share.src == ranks.id)
               .groupBy("dst").agg(F.sum(F.col("p") * F.col("r")).alias("s")))
        ranks = _freeze(ids.join(got, ids.id == got.dst, "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias("r")))
    n = ids.select(F.count(F.lit(1)).cast("double")).scalar()
    total = ranks.select(F.sum("r")).scalar()
    return ranks.select("id", (F.col("r") * n / total).alias("pagerank")).orderBy(F.desc("pagerank"))


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Communities by synchronous label propagation.

    Every edge sends each end's label to the other (parallel edges each vote;
    a self-loop votes twice for the own label); a vertex takes its most
    frequent incoming label, ties to the smallest, and keeps its label when
    it receives none.
    """
    ids = vertices.select("id").distinct()
    pairs = weighted_pairs(edges)
    send = pairs.select(F.col("src").alias("u"), F.col("dst").alias("v"), "w").union(
        pairs.select(F.col("dst").alias("u"), F.col("src").alias("v"), "w"))
    send = _freeze(send)
    labels = _freeze(ids.select("id", F.col("id").alias("label")))
    for _ in range(rounds):
        votes = (send.join(labels, send.u == labels.id).groupBy("v", "label")
                 .agg(F.sum("w").alias("n")))
        best = votes.groupBy("v").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("label"))).alias("b"))
        labels = _freeze(labels.join(best, labels.id == best.v, "left").select(
            "id", F.coalesce(F.col("b.label"), F.col("label")).alias("label")))
    return labels


def bfs_paths(vertices: DataFrame, edges: DataFrame, source: int, target: int, max_length: int = 3,
              edge_id: str = "edge_id") -> DataFrame:
    """All shortest directed paths from ``source`` to ``target``, up to ``max_length`` edges.

    Distances are found first on distinct vertex pairs; only pairs lying on a
    shortest path are kept, and parallel edges are expanded last. One row per
    sequence of edges: ``vertices`` (the ids along the path) and ``edge_ids``.
    """
    spark = vertices.sparkSession
    empty = spark.createDataFrame([], "vertices array<bigint>, edge_ids array<bigint>")
    if source == target:
        return empty
    ids = vertices.select("id").distinct()
    pairs = _freeze(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    start = ids.filter(F.col("id") == F.lit(source)).select(F.col("id").alias("v"))
    levels = [_freeze(start)]
    length = None
    for step in range(1, max_length + 1):
        nxt = (levels[-1].join(pairs, levels[-1].v == pairs.src).select(F.col("dst").alias("v")).distinct()
               .join(_union(levels), "v", "left_anti"))
        nxt = _freeze(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        if not nxt.filter(F.col("v") == F.lit(target)).isEmpty():
            length = step
            break
    if length is None:
        return empty
    # Walk back from the target, keeping only pairs on some shortest path.
    on_path = [spark.createDataFrame([(int(target),)], "v bigint")]
    hops: list[DataFrame] = []
    for step in range(length, 0, -1):
        here = on_path[-1]
        hop = (pairs.join(here.select(F.col("v").alias("dst")), "dst")
               .join(levels[step - 1].select(F.col("v").alias("src")), "src"))
        hop = _freeze(hop)
        hops.append(hop)
        on_path.append(hop.select(F.col("src").alias("v")).distinct())
    hops.reverse()
    paths = hops[0].select(F.col("src").alias("v0"), F.col("dst").alias("v1"))
    for i in range(1, length):
        paths = paths.join(hops[i].select(F.col("src").alias(f"v{i}"), F.col("dst").alias(f"v{i + 1}")), f"v{i}")
    edge_rows = edges.select("src", "dst", F.col(edge_id).alias("_e")).distinct()
    for i in range(length):
        paths = paths.join(edge_rows.select(F.col("src").alias(f"v{i}"), F.col("dst").alias(f"v{i + 1}"),
                                            F.col("_e").alias(f"e{i}")), [f"v{i}", f"v{i + 1}"])
    return paths.select(
        F.array(*[F.col(f"v{i}").cast("bigint") for i in range(length + 1)]).alias("vertices"),
        F.array(*[F.col(f"e{i}").cast("bigint") for i in range(length)]).alias("edge_ids"))


def _symmetric(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.filter(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the vertex's smallest neighbour."""
    low = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _symmetric(e.join(low, "a").filter(F.col("b") > F.col("a"))
                      .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smaller = e.filter(F.col("b") < F.col("a"))
    low = smaller.groupBy("a").agg(F.min("b").alias("m"))
    linked = smaller.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = low.select("a", F.col("m").alias("b"))
    return _symmetric(linked.union(own))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id of each undirected component.

    Alternating large-star and small-star rounds turn every component into a
    star around its smallest vertex; the number of rounds grows with the
    logarithm of the component size, not with its diameter. Each round is a
    few aggregations and joins over the edge list and ends in a checkpoint.
    """
    ids = vertices.select("id").distinct()
    e = _freeze(_symmetric(undirected_pairs(edges).select("a", "b")))
    while True:
        e = _freeze(_small_star(_large_star(e)))
        # Stars: a vertex with a smaller neighbour has no other one.
        ends = e.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.min("b").alias("low"))
        if ends.filter((F.col("low") < F.col("a")) & (F.col("n") > 1)).isEmpty():
            break
    parent = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
    return (ids.join(parent, ids.id == parent.a, "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component, component_size)`` for every vertex."""
    comps = connected_components(vertices, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select("id", "component", "component_size")


def spanning_forest(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """A breadth-first spanning tree per component, rooted at its smallest id.

    Direction and multiplicity are ignored. One row per vertex: ``component``,
    ``depth`` (hops from the root) and ``parent`` (the smallest neighbour one
    level up; NULL for the root).

    One synchronous loop does both jobs: every vertex starts as its own root
    and each round adopts the smallest root held by a neighbour when it is
    smaller than its own. The component's smallest id spreads one hop per
    round, so the round in which a vertex adopts it is its depth, and the
    neighbours holding it then are exactly those one level up. The loop ends
    when no root changes, after (largest depth + 1) rounds.
    """
    und = _freeze(undirected_pairs(edges))
    state = _freeze(vertices.select("id").distinct().select(
        "id", F.col("id").alias("component"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("parent")))
    for depth in count(1):
        offers = (und.join(state.select(F.col("id").alias("b"), F.col("component").alias("r")), "b")
                  .groupBy("a").agg(F.min(F.struct("r", "b")).alias("o")))
        moved = F.coalesce(F.col("o.r") < F.col("component"), F.lit(False))
        new = _freeze(state.join(offers, state.id == offers.a, "left").select(
            "id",
            F.when(moved, F.col("o.r")).otherwise(F.col("component")).alias("component"),
            F.when(moved, F.lit(depth)).otherwise(F.col("depth")).alias("depth"),
            F.when(moved, F.col("o.b")).otherwise(F.col("parent")).alias("parent"),
            moved.alias("_moved")))
        state = new.drop("_moved")
        if new.filter("_moved").isEmpty():
            break
    return state.select("id", F.col("component").cast("bigint"), F.col("depth").cast("int"),
                        F.col("parent").cast("bigint"))
