import itertools
import random
from collections import Counter, defaultdict, deque

from lakeshore.operators import graph


def make(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame([(i, s, d) for i, (s, d) in enumerate(edges)], "edge_id long, src long, dst long")
    return v, e


def random_multigraph(seed, n=7, m=40):
    rnd = random.Random(seed)
    return list(range(n)), [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]


def test_self_loop_counts_twice_in_degree(spark):
    _, e = make(spark, [1], [(1, 1)])
    assert {r.id: r.degree for r in graph.degrees(e).collect()} == {1: 2}


def test_degrees_sum_to_twice_edges_and_null_ends(spark):
    e = spark.createDataFrame([(1, 2), (2, None), (None, 3), (1, 2)], "src long, dst long")
    ins = {r.id: r.in_degree for r in graph.in_degrees(e).collect()}
    outs = {r.id: r.out_degree for r in graph.out_degrees(e).collect()}
    assert ins == {2: 2, None: 1, 3: 1} and outs == {1: 2, 2: 1, None: 1}
    assert sum(r.degree for r in graph.degrees(e).collect()) == 8


def test_one_directed_triangle_gives_three_rotations(spark):
    _, e = make(spark, [1, 2, 3], [(1, 2), (2, 3), (3, 1)])
    got = sorted(tuple(r) for r in graph.three_cycles(e).collect())
    assert got == [(1, 2, 3, 1), (2, 3, 1, 1), (3, 1, 2, 1)]


def test_three_cycles_match_brute_force(spark):
    for seed in range(3):
        vs, es = random_multigraph(seed)
        m = Counter(es)
        want = {}
        for a, b, c in itertools.product(vs, repeat=3):
            w = m[(a, b)] * m[(b, c)] * m[(c, a)]
            if w:
                want[(a, b, c)] = w
        _, e = make(spark, vs, es)
        got = {(r.a, r.b, r.c): r.walks for r in graph.three_cycles(e).collect()}
        assert got == want


def test_triangles_complete_graph(spark):
    n = 9
    vs = list(range(n)) + [100]
    es = [(a, b) for a in range(n) for b in range(n) if a != b] + [(0, 0)]
    v, e = make(spark, vs, es)
    got = {r.id: r["count"] for r in graph.triangle_count(v, e).collect()}
    assert got == {**{x: (n - 1) * (n - 2) // 2 for x in range(n)}, 100: 0}


def test_triangles_match_brute_force(spark):
    vs, es = random_multigraph(11, n=9, m=30)
    adj = defaultdict(set)
    for a, b in es:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = {x: sum(1 for u, w in itertools.combinations(sorted(adj[x]), 2) if w in adj[u]) for x in vs}
    v, e = make(spark, vs, es)
    assert {r.id: r["count"] for r in graph.triangle_count(v, e).collect()} == want


def bfs_dist(vs, es, target):
    rev = defaultdict(set)
    for a, b in es:
        rev[b].add(a)
    dist = {target: 0}
    q = deque([target])
    while q:
        x = q.popleft()
        for y in rev[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


def test_shortest_paths_match_bfs_and_keep_unreachable(spark):
    vs, es = random_multigraph(5, n=8, m=12)
    vs = vs + [42]
    v, e = make(spark, vs, es)
    got = {r.id: dict(r.distances) for r in graph.shortest_paths(v, e, [0, 3]).collect()}
    d0, d3 = bfs_dist(vs, es, 0), bfs_dist(vs, es, 3)
    for x in vs:
        want = {k: d[x] for k, d in ((0, d0), (3, d3)) if x in d}
        assert got[x] == want
    assert got[42] == {}


def test_pagerank_sums_to_vertex_count_with_dead_end(spark):
    v, e = make(spark, [1, 2, 3, 4], [(1, 2), (2, 3), (3, 1), (1, 4), (1, 4)])
    ranks = {r.id: r.pagerank for r in graph.pagerank(v, e).collect()}
    assert abs(sum(ranks.values()) - 4) < 1e-9
    r = {x: 1.0 for x in [1, 2, 3, 4]}
    out = {1: 3, 2: 1, 3: 1, 4: 0}
    for _ in range(3):
        r = {1: 0.15 + 0.85 * r[3], 2: 0.15 + 0.85 * r[1] / 3, 3: 0.15 + 0.85 * r[2],
             4: 0.15 + 0.85 * 2 * r[1] / 3}
    scale = 4 / sum(r.values())
    assert all(abs(ranks[x] - r[x] * scale) < 1e-9 for x in r)
    assert out[4] == 0


def test_label_propagation_matches_simulation(spark):
    vs, es = random_multigraph(3, n=8, m=14)
    labels = {x: x for x in vs}
    for _ in range(5):
        votes = defaultdict(Counter)
        for a, b in es:
            votes[b][labels[a]] += 1
            votes[a][labels[b]] += 1
        labels = {x: (min(votes[x].items(), key=lambda kv: (-kv[1], kv[0]))[0] if votes[x] else labels[x])
                  for x in vs}
    v, e = make(spark, vs, es)
    assert {r.id: r.label for r in graph.label_propagation(v, e).collect()} == labels


def test_bfs_paths_expand_parallel_edges(spark):
    v, e = make(spark, [1, 2, 3], [(1, 2), (1, 2), (1, 3), (3, 2)])
    rows = graph.bfs_paths(v, e, 1, 2, 3).collect()
    assert sorted(tuple(r.edge_ids) for r in rows) == [(0,), (1,)]
    assert all(list(r.vertices) == [1, 2] for r in rows)
    assert graph.bfs_paths(v, e, 2, 1, 3).count() == 0
    assert graph.bfs_paths(v, e, 1, 1, 3).count() == 0


def test_bfs_paths_longer_path_lists_every_shortest_sequence(spark):
    v, e = make(spark, [1, 2, 3, 4, 5], [(1, 2), (1, 3), (2, 4), (3, 4), (3, 4), (4, 5), (1, 5), (5, 1)])
    rows = graph.bfs_paths(v, e, 1, 4, 3).collect()
    got = sorted((tuple(r.vertices), tuple(r.edge_ids)) for r in rows)
    assert got == [((1, 2, 4), (0, 2)), ((1, 3, 4), (1, 3)), ((1, 3, 4), (1, 4))]


def test_spanning_forest_laws(spark):
    vs = list(range(1, 12))
    es = [(1, 2), (2, 3), (3, 1), (4, 2), (6, 7), (7, 6), (8, 9), (9, 10), (5, 5)]
    v, e = make(spark, vs, es)
    rows = {r.id: r for r in graph.spanning_forest(v, e).collect()}
    assert {x: rows[x].component for x in vs} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 8,
                                                   11: 11}
    adj = defaultdict(set)
    for a, b in es:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    for x, r in rows.items():
        if r.parent is None:
            assert r.id == r.component and r.depth == 0
        else:
            assert r.parent in adj[x] and rows[r.parent].depth == r.depth - 1
    assert {x: rows[x].depth for x in vs}[10] == 2


def test_component_sizes_match_union_find(spark):
    vs, es = random_multigraph(21, n=14, m=9)
    parent = {x: x for x in vs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in es:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in vs:
        groups[find(x)].append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    v, e = make(spark, vs, es)
    got = {r.id: (r.component, r.component_size) for r in graph.component_sizes(v, e).collect()}
    assert got == want


def test_components_on_a_long_chain_and_a_shuffled_path(spark):
    n = 300
    order = list(range(n))
    random.Random(4).shuffle(order)
    chain = [(order[i], order[i + 1]) for i in range(n - 1)]
    v, e = make(spark, list(range(n)) + [1000, 1001], chain + [(1001, 1000)])
    got = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert got == {**{x: 0 for x in range(n)}, 1000: 1000, 1001: 1000}


def test_spanning_forest_depths_are_bfs_distances_from_the_smallest_id(spark):
    vs, es = random_multigraph(8, n=40, m=45)
    adj = defaultdict(set)
    for a, b in es:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = {}
    for x in vs:
        if x in want:
            continue
        seen = {x: 0}
        q = deque([x])
        while q:
            u = q.popleft()
            for w in adj[u]:
                if w not in seen:
                    seen[w] = seen[u] + 1
                    q.append(w)
        root = min(seen)
        dist = {root: 0}
        q = deque([root])
        while q:
            u = q.popleft()
            for w in sorted(adj[u]):
                if w not in dist:
                    dist[w] = dist[u] + 1
                    q.append(w)
        for w, d in dist.items():
            want[w] = (root, d)
    v, e = make(spark, vs, es)
    rows = {r.id: r for r in graph.spanning_forest(v, e).collect()}
    assert {k: (r.component, r.depth) for k, r in rows.items()} == want
    for k, r in rows.items():
        if r.parent is not None:
            assert r.parent in adj[k] and want[r.parent][1] == r.depth - 1
            assert r.parent == min(w for w in adj[k] if want[w][1] == r.depth - 1)


def test_three_cycles_with_null_ends_repeats_loops_and_a_hub(spark):
    # Vertex 0 is joined to all others both ways, some edges repeat, and some lack an end.
    edges = [(0, x) for x in range(1, 9)] + [(x, 0) for x in range(1, 9)] * 2 + [(1, 2), (2, 1), (2, 3), (2, 3), (4, 4), (9, 9)]
    m = Counter(edges)
    want = {(a, b, c): w for a, b, c in itertools.product(range(10), repeat=3) if (w := m[(a, b)] * m[(b, c)] * m[(c, a)])}
    e = spark.createDataFrame(edges + [(None, 1), (1, None), (None, None)], "src long, dst long")
    assert {(r.a, r.b, r.c): r.walks for r in graph.three_cycles(e).collect()} == want
    assert graph.three_cycles(e.limit(0)).isEmpty()


def test_triangles_with_null_ends_repeats_loops_and_a_hub(spark):
    edges = [(0, x) for x in range(1, 9)] + [(x, 0) for x in range(1, 9)] * 2 + [(1, 2), (2, 1), (2, 3), (2, 3), (4, 4)]
    v, e = make(spark, [*range(10), 9], [*edges, (None, 1), (1, None), (None, None)])
    want = {**dict.fromkeys(range(10), 0), 0: 2, 1: 1, 2: 2, 3: 1}
    assert sorted(map(tuple, graph.triangle_count(v, e).collect())) == sorted(want.items())
    assert {r["count"] for r in graph.triangle_count(v, e.limit(0)).collect()} == {0}
