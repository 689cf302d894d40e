"""Shortest distances, vertex programs and graph structure on small hand-made graphs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sextant.operators import graph, paths
from sextant.operators.joins import KeyedLookup
from sextant.plans import graph as plan_graph
from sextant.sources.generators import lognormal_graph
from tests.conftest import bag, duck

INF = math.inf
# Six vertices in a loop with shortcuts; nothing leads to vertex 6.
F2 = [(1, 2, 4.0), (1, 3, 2.0), (2, 4, 1.5), (3, 2, 1.0), (3, 4, 6.0), (4, 5, 0.5), (5, 3, 2.5), (6, 1, 3.0)]


def arcs_df(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long, weight double")


def start_df(spark, ids, source):
    return spark.createDataFrame([(i, 0.0 if i == source else INF) for i in ids], "id long, dist double")


def distances(df):
    return {r.id: r.dist for r in df.collect()}


def test_one_round_and_fixed_point(spark):
    arcs, start = arcs_df(spark, F2), start_df(spark, range(1, 7), 3)
    once = {r.id: (r.dist, r.changed) for r in paths.relax_once(arcs, start).collect()}
    assert once == {1: (INF, False), 2: (1.0, True), 3: (0.0, False), 4: (6.0, True), 5: (INF, False),
                    6: (INF, False)}
    dist, info = paths.shortest_paths(arcs, start, job="t-f2")
    assert distances(dist) == {1: INF, 2: 1.0, 3: 0.0, 4: 2.5, 5: 3.0, 6: INF}
    dist1, _ = paths.shortest_paths(arcs, start_df(spark, range(1, 7), 1), job="t-f2-1")
    assert distances(dist1) == {1: 0.0, 2: 3.0, 3: 2.0, 4: 4.5, 5: 5.0, 6: INF}


def test_dirty_arcs(spark):
    # Parallel arc, self-loop, an arc to an unlisted vertex 9, a negative arc, null and NaN weights.
    rows = F2 + [(3, 4, 2.0), (5, 5, 0.0), (5, 9, 1.0), (4, 2, -1.25), (3, 1, None), (3, 1, float("nan"))]
    dist, _ = paths.shortest_paths(arcs_df(spark, rows), start_df(spark, range(1, 7), 3), job="t-dirty")
    assert distances(dist) == {1: INF, 2: 0.75, 3: 0.0, 4: 2.0, 5: 2.5, 6: INF, 9: 3.5}


def test_negative_cycle_raises_only_when_reachable(spark):
    cyc = F2 + [(5, 3, -7.0)]
    with pytest.raises(paths.NegativeCycleError):
        paths.shortest_paths(arcs_df(spark, cyc), start_df(spark, range(1, 7), 3), job="t-neg")
    # The same cycle cannot be reached from a start that has no path into it.
    far = [(7, 8, -1.0), (8, 7, -1.0), (1, 2, 1.0)]
    dist, _ = paths.shortest_paths(arcs_df(spark, far), start_df(spark, [1, 2, 7, 8], 1), job="t-neg-far")
    assert distances(dist) == {1: 0.0, 2: 1.0, 7: INF, 8: INF}
    assert paths.has_negative_cycle(arcs_df(spark, cyc), start_df(spark, range(1, 7), 3), job="t-neg2")


def test_cycle_whose_weights_cancel_is_not_negative(spark):
    arcs = arcs_df(spark, [(1, 2, 0.1), (2, 1, -0.1), (2, 3, 1.0)])
    start = spark.createDataFrame([(1, 4.0), (2, INF), (3, INF)], "id long, dist double")
    dist, _ = paths.shortest_paths(arcs, start, job="t-cancel")
    assert {r.id: r.dist for r in dist.collect()} == {1: 4.0, 2: 4.1, 3: 5.1}
    below = arcs_df(spark, [(1, 2, 0.1), (2, 1, -0.1000001)])
    assert paths.has_negative_cycle(below, start, job="t-below")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_joins_agree_whatever_is_broadcast(spark, how):
    facts = spark.range(600).selectExpr("if(id < 300, 7, id % 50) AS k", "id AS v")
    table = spark.range(40).selectExpr("id AS k", "id * id AS w")
    results = []
    for size in (0, 1 << 20):
        lookup = KeyedLookup(facts, "k", floor=100, broadcast_bytes=size)
        assert lookup.n_hot == 1
        results.append(bag(lookup.join(table, "k", table_rows=40, how=how).select("k", "v", "w").collect()))
        lookup.release()
    assert results[0] == results[1] == bag(facts.join(table, "k", how).select("k", "v", "w").collect())


def test_round_cap_gives_walks_of_at_most_k_arcs(spark):
    chain = [(i, i + 1, 1.0) for i in range(6)]
    dist, _ = paths.shortest_paths(arcs_df(spark, chain), start_df(spark, range(7), 0), max_rounds=2,
                                   fail_on_negative_cycle=False, job="t-cap")
    assert distances(dist) == {0: 0.0, 1: 1.0, 2: 2.0, 3: INF, 4: INF, 5: INF, 6: INF}


def floyd_warshall(n, rows, source):
    d = [[INF] * n for _ in range(n)]
    for i in range(n):
        d[i][i] = 0.0
    for s, t, w in rows:
        d[s][t] = min(d[s][t], w)
    for k in range(n):
        for i in range(n):
            for j in range(n):
                if d[i][k] + d[k][j] < d[i][j]:
                    d[i][j] = d[i][k] + d[k][j]
    return {j: d[source][j] for j in range(n)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_floyd_warshall(spark, seed):
    rng = random.Random(seed)
    n = 12
    rows = [(rng.randrange(n), rng.randrange(n), float(rng.randint(0, 9))) for _ in range(30)]
    dist, _ = paths.shortest_paths(arcs_df(spark, rows), start_df(spark, range(n), 0), job=f"t-fw-{seed}")
    assert distances(dist) == floyd_warshall(n, rows, 0)


def test_nearest_source_ties_go_to_smallest(spark):
    rows = [(1, 3, 2.0), (2, 3, 2.0), (2, 4, 1.0)]
    start = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, INF), (4, INF)], "id long, dist double")
    dist, _ = paths.shortest_paths(arcs_df(spark, rows), start, with_source=True, job="t-near")
    got = {r.id: (r.source, r.dist) for r in dist.collect()}
    assert got == {1: (1, 0.0), 2: (2, 0.0), 3: (1, 2.0), 4: (2, 1.0)}


def test_vertex_program_agrees_with_relaxation(spark):
    rows = F2 + [(4, 2, -1.0)]
    vertices = spark.createDataFrame([(i, 0.0 if i == 3 else INF) for i in range(1, 7)], "id long, dist double")
    offer = F.col("src_dist") + F.col("weight")
    result, _ = graph.pregel(graph.Graph(vertices, arcs_df(spark, rows)), "dist", initial_msg=None,
                             update=lambda value, msg: F.least(value, msg), merge=F.min,
                             to_dst=F.when(offer < F.col("dst_dist"), offer), active="out",
                             max_iter=50, fail_on_cap=True, job="t-pregel")
    dist, _ = paths.shortest_paths(arcs_df(spark, rows), start_df(spark, range(1, 7), 3), job="t-pregel-ref")
    assert distances(result.select("id", "dist")) == distances(dist)


def test_build_graph_completes_vertices(spark):
    nodes = spark.createDataFrame([(1, "b"), (1, "a"), (2, None), (None, "x")], "id long, attr string")
    edges = arcs_df(spark, [(1, 3, 1.0)])
    got = {r.id: (r.attr, r.listed) for r in graph.build_graph(nodes, edges).vertices.collect()}
    assert got == {1: ("a", True), 2: (None, True), 3: (None, False)}


def test_generated_graph_is_reproducible(spark):
    n = 2000
    g = lognormal_graph(spark, n, seed=7)
    again = lognormal_graph(spark.newSession(), n, seed=7)
    e = g.edges.repartition(3)
    assert sorted(e.collect()) == sorted(again.edges.collect())
    degrees = dict(g.vertices.collect())
    assert all(0 <= d < n for d in degrees.values())
    counted = dict(g.edges.groupBy("src").count().collect())
    assert all(counted.get(v, 0) == d for v, d in degrees.items())
    assert g.edges.where((F.col("dst") < 0) | (F.col("dst") >= n) | (F.col("weight") != 1)).count() == 0
    small = lognormal_graph(spark, 5, seed=2)
    assert small.vertices.count() == 5
    assert all(0 <= r.out_degree < 5 for r in small.vertices.collect())
    dist, _ = paths.shortest_paths(paths.unit_weight_arcs(small.edges.select("src", "dst")),
                                   paths.source_distances(small.vertices, 2), job="t-gen")
    assert distances(dist)[2] == 0.0


def test_shortest_path_tree_is_consistent(spark, small):
    from sextant.plans import graph as graph_jobs

    tree = {r.id: (r.parent, r.dist) for r in graph_jobs.shortest_path_tree(spark, small).collect()}
    arcs = spark.read.parquet(f"{small}/arcs.parquet").where("weight IS NOT NULL AND NOT isnan(weight)")
    best = {}
    for r in arcs.collect():
        best[(r.src, r.dst)] = min(best.get((r.src, r.dst), math.inf), r.weight)
    starts = {r.id: r.d for r in spark.read.parquet(f"{small}/start_dist.parquet")
              .groupBy("id").agg(F.min("dist").alias("d")).collect()}
    for v, (parent, dist) in tree.items():
        if parent is None:
            assert starts.get(v) == dist
        else:
            assert tree[parent][1] + best[(parent, v)] == pytest.approx(dist)
    # Following parents always ends at a start vertex.
    for v in tree:
        seen, u = set(), v
        while tree[u][0] is not None:
            assert u not in seen
            seen.add(u)
            u = tree[u][0]
        assert u in starts


def test_plan_size_does_not_grow_with_rounds(spark):
    def plan_length(n):
        chain = [(i, i + 1, 1.0) for i in range(n)]
        dist, info = paths.shortest_paths(arcs_df(spark, chain), start_df(spark, range(n + 1), 0),
                                          job=f"t-plan-{n}")
        assert info["rounds"] >= n
        assert distances(dist)[n] == float(n)
        return len(dist._jdf.queryExecution().optimizedPlan().toString())

    assert plan_length(30) <= plan_length(3) + 100


def test_reports_round_trip(spark, small):
    from sextant.plans import graph as graph_jobs

    # Every report line parses back to exactly the stored value.
    dist = distances(graph_jobs.seeded_shortest_paths(spark, small))
    lines = [r.report_line for r in graph_jobs.distance_report(spark, small).collect()]
    parsed = {}
    for line in lines:
        assert line.startswith("(") and line.endswith(")")
        vid, value = line[1:-1].split(",")
        parsed[int(vid)] = float(value)
    assert parsed == dist
    arcs = spark.read.parquet(f"{small}/arcs.parquet").collect()
    edges = [r.report_line for r in graph_jobs.edge_report(spark, small).collect()]

    def key(src, dst, w):
        return (src, dst, "null" if w is None else ("NaN" if math.isnan(w) else w))

    back = []
    for line in edges:
        src, dst, w = line[len("Edge("):-1].split(",")
        back.append(key(int(src), int(dst), None if w == "null" else float(w)))
    assert sorted(back, key=str) == sorted((key(r.src, r.dst, r.weight) for r in arcs), key=str)


def test_number_text_matches_the_jvm(spark):
    from sextant.functions import double_text

    values = [3.0, 4.25, 1e7, 9999999.0, 0.001, 0.0009, float("inf"), float("nan"), -0.5]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "d double")
    got = [r.t for r in df.select(double_text("d", "null").alias("t")).collect()]
    assert got == ["3.0", "4.25", "1.0E7", "9999999.0", "0.001", "9.0E-4", "Infinity", "NaN", "-0.5", "null"]


def test_generated_degrees_follow_the_log_normal_model(spark):
    # log(degree) of accepted draws is a normal(4.0, 1.3) cut at log(n); check its mean and spread.
    g = lognormal_graph(spark, 20000, seed=11)
    stats = (g.vertices.where(F.col("out_degree") > 0)
             .agg(F.avg(F.log(F.col("out_degree") + 0.5)).alias("m"),
                  F.stddev(F.log(F.col("out_degree") + 0.5)).alias("s")).first())
    assert 3.8 < stats.m < 4.2
    assert 1.1 < stats.s < 1.5


def test_vertex_program_from_two_sources(spark):
    offer = F.col("src_dist") + F.col("weight")

    def run(source, **options):
        vertices = spark.createDataFrame([(i, 0.0 if i == source else INF) for i in range(1, 7)], "id long, dist double")
        result, _ = graph.pregel(graph.Graph(vertices, arcs_df(spark, F2)), "dist", initial_msg=None,
                                 update=lambda value, msg: F.least(value, msg), merge=F.min,
                                 to_dst=F.when(offer < F.col("dst_dist"), offer), active="out", job="t-two", **options)
        return distances(result)

    assert run(1) == {1: 0.0, 2: 3.0, 3: 2.0, 4: 4.5, 5: 5.0, 6: INF}
    assert run(3) == {1: INF, 2: 1.0, 3: 0.0, 4: 2.5, 5: 3.0, 6: INF}
    with pytest.raises(graph.PregelError):
        run(6, max_iter=2)


def test_connected_components_against_union_find(spark, small):
    found = {r.id: r.component for r in plan_graph.connected_components(spark, small).collect()}
    root = {v: v for (v,) in duck(small, "SELECT id FROM graph_nodes UNION SELECT src FROM arcs UNION SELECT dst FROM arcs")}

    def top(v):
        while root[v] != v:
            root[v] = root[root[v]]
            v = root[v]
        return v

    for a, b in duck(small, "SELECT src, dst FROM arcs"):
        a, b = sorted((top(a), top(b)))
        root[b] = a
    assert found == {v: top(v) for v in root}
