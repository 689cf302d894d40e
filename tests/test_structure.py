"""Structure of graphs against plain algorithms, on random graphs with a hub and on paths and rings."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from sextant.operators import structure


def made_up_arcs(seed: int) -> list[tuple[int, int, float]]:
    """Sparse random arcs with repeats, loops and equal weights; vertex 7 is an end of a fifth of them."""
    rng = random.Random(seed)
    arcs = [(rng.randrange(60), rng.randrange(60), float(rng.randint(-2, 6))) for _ in range(90)]
    arcs += [(7, rng.randrange(90), 3.0) for _ in range(15)] + [(rng.randrange(90), 7, 3.0) for _ in range(4)]
    return arcs + arcs[:5]


GRAPHS = {
    "random": made_up_arcs(1), "denser": made_up_arcs(2) + made_up_arcs(3),
    "rings in a row": [(10 * r + i, 10 * r + (i + 1) % 4, 1.0) for r in range(6) for i in range(4)] + [(10 * r, 10 * r + 10, 1.0) for r in range(5)],
    "path": [(i, i + 1, 1.0) for i in range(8)], "loop only": [(1, 1, 1.0)], "nothing": []}


def neighbours(arcs):
    out = {}
    for a, b, _ in arcs:
        if a != b:
            out.setdefault(a, set()).add(b)
            out.setdefault(b, set()).add(a)
    return out


@pytest.fixture(params=GRAPHS)
def given(request, spark):
    arcs = GRAPHS[request.param]
    return arcs, spark.createDataFrame(arcs, "src long, dst long, weight double").repartition(3)


def test_strong_components(given):
    arcs, table = given
    ids = sorted({x for a in arcs for x in a[:2]})
    reach = {v: {v} for v in ids}
    for _ in ids:
        for a, b, _ in arcs:
            for v in ids:
                if a in reach[v]:
                    reach[v].add(b)
    wanted = {v: min(u for u in reach[v] if v in reach[u]) for v in ids}
    found = {r.id: r.component for r in structure.strong_components(table).collect()}
    assert {v: found.get(v, v) for v in ids} == wanted


def test_pagerank_solves_its_equations(spark, given):
    arcs, table = given
    ids = sorted({x for a in arcs for x in a[:2]} | {1000})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    step = np.zeros((n, n))
    for a, b, _ in arcs:
        step[at[b], at[a]] += 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    found = {r.id: r.rank for r in structure.pagerank(spark.createDataFrame([(v,) for v in ids], "id long"), table).collect()}
    assert [found[v] for v in ids] == pytest.approx(exact.tolist(), rel=2e-4)


def test_core_numbers(given):
    arcs, table = given
    left, core, k = neighbours(arcs), {}, 0
    wanted = {}
    while left:
        low = [v for v, others in left.items() if len(others & left.keys()) <= k]
        for v in low:
            wanted[v] = k
            del left[v]
        k += not low
    assert {r.id: r.core for r in structure.core_numbers(structure.undirected_links(table)).collect()} == wanted


def test_triangles(given):
    arcs, table = given
    near = neighbours(arcs)
    wanted = {v: (len(near[v]), sum(b in near[a] for a, b in combinations(near[v], 2))) for v in near}
    assert {r.id: (r.neighbours, r.triangles) for r in structure.triangles(structure.undirected_links(table)).collect()} == wanted


def test_spanning_forest(given):
    arcs, table = given
    links = {}
    for a, b, w in arcs:
        if a != b:
            links[min(a, b), max(a, b)] = min(w, links.get((min(a, b), max(a, b)), w))
    group, wanted = {}, []
    for w, a, b in sorted((w, a, b) for (a, b), w in links.items()):
        x, y = group.setdefault(a, {a}), group.setdefault(b, {b})
        if x is not y:
            wanted.append((a, b, w))
            x |= y
            group.update(dict.fromkeys(y, x))
    assert sorted(map(tuple, structure.spanning_forest(table).collect())) == sorted(wanted)


def test_bridges(given):
    arcs, table = given
    near = neighbours(arcs)

    def side(start, gone):
        seen, todo = {start}, [start]
        while todo:
            v = todo.pop()
            new = {u for u in near[v] if {u, v} != gone} - seen
            seen |= new
            todo += new
        return seen

    wanted = []
    for a, b in {(min(a, b), max(a, b)) for a in near for b in near[a]}:
        low = side(a, {a, b})
        if b not in low:
            wanted.append((a, b, min(len(low), len(side(b, {a, b})))))
    assert sorted(map(tuple, structure.bridges(structure.undirected_links(table)).collect())) == sorted(wanted)


def test_pagerank_ends_soon_where_terms_shrink_unevenly(spark, monkeypatch):
    # The loop at vertex 1 keeps its share for ever; vertex 2 gets only what is dealt out to all.
    joined = []
    join = structure.KeyedLookup.join
    monkeypatch.setattr(structure.KeyedLookup, "join", lambda *a, **kw: joined.append(1) or join(*a, **kw))
    ranks = structure.pagerank(spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([(1, 1)], "src long, dst long"))
    # rank(2) = 0.075 + 0.85 * rank(2) / 2
    low = 0.075 / (1 - 0.85 / 2)
    assert {r.id: r.rank for r in ranks.collect()} == pytest.approx({1: 1 - low, 2: low}, rel=2e-4)
    assert len(joined) <= 10
