"""Vertex programs: round caps, finished runs, initial messages and messages to the source."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sextant.operators import graph
from sextant.operators.joins import KeyedLookup

CHAIN = [(i, i + 1) for i in range(5)]


def chain(spark, name):
    """Vertices 0 to 5 in a row; 0 starts with distance 0. ``name`` sets the stored runs of a test apart."""
    vertices = spark.createDataFrame([(i, name, 0 if i == 0 else 99) for i in range(6)], "id long, name string, hops int")
    return graph.Graph(vertices, spark.createDataFrame(CHAIN, "src long, dst long"))


def hops(g, cap, fail=False):
    step = F.col("src_hops") + 1
    result, rounds = graph.pregel(g, "hops", None, F.least, F.min, to_dst=F.when(step < F.col("dst_hops"), step),
                                  active="out", max_iter=cap, fail_on_cap=fail)
    return [r.hops for r in result.orderBy("id").collect()], rounds


@pytest.mark.parametrize("caps", [(2, 100, 0), (100, 2, 100), (5, 3, 5)])
def test_every_run_keeps_its_own_cap(spark, caps):
    g = chain(spark, str(caps))
    for cap in caps:
        reached = min(cap, 5)
        assert hops(g, cap) == ([i if i <= reached else 99 for i in range(6)], reached)


def test_finishing_exactly_at_the_cap_is_no_failure(spark):
    g = chain(spark, "exact")
    assert hops(g, 5, fail=True) == ([0, 1, 2, 3, 4, 5], 5)
    with pytest.raises(graph.PregelError):
        hops(g, 4, fail=True)


def test_initial_message_and_messages_to_the_source(spark):
    """Every vertex collects the largest label it can reach, after an initial message has raised all labels."""
    g = graph.map_edges(graph.map_vertices(chain(spark, "back"), label=F.col("id") * 10), open=F.col("src") != 2)
    result, _ = graph.pregel(g, "label", F.lit(15), F.greatest, F.max,
                             to_src=F.when(F.col("open") & (F.col("dst_label") > F.col("src_label")), F.col("dst_label")),
                             active="in")
    assert [r.label for r in result.orderBy("id").collect()] == [20, 20, 20, 50, 50, 50]


def test_messages_made_of_one_end_move_no_edges(spark):
    """Messages that leave a value as it was do not keep the program going."""
    result, rounds = graph.pregel(chain(spark, "one end"), "hops", None, F.least, F.min, to_dst=F.col("src_hops") + 1,
                                  active="out", reads="src", max_iter=5)
    assert ([r.hops for r in result.orderBy("id").collect()], rounds) == ([0, 1, 2, 3, 4, 5], 5)
    with pytest.raises(ValueError):
        graph.pregel(chain(spark, "one end"), "hops", None, F.least, F.min, to_dst=F.col("src_hops"), reads="src")


def test_large_round_tables_are_not_broadcast(spark):
    table = spark.range(200_000).select(F.col("id").alias("k"), F.col("id").alias("v"))
    lookup = KeyedLookup(spark.range(3000).select((F.col("id") % 700).alias("k")), "k")
    joined = lookup.join(table, "k", table_rows=200_000)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 3000
    lookup.release()
