"""Property graphs as a pair of DataFrames, and vertex programs over them.

A graph is ``vertices (id, ...)`` and ``edges (src, dst, ...)``: a directed
multigraph, so repeated edges and self-loops are kept. Operators take and
return DataFrames; nothing is collected.

:func:`pregel` runs a vertex program in supersteps (Malewicz et al., 2010):
each round, edges next to a vertex that just received a message may send a
message to either end; messages are merged per receiver with an aggregate
function, and receivers update their value. The callbacks are Column
expressions, so every superstep is one Catalyst plan with no Python in it.

Scale notes: a hub vertex may be an endpoint of a large share of all edges.
Message merging is a ``groupBy`` whose partial aggregation runs before the
shuffle, so a hub receives one partial per task, not one row per edge; the
edge-to-vertex joins rely on adaptive execution to split a skewed key.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.operators.joins import KeyedLookup
from sextant.operators.rounds import RoundStore, input_identity


class Graph(NamedTuple):
    """``vertices`` has one row per ``id``; ``edges`` has ``src`` and ``dst``."""

    vertices: DataFrame
    edges: DataFrame


def distinct_ids(*columns: tuple[DataFrame, str]) -> DataFrame:
    """``(id)``: the distinct non-null values of the given ``(frame, column)`` pairs."""
    parts = [df.select(F.col(c).cast("long").alias("id")) for df, c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("id").isNotNull()).distinct()


def build_graph(vertices: DataFrame, edges: DataFrame, attr: str = "attr") -> Graph:
    """Complete the vertex table of a graph.

    Returns ``vertices (id, attr, listed)``: every id listed in ``vertices``
    or seen as an edge end, once. ``attr`` is the smallest non-null value among
    the id's listed rows (null when it has none or is not listed) and
    ``listed`` says the id has a row in ``vertices``. The edges are unchanged.
    """
    listed = (vertices.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.min(attr).alias("attr"))
              .withColumn("listed", F.lit(True)))
    ends = distinct_ids((edges, "src"), (edges, "dst"))
    full = (listed.join(ends, "id", "full_outer")
            .select("id", "attr", F.coalesce("listed", F.lit(False)).alias("listed")))
    return Graph(full, edges)


def map_vertices(graph: Graph, **exprs: Column) -> Graph:
    """Recompute or add vertex columns."""
    return Graph(graph.vertices.withColumns(exprs), graph.edges)


def map_edges(graph: Graph, **exprs: Column) -> Graph:
    """Recompute or add edge columns."""
    return Graph(graph.vertices, graph.edges.withColumns(exprs))


def triplets(graph: Graph, attrs: list[str] | None = None, how: str = "left") -> DataFrame:
    """Every edge row with its endpoints' attributes as ``src_<a>`` and ``dst_<a>``.

    ``attrs`` defaults to every vertex column but ``id``. With ``how="left"``
    edges whose ends are missing from ``vertices`` keep null attributes.
    """
    attrs = attrs if attrs is not None else [c for c in graph.vertices.columns if c != "id"]
    v = graph.vertices.select("id", *attrs)
    src_v = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst_v = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return graph.edges.join(src_v, "src", how).join(dst_v, "dst", how)


def out_degrees(graph: Graph) -> DataFrame:
    """``(id, out_degree)`` for every vertex; every edge row counts."""
    deg = graph.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (graph.vertices.select("id").join(deg, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))


def in_degrees(graph: Graph) -> DataFrame:
    """``(id, in_degree)`` for every vertex; every edge row counts."""
    deg = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (graph.vertices.select("id").join(deg, "id", "left")
            .select("id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree")))


def aggregate_messages(trips: DataFrame, merge: Callable[[Column], Column],
                       to_dst: Column | None = None, to_src: Column | None = None) -> DataFrame:
    """``(id, msg)``: messages sent along triplets, merged per receiving vertex.

    ``to_dst`` / ``to_src`` are Column expressions over the triplet columns
    (``src``, ``dst``, edge columns, ``src_<a>``, ``dst_<a>``); a null value
    sends nothing. ``merge`` is an aggregate such as ``F.min`` or
    ``lambda c: F.sort_array(F.collect_list(c))``.
    """
    if to_dst is None and to_src is None:
        raise ValueError("give to_dst, to_src or both")
    parts = []
    if to_dst is not None:
        parts.append(trips.select(F.col("dst").alias("id"), to_dst.alias("msg")))
    if to_src is not None:
        parts.append(trips.select(F.col("src").alias("id"), to_src.alias("msg")))
    sent = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return sent.where(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("msg"))


class PregelError(RuntimeError):
    """The vertex program was still sending messages when the round cap was reached."""


def _active_triplets(edges: DataFrame, state: DataFrame, attrs: list[str], active: str | None) -> DataFrame:
    """Triplets of the edges allowed to send this round.

    For ``out``, ``in`` and ``both`` the vertex side that must be active is
    filtered before the join, so only edges next to the frontier are joined
    at all; a small frontier is then a small join side that the planner can
    broadcast instead of shuffling the edges.
    """
    cols = attrs + ["_active"]

    def side(end: str, only_active: bool) -> DataFrame:
        v = state.where("_active") if only_active else state
        return v.select(F.col("id").alias(end), *[F.col(a).alias(f"{end}_{a}") for a in cols])

    src_only = active in ("out", "both")
    dst_only = active in ("in", "both")
    trips = edges.join(side("src", src_only), "src").join(side("dst", dst_only), "dst")
    if active == "either":
        trips = trips.where(F.col("src__active") | F.col("dst__active"))
    return trips


def pregel(graph: Graph, value: str, initial_msg: Column | None,
           update: Callable[[Column, Column], Column],
           merge: Callable[[Column], Column],
           to_dst: Column | None = None, to_src: Column | None = None,
           active: str = "either", max_iter: int = 100, fail_on_cap: bool = True,
           job: str = "pregel", reads: str = "both") -> tuple[DataFrame, int]:
    """Run a vertex program; return ``(vertices, rounds)``.

    ``value`` names the vertex column the program updates. The program is:

    * ``initial_msg``: applied to every vertex first as ``update(value,
      initial_msg)`` (skipped when None);
    * ``to_dst`` / ``to_src``: message expressions over triplet columns, where
      the vertex value appears as ``src_<value>`` and ``dst_<value>``;
    * ``merge``: aggregate combining the messages for one vertex;
    * ``update(value, msg)``: the new value of a vertex that received ``msg``.

    After the first round an edge sends only if its source (``"out"``), its
    destination (``"in"``), either end (``"either"``) or both ends
    (``"both"``) received a message in the previous round. The loop ends when
    no message is sent or after ``max_iter`` rounds (an error unless
    ``fail_on_cap`` is false); ``rounds`` counts the rounds that delivered messages.
    Each round's vertices are stored in the shared folder and a rerun over
    the same inputs resumes. Runs eagerly.

    ``reads`` says whose values the messages are made of. With ``"src"`` (and ``active="out"``)
    or ``"dst"`` (and ``active="in"``) edges stay where they are and only the values of vertices
    that may send move; a message that leaves its receiver's value as it was then counts as not sent.
    """
    if active not in ("either", "in", "out", "both"):
        raise ValueError("active must be either, in, out or both")
    if (reads, active) not in (("src", "out"), ("dst", "in")) and reads != "both":
        raise ValueError("reads must be both, src with active out, or dst with active in")
    spark = graph.vertices.sparkSession
    v0 = graph.vertices
    if initial_msg is not None:
        v0 = v0.withColumn(value, update(F.col(value), initial_msg))
    v0 = v0.withColumn("_active", F.lit(True))
    program = [to_dst, to_src, merge(F.col("msg")), update(F.col(value), F.col("msg"))]
    key = [value, *map(str, program), active, reads, input_identity(v0, graph.edges)]
    store = RoundStore(spark, job, key)
    edges = graph.edges.persist(StorageLevel.MEMORY_AND_DISK) if reads == "both" else None
    lookup = None if reads == "both" else KeyedLookup(graph.edges, reads)
    attrs = [c for c in graph.vertices.columns if c != "id"]
    try:
        # A run with a higher cap may have stored more rounds than this one may use.
        done = store.latest(within=max_iter)
        if done is None:
            done = 0, store.save(0, v0, {"messages": -1}), {"messages": -1}
        k, state, info = done
        while info["messages"]:
            if lookup is None:
                trips = _active_triplets(edges, state, attrs, active if k > 0 else None)
            else:
                senders = state.where("_active").select(F.col("id").alias(reads), *[F.col(a).alias(f"{reads}_{a}") for a in attrs])
                trips = lookup.join(senders, reads)
            msgs = aggregate_messages(trips, merge, to_dst, to_src)
            received = F.col("msg").isNotNull()
            new = F.when(received, update(F.col(value), F.col("msg"))).otherwise(F.col(value))
            nxt = (state.drop("_active").join(msgs.hint("merge"), "id", "left")  # no broadcast in every round
                   .withColumn("_active", received if lookup is None else received & ~new.eqNullSafe(F.col(value)))
                   .withColumn(value, new).drop("msg"))
            if k >= max_iter:
                if fail_on_cap and nxt.where("_active").limit(1).count():
                    raise PregelError(f"still sending messages after {max_iter} rounds")
                return state.drop("_active"), k
            k += 1
            state = store.save(k, nxt)
            info = {"messages": state.where("_active").limit(1).count()}
            store.save_info(k, info)
        k -= 1  # the last round delivered nothing
        return state.drop("_active"), k
    finally:
        (edges.unpersist if lookup is None else lookup.release)()
