"""Shortest distances over weighted directed arcs (Bellman-Ford relaxation).

Arcs are rows ``(src, dst, weight)``: repeated rows, parallel arcs, self-loops
and zero or negative weights are all allowed. A weight that is null or NaN
makes an arc unusable (:func:`usable_arcs` / :func:`unusable_arcs`). A
distance table ``(id, dist)`` gives every vertex a value, ``+Infinity``
meaning "not reached".

:func:`shortest_paths` relaxes from a whole table of starting distances, so
one run serves a single source, many sources, or non-zero starts. Each round
only vertices that improved in the round before send offers (frontier
relaxation), so late rounds touch a small part of the arcs. A round is one
Spark plan whose result is written to the shared folder
(:class:`sextant.operators.rounds.RoundStore`): plans stay the same size,
executor loss costs at most one round, and a rerun resumes.

Negative cycles: every improved vertex records the arc tail that gave its
value (its parent). A cycle among parent pointers proves a cycle of negative
weight, and is looked for by pointer doubling once the loop runs long; with no
such certificate, a vertex still improving in round V (the vertex count) is the
exact criterion (Bellman, 1958). Distances carry their rounding error in a second
double (``rest``), so a cycle whose weights cancel, such as +0.1 and -0.1, never
looks like an improvement.

Scale notes: arcs are split once by tail into hub and other vertices
(:class:`sextant.operators.joins.KeyedLookup`) and the frontier is broadcast
when its counted size allows, so the arcs never shuffle in that case. Offers
are merged with a partially aggregated ``min`` per head, so a hub head gets one
row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.operators.joins import KeyedLookup
from sextant.operators.rounds import RoundStore, input_identity

INF = float("inf")


class NegativeCycleError(ValueError):
    """A cycle of negative total weight is reachable from a vertex with a finite start."""


def usable_weight(weight: str | Column = "weight") -> Column:
    w = F.col(weight) if isinstance(weight, str) else weight
    return w.isNotNull() & ~F.isnan(w)


def usable_arcs(arcs: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: arcs whose weight is neither null nor NaN."""
    return arcs.where(usable_weight()).select("src", "dst", "weight")


def unusable_arcs(arcs: DataFrame) -> DataFrame:
    """Arc rows set aside because their weight is null or NaN."""
    return arcs.where(~usable_weight())


def start_distances(start: DataFrame) -> DataFrame:
    """``(id, dist)``: the smallest starting distance of each listed id."""
    return start.groupBy("id").agg(F.min("dist").alias("dist"))


def initial_distances(vertices: DataFrame, start: DataFrame) -> DataFrame:
    """``(id, dist)`` for every vertex: its smallest start, ``+Infinity`` otherwise."""
    return (vertices.select("id").join(start_distances(start), "id", "left")
            .select("id", F.coalesce("dist", F.lit(INF)).alias("dist")))


def source_distances(vertices: DataFrame, source: int) -> DataFrame:
    """``(id, dist)``: 0 at ``source``, ``+Infinity`` at every other vertex."""
    return vertices.select("id", F.when(F.col("id") == F.lit(source), F.lit(0.0))
                           .otherwise(F.lit(INF)).alias("dist"))


def _finite_tails(dist: DataFrame) -> DataFrame:
    return dist.where(F.col("dist") < F.lit(INF)).select(F.col("id").alias("src"), F.col("dist").alias("src_dist"))


def incoming_candidates(arcs: DataFrame, dist: DataFrame) -> DataFrame:
    """``(id, candidate)``: least ``dist(u) + weight`` over arcs ``u -> id`` with finite ``dist(u)``."""
    offers = usable_arcs(arcs).join(_finite_tails(dist), "src")
    return offers.groupBy(F.col("dst").alias("id")).agg(F.min(F.col("src_dist") + F.col("weight")).alias("candidate"))


def relax_once(arcs: DataFrame, dist: DataFrame) -> DataFrame:
    """``(id, dist, changed)``: one relaxation round over all usable arcs."""
    best = incoming_candidates(arcs, dist)
    return (dist.join(best, "id", "left")
            .select("id", F.least("dist", "candidate").alias("new"),
                    F.coalesce(F.col("candidate") < F.col("dist"), F.lit(False)).alias("changed"))
            .withColumnRenamed("new", "dist"))


def relaxable_arcs(arcs: DataFrame, dist: DataFrame) -> DataFrame:
    """``(src, weight, dst, offered)``: arc rows that would still lower their head's distance."""
    heads = dist.select(F.col("id").alias("dst"), F.col("dist").alias("dst_dist"))
    return (usable_arcs(arcs).join(_finite_tails(dist), "src")
            .join(heads, "dst", "left")
            .withColumn("offered", F.col("src_dist") + F.col("weight"))
            .where(F.col("offered") < F.coalesce("dst_dist", F.lit(INF)))
            .select("src", "weight", "dst", "offered"))


def collapse_parallel(arcs: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: one arc per ordered pair with the least usable weight."""
    return usable_arcs(arcs).groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def _complete(dist: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add arc endpoints missing from ``dist`` at ``+Infinity``; one row per id."""
    ends = (arcs.select(F.col("src").alias("id")).unionByName(arcs.select(F.col("dst").alias("id")))
            .select("id", F.lit(INF).alias("dist")))
    return dist.select("id", "dist").unionByName(ends).groupBy("id").agg(F.min("dist").alias("dist"))


def _label(with_source: bool) -> list[str]:
    return ["dist", "rest", "source", "parent"] if with_source else ["dist", "rest", "parent"]


def _sum_with_rest(dist: str, rest: str, weight: str) -> tuple[Column, Column]:
    """``dist + rest + weight`` as a double and what rounding left out of it (Knuth's two-sum)."""
    d, w = F.col(dist), F.col(weight)
    total = d + w
    added = total - d
    low = F.nanvl(F.col(rest) + ((d - (total - added)) + (w - added)), F.lit(0.0))  # NaN beside infinity
    return total + low, F.nanvl(low - ((total + low) - total), F.lit(0.0))


def _doubling_finds_cycle(store: RoundStore, state: DataFrame, n_vertices: int, tag: str) -> bool:
    """True when the parent pointers of ``state`` contain a cycle.

    ``a_j(v)`` is the ancestor ``2^j`` parent steps up; rows whose chain ends
    drop out. A chain of at least ``n_vertices`` steps repeats a vertex, so a
    surviving row at that length proves a cycle. In a forest the rows vanish
    after about log2(depth) doublings. Each level is written out to keep the
    plan small.
    """
    cur = store.scratch(state.where(F.col("parent").isNotNull())
                        .select(F.col("id").alias("v"), F.col("parent").alias("a")), f"{tag}-0")
    steps, j = 1, 0
    while True:
        if cur.limit(1).count() == 0:
            return False
        if steps >= n_vertices:
            return True
        up = cur.select(F.col("v").alias("a"), F.col("a").alias("a2"))
        j += 1
        cur = store.scratch(cur.join(up, "a").select("v", F.col("a2").alias("a")), f"{tag}-{j}")
        steps *= 2


def shortest_paths(arcs: DataFrame, dist: DataFrame, *, max_rounds: int | None = None,
                   fail_on_negative_cycle: bool = True, with_source: bool = False,
                   with_parent: bool = False, job: str = "shortest_paths", hot_floor: int = 1000,
                   check_from: int = 16) -> tuple[DataFrame, dict]:
    """Relax ``dist`` over usable ``arcs`` to a fixed point; return ``(table, info)``.

    ``table`` is ``(id, dist)``, plus ``source`` with ``with_source``: the
    starting vertex of the best walk, ties going to the smallest id (a
    vertex with a finite start is its own candidate source), and ``parent``
    with ``with_parent``: the tail of the arc that last lowered the distance,
    null for a vertex whose start was never beaten. Every arc
    endpoint gets a row even if ``dist`` misses it. ``info`` has ``rounds``
    and ``n_vertices``.

    With ``max_rounds`` the loop stops after that many rounds: the result is
    then the best over walks of at most ``max_rounds`` arcs, and no negative
    cycle check is made unless ``fail_on_negative_cycle`` (then hitting the
    cap while still improving is an error). Otherwise
    :class:`NegativeCycleError` is raised when a negative cycle is reachable.
    Runs eagerly.
    """
    spark = arcs.sparkSession
    usable = usable_arcs(arcs)
    label = _label(with_source)
    key = [max_rounds, fail_on_negative_cycle, label,
           input_identity(usable, dist)]
    store = RoundStore(spark, job, key)
    start = _complete(dist, usable)
    source_col = (F.when(F.col("dist") < F.lit(INF), F.col("id")).cast("long").alias("source")
                  if with_source else None)
    cols = ["id", "dist", F.lit(0.0).alias("rest")] + ([source_col] if with_source else []) + [
        F.lit(None).cast("long").alias("parent"),
        (F.col("dist") < F.lit(INF)).alias("changed")]
    lookup = None
    try:
        done = store.latest()
        if done is None:
            state = store.save(0, start.select(*cols))
            n_vertices = state.count()
            n_changed = state.where("changed").count()
            store.save_info(0, {"n_vertices": n_vertices, "changed": n_changed})
            k = 0
        else:
            k, state, info = done
            n_vertices, n_changed = info["n_vertices"], info["changed"]
        lookup = KeyedLookup(usable, "src", floor=hot_floor)
        while n_changed:
            if max_rounds is not None and k >= max_rounds:
                if fail_on_negative_cycle:
                    raise NegativeCycleError(f"distances still improve after {max_rounds} rounds")
                break
            if fail_on_negative_cycle and k >= n_vertices:
                raise NegativeCycleError(f"distances still improve in round {k + 1} of {n_vertices} vertices")
            if (fail_on_negative_cycle and k >= check_from and k & (k - 1) == 0
                    and _doubling_finds_cycle(store, state, n_vertices, f"cycle-check-{k}")):
                raise NegativeCycleError(f"parent pointers form a cycle in round {k}")
            frontier = state.where("changed").select(
                F.col("id").alias("src"), F.col("dist").alias("src_dist"), F.col("rest").alias("src_rest"),
                *([F.col("source").alias("src_source")] if with_source else []))
            offers = lookup.join(frontier, "src", table_rows=n_changed)
            total, rest = _sum_with_rest("src_dist", "src_rest", "weight")
            offer = F.struct(
                total.alias("dist"), rest.alias("rest"),
                *([F.col("src_source").alias("source")] if with_source else []),
                F.col("src").alias("parent"))
            best = offers.groupBy(F.col("dst").alias("id")).agg(F.min(offer).alias("b"))
            better = F.struct("b.dist", "b.rest") < F.struct("dist", "rest")
            if with_source:
                better = better | ((F.col("b.dist") == F.col("dist")) & (F.col("b.rest") == F.col("rest"))
                                   & (F.col("b.source") < F.coalesce("source", F.lit(2 ** 63 - 1))))
            improved = F.coalesce(F.col("b").isNotNull() & better, F.lit(False))
            nxt = (state.join(best, "id", "left")
                   .select("id", *[F.when(improved, F.col(f"b.{c}")).otherwise(F.col(c)).alias(c)
                                   for c in label],
                           improved.alias("changed")))
            k += 1
            state = store.save(k, nxt)
            n_changed = state.where("changed").count()
            store.save_info(k, {"n_vertices": n_vertices, "changed": n_changed})
        out = ["id", "dist"] + (["source"] if with_source else []) + (["parent"] if with_parent else [])
        return state.select(*out), {"rounds": k, "n_vertices": n_vertices}
    finally:
        if lookup is not None:
            lookup.release()


def has_negative_cycle(arcs: DataFrame, dist: DataFrame, job: str = "negative_cycle_check") -> bool:
    """Whether a negative cycle is reachable from a vertex with finite ``dist``."""
    try:
        shortest_paths(arcs, dist, job=job)
    except NegativeCycleError:
        return True
    return False


def unit_weight_arcs(arcs: DataFrame) -> DataFrame:
    """Every arc row with weight 1, whatever its stored weight (for hop counts)."""
    return arcs.select("src", "dst", F.lit(1.0).alias("weight"))


def distance_bands(dist: DataFrame, width: float = 10.0) -> DataFrame:
    """``(band_start, n_vertices)``: vertices per band of width ``width``; unreachable ones under null."""
    if not width > 0 or math.isinf(width):
        raise ValueError("width must be a positive finite number")
    band = F.when(F.col("dist") < F.lit(INF),
                  F.floor(F.col("dist") / F.lit(width)) * F.lit(width)).cast("double")
    return dist.groupBy(band.alias("band_start")).agg(F.count(F.lit(1)).alias("n_vertices"))


def reachability_summary(dist: DataFrame) -> DataFrame:
    """One row: vertex count, reachable and unreachable counts, largest and total finite distance."""
    finite = F.col("dist") < F.lit(INF)
    return dist.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count_if(finite).alias("n_reachable"),
        F.count_if(~finite).alias("n_unreachable"),
        F.max(F.when(finite, F.col("dist"))).alias("max_dist"),
        F.sum(F.when(finite, F.col("dist"))).alias("sum_dist"))
