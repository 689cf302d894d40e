"""Structure of a graph: cycles, rank, cores, spanning forests, bridges and triangles.

All functions take arcs as ``(src, dst, ...)`` and work in rounds of joins and
aggregations; every round is stored in the session's shared folder, so a lost executor
costs one round. A hub may be an end of a large share of all arcs: lookups by vertex
split such keys off, and everything that arrives at a hub is aggregated before it is
shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.operators.components import connected_components
from sextant.operators.graph import Graph, map_vertices, pregel, triplets
from sextant.operators.joins import KeyedLookup, hot_threshold, join_group_names
from sextant.operators.paths import shortest_paths
from sextant.session import job_folder
from sextant.sources.sinks import write_table

# Flips vertex ids before they are compared, another way each round, so that the order of ids
# along a path does not decide how many rounds it takes.
FLIPS = (0x5BD1E9955BD1E995, 0x27D4EB2F165667C5, 0x165667B19E3779F9, 0x1B873593CC9E2D51)


def _keep(state: DataFrame, path: str) -> DataFrame:
    """Write a round's vertex table and cache it partitioned by ``id``: all joins of the next round share one shuffle."""
    parts = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_table(state, path).repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK)


def undirected_links(arcs: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b``: pairs of different vertices joined by an arc of either direction."""
    return (arcs.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def _both_ways(links: DataFrame) -> DataFrame:
    """``(id, other)``: every link seen from both of its ends."""
    return links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("e")).select("e.*")


def strong_components(arcs: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex on a cycle with other vertices; ``component`` is the smallest id there.

    Vertices without such a cycle are left out: each is its own component. Each pass

    1. drops vertices that no arc enters or no arc leaves, again and again;
    2. gives each vertex the least label that can reach it, by a vertex program. The vertices
       whose own label that is are the pivots, one for each colour;
    3. sends word back from the pivots against the arcs. Those it reaches in their colour are their components.

    Arcs between colours lie on no cycle, so each pass goes on within the colours. Labels are
    ids with some bits flipped, which splits even a long row of components about in half.
    """
    spark = arcs.sparkSession
    folder = job_folder(spark, "strong_components")
    left = write_table(arcs.where("src != dst").select("src", "dst").distinct(), f"{folder}/arcs")
    found, n, k = [], left.count(), 0
    while n:
        k += 1
        trimmed = write_table(left.join(left.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                              .join(left.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"), f"{folder}/trim-{k}")
        before, n = n, trimmed.count()
        left = trimmed
        if n < before:
            continue
        ids = left.select(F.col("src").alias("id")).distinct()  # every vertex left has an arc out
        label = F.col("id").bitwiseXOR(F.lit(FLIPS[k % len(FLIPS)]))
        coloured, _ = pregel(
            map_vertices(Graph(ids, left), colour=label), "colour", None, F.least, F.min, to_dst=F.col("src_colour"), reads="src",
            active="out", max_iter=1 << 20, job="strong_components_colours")
        inside = Graph(coloured, write_table(triplets(Graph(coloured, left), ["colour"]).where("src_colour = dst_colour")
                                             .select("src", "dst"), f"{folder}/inside-{k}"))
        reached, _ = pregel(
            map_vertices(inside, found=label == F.col("colour")), "found", None, lambda old, new: old | new, F.bool_or,
            to_src=F.when(F.col("dst_found"), F.lit(True)), reads="dst",
            active="in", max_iter=1 << 20, job="strong_components_members")
        members = reached.where("found").select("id", "colour")
        names = members.groupBy("colour").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("n"))
        found.append(write_table(join_group_names(members, names, ["colour"], "n", hot_threshold(n)).select("id", "component"),
                                 f"{folder}/found-{k}"))
        open_ids = reached.where("NOT found").select("id")
        left = write_table(inside.edges.join(open_ids.withColumnRenamed("id", "src"), "src", "left_semi")
                           .join(open_ids.withColumnRenamed("id", "dst"), "dst", "left_semi"), f"{folder}/left-{k}")
        n = left.count()
    out = spark.createDataFrame([], "id long, component long")
    for part in found:
        out = out.union(part)
    return out


def pagerank(vertices: DataFrame, arcs: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """``(id, rank)`` for every row of ``vertices (id)``; each rank is within the share ``error`` of its exact value.

    Every arc row counts as a link, also repeated ones and loops. Vertices without links
    out share their rank among all. The ranks are a sum of terms, one for each number of links
    followed; a round makes the next term. What is still missing is close to a mix of the last two terms
    but one, and least squares find the mix that solves the equations best.

    The loop ends when, after ``k`` terms, no equation is off by more than the share ``error / k`` of
    the vertex's sum so far. Followed along all further links, such a gap adds at most ``error / k`` of the exact rank for
    each of the ``k`` terms. A round shuffles only what arrives at the vertices; every third one is stored.
    """
    spark = vertices.sparkSession
    folder = job_folder(spark, "pagerank")
    out = arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    n = vertices.count()
    base = F.lit((1 - damping) / max(n, 1))
    lookup = KeyedLookup(arcs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times")), "src")
    # `rank` is the sum of all terms before `term`.
    state = _keep(vertices.select("id").join(out, "id", "left").select(
        "id", "links", F.lit(0.0).alias("rank"), base.alias("term"), F.lit(0.0).alias("last"), F.lit(0.0).alias("older")), f"{folder}/round-0")
    # The equations' gaps are `term` less a mix of these two, all as shares of the rank.
    gap, one, two = (x / F.col("rank") for x in (F.col("term"), F.col("last") - F.col("term"), F.col("older") - F.col("last")))
    loose = F.sum(F.when(F.col("links").isNull(), F.col("term")))
    unlinked, k, mix = state.agg(loose).first()[0] or 0.0, 0, (0.0, 0.0)
    while n:
        k += 1
        sent = state.where("links IS NOT NULL").select(F.col("id").alias("src"), (F.col("term") / F.col("links")).alias("share"))
        arrived = (lookup.join(sent, "src").groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("share") * F.col("times")).alias("arrived")))
        added = state.join(arrived.hint("merge"), "id", "left").select(
            "id", "links", (F.col("rank") + F.col("term")).alias("rank"),
            (damping * (F.coalesce("arrived", F.lit(0.0)) + F.lit(unlinked / n))).alias("term"),
            F.col("term").alias("last"), F.col("last").alias("older"))
        before, state = state, _keep(added, f"{folder}/round-{k}") if k % 3 == 0 else added.persist(StorageLevel.MEMORY_AND_DISK)
        unlinked, gg, g1, g2, s11, s12, s22 = (x or 0.0 for x in state.agg(
            loose, *(F.sum(x * y) for x, y in ((gap, gap), (gap, one), (gap, two), (one, one), (one, two), (two, two)))).first())
        before.unpersist()
        if k == 1:
            continue
        mix = [float(x) for x in np.linalg.lstsq(np.array([[s11, s12], [s12, s22]]), np.array([g1, g2]), rcond=None)[0]]
        # The largest gap is at least the root of the mean square, which needs no further look at the table.
        square = gg - mix[0] * g1 - mix[1] * g2
        if square <= n * (error / k) ** 2 and state.agg(F.max(F.abs(gap - mix[0] * one - mix[1] * two))).first()[0] <= error / k:
            break
    ranks = write_table(state.select("id", (F.col("rank") + mix[0] * F.col("last") + mix[1] * F.col("older")).alias("rank")),
                        f"{folder}/ranks")
    lookup.release()
    state.unpersist()
    return ranks


def core_numbers(links: DataFrame) -> DataFrame:
    """``(id, core)`` of every vertex of ``links (a, b)``, which hold each pair of neighbours once.

    A vertex starts with its number of neighbours. Each round gives it the largest ``h`` such that ``h``
    neighbours have ``h`` or more; values only fall, and where they stand still they are the core numbers.
    """
    folder = job_folder(links.sparkSession, "core_numbers")
    ends = write_table(_both_ways(links), f"{folder}/ends")
    values = _keep(ends.groupBy("id").agg(F.count(F.lit(1)).alias("core")), f"{folder}/round-0")
    total = values.agg(F.sum("core")).first()[0]
    hubs = F.broadcast(values.where(F.col("core") >= hot_threshold(total or 0)).select("id"))
    to_hubs = KeyedLookup(ends.join(hubs, "id", "left_semi"), "other")
    to_others = KeyedLookup(ends.join(hubs, "id", "left_anti"), "other")
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    k, before = 0, None
    while total != before:
        k, before = k + 1, total
        told = values.withColumnRenamed("id", "other")
        # A hub's neighbours become one row for each different value before they meet.
        seen = to_others.join(told, "other").select("id", "core", F.lit(1).cast("long").alias("n"))
        if to_hubs.n_rows:
            seen = seen.union(to_hubs.join(told, "other").groupBy("id", "core").agg(F.count(F.lit(1)).alias("n")))
        seen = seen.repartition(parts, "id").groupBy("id", "core").agg(F.sum("n").alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("core")))
        last, values = values, _keep(seen.withColumn("h", F.least("core", at_least)).groupBy("id").agg(F.max("h").alias("core")),
                                     f"{folder}/round-{k}")
        total = values.agg(F.sum("core")).first()[0]
        last.unpersist()
    cores = write_table(values, f"{folder}/cores")
    for used in (to_hubs, to_others):
        used.release()
    values.unpersist()
    return cores


def triangles(links: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles)`` of every vertex of ``links (a, b)``, which hold each pair of neighbours once.

    Each link points from the end with fewer neighbours to the other one. A vertex then has few links
    out, at most the square root of twice their number, however many neighbours it has; a triangle is two links
    out of one vertex whose ends are linked.
    """
    folder = job_folder(links.sparkSession, "triangles")
    degrees = write_table(_both_ways(links).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")), f"{folder}/degrees")
    n = degrees.count()

    def with_degree(rows: DataFrame, end: str) -> DataFrame:
        return KeyedLookup(rows, end, persist=False).join(
            degrees.select(F.col("id").alias(end), F.col("neighbours").alias(f"n_{end}")), end, table_rows=n)

    a, b = F.struct(F.col("n_a").alias("n"), F.col("a").alias("id")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("id"))
    directed = write_table(with_degree(with_degree(links, "a"), "b").select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")),
                           f"{folder}/directed")
    one, two = directed.select("u", F.col("v").alias("x")), directed.select("u", F.col("v").alias("y"))
    wedges = one.join(two, "u").where("x < y")
    closed = wedges.join(directed.select(F.col("u").alias("x"), F.col("v").alias("y")), ["x", "y"])
    found = closed.select(F.explode(F.array("u.id", "x.id", "y.id")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(found, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def spanning_forest(arcs: DataFrame) -> DataFrame:
    """``(a, b, weight)``: the links of least total weight that keep connected vertices of ``arcs`` connected.

    The weight of a link is the least of its arcs' weights, in either direction. Links are taken by weight,
    then ``a``, then ``b``, so no two are equal and the forest is unique. In each round every group of
    vertices takes its first link to another group, and groups so linked become one: at least half of them
    go. Of several links between two groups only the first is kept.
    """
    folder = job_folder(arcs.sparkSession, "spanning_forest")
    link = F.struct("weight", "a", "b").alias("link")
    links = write_table(arcs.where("src != dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                        .agg(F.min("weight").alias("weight")).select(F.col("a").alias("x"), F.col("b").alias("y"), link),
                        f"{folder}/links-0")
    forest, k = links.select("link").limit(0), 0
    while links.take(1):
        k += 1
        ends = links.select(F.explode(F.array(F.struct(F.col("x").alias("id"), F.col("y").alias("to"), "link"),
                                              F.struct(F.col("y").alias("id"), F.col("x").alias("to"), "link"))).alias("e")).select("e.*")
        first = write_table(ends.groupBy("id").agg(F.min(F.struct("link", "to")).alias("first")).select("id", "first.*"),
                            f"{folder}/first-{k}")
        forest = forest.union(first.select("link"))
        # Following first links ends in two groups that chose the same link; the smaller one is the root.
        back = first.select(F.col("id").alias("to"), F.col("to").alias("back"))
        parents = first.join(back, "to").select("id", F.when((F.col("back") == F.col("id")) & (F.col("id") < F.col("to")), F.col("id"))
                                                .otherwise(F.col("to")).alias("root"))
        jump, moved = 0, 1
        while moved:
            parents = write_table(parents, f"{folder}/roots-{k}-{jump}")
            n, jump = parents.count(), jump + 1
            above = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
            up = KeyedLookup(parents, "root", persist=False).join(above, "root", table_rows=n)
            moved = up.where("root != above").limit(1).count()
            parents = up.select("id", F.col("above").alias("root")) if moved else parents
        for end in ("x", "y"):
            links = (KeyedLookup(links, end, persist=False).join(parents.withColumnRenamed("id", end), end, table_rows=n)
                     .drop(end).withColumnRenamed("root", end))
        links = write_table(links.where("x != y").groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
                            .agg(F.min("link").alias("link")), f"{folder}/links-{k}")
    return forest.distinct().select("link.a", "link.b", "link.weight")


def bridges(links: DataFrame) -> DataFrame:
    """``(a, b, cut_off)``: links of ``links (a, b)`` without which their ends are no longer connected.

    ``cut_off`` is the number of vertices in the smaller of the two parts that remain.

    A search from the smallest id of every connected part makes a tree. Every link outside the
    tree gets a random label of 128 bits, and every vertex the labels of its links combined by XOR. Over
    all vertices below a tree link, labels of links that stay below it cancel out. What remains is zero only if no
    other link leads out, so that the tree link is a bridge; by chance it is zero once in 2^128 links.

    The sums over all vertices below another reach twice as far down in each round. The search takes as many
    rounds as the longest of the shortest ways from its start has links.
    """
    folder = job_folder(links.sparkSession, "bridges")
    links = write_table(links.select("a", "b"), f"{folder}/links")
    # The components leave out the smallest id of each part.
    parts = connected_components(links)
    parts = write_table(parts.union(parts.select("component", "component").distinct()), f"{folder}/parts")
    n = parts.count()
    tree, _ = shortest_paths(_both_ways(links).select(F.col("id").alias("src"), F.lit(1.0).alias("weight"), F.col("other").alias("dst")),
                             parts.where("id = component").select("id", F.lit(0.0).alias("dist")),
                             fail_on_negative_cycle=False, with_parent=True, job="bridge_search")
    taken = tree.where("parent IS NOT NULL").select(F.least("id", "parent").alias("a"), F.greatest("id", "parent").alias("b"))
    labelled = _both_ways(links.join(taken, ["a", "b"], "left_anti")).select(
        "id", *(F.xxhash64(F.least("id", "other"), F.greatest("id", "other"), F.lit(seed)).alias(f"label_{seed}") for seed in (1, 2)))
    labels = [F.bit_xor(f"label_{seed}").alias(f"label_{seed}") for seed in (1, 2)]
    own = labelled.groupBy("id").agg(*labels)
    state = write_table(tree.select("id", "parent", F.col("parent").alias("above"), F.lit(1).cast("long").alias("size"))
                        .join(own, "id", "left").fillna(0, ["label_1", "label_2"]), f"{folder}/round-0")
    k = 0
    while (lower := state.where("above IS NOT NULL")).take(1):
        k += 1
        # `above` lies 2^(k-1) links up, and a row holds the sums over all vertices less far below it.
        added = lower.groupBy(F.col("above").alias("id")).agg(
            F.sum("size").alias("more"), *(F.bit_xor(f"label_{seed}").alias(f"more_{seed}") for seed in (1, 2)))
        higher = (KeyedLookup(lower.select("id", "above"), "above", persist=False)
                  .join(state.select(F.col("id").alias("above"), F.col("above").alias("next")), "above", table_rows=n).select("id", "next"))
        state = write_table(
            state.join(added, "id", "left").join(higher, "id", "left").fillna(0, ["more", "more_1", "more_2"])
            .select("id", "parent", F.col("next").alias("above"), (F.col("size") + F.col("more")).alias("size"),
                    *(F.col(f"label_{seed}").bitwiseXOR(F.col(f"more_{seed}")).alias(f"label_{seed}") for seed in (1, 2))),
            f"{folder}/round-{k}")
    found = state.where("parent IS NOT NULL AND label_1 = 0 AND label_2 = 0").select("id", "parent", "size").join(parts, "id")
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("n")).withColumn("whole", F.col("n"))
    return join_group_names(found, sizes, ["component"], "n", hot_threshold(n)).select(
        F.least("id", "parent").alias("a"), F.greatest("id", "parent").alias("b"),
        F.least("size", F.col("whole") - F.col("size")).alias("cut_off"))
