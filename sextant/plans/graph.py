"""Graph jobs over ``graph_nodes (id, attr)``, ``arcs (src, weight, dst)`` and ``start_dist (id, dist)``.

Vertices are every id of ``graph_nodes``, ``arcs.src`` and ``arcs.dst`` (and
``start_dist`` for the seeded jobs). Arcs whose weight is null or NaN are set
aside: weighted jobs that publish write them to a quarantine table. A
vertex's start is its smallest ``start_dist`` row, ``+Infinity`` without one.

The ``*_SQL`` constants state the results in DuckDB SQL. Relaxation is
unrolled there for :data:`SQL_ROUNDS` rounds, enough for graphs whose
shortest walks have fewer arcs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.functions.formatting import double_text
from sextant.operators import components, graph, paths, structure
from sextant.session import job_folder
from sextant.sources.sinks import write_table, write_text
from sextant.sources.tables import literal_rows, read_table

DEFAULT_SOURCE = 1000003


def _arcs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arcs").select("src", "dst", "weight")


def _nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "graph_nodes")


def _start(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "start_dist")


def _graph(spark: SparkSession, folder: str) -> graph.Graph:
    return graph.build_graph(_nodes(spark, folder), _arcs(spark, folder))


def _all_ids(spark: SparkSession, folder: str) -> DataFrame:
    arcs = _arcs(spark, folder)
    return graph.distinct_ids((_nodes(spark, folder), "id"), (arcs, "src"), (arcs, "dst"))


def _seeded_vertices(spark: SparkSession, folder: str) -> DataFrame:
    arcs, start = _arcs(spark, folder), _start(spark, folder)
    return graph.distinct_ids((_nodes(spark, folder), "id"), (arcs, "src"), (arcs, "dst"), (start, "id"))


def _seeded_start(spark: SparkSession, folder: str) -> DataFrame:
    return paths.initial_distances(_seeded_vertices(spark, folder), _start(spark, folder))


def _seeded_distances(spark: SparkSession, folder: str, job: str, **kw) -> DataFrame:
    dist, _ = paths.shortest_paths(_arcs(spark, folder), _seeded_start(spark, folder), job=job, **kw)
    return dist


# --- structure -----------------------------------------------------------------

def build_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, attr, listed)``: the complete vertex table."""
    return _graph(spark, folder).vertices


def edge_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, src_attr, weight, dst, dst_attr)`` for every arc row."""
    trips = graph.triplets(_graph(spark, folder), ["attr"])
    return trips.select("src", "src_attr", "weight", "dst", "dst_attr")


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, component)``: the smallest id linked to each vertex by arcs of any direction and weight."""
    arcs = _arcs(spark, folder)
    return (_all_ids(spark, folder).join(components.connected_components(arcs, "src", "dst"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, component)``: the smallest id among the vertices that each vertex reaches and is reached from."""
    arcs = _arcs(spark, folder)
    return (_all_ids(spark, folder).join(structure.strong_components(arcs), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def pagerank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """``(id, rank)``: share of a random walk over the arcs that each vertex holds in the long run."""
    return structure.pagerank(_all_ids(spark, folder), _arcs(spark, folder), damping)


def minimum_spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """``(low_id, high_id, weight)``: the links of least total weight that keep every part connected."""
    return (structure.spanning_forest(paths.usable_arcs(_arcs(spark, folder)))
            .select(F.col("a").alias("low_id"), F.col("b").alias("high_id"), "weight"))


def bridge_links(spark: SparkSession, folder: str) -> DataFrame:
    """``(low_id, high_id, cut_off)``: links whose loss splits the network, and the size of the smaller part."""
    return (structure.bridges(structure.undirected_links(_arcs(spark, folder)))
            .select(F.col("a").alias("low_id"), F.col("b").alias("high_id"), "cut_off"))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, core)``: how deep each vertex lies in the densely linked part of the graph; 0 without neighbours."""
    found = structure.core_numbers(structure.undirected_links(_arcs(spark, folder)))
    return _all_ids(spark, folder).join(found, "id", "left").select("id", F.coalesce("core", F.lit(0)).alias("core"))


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, neighbours, triangles, clustering)``: how closely the neighbours of each vertex are linked."""
    found = _all_ids(spark, folder).join(structure.triangles(structure.undirected_links(_arcs(spark, folder))), "id", "left")
    n = F.coalesce("neighbours", F.lit(0))
    return found.select("id", n.alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles"),
                        F.when(n > 1, 2 * F.coalesce("triangles", F.lit(0)) / (n * (n - 1))).alias("clustering"))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.out_degrees(_graph(spark, folder))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.in_degrees(_graph(spark, folder))


def collapse_parallel_arcs(spark: SparkSession, folder: str) -> DataFrame:
    return paths.collapse_parallel(_arcs(spark, folder))


def arc_checks(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(check, n)``: arc rows affected by each defect kind, zeros included.

    Rows are first grouped by their full value, then by vertex pair, so hub
    pairs are pre-aggregated before any shuffle of raw arcs.
    """
    rows = arcs.groupBy("src", "dst", "weight").agg(F.count(F.lit(1)).alias("c"))
    ids = nodes.select("id").where(F.col("id").isNotNull()).distinct()
    rows = (rows.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("ls")), "src", "left")
            .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("ld")), "dst", "left"))
    c = F.col("c")
    w = F.col("weight")

    def rows_where(cond):
        return F.sum(F.when(cond, c).otherwise(0))

    pairs = rows.groupBy("src", "dst").agg(
        rows_where(w.isNull()).alias("null_weight"),
        rows_where(F.isnan(w)).alias("nan_weight"),
        rows_where(w < 0).alias("negative_weight"),
        rows_where(w == 0).alias("zero_weight"),
        rows_where(F.col("src") == F.col("dst")).alias("self_loop"),
        F.sum(c - 1).alias("repeated_row"),
        (F.count(F.lit(1)) - 1).alias("parallel"),
        rows_where(F.col("ls").isNull()).alias("unlisted_src"),
        rows_where(F.col("ld").isNull()).alias("unlisted_dst"))
    names = ["null_weight", "nan_weight", "negative_weight", "zero_weight", "self_loop",
             "repeated_row", "parallel", "unlisted_src", "unlisted_dst"]
    totals = pairs.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
    return totals.unpivot([], names, "check", "n")


def validate_arcs(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Count arc defects; write unusable arcs to ``quarantine`` and the rest to ``arcs``."""
    arcs = _arcs(spark, folder)
    run = job_folder(spark, "validate_arcs", output_dir)
    write_table(paths.unusable_arcs(arcs), f"{run}/quarantine")
    write_table(paths.usable_arcs(arcs), f"{run}/arcs")
    return write_table(arc_checks(arcs, _nodes(spark, folder)), f"{run}/checks")


def edge_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Every arc row as ``Edge(src,dst,weight)``, written as a text folder."""
    arcs = _arcs(spark, folder)
    line = F.concat(F.lit("Edge("), F.col("src").cast("string"), F.lit(","), F.col("dst").cast("string"),
                    F.lit(","), double_text("weight", "null"), F.lit(")"))
    return write_text(arcs.select(line.alias("report_line")),
                      f"{job_folder(spark, 'edge_report', output_dir)}/report")


# --- one relaxation ------------------------------------------------------------------

def min_incoming_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, candidate)``: the best offer of each vertex's in-arcs under the starting distances."""
    return paths.incoming_candidates(_arcs(spark, folder), paths.start_distances(_start(spark, folder)))


def relaxable_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Arc rows that would still lower a distance under the starting distances."""
    return paths.relaxable_arcs(_arcs(spark, folder), paths.start_distances(_start(spark, folder)))


def relax_distances_once(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, dist, changed)``: one relaxation round from the starting distances."""
    return paths.relax_once(_arcs(spark, folder), _seeded_start(spark, folder))


def init_distances(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """``(id, dist)``: 0 at ``source`` and ``+Infinity`` at every other vertex."""
    return paths.source_distances(_graph(spark, folder).vertices, source)


# --- fixed points ----------------------------------------------------------------------

def seeded_shortest_paths(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """``(id, dist)`` from the starting table; fails on a reachable negative cycle.

    Writes the unusable arcs to ``quarantine`` and the distances to ``distances``.
    """
    run = job_folder(spark, "seeded_shortest_paths", output_dir)
    write_table(paths.unusable_arcs(_arcs(spark, folder)), f"{run}/quarantine")
    dist = _seeded_distances(spark, folder, "seeded_shortest_paths")
    return write_table(dist, f"{run}/distances")


def single_source_distances(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE,
                            output_dir: str | None = None) -> DataFrame:
    """``(id, dist)``: weighted distance from ``source``; fails on a reachable negative cycle."""
    run = job_folder(spark, "single_source_distances", output_dir)
    arcs = _arcs(spark, folder)
    write_table(paths.unusable_arcs(arcs), f"{run}/quarantine")
    start = paths.source_distances(_graph(spark, folder).vertices, source)
    dist, _ = paths.shortest_paths(arcs, start, job="single_source_distances")
    return dist


def hop_count_distances(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """``(id, dist)``: least number of arcs from ``source``, every arc row counting as one step."""
    g = _graph(spark, folder)
    dist, _ = paths.shortest_paths(paths.unit_weight_arcs(g.edges), paths.source_distances(g.vertices, source),
                                   job="hop_count_distances")
    return dist


def hop_limited_distances(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """``(id, dist)``: best start plus weight over walks of at most ``k`` arcs."""
    if k < 0:
        raise ValueError("k must be >= 0")
    dist, _ = paths.shortest_paths(_arcs(spark, folder), _seeded_start(spark, folder), max_rounds=k,
                                   fail_on_negative_cycle=False, job="hop_limited_distances")
    return dist


def nearest_source(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """``(id, source, dist)`` for reachable vertices: the start giving the least distance."""
    run = job_folder(spark, "nearest_source", output_dir)
    write_table(paths.unusable_arcs(_arcs(spark, folder)), f"{run}/quarantine")
    dist = _seeded_distances(spark, folder, "nearest_source", with_source=True)
    return dist.where(F.col("dist") < F.lit(paths.INF)).select("id", "source", "dist")


def shortest_path_tree(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """``(id, parent, dist)`` for reachable vertices: the predecessor on one shortest walk.

    ``parent`` is the tail of an arc ``parent -> id`` with
    ``dist(parent) + weight = dist(id)``; it is null where the starting
    distance is already the best. Following parents from any vertex reaches a
    start vertex, so routes can be rebuilt. Fails on a reachable negative
    cycle. Writes the unusable arcs to ``quarantine``.
    """
    run = job_folder(spark, "shortest_path_tree", output_dir)
    write_table(paths.unusable_arcs(_arcs(spark, folder)), f"{run}/quarantine")
    dist = _seeded_distances(spark, folder, "shortest_path_tree", with_parent=True)
    return dist.where(F.col("dist") < F.lit(paths.INF)).select("id", "parent", "dist")


def negative_cycle_check(spark: SparkSession, folder: str) -> DataFrame:
    """``(has_negative_cycle)``: whether a negative cycle is reachable from a finite start."""
    found = paths.has_negative_cycle(_arcs(spark, folder), _seeded_start(spark, folder))
    return literal_rows(spark, [(found,)], "has_negative_cycle boolean")


def reachability_summary(spark: SparkSession, folder: str) -> DataFrame:
    return paths.reachability_summary(_seeded_distances(spark, folder, "reachability_summary"))


def unreachable_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, listed)``: vertices that no finite start reaches."""
    dist = _seeded_distances(spark, folder, "unreachable_vertices")
    listed = _nodes(spark, folder).select("id").distinct().withColumn("listed", F.lit(True))
    return (dist.where(F.col("dist") == F.lit(paths.INF)).join(listed, "id", "left")
            .select("id", F.coalesce("listed", F.lit(False)).alias("listed")))


def distance_histogram(spark: SparkSession, folder: str, width: float = 10.0) -> DataFrame:
    return paths.distance_bands(_seeded_distances(spark, folder, "distance_histogram"), width)


def distance_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Every vertex as ``(id,dist)``, written as a text folder."""
    dist = _seeded_distances(spark, folder, "distance_report")
    line = F.concat(F.lit("("), F.col("id").cast("string"), F.lit(","), double_text("dist"), F.lit(")"))
    return write_text(dist.select(line.alias("report_line")),
                      f"{job_folder(spark, 'distance_report', output_dir)}/report")


def vertex_program_rounds(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE,
                          max_iter: int = 1000) -> DataFrame:
    """Single-source distances computed by a vertex program (superstep message passing).

    Each vertex holds its best known distance; an arc whose tail improved
    offers ``tail + weight`` to its head, offers are merged
    with ``min`` and a vertex keeps the lower of its value and the offer. The
    result equals :func:`single_source_distances`; the vertex program is the
    general tool (:func:`sextant.operators.graph.pregel`) this job exercises.
    """
    g = _graph(spark, folder)
    usable = paths.usable_arcs(g.edges)
    vertices = g.vertices.select("id", F.when(F.col("id") == F.lit(source), F.lit(0.0))
                                 .otherwise(F.lit(paths.INF)).alias("dist"))
    offer = F.when(F.col("src_dist") < F.lit(paths.INF), F.col("src_dist") + F.col("weight"))
    result, _ = graph.pregel(
        graph.Graph(vertices, usable), "dist", initial_msg=None,
        update=lambda value, msg: F.least(value, msg),
        merge=F.min,
        to_dst=offer, reads="src",
        active="out", max_iter=max_iter, fail_on_cap=True, job="vertex_program_rounds")
    return result.select("id", "dist")


# --- DuckDB statements -------------------------------------------------------------------

SQL_ROUNDS = 24

_VERTICES_SQL = """
SELECT id FROM graph_nodes WHERE id IS NOT NULL
UNION SELECT src FROM arcs UNION SELECT dst FROM arcs"""

_SEEDED_VERTICES_SQL = _VERTICES_SQL + " UNION SELECT id FROM start_dist"

_USABLE_SQL = "SELECT src, dst, weight FROM arcs WHERE weight IS NOT NULL AND NOT isnan(weight)"

_START_SQL = "SELECT id, min(dist) AS dist FROM start_dist GROUP BY id"


def _relaxation_sql(start: str, arcs: str = _USABLE_SQL, rounds: int = SQL_ROUNDS,
                    keyed: bool = False) -> str:
    """CTEs ``ua`` (arcs) and ``d0`` .. ``d<rounds>`` of synchronous relaxation.

    With ``keyed`` every row carries a ``source`` and relaxes only within it.
    """
    src_key = "s.source, " if keyed else ""
    d_key = "d.source, " if keyed else ""
    m_on = " AND m.source = d.source" if keyed else ""
    ctes = [f"ua AS MATERIALIZED ({arcs})", f"d0 AS MATERIALIZED ({start})"]
    for k in range(1, rounds + 1):
        ctes.append(f"""d{k} AS MATERIALIZED (
  SELECT {d_key}d.id, least(d.dist, coalesce(m.c, 'inf'::DOUBLE)) AS dist
  FROM d{k - 1} d LEFT JOIN (
    SELECT {src_key}a.dst, min(s.dist + a.weight) AS c
    FROM ua a JOIN d{k - 1} s ON s.id = a.src WHERE s.dist < 'inf'::DOUBLE
    GROUP BY {src_key}a.dst) m ON m.dst = d.id{m_on})""")
    return "WITH " + ",\n".join(ctes)


_SEEDED_START_SQL = f"""
SELECT v.id, coalesce(s.dist, 'inf'::DOUBLE) AS dist
FROM ({_SEEDED_VERTICES_SQL}) v LEFT JOIN ({_START_SQL}) s ON s.id = v.id"""

_SEEDED_SQL = _relaxation_sql(_SEEDED_START_SQL)

SEEDED_SHORTEST_PATHS_SQL = f"{_SEEDED_SQL}\nSELECT id, dist FROM d{SQL_ROUNDS}"

SINGLE_SOURCE_DISTANCES_SQL = _relaxation_sql(f"""
SELECT id, CASE WHEN id = {DEFAULT_SOURCE} THEN 0.0 ELSE 'inf'::DOUBLE END AS dist
FROM ({_VERTICES_SQL}) v""") + f"\nSELECT id, dist FROM d{SQL_ROUNDS}"

HOP_COUNT_DISTANCES_SQL = _relaxation_sql(f"""
SELECT id, CASE WHEN id = {DEFAULT_SOURCE} THEN 0.0 ELSE 'inf'::DOUBLE END AS dist
FROM ({_VERTICES_SQL}) v""", arcs="SELECT src, dst, 1.0::DOUBLE AS weight FROM arcs") + \
    f"\nSELECT id, dist FROM d{SQL_ROUNDS}"

VERTEX_PROGRAM_ROUNDS_SQL = SINGLE_SOURCE_DISTANCES_SQL

HOP_LIMITED_DISTANCES_SQL = _relaxation_sql(_SEEDED_START_SQL, rounds=3) + "\nSELECT id, dist FROM d3"

RELAX_DISTANCES_ONCE_SQL = _relaxation_sql(_SEEDED_START_SQL, rounds=1) + """
SELECT d1.id, d1.dist, d1.dist < d0.dist AS changed FROM d1 JOIN d0 ON d0.id = d1.id"""

REACHABILITY_SUMMARY_SQL = f"""{_SEEDED_SQL}
SELECT count(*) AS n_vertices,
       count(*) FILTER (WHERE dist < 'inf'::DOUBLE) AS n_reachable,
       count(*) FILTER (WHERE dist = 'inf'::DOUBLE) AS n_unreachable,
       max(dist) FILTER (WHERE dist < 'inf'::DOUBLE) AS max_dist,
       sum(dist) FILTER (WHERE dist < 'inf'::DOUBLE) AS sum_dist
FROM d{SQL_ROUNDS}"""

UNREACHABLE_VERTICES_SQL = f"""{_SEEDED_SQL}
SELECT d.id, d.id IN (SELECT id FROM graph_nodes WHERE id IS NOT NULL) AS listed
FROM d{SQL_ROUNDS} d WHERE d.dist = 'inf'::DOUBLE"""

DISTANCE_HISTOGRAM_SQL = f"""{_SEEDED_SQL}
SELECT CASE WHEN dist < 'inf'::DOUBLE THEN floor(dist / 10.0) * 10.0 END AS band_start,
       count(*) AS n_vertices
FROM d{SQL_ROUNDS} GROUP BY 1"""

NEGATIVE_CYCLE_CHECK_SQL = f"""{_SEEDED_SQL}
SELECT EXISTS (
  SELECT 1 FROM ua a JOIN d{SQL_ROUNDS} s ON s.id = a.src JOIN d{SQL_ROUNDS} t ON t.id = a.dst
  WHERE s.dist < 'inf'::DOUBLE AND s.dist + a.weight < t.dist) AS has_negative_cycle"""

NEAREST_SOURCE_SQL = _relaxation_sql(f"""
SELECT s.id AS source, v.id, CASE WHEN v.id = s.id THEN s.dist ELSE 'inf'::DOUBLE END AS dist
FROM ({_START_SQL}) s, ({_SEEDED_VERTICES_SQL}) v WHERE s.dist < 'inf'::DOUBLE""", keyed=True) + f"""
SELECT id, arg_min(source, (dist, source)) AS source, min(dist) AS dist
FROM d{SQL_ROUNDS} WHERE dist < 'inf'::DOUBLE GROUP BY id"""

MIN_INCOMING_CANDIDATES_SQL = f"""
SELECT a.dst AS id, min(s.dist + a.weight) AS candidate
FROM ({_USABLE_SQL}) a JOIN ({_START_SQL}) s ON s.id = a.src
WHERE s.dist < 'inf'::DOUBLE GROUP BY a.dst"""

RELAXABLE_ARCS_SQL = f"""
SELECT a.src, a.weight, a.dst, s.dist + a.weight AS offered
FROM ({_USABLE_SQL}) a JOIN ({_START_SQL}) s ON s.id = a.src
LEFT JOIN ({_START_SQL}) t ON t.id = a.dst
WHERE s.dist < 'inf'::DOUBLE AND s.dist + a.weight < coalesce(t.dist, 'inf'::DOUBLE)"""

COLLAPSE_PARALLEL_ARCS_SQL = f"SELECT src, dst, min(weight) AS weight FROM ({_USABLE_SQL}) GROUP BY src, dst"

BUILD_GRAPH_VERTICES_SQL = f"""
SELECT v.id, n.attr, n.id IS NOT NULL AS listed
FROM ({_VERTICES_SQL}) v
LEFT JOIN (SELECT id, min(attr) AS attr FROM graph_nodes WHERE id IS NOT NULL GROUP BY id) n ON n.id = v.id"""

EDGE_TRIPLETS_SQL = """
WITH n AS (SELECT id, min(attr) AS attr FROM graph_nodes GROUP BY id)
SELECT a.src, s.attr AS src_attr, a.weight, a.dst, t.attr AS dst_attr
FROM arcs a LEFT JOIN n s ON s.id = a.src LEFT JOIN n t ON t.id = a.dst"""

OUT_DEGREES_SQL = f"""
SELECT v.id, count(a.src) AS out_degree
FROM ({_VERTICES_SQL}) v LEFT JOIN arcs a ON a.src = v.id GROUP BY v.id"""

IN_DEGREES_SQL = f"""
SELECT v.id, count(a.dst) AS in_degree
FROM ({_VERTICES_SQL}) v LEFT JOIN arcs a ON a.dst = v.id GROUP BY v.id"""

INIT_DISTANCES_SQL = f"""
SELECT id, CASE WHEN id = {DEFAULT_SOURCE} THEN 0.0 ELSE 'inf'::DOUBLE END AS dist FROM ({_VERTICES_SQL}) v"""

VALIDATE_ARCS_SQL = """
WITH r AS (SELECT src, dst, weight, count(*) AS c FROM arcs GROUP BY ALL),
n AS (SELECT DISTINCT id FROM graph_nodes WHERE id IS NOT NULL),
t AS (
  SELECT
    coalesce(sum(c) FILTER (WHERE weight IS NULL), 0) AS null_weight,
    coalesce(sum(c) FILTER (WHERE isnan(weight)), 0) AS nan_weight,
    coalesce(sum(c) FILTER (WHERE weight < 0), 0) AS negative_weight,
    coalesce(sum(c) FILTER (WHERE weight = 0), 0) AS zero_weight,
    coalesce(sum(c) FILTER (WHERE src = dst), 0) AS self_loop,
    coalesce(sum(c - 1), 0) AS repeated_row,
    count(*) - count(DISTINCT (src, dst)) AS parallel,
    coalesce(sum(c) FILTER (WHERE src NOT IN (SELECT id FROM n)), 0) AS unlisted_src,
    coalesce(sum(c) FILTER (WHERE dst NOT IN (SELECT id FROM n)), 0) AS unlisted_dst
  FROM r)
SELECT "check", n::BIGINT AS n FROM (UNPIVOT (SELECT COLUMNS(*)::BIGINT FROM t) ON COLUMNS(*) INTO NAME "check" VALUE n)"""

TRIANGLE_COUNTS_SQL = f"""
WITH link AS (SELECT DISTINCT src AS a, dst AS b FROM (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs) WHERE src <> dst),
     degree AS (SELECT a AS id, count(*) AS n FROM link GROUP BY a),
     corner AS (SELECT x.a AS id, count(*) AS t FROM link x JOIN link y ON x.b = y.a JOIN link z ON y.b = z.a AND z.b = x.a
                WHERE x.b < y.b GROUP BY x.a)
SELECT v.id, coalesce(n, 0), coalesce(t, 0), CASE WHEN n > 1 THEN 2.0 * coalesce(t, 0) / (n * (n - 1)) END
FROM ({_VERTICES_SQL}) v LEFT JOIN degree USING (id) LEFT JOIN corner USING (id)"""
