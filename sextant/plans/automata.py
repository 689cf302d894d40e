"""Automaton jobs over ``dfa_transitions`` / ``dfa_classes`` or the raw vertex and edge lines.

Transitions are the distinct rows of ``dfa_transitions`` and each state's
initial class comes from ``dfa_classes`` (repeated rows once). Jobs that need
a deterministic automaton raise :class:`sextant.operators.automata.AutomatonError`
and publish nothing when a state lacks an initial class or has two, or a
``(src, symbol)`` has two targets.

The ``*_SQL`` constants state the results in DuckDB SQL; refinement is
unrolled there for :data:`SQL_ROUNDS` rounds, enough for any automaton that
stabilizes within that many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import automata, graph
from sextant.session import job_folder
from sextant.sources import delimited
from sextant.sources.sinks import write_table, write_text
from sextant.sources.tables import literal_rows, read_table


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "dfa_transitions"), read_table(spark, folder, "dfa_classes")


def minimize_dfa(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Each state's equivalence class, published as a state-to-class table."""
    t, c = _tables(spark, folder)
    partition = automata.minimize(t, c, job="minimize_dfa")
    return write_table(partition, f"{job_folder(spark, 'minimize_dfa', output_dir)}/classes")


def shortest_accepted_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's shortest word to an accepting state; states with nulls are dead ends."""
    return automata.shortest_accepted_words(*_tables(spark, folder))


def dfa_reachable_states(spark: SparkSession, folder: str) -> DataFrame:
    """States reachable from the start state; the others can go before minimization."""
    return automata.reachable_states(read_table(spark, folder, "dfa_start"), read_table(spark, folder, "dfa_transitions"))


def refine_partition_rounds(spark: SparkSession, folder: str, rounds: int = 1) -> DataFrame:
    """The partition after ``rounds`` refinement rounds from the initial classes."""
    t, c = _tables(spark, folder)
    partition, _ = automata.refine_rounds(t, c, rounds=rounds, job="refine_partition_rounds")
    return partition


def early_stop_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The partition where refinement stops once no state's successor-block count changes.

    This rule can stop while classes are still splitting; :func:`minimize_dfa`
    gives the true equivalence.
    """
    t, c = _tables(spark, folder)
    partition, _ = automata.refine_rounds(t, c, rule="diversity", job="early_stop_partition")
    return partition


def refinement_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(round, n_classes)`` for rounds 0..K, K being the first round adding no class."""
    t, c = _tables(spark, folder)
    _, counts = automata.refine_rounds(t, c, job="refinement_class_counts")
    return literal_rows(spark, counts, "round int, n_classes bigint")


def successor_signatures(spark: SparkSession, folder: str) -> DataFrame:
    t, c = _tables(spark, folder)
    return automata.successor_signatures(t, c)


def successor_diversity(spark: SparkSession, folder: str) -> DataFrame:
    t, c = _tables(spark, folder)
    return automata.successor_diversity(t, c)


def validate_dfa(spark: SparkSession, folder: str) -> DataFrame:
    t, c = _tables(spark, folder)
    return automata.automaton_checks(t, c)


def equivalence_class_sizes(spark: SparkSession, folder: str) -> DataFrame:
    t, c = _tables(spark, folder)
    partition = automata.minimize(t, c, job="minimize_dfa")
    return automata.class_sizes(partition, c)


def quotient_transitions(spark: SparkSession, folder: str) -> DataFrame:
    t, c = _tables(spark, folder)
    partition = automata.minimize(t, c, job="minimize_dfa")
    return automata.quotient_transitions(t, partition)


def minimization_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: states, transitions, equivalence classes and quotient transitions, and the state ratio.

    ``n_states`` and ``n_transitions`` count the distinct automaton;
    ``n_classes`` and ``n_quotient_transitions`` the minimized one;
    ``state_ratio`` is ``n_classes / n_states`` (null without states).
    """
    t, c = _tables(spark, folder)
    partition = automata.minimize(t, c, job="minimize_dfa")
    quotient = automata.quotient_transitions(t, partition)
    counts = (partition.select(F.lit("n_states").alias("k"))
              .unionByName(partition.where(F.col("state") == F.col("cls")).select(F.lit("n_classes").alias("k")))
              .unionByName(automata.distinct_transitions(t).select(F.lit("n_transitions").alias("k")))
              .unionByName(quotient.select(F.lit("n_quotient_transitions").alias("k")))
              .groupBy("k").count())
    n = {r.k: r["count"] for r in counts.collect()}
    states, classes = n.get("n_states", 0), n.get("n_classes", 0)
    row = (states, n.get("n_transitions", 0), classes, n.get("n_quotient_transitions", 0),
           classes / states if states else None)
    return literal_rows(spark, [row], "n_states bigint, n_transitions bigint, n_classes bigint, "
                                      "n_quotient_transitions bigint, state_ratio double")


def dfa_class_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The classes as ``(state,cls)`` text lines, written as a text folder."""
    t, c = _tables(spark, folder)
    partition = automata.minimize(t, c, job="minimize_dfa")
    report = partition.select(F.format_string("(%d,%d)", "state", "cls").alias("report_line"))
    return write_text(report, f"{job_folder(spark, 'dfa_class_report', output_dir)}/report")


# --- from raw files -----------------------------------------------------------

def parse_vertex_lines(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Well-formed ``id,attr`` lines as typed rows; malformed lines go to a quarantine table."""
    parsed = delimited.parse_vertex_lines(read_table(spark, folder, "dfa_vertex_lines"))
    run = job_folder(spark, "parse_vertex_lines", output_dir)
    stored = write_table(parsed, f"{run}/parsed")
    write_table(stored.where(~F.col("well_formed")).select("line"), f"{run}/quarantine")
    return stored.where(F.col("well_formed")).select("id", "attr")


def parse_edge_lines(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Well-formed ``src,symbol,dst`` lines as transitions; malformed lines go to a quarantine table."""
    parsed = delimited.parse_edge_lines(read_table(spark, folder, "dfa_edge_lines"))
    run = job_folder(spark, "parse_edge_lines", output_dir)
    stored = write_table(parsed, f"{run}/parsed")
    write_table(stored.where(~F.col("well_formed")).select("line"), f"{run}/quarantine")
    return stored.where(F.col("well_formed")).select("src", "symbol", "dst")


def load_automaton_files(spark: SparkSession, vertex_files: str, edge_files: str,
                         output_dir: str | None = None) -> DataFrame:
    """``(src, src_attr, symbol, dst, dst_attr)`` for every well-formed line of the edge files.

    Writes the malformed lines to ``vertex_quarantine`` and ``edge_quarantine`` and the
    vertices, one row per id, to ``vertices``. A vertex has the smallest attribute of
    its lines, or null if only edges name it.
    """
    run = job_folder(spark, "load_automaton_files", output_dir)
    vertices, edges = delimited.read_vertices(spark, vertex_files), delimited.read_edges(spark, edge_files)
    for lines, name in ((vertices, "vertex_quarantine"), (edges, "edge_quarantine")):
        write_table(lines.where(~F.col("well_formed")).select("line"), f"{run}/{name}")
    loaded = graph.build_graph(vertices.where("well_formed"), edges.where("well_formed").select("src", "symbol", "dst"))
    loaded = graph.Graph(write_table(loaded.vertices.select("id", "attr"), f"{run}/vertices"), loaded.edges)
    return graph.triplets(loaded).select("src", "src_attr", "symbol", "dst", "dst_attr")


def automaton_from_lines(vertex_lines: DataFrame, edge_lines: DataFrame,
                         supervisor: int = -1) -> tuple[DataFrame, DataFrame]:
    """``(transitions, classes)`` from raw vertex and edge lines.

    Identical lines count once and malformed ones take no part. The
    ``supervisor`` vertex and every edge touching it are dropped. A state's
    initial class is the text after the last ``:`` of its attribute.
    """
    vertices = (delimited.parse_vertex_lines(vertex_lines.select("line").distinct())
                .where(F.col("well_formed") & (F.col("id") != supervisor)))
    edges = (delimited.parse_edge_lines(edge_lines.select("line").distinct())
             .where(F.col("well_formed") & (F.col("src") != supervisor) & (F.col("dst") != supervisor)))
    classes = vertices.select(F.col("id").alias("state"),
                              F.substring_index("attr", ":", -1).alias("cls"))
    return edges.select("src", "symbol", "dst"), classes


def minimize_dfa_from_files(spark: SparkSession, folder: str, output_dir: str | None = None,
                            max_rounds: int = 100) -> DataFrame:
    """Equivalence classes of the automaton in the raw vertex and edge files.

    Malformed lines take no part and are written to the tables ``vertex_quarantine``
    and ``edge_quarantine`` of the run. Fails if classes still split after
    ``max_rounds`` rounds.
    """
    run = job_folder(spark, "minimize_dfa_from_files", output_dir)
    vertex_lines, edge_lines = (read_table(spark, folder, name) for name in ("dfa_vertex_lines", "dfa_edge_lines"))
    for lines, parse, name in ((vertex_lines, delimited.parse_vertex_lines, "vertex_quarantine"),
                               (edge_lines, delimited.parse_edge_lines, "edge_quarantine")):
        write_table(parse(lines).where(~F.col("well_formed")).select("line"), f"{run}/{name}")
    t, c = automaton_from_lines(vertex_lines, edge_lines)
    partition = automata.minimize(t, c, max_rounds=max_rounds, job="minimize_dfa_from_files")
    return write_table(partition, f"{run}/classes")


# --- DuckDB statements -------------------------------------------------------------

SQL_ROUNDS = 20


_TABLE_TRANSITIONS_SQL = "SELECT DISTINCT src, symbol, dst FROM dfa_transitions"
_TABLE_CLASSES_SQL = "SELECT DISTINCT state, cls FROM dfa_classes"


def _refinement_ctes(rounds: int = SQL_ROUNDS, transitions: str = _TABLE_TRANSITIONS_SQL,
                     classes: str = _TABLE_CLASSES_SQL) -> str:
    """CTEs ``p0`` .. ``p<rounds>`` of ``(state, block, n_succ)``."""
    parts = [
        f"t AS ({transitions})",
        f"c AS ({classes})",
        "s AS (SELECT state FROM c UNION SELECT src FROM t UNION SELECT dst FROM t)",
        "p0 AS MATERIALIZED (SELECT s.state, min(s.state) OVER (PARTITION BY c.cls) AS block, "
        "1::BIGINT AS n_succ FROM s JOIN c ON c.state = s.state)",
    ]
    for k in range(rounds):
        parts.append(f"""p{k + 1} AS MATERIALIZED (
  SELECT state, min(state) OVER (PARTITION BY block, sig) AS block, n_succ FROM (
    SELECT p.state, p.block,
           coalesce(list({{'symbol': t.symbol, 'b': q.block}} ORDER BY t.symbol)
                    FILTER (WHERE t.symbol IS NOT NULL), []) AS sig,
           count(DISTINCT q.block)::BIGINT AS n_succ
    FROM p{k} p LEFT JOIN t ON t.src = p.state LEFT JOIN p{k} q ON q.state = t.dst
    GROUP BY p.state, p.block))""")
    return "WITH " + ",\n".join(parts)


def _counts_sql(rounds: int = SQL_ROUNDS) -> str:
    return " UNION ALL ".join(
        f"SELECT {k} AS round, count(DISTINCT block)::BIGINT AS n FROM p{k}" for k in range(rounds + 1))


MINIMIZE_DFA_SQL = f"""
{_refinement_ctes()}
SELECT state, block AS cls FROM p{SQL_ROUNDS}
"""

REFINE_PARTITION_ROUNDS_SQL = f"""
{_refinement_ctes(1)}
SELECT state, block AS cls FROM p1
"""

REFINEMENT_CLASS_COUNTS_SQL = f"""
{_refinement_ctes()},
counts AS ({_counts_sql()}),
stop AS (SELECT min(a.round) AS k FROM counts a JOIN counts b ON b.round = a.round - 1 WHERE a.n = b.n)
SELECT round::INTEGER AS round, n AS n_classes FROM counts WHERE round <= (SELECT k FROM stop)
"""

# The diversity rule: the first round k whose successor-block counts all equal round k-1's.
EARLY_STOP_PARTITION_SQL = f"""
{_refinement_ctes()},
changes AS ({" UNION ALL ".join(
    f"SELECT {k} AS round, count(*) FILTER (WHERE a.n_succ <> b.n_succ) AS n "
    f"FROM p{k} a JOIN p{k - 1} b ON a.state = b.state" for k in range(1, SQL_ROUNDS + 1))}),
stop AS (SELECT min(round) AS k FROM changes WHERE n = 0),
picked AS ({" UNION ALL ".join(
    f"SELECT {k} AS round, state, block FROM p{k}" for k in range(1, SQL_ROUNDS + 1))})
SELECT state, block AS cls FROM picked WHERE round = (SELECT k FROM stop)
"""

EQUIVALENCE_CLASS_SIZES_SQL = f"""
{_refinement_ctes()}
SELECT p.block AS cls, count(*)::BIGINT AS n_states, min(c.cls)::BIGINT AS initial_cls
FROM p{SQL_ROUNDS} p JOIN c ON c.state = p.state GROUP BY p.block
"""

QUOTIENT_TRANSITIONS_SQL = f"""
{_refinement_ctes()}
SELECT a.block AS src_cls, t.symbol, min(b.block) AS dst_cls
FROM t JOIN p{SQL_ROUNDS} a ON a.state = t.src JOIN p{SQL_ROUNDS} b ON b.state = t.dst
GROUP BY a.block, t.symbol
"""

DFA_CLASS_REPORT_SQL = f"""
{_refinement_ctes()}
SELECT '(' || state || ',' || block || ')' AS report_line FROM p{SQL_ROUNDS}
"""

DFA_REACHABLE_STATES_SQL = """
WITH RECURSIVE r AS (
  SELECT state FROM dfa_start UNION SELECT t.dst FROM r JOIN dfa_transitions t ON t.src = r.state)
SELECT state FROM r
"""

# Backwards from the accepting states; symbols are single characters, so words compare as text.
SHORTEST_ACCEPTED_WORDS_SQL = """
WITH RECURSIVE states AS (
  SELECT state FROM dfa_classes UNION SELECT src FROM dfa_transitions UNION SELECT dst FROM dfa_transitions),
t AS (SELECT DISTINCT src, symbol, dst FROM dfa_transitions),
depth(state, length) USING KEY (state) AS (
  SELECT DISTINCT state, 0 FROM dfa_classes WHERE cls = 1
  UNION
  SELECT DISTINCT t.src, d.length + 1 FROM depth d JOIN t ON t.dst = d.state
  WHERE t.src NOT IN (SELECT state FROM recurring.depth)),
words(state, length, word) AS (
  SELECT state, length, '' FROM depth WHERE length = 0
  UNION ALL
  SELECT d.state, d.length, min(t.symbol || w.word)
  FROM words w JOIN t ON t.dst = w.state JOIN depth d ON d.state = t.src AND d.length = w.length + 1
  GROUP BY d.state, d.length)
SELECT s.state, w.length::BIGINT AS length, w.word FROM states s LEFT JOIN words w USING (state)
"""

SUCCESSOR_SIGNATURES_SQL = """
WITH t AS (SELECT DISTINCT src, symbol, dst FROM dfa_transitions),
c AS (SELECT state, min(cls) AS cls FROM (SELECT DISTINCT state, cls FROM dfa_classes) GROUP BY state),
s AS (SELECT state FROM c UNION SELECT src FROM t UNION SELECT dst FROM t),
sig AS (SELECT t.src, list_sort(list({'symbol': t.symbol, 'cls': d.cls})) AS sig
        FROM t LEFT JOIN c d ON d.state = t.dst GROUP BY t.src)
SELECT s.state, c.cls, coalesce(sig.sig, []) AS sig
FROM s LEFT JOIN c ON c.state = s.state LEFT JOIN sig ON sig.src = s.state
"""

SUCCESSOR_DIVERSITY_SQL = """
WITH t AS (SELECT DISTINCT src, symbol, dst FROM dfa_transitions),
c AS (SELECT state, min(cls) AS cls FROM (SELECT DISTINCT state, cls FROM dfa_classes) GROUP BY state)
SELECT t.src AS state, count(DISTINCT d.cls)::BIGINT AS n_succ, count(DISTINCT d.cls) <> 1 AS changed
FROM t LEFT JOIN c d ON d.state = t.dst GROUP BY t.src
"""

VALIDATE_DFA_SQL = """
WITH t AS (SELECT DISTINCT src, symbol, dst FROM dfa_transitions),
c AS (SELECT DISTINCT state, cls FROM dfa_classes),
s AS (SELECT state FROM c UNION SELECT src FROM t UNION SELECT dst FROM t)
SELECT * FROM (VALUES
  ('repeated_transition_row', (SELECT count(*) FROM dfa_transitions) - (SELECT count(*) FROM t)),
  ('conflicting_transition',
   (SELECT count(*) FROM (SELECT src, symbol FROM t GROUP BY ALL HAVING count(*) > 1))),
  ('missing_transition', (SELECT count(*) FROM s) * (SELECT count(DISTINCT symbol) FROM t)
                         - (SELECT count(*) FROM (SELECT DISTINCT src, symbol FROM t))),
  ('state_without_class', (SELECT count(*) FROM s WHERE state NOT IN (SELECT state FROM c))),
  ('conflicting_class', (SELECT count(*) FROM (SELECT state FROM c GROUP BY state HAVING count(*) > 1))),
  ('repeated_class_row', (SELECT count(*) FROM dfa_classes) - (SELECT count(*) FROM c))
) v("check", n)
"""

# Vertex and edge lines: fields after dropping trailing empty ones.
PARSE_VERTEX_LINES_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS x FROM dfa_vertex_lines)
SELECT x[1]::BIGINT AS id, x[2] AS attr FROM f
WHERE len(x) >= 2 AND regexp_full_match(x[1], '-?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
"""

PARSE_EDGE_LINES_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS x FROM dfa_edge_lines)
SELECT x[1]::BIGINT AS src, x[2] AS symbol, x[3]::BIGINT AS dst FROM f
WHERE len(x) >= 3 AND regexp_full_match(x[1], '-?[0-9]+') AND regexp_full_match(x[3], '-?[0-9]+')
  AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL
"""

# The automaton of the raw files: identical lines once, malformed lines and the
# supervisor vertex -1 (with its edges) left out, the label after the last ':'.
_FILE_TRANSITIONS_SQL = f"""
SELECT DISTINCT src, symbol, dst
FROM ({PARSE_EDGE_LINES_SQL.replace('FROM dfa_edge_lines', 'FROM (SELECT DISTINCT line FROM dfa_edge_lines)')})
WHERE src <> -1 AND dst <> -1"""

_FILE_CLASSES_SQL = f"""
SELECT DISTINCT id AS state, string_split(attr, ':')[-1] AS cls
FROM ({PARSE_VERTEX_LINES_SQL.replace('FROM dfa_vertex_lines', 'FROM (SELECT DISTINCT line FROM dfa_vertex_lines)')})
WHERE id <> -1"""

MINIMIZE_DFA_FROM_FILES_SQL = f"""
{_refinement_ctes(SQL_ROUNDS, _FILE_TRANSITIONS_SQL, _FILE_CLASSES_SQL)}
SELECT state, block AS cls FROM p{SQL_ROUNDS}
"""

MINIMIZATION_SUMMARY_SQL = f"""
{_refinement_ctes()},
q AS (SELECT DISTINCT a.block, t.symbol FROM t JOIN p{SQL_ROUNDS} a ON a.state = t.src)
SELECT (SELECT count(*) FROM p{SQL_ROUNDS})::BIGINT AS n_states,
       (SELECT count(*) FROM t)::BIGINT AS n_transitions,
       (SELECT count(DISTINCT block) FROM p{SQL_ROUNDS})::BIGINT AS n_classes,
       (SELECT count(*) FROM q)::BIGINT AS n_quotient_transitions,
       (SELECT count(DISTINCT block) FROM p{SQL_ROUNDS})::DOUBLE
         / nullif((SELECT count(*) FROM p{SQL_ROUNDS}), 0) AS state_ratio
"""
