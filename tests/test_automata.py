"""Automaton minimization on small hand-made automata, checked against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from sextant.sources.delimited import parse_edge_lines, read_edges

# Two copies (1, 2 and 3, 4) of one half of an automaton, both entered from state 0.
F3 = [(0, "a", 1), (0, "b", 3), (1, "a", 2), (1, "b", 1), (2, "a", 0), (2, "b", 2), (3, "a", 4), (3, "b", 3),
      (4, "a", 0), (4, "b", 4)]
F3_CLASSES = [(0, 0), (1, 0), (2, 1), (3, 0), (4, 1)]


def tables(spark, transitions, classes):
    return (spark.createDataFrame(transitions, "src long, symbol string, dst long"),
            spark.createDataFrame(classes, "state long, cls long"))


def blocks(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r.cls, set()).add(r.state)
    assert all(min(members) == name for name, members in groups.items())
    return sorted(sorted(m) for m in groups.values())


def brute_force_blocks(n, delta, cls, symbols, depth):
    """States grouped by the classes reached along every word up to ``depth`` (a missing move ends in None)."""
    def run(q, word):
        out = [cls[q]]
        for s in word:
            q = delta.get((q, s)) if q is not None else None
            out.append(cls[q] if q is not None else None)
        return tuple(out)
    words = [w for k in range(depth + 1) for w in itertools.product(symbols, repeat=k)]
    keys = {}
    for q in range(n):
        keys.setdefault(tuple(run(q, w) for w in words), []).append(q)
    return sorted(sorted(v) for v in keys.values())


def test_edge_files_load_like_a_table_of_their_lines(spark, tmp_path):
    """Lines made up for the test; one ends in a carriage return and is malformed either way."""
    lines = ["0,a,7", "0,b,7\r", "", "1,a,\r2", "2,a,0,more"]
    (tmp_path / "edges.txt").write_bytes("\n".join(lines).encode())
    table = parse_edge_lines(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert sorted(read_edges(spark, str(tmp_path)).collect(), key=str) == sorted(table.collect(), key=str)
    assert table.where("well_formed").count() == 2
