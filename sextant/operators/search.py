"""Literal substring search over text lines.

Needles are literal and case-sensitive: ``Column.contains`` compares bytes,
so nothing is normalized and regular-expression characters have no special
meaning. Several needles are tested in a single scan of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_needles(needles: Sequence[str]) -> list[str]:
    needles = list(needles)
    if not needles or any(not isinstance(n, str) or n == "" for n in needles):
        raise ValueError("needles must be non-empty strings")
    if len(set(needles)) != len(needles):
        raise ValueError("needles must be distinct")
    return needles


def filter_lines(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """Rows whose line contains ``needle``; all columns kept, repeats kept."""
    check_needles([needle])
    return lines.where(F.col(line_col).contains(F.lit(needle)))


def match_lines(lines: DataFrame, needles: Sequence[str] = ("a", "B"),
                keep: tuple[str, ...] = ("path", "line_no", "line"),
                line_col: str = "line") -> DataFrame:
    """``(needle, keep...)``: one row per input row and needle it contains.

    One scan: each line keeps the array of needles it contains and is
    exploded over it, so a line with two needles yields two rows.
    """
    needles = check_needles(needles)
    line = F.col(line_col)
    found = F.filter(F.array(*[F.lit(n) for n in needles]), lambda n: line.contains(n))
    return (lines.select(F.explode(found).alias("needle"), *keep))


def _count_columns(needles: list[str], line_col: str):
    line = F.col(line_col)
    return [F.count_if(line.contains(F.lit(n))).alias(f"n{i}") for i, n in enumerate(needles)]


def unpivot_counts(counted: DataFrame, needles: list[str], *keys: str) -> DataFrame:
    """Turn columns ``n0, n1, ...`` (one per needle) into ``(keys..., needle, n)`` rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n"))
                      for i, n in enumerate(needles)])
    return (counted.select(*keys, F.explode(pairs).alias("e"))
            .select(*keys, "e.needle", F.col("e.n").cast("long").alias("n")))


def count_matching_lines(lines: DataFrame, needles: Sequence[str] = ("a", "B"),
                         line_col: str = "line") -> DataFrame:
    """``(needle, n)``: matching rows per needle, zeros included, in one pass."""
    needles = check_needles(needles)
    return unpivot_counts(lines.agg(*_count_columns(needles, line_col)), needles)


def match_counts_by(lines: DataFrame, needles: Sequence[str] = ("a", "B"),
                    key: str = "path", line_col: str = "line") -> DataFrame:
    """``(key, needle, n)`` for every distinct key and needle, zeros included."""
    needles = check_needles(needles)
    counted = lines.groupBy(key).agg(*_count_columns(needles, line_col))
    return unpivot_counts(counted, needles, key)
