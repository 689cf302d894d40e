"""Headerless, comma-separated, unquoted vertex and edge files.

Lines are split at every ``,`` with trailing empty fields dropped (as the
JVM's ``String.split(",")`` does); extra fields are ignored. Ids must be an
optional ``-`` followed by digits and fit in 64 bits; anything else, such as
an empty line, a missing field or ``" 7"``, makes the line malformed.
Malformed lines are kept apart with their text rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ID = r"^-?[0-9]+\z"  # unlike $, \z does not pass over a final line break


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, ",+$", ""), ",")


def _id(field: Column) -> Column:
    """The field as a bigint, or null when it is not a well-formed 64-bit id."""
    return F.when(field.rlike(_ID), field.try_cast("bigint"))


def _parse(lines: DataFrame, line_col: str, names: list[str], ids: set[str]) -> DataFrame:
    fields = _fields(F.col(line_col))
    n = len(names)
    cols = []
    for i, name in enumerate(names):
        f = F.when(F.size(fields) >= n, F.get(fields, i))
        cols.append((_id(f) if name in ids else f).alias(name))
    parsed = lines.select(F.col(line_col).alias("line"), *cols)
    ok = F.lit(True)
    for name in names:
        ok = ok & F.col(name).isNotNull()
    return parsed.withColumn("well_formed", ok)


def parse_vertex_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, id, attr, well_formed)`` for ``id,attr`` lines."""
    return _parse(lines, line_col, ["id", "attr"], {"id"})


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, src, symbol, dst, well_formed)`` for ``src,symbol,dst`` lines."""
    return _parse(lines, line_col, ["src", "symbol", "dst"], {"src", "dst"})


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: the lines of the text files at ``path``, blank lines kept.

    Only a line feed ends a line; a carriage return before it stays, as in a table of the same lines.
    """
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """``(line, id, attr, well_formed)`` for the ``id,attr`` vertex files at ``path``."""
    return parse_vertex_lines(read_lines(spark, path))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """``(line, src, symbol, dst, well_formed)`` for the ``src,symbol,dst`` edge files at ``path``."""
    return parse_edge_lines(read_lines(spark, path))
