"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly the table ``name``, whether it is one file or a folder of parts.

    File streams need a folder or a glob; a single-alternative ``{...}`` is a
    glob that matches only that name.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def literal_rows(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small table of driver-side values built from literals.

    The rows become one literal array expanded in the plan, so no Python
    worker is started and no data is shipped from Python; used for the few
    scalars a job computes on the driver (check counts, round counts).
    """
    fields = (schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema).fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
