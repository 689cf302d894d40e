"""Helpers shared by the corpus operators: stored intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sextant.session import job_folder
from sextant.sources.sinks import write_table


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared folder and read it back.

    The stored copy cuts the lineage, so a lost executor costs one task of the
    current step and not the steps before it.
    """
    return write_table(df, job_folder(df.sparkSession, job))


def map_batches(df: DataFrame, schema: str | StructType,
                make: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Run a function over Arrow batches of ``df``.

    ``make`` is called once in each task and returns the function that turns a
    batch into a dictionary of the output columns, by name.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                columns = work(batch)
                yield pa.RecordBatch.from_arrays(
                    [column.cast(f.type) if isinstance(column := columns[f.name], pa.Array)
                     else pa.array(column, type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, added: str, make: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """``df`` with the columns ``added`` (names and types) that a function makes from Arrow batches.

    ``make`` is as for :func:`map_batches`, but its function returns the added columns
    only. A column of ``df`` with the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in new.names]

    def make_all():
        work = make()
        return lambda batch: {**{f.name: batch[f.name] for f in kept}, **work(batch)}

    return map_batches(df, StructType([*kept, *new]), make_all)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def sample_share(key, share):
    """True for about ``share`` of the rows, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share
