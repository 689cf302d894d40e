"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same
``batch_id`` and the same rows. :class:`BatchLog` stores every batch in its
own folder, ``batch-<id>-<attempt>``, and treats a batch as written once one
attempt has its ``_SUCCESS`` marker; a replayed batch that is already written
is skipped, and an attempt that died half way is ignored by readers. Nothing
is ever overwritten or removed, so restarts can neither lose nor double-count
a batch.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators.rounds import HadoopFiles
from sextant.sources.tables import literal_rows

_BATCH_DIR = re.compile(r"batch-(\d{12})-[0-9a-f]+$")


class BatchLog:
    """The written micro-batches of one streaming job, below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._fs = HadoopFiles(spark, self.folder)

    def complete(self) -> dict[int, str]:
        """``{batch_id: folder}`` for every batch with a finished attempt (the first by name)."""
        found: dict[int, str] = {}
        for name in sorted(self._fs.children(self.folder)):
            m = _BATCH_DIR.match(name)
            path = f"{self.folder}/{name}"
            if m and int(m.group(1)) not in found and self._fs.exists(f"{path}/_SUCCESS"):
                found[int(m.group(1))] = path
        return found

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write ``batch`` for ``batch_id`` unless an attempt of that batch already finished."""
        prefix = f"batch-{batch_id:012d}-"
        for name in self._fs.children(self.folder):
            if name.startswith(prefix) and self._fs.exists(f"{self.folder}/{name}/_SUCCESS"):
                return
        batch.write.mode("errorifexists").parquet(f"{self.folder}/{prefix}{uuid.uuid4().hex[:8]}")

    def read(self, schema: str) -> DataFrame:
        """All written batches with a ``batch_id`` column; empty with ``schema`` when none."""
        done = self.complete()
        if not done:
            return literal_rows(self.spark, [], f"{schema}, batch_id bigint")
        # One scan of every written batch; the batch id is read back from the file path.
        batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"batch-(\d{12})-", 1).cast("long")
        return (self.spark.read.schema(schema).parquet(*done.values())
                .withColumn("batch_id", batch_id))
