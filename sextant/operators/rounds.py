"""Completed rounds of an iterative job, stored as tables in the shared folder.

Fixed-point jobs (shortest paths, partition refinement) run one Spark plan per
round. Writing each round's state as Parquet does three things: it cuts the
lineage so plans stay the same size however many rounds run, it resets the
size estimates the planner sees, and it survives executor and driver loss.
A rerun of the same job over the same inputs finds the last completed round
and continues from there.

A round is complete when its ``_ROUND.json`` marker exists; the marker is
written only after the data, so a round interrupted mid-write is ignored and
recomputed. Rounds are written to fresh folders and never replaced.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.session import shared_root

_MARKER = "_ROUND.json"
_ROUND_DIR = re.compile(r"round-(\d{6})-[0-9a-f]+$")


class HadoopFiles:
    """Small helper over the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(path)) if s.isDirectory()]

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._p(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


def input_identity(*frames: DataFrame) -> list:
    """Row count and content hash of each DataFrame, the same in every process.

    Two tables share an identity only if they hold the same rows, in any order, so
    a filtered table, other starting values or a file replaced under its old name
    all count as other inputs. Costs one scan of each table.
    """
    out = []
    for df in frames:
        columns = sorted(df.columns)
        sums = [F.sum(F.xxhash64(*columns, F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
        out.append([columns, *map(str, df.agg(F.count(F.lit(1)), *sums).first())])
    return out


class RoundStore:
    """The completed rounds of one job over one input.

    ``key`` identifies the input and parameters (see :func:`input_identity`);
    two runs with the same key share their rounds.
    """

    def __init__(self, spark: SparkSession, job: str, key: list, root: str | None = None):
        digest = hashlib.sha256(json.dumps([job, key], sort_keys=True, default=str).encode()).hexdigest()[:20]
        self.spark = spark
        self.base = f"{(root or shared_root(spark) + '/sextant-rounds').rstrip('/')}/{job}/{digest}"
        self._fs = HadoopFiles(spark, self.base)
        self._written: list[str] = []
        self._folders: dict[int, str] = {}

    def latest(self, within: int | None = None) -> tuple[int, DataFrame, dict] | None:
        """The last completed round, of those up to ``within``, as ``(round, state, info)``, or None."""
        best = None
        for name in self._fs.children(self.base):
            m = _ROUND_DIR.match(name)
            if m and self._fs.exists(f"{self.base}/{name}/{_MARKER}"):
                k = int(m.group(1))
                if (within is None or k <= within) and (best is None or k > best[0]):
                    best = (k, name)
        if best is None:
            return None
        k, name = best
        info = json.loads(self._fs.read_text(f"{self.base}/{name}/{_MARKER}"))
        return k, self.spark.read.parquet(f"{self.base}/{name}/state"), info

    def save(self, k: int, state: DataFrame, info: dict | None = None) -> DataFrame:
        """Write round ``k``, mark it complete when ``info`` is given, return the stored state.

        Without ``info`` the round stays incomplete until :meth:`save_info`,
        for loops whose bookkeeping is computed from the stored state.
        """
        folder = f"{self.base}/round-{k:06d}-{uuid.uuid4().hex[:8]}"
        state.write.mode("errorifexists").parquet(f"{folder}/state")
        self._written.append(folder)
        self._folders[k] = folder
        if info is not None:
            self.save_info(k, info)
        return self.spark.read.parquet(f"{folder}/state")

    def save_info(self, k: int, info: dict) -> None:
        """Mark round ``k`` (written by :meth:`save` in this run) complete with its bookkeeping."""
        self._fs.write_text(f"{self._folders[k]}/{_MARKER}", json.dumps({"round": k, **info}))

    def scratch(self, df: DataFrame, name: str) -> DataFrame:
        """Write a working table of this run below the job's folder and return it read back."""
        folder = f"{self.base}/work-{name}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        self._written.append(folder)
        return self.spark.read.parquet(folder)
