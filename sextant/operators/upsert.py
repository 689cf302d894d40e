"""A count table kept by part, in which a part whose input changed is counted anew.

The table lives in a folder. A commit writes only the rows of the parts it replaces, below
``data/commit=<n>-<id>/``, then the list of all parts, each with its input version and the
commit that holds it, as ``<n>-<id>/_PARTS.json``; readers take the highest list. A part is
replaced as a whole, so replaying it after a failure changes nothing, rows that
arrive late for a known part are counted exactly once, and a commit that died
before its list is ignored. Commits are never changed or removed, which also
keeps earlier states readable. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators.rounds import HadoopFiles
from sextant.sources.tables import literal_rows

_LIST = "_PARTS.json"
_COMMIT = re.compile(r"(\d{9})-[0-9a-f]+$")


class PartTable:
    """Rows of ``schema`` in ``folder``, kept by the string column ``part``."""

    def __init__(self, spark: SparkSession, folder: str, part: str, schema: str):
        self.spark, self.folder, self.part, self.schema = spark, folder.rstrip("/"), part, schema
        self._fs = HadoopFiles(spark, self.folder)

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the last commit, and the input version and commit of every part."""
        found = [name for name in self._fs.children(self.folder)
                 if _COMMIT.match(name) and self._fs.exists(f"{self.folder}/{name}/{_LIST}")]
        if not found:
            return 0, {}
        last = max(found)
        return int(last.partition("-")[0]), json.loads(self._fs.read_text(f"{self.folder}/{last}/{_LIST}"))

    def parts(self) -> dict[str, str]:
        """Input version of every part in the table."""
        return {part: version for part, (version, _) in self._latest()[1].items()}

    def read(self) -> DataFrame:
        """The current table; empty before the first commit."""
        held = defaultdict(list)
        for part, (_, commit) in self._latest()[1].items():
            held[commit].append(part)
        columns = literal_rows(self.spark, [], self.schema)
        if not held:
            return columns
        # Both columns are folder names, so only current parts are read.
        current = reduce(lambda a, b: a | b, ((F.col("commit") == commit) & F.col(self.part).isin(parts)
                                              for commit, parts in held.items()))
        return (self.spark.read.schema(f"{self.schema}, commit string").parquet(f"{self.folder}/data")
                .where(current).select(*columns.columns))

    def replace(self, rows: DataFrame, versions: dict[str, str]) -> None:
        """Put ``rows`` in the place of all rows of the parts in ``versions``."""
        number, known = self._latest()
        commit = f"{number + 1:09d}-{uuid.uuid4().hex[:8]}"
        # Brings the rows of a part together, but splits parts too large for a task.
        together = rows.hint("rebalance", F.col(self.part))
        together.write.mode("errorifexists").partitionBy(self.part).parquet(f"{self.folder}/data/commit={commit}")
        self._fs.write_text(f"{self.folder}/{commit}/{_LIST}",
                            json.dumps(known | {part: [version, commit] for part, version in versions.items()}))
