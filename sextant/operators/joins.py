"""Joins that stay balanced when a few keys carry a large share of the rows.

A hash join sends every row of a key to one task, so a hub vertex that is the
tail of a tenth of all arcs, or a sink state that receives a third of all
transitions, would make one task do that share of the work. Both helpers here
split the hot keys off and join them against a broadcast of just their rows
on the other side. The broadcast is bounded by construction: a key is hot
only if it holds at least ``share`` of the rows, so there are at most
``1 / share`` hot keys. The remaining keys join by an ordinary shuffle.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.sources.tables import literal_rows

DEFAULT_SHARE = 1e-3
# Size up to which a table of numbers is broadcast whole. Every broadcast passes through the
# driver, and a loop makes one in each round, so only small tables go that way.
BROADCAST_BYTES = 1 << 20


def hot_threshold(total_rows: int, share: float = DEFAULT_SHARE, floor: int = 1000) -> int:
    """Row count from which a key is treated as hot."""
    return max(floor, math.ceil(share * total_rows))


class KeyedLookup:
    """A large fact table joined repeatedly against small-per-key tables on one key.

    The facts are split once into rows of hot keys and the rest, and both
    parts are persisted, the rest partitioned and sorted by key. Loops that join
    the same facts every round (arcs by tail, transitions by target) pay for that
    once, and each round moves only the other table.
    """

    def __init__(self, facts: DataFrame, key: str, share: float = DEFAULT_SHARE, floor: int = 1000,
                 persist: bool = True, broadcast_bytes: int = BROADCAST_BYTES):
        self.key = key
        self.broadcast_bytes = broadcast_bytes
        counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        total = facts.count()
        self.threshold = hot_threshold(total, share, floor)
        # At most total / threshold <= 1 / share keys, so the list is bounded.
        hot = [tuple(r) for r in counts.where(F.col("c") >= self.threshold).select(key).collect()]
        spark = facts.sparkSession
        self.hot_keys = literal_rows(spark, hot, facts.select(key).schema)
        self.n_hot = len(hot)
        if self.n_hot:
            hot = F.broadcast(self.hot_keys)
            self.hot_facts = facts.join(hot, key, "left_semi")
            self.cold_facts = facts.join(hot, key, "left_anti")
        else:
            self.hot_facts = None
            self.cold_facts = facts
        if persist:
            # Loops join the same facts every round; a one-off join reads them once.
            parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
            self.cold_facts = (self.cold_facts.repartition(parts, key).sortWithinPartitions(key)
                               .persist(StorageLevel.MEMORY_AND_DISK))
            if self.hot_facts is not None:
                self.hot_facts = self.hot_facts.persist(StorageLevel.MEMORY_AND_DISK)
        self.sorted = persist
        self.n_rows = total

    def join(self, table: DataFrame, table_key: str, table_rows: int | None = None,
             how: str = "inner") -> DataFrame:
        """Join the facts with ``table`` (one row per ``table_key``); ``how`` is inner or left.

        When ``table_rows`` is known and the table, at its columns' default widths,
        takes at most ``broadcast_bytes``, it is broadcast whole and no fact row
        moves. Otherwise hot keys meet a broadcast of their
        table rows and the rest join by shuffle.
        """
        table = table.withColumnRenamed(table_key, self.key) if table_key != self.key else table
        row_bytes = table._jdf.schema().defaultSize()
        if table_rows is not None and table_rows * row_bytes <= self.broadcast_bytes:
            parts = [self.cold_facts.join(F.broadcast(table), self.key, how)]
            if self.hot_facts is not None:
                parts.append(self.hot_facts.join(F.broadcast(table), self.key, how))
        else:
            # Stored facts are ready for a merge join; a broadcast would only load the driver.
            parts = [self.cold_facts.join(table.hint("merge") if self.sorted else table, self.key, how)]
            if self.hot_facts is not None:
                hot_rows = table.join(F.broadcast(self.hot_keys), self.key, "left_semi")
                parts.append(self.hot_facts.join(F.broadcast(hot_rows), self.key, how))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def release(self) -> None:
        for df in (self.hot_facts, self.cold_facts):
            if df is not None:
                df.unpersist()


def join_group_names(members: DataFrame, groups: DataFrame, keys: list[str],
                     size_col: str, threshold: int) -> DataFrame:
    """Attach each member's group columns, splitting off groups of ``threshold`` members or more.

    ``groups`` holds one row per key with its member count in ``size_col``.
    Large groups are few (members / threshold at most) and are broadcast; the
    members of small groups shuffle-join as usual.
    """
    hot = groups.where(F.col(size_col) >= threshold).drop(size_col)
    cold = groups.where(F.col(size_col) < threshold).drop(size_col)
    hot_part = members.join(F.broadcast(hot), keys)
    cold_part = (members.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
                 .join(cold, keys))
    return hot_part.unionByName(cold_part)
