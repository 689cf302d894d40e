"""Balanced shards of whole groups by longest-processing-time scheduling.

Documents with equal texts form a group that must stay in one shard. The groups
are taken from the largest to the smallest, and each goes to the shard that is
least loaded so far, which a heap hands out.

The heap runs on the driver, so it must not see every group. Groups of one size are
interchangeable: it gets the list of sizes with the number of groups of each, and
tells how many of them go to each shard. There are few different sizes, since
they all add up to no more than the bytes of the corpus (14 million of them take
100 TB). Spark then numbers the groups of each size and deals them out.
A single group larger than a fair share makes its shard that much larger.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.common import stored
from sextant.operators.joins import hot_threshold, join_group_names

BROADCAST_SIZES = 500_000  # up to so many different sizes, their shares are broadcast


def longest_first(sizes: list[tuple[int, int]], shards: int) -> list[list[int]]:
    """How many groups of each ``(size, groups)`` every shard gets, largest size first, each to the least-loaded shard.

    Of equally loaded shards the first is taken. The shares are listed in the order of ``sizes``.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = [[0] * shards for _ in sizes]
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i][0]):
        size, left = sizes[i]
        if left > shards:
            # Each shard takes groups until it reaches a common level, the highest they suffice for.
            low, high = heap[0][0], heap[0][0] + size * left + 1
            while high - low > 1:
                level = (low + high) // 2
                low, high = (level, high) if sum(max(0, -((load - level) // size)) for load, _ in heap) <= left else (low, level)
            for place, (load, shard) in enumerate(heap):
                placed[i][shard] = max(0, -((load - low) // size))
                heap[place] = (load + size * placed[i][shard], shard)
            left -= sum(placed[i])
            heapq.heapify(heap)
        for _ in range(left):
            load, shard = heap[0]
            placed[i][shard] += 1
            heapq.heapreplace(heap, (load + size, shard))
    return placed


def numbered(rows: DataFrame, part: str, block: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, gapless from 0 within each ``part``, which may hold most rows.

    Rows are numbered within the blocks of a part, and a block starts where the ones before it end.
    """
    before = Window.partitionBy(part).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(part, block).agg(F.count(F.lit(1)).alias("n"))
              .select(part, block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy(part, block).orderBy(*order)
    return (rows.withColumn("place", F.row_number().over(within)).join(starts, [part, block])
            .withColumn("place", F.col("start") + F.col("place") - 1).drop("start"))


def balance_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                   blocks: int = 4096) -> DataFrame:
    """Assign every document to a shard and to a gapless slot in it.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``. A null text counts as an empty one. Repeated rows are
    placed like any others, each in a slot of its own. An empty table gives an
    empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content")), "shard-facts")
    groups = stored(facts.groupBy("content").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"))
                    .withColumn("block", F.pmod("content", F.lit(blocks))), "shard-groups")
    sizes = [tuple(r) for r in groups.groupBy("bytes").count().collect()]
    shares = spark.createDataFrame(pa.table({
        "bytes": pa.array([size for size, _ in sizes], pa.int64()),
        "share": pa.array(longest_first(sizes, shards), pa.list_(pa.int64()))}))
    # The first groups of a size go to shard 0, the next ones to shard 1, and so on.
    first_after = F.transform(F.sequence(F.lit(1), F.lit(shards)),
                              lambda n: F.aggregate(F.slice("share", F.lit(1), n), F.lit(0).cast("long"), lambda a, b: a + b))
    shares = shares.select("bytes", first_after.alias("first_after"))
    placed = (numbered(groups, "bytes", "block", ["content"])
              .join(F.broadcast(shares) if len(sizes) <= BROADCAST_SIZES else shares, "bytes")
              .select("content", "copies", F.size(F.filter("first_after", lambda n: n <= F.col("place"))).alias("shard")))
    sharded = (join_group_names(facts, placed, ["content"], "copies", hot_threshold(facts.count()))
               .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))
    return (numbered(sharded, "shard", "block", ["id", "text_crc32"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("place").alias("slot")))
