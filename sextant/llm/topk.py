"""Exact top-k search by inner product with columnar branch and bound.

Vectors are held in vertical layout, one row per dimension. Scores are
accumulated one block of dimensions at a time. After each block, the mass that a
candidate and the query have left in the remaining dimensions bounds what can
still be added (Cauchy-Schwarz); candidates whose upper bound is below the k-th
best lower bound are dropped and the survivors compacted, so that later blocks
touch only them. No candidate that could still reach the result is dropped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH_SCHEMA = "query_id long, query_key long, candidate_id long, score long"


def quantized(vector: str, scale: int):
    """Every component x as floor(scale * x)."""
    return F.transform(F.col(vector), lambda x: F.floor(F.lit(scale) * x.cast("double")))


def usable(vector: str):
    """True for vectors without null, NaN or infinite components."""
    odd = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(True))


def _vertical(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """A list column as an array of (dimension, row); shorter vectors end in zeros."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), dims), dtype=np.int64)
    out[np.arange(dims) < lengths[:, None]] = flat
    return np.ascontiguousarray(out.T)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int, step: int = 16) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its k best rows (ties to smaller ids), itself left out.

    ``queries`` and ``rows`` are integer arrays of (dimension, vector).
    """
    dims = rows.shape[0]
    heaviest = np.argsort(-np.square(rows.astype(np.float64)).sum(axis=1), kind="stable")
    rows, queries = rows[heaviest], queries[heaviest]
    top = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(dims, 1)
    if top < 2**53:  # floating point is exact on these integers, and faster
        rows, queries = rows.astype(np.float64), queries.astype(np.float64)
    cuts = [*range(0, dims, step), dims]

    def mass_after(x: np.ndarray) -> list[np.ndarray]:
        squares = np.square(x.astype(np.float64))
        return [np.sqrt(squares[c:].sum(axis=0)) * (1 + 1e-9) for c in cuts]

    query_mass, row_mass = mass_after(queries), mass_after(rows)
    first = queries[:cuts[min(1, len(cuts) - 1)]].T @ rows[:cuts[min(1, len(cuts) - 1)]]
    out = []
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(row_ids != query_ids[q])
        score = first[q, alive]
        for b in range(1, len(cuts) - 1):
            if len(alive) > k:
                slack = query_mass[b][q] * row_mass[b][alive] + 1e-6
                worst = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= worst
                alive, score = alive[keep], score[keep]
            score = score + queries[cuts[b]:cuts[b + 1], q] @ rows[cuts[b]:cuts[b + 1], alive]
        if len(alive) > k:
            keep = score >= np.partition(score, len(alive) - k)[len(alive) - k]
            alive, score = alive[keep], score[keep]
        order = np.lexsort((row_ids[alive], -score))[:k]
        out.append((row_ids[alive][order], score[order].astype(np.int64)))
    return out


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                        vector_col: str = "embedding", scale: int = 256, block_rows: int = 2048,
                        block_queries: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest integer inner product for each query.

    Components are turned into ``floor(scale * x)``. Returns ``query_id``, ``rank``
    (from 1), the row's id and ``score``; ties go to smaller ids, and a query with
    fewer candidates gets all of them. A row is never a candidate for the query of
    its own id. Vectors that are null or hold null, NaN or infinite components take
    no part, nor do rows without an id; shorter vectors count as ending in zeros.
    Repeated rows are separate candidates, but a repeated query is answered once;
    different vectors under one query id each get their own ``k`` rows.

    Both sides are cut into blocks by a hash of the id, and each pair of blocks is
    searched by one task; only its k best rows per query leave it.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.where(F.col(id_col).isNotNull() & usable(vector_col))
                .select(F.col(id_col).cast("long").alias("id"), quantized(vector_col, scale).alias("v")))

    rows = prepared(vectors)
    asked = prepared(queries).distinct().withColumn("key", F.xxhash64("v"))
    n_rows, dims = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    n_asked, asked_dims = asked.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    dims = max(dims, asked_dims)
    row_blocks, query_blocks = (max(1, math.ceil(n / size)) for n, size in
                                ((n_rows, block_rows), (n_asked, block_queries)))

    def blocked(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Rows with their own block, repeated for every block of the other side."""
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def search(asked_block: pa.Table, row_block: pa.Table) -> pa.Table:
        ids, query_keys, found, scores = [], [], [], []
        if asked_block.num_rows and row_block.num_rows:
            query_ids = asked_block["id"].to_numpy()
            best = best_in_block(_vertical(asked_block["v"], dims), query_ids,
                                 _vertical(row_block["v"], dims), row_block["id"].to_numpy(), k)
            ids, query_keys = (np.repeat(column, [len(b[0]) for b in best])
                               for column in (query_ids, asked_block["key"].to_numpy()))
            found, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        return pa.table({"query_id": pa.array(ids, pa.int64()), "query_key": pa.array(query_keys, pa.int64()),
                         "candidate_id": pa.array(found, pa.int64()),
                         "score": pa.array(scores, pa.int64())})

    keys = ["query_block", "row_block"]
    matches = (blocked(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
               .cogroup(blocked(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys))
               .applyInArrow(search, MATCH_SCHEMA))
    best_first = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "candidate_id")
    return (matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("candidate_id").alias(id_col), "score"))
