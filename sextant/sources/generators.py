"""Random graphs generated on the cluster, reproducible from a seed.

:func:`lognormal_graph` draws each vertex's out-degree as
``floor(exp(mu + sigma * Z))`` for a standard normal ``Z``, redrawn until it
is below ``n``, and sends that many arcs to uniformly chosen heads (loops and
parallel arcs allowed), each with value 1. This is the log-normal graph model
common in graph benchmarks (Malewicz et al., 2010).

Every random number is a hash of ``(seed, purpose, vertex, draw)``, so the
graph depends only on the seed and ``n``, never on how ``spark.range`` splits
the ids into tasks. Each vertex computes its own degree and arcs, so the work
is spread over all tasks with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sextant.operators.graph import Graph

_MASK53 = (1 << 53) - 1


def _uniform(seed: int, tag: str, vertex: Column, draw: Column) -> Column:
    """A uniform double in (0, 1) from 53 bits of a 64-bit hash."""
    bits = F.xxhash64(F.lit(seed), F.lit(tag), vertex, draw).bitwiseAND(F.lit(_MASK53))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def _normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def degree_draws(n: int, mu: float, sigma: float, miss: float = 1e-12) -> int:
    """Draws per vertex so that all of them landing at ``n`` or above has probability below ``miss``."""
    accept = _normal_cdf((math.log(n) - mu) / sigma)
    if accept >= 1.0:
        return 1
    return max(1, math.ceil(math.log(miss) / math.log1p(-accept)))


def lognormal_graph(spark: SparkSession, n: int, seed: int, mu: float = 4.0, sigma: float = 1.3) -> Graph:
    """``Graph(vertices (id, out_degree), edges (src, dst, weight))`` with ``n`` vertices."""
    if n < 1:
        raise ValueError("n must be >= 1")
    draws = degree_draws(n, mu, sigma)
    vid = F.col("id")
    tries = F.transform(
        F.sequence(F.lit(0), F.lit(draws - 1)),
        lambda i: F.floor(F.exp(F.lit(mu) + F.lit(sigma) * F.sqrt(F.lit(-2.0) * F.log(_uniform(seed, "r", vid, i)))
                                * F.cos(F.lit(2 * math.pi) * _uniform(seed, "t", vid, i)))))
    accepted = F.filter(tries, lambda d: d < F.lit(n))
    vertices = spark.range(n).select(vid, F.coalesce(F.get(accepted, 0), F.lit(0)).cast("long").alias("out_degree"))
    arcs = (vertices.where(F.col("out_degree") > 0)
            .select(F.col("id").alias("src"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("out_degree") - 1)).alias("j"))
            .select("src", F.pmod(F.xxhash64(F.lit(seed), F.lit("dst"), F.col("src"), F.col("j")),
                                  F.lit(n)).cast("long").alias("dst"),
                    F.lit(1).alias("weight")))
    return Graph(vertices, arcs)
