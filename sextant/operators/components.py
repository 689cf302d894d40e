"""Connected components of an undirected graph given as pairs of vertex ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.session import job_folder
from sextant.sources.sinks import write_table


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id of every vertex that is linked to a smaller one, directly or not.

    Returns ``id`` and ``component``. Direction, repeats, self-links and rows with a
    null end do not matter. Vertices without a link to another one are left out:
    each is its own component.

    Every round points the larger neighbours of a vertex at its smallest
    neighbour, then does the same for the smaller ones, until each component is a
    star around its smallest id. That takes about log(vertices) rounds. The rounds
    are written to the session's shared folder. A vertex's smallest neighbour comes
    from a partially aggregated minimum, so a hub costs one row per task.
    """
    spark = links.sparkSession
    folder = job_folder(spark, "components")
    pairs = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    links_now = write_table(pairs, f"{folder}/round-0")
    before, k = summary(links_now), 0
    while before[0]:
        k += 1
        both = links_now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            links_now.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (both.where(F.col("v") > F.col("u")).join(least, "u")
                  .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        larger = write_table(larger, f"{folder}/round-{k}-larger")
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        joined = larger.join(least, "hi")
        smaller = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).where(F.col("hi") != F.col("lo"))
        links_now = write_table(smaller.union(least.select("hi", F.col("m").alias("lo"))).distinct(),
                                f"{folder}/round-{k}")
        now = summary(links_now)
        if now == before:
            break
        before = now
    return links_now.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
