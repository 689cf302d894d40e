"""Lines of text files with their file, position and the file's modification time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.sources.sinks import write_table

# Spark plans a partition for every few small files, however small; one task reads about this many of them.
PARTITIONS_PER_TASK = 32


def read_numbered_lines(spark: SparkSession, files: str, work_dir: str) -> DataFrame:
    """``(path, line_no, line, file_time)`` for every line of the text files below ``files``.

    Large files are read in blocks, and a task reads many small files, so that their number
    does not decide the number of tasks. The lines are stored once in the new
    folder ``work_dir`` with their order inside the block; a line's number is that
    order plus the lines of the file's earlier blocks, so no task holds a whole file.
    Lines end at a line feed, a carriage return or both together; ``path`` is the
    file's URI.
    """
    read = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("file_time"))
    tasks = max(4 * spark.sparkContext.defaultParallelism, read.rdd.getNumPartitions() // PARTITIONS_PER_TASK)
    lines = write_table(read.coalesce(tasks), work_dir)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return (lines.join(blocks, ["path", "block"])
            .select("path", (F.col("place") + F.col("shift")).alias("line_no"), "line", "file_time"))
