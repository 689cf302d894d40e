"""Structured Streaming versions of the text jobs.

Text lines arrive as Parquet files in a folder (``path, line_no, line,
file_time``), in any order and in any number of micro-batches. Every job keeps
its progress in a checkpoint folder, so a stopped job started again with the
same checkpoint continues where it stopped: rows already counted are not
counted again and no row is skipped.

Each job has three parts:

* a builder that turns the line stream into the job's streaming DataFrame;
* ``run_*`` which starts the query into its sink. With ``available_now``
  (the default) it processes what has arrived, in as many micro-batches as
  ``max_files_per_trigger`` asks for, and returns when done; otherwise it
  returns the running :class:`~pyspark.sql.streaming.StreamingQuery`;
* ``read_*`` which reads the sink back as the job's current result.

Sinks and state:

* Running totals (word counts, match counts, length totals) are stateful
  aggregations in ``update`` mode: the state store holds one row per key,
  spread over the shuffle partitions, and each micro-batch emits only the keys
  it changed. The emitted rows go to a :class:`BatchLog`, which skips a
  replayed batch, and the current value of a key is its row from the latest
  batch.
* Hourly word counts never drop late rows. Instead of holding every window in
  state forever (no watermark could be set without dropping some late file),
  each micro-batch writes its partial counts per (hour, word); the result sums
  them. State does not grow with the number of windows, and a file arriving
  days late adds to its own hour.
* Anagram classes keep the set of signatures seen in the state store
  (``dropDuplicates``); each new signature is appended once to a file sink,
  whose commit log gives exactly-once output.
* Line search is stateless and appends matches to a Parquet file sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sextant.functions import anagram_signature, split_tokens, token_char_total, token_count
from sextant.operators.rounds import HadoopFiles
from sextant.operators.search import check_needles
from sextant.sources.tables import literal_rows
from sextant.streaming.sinks import BatchLog

TEXT_LINES_SCHEMA = "path string, line_no bigint, line string, file_time timestamp"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The text-line files below ``source`` as a stream of rows."""
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _to_log(stream: DataFrame, log: BatchLog, checkpoint: str, mode: str,
            available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(lambda df, batch_id: log.write(df, batch_id))
    return _start(writer, checkpoint, available_now)


def _latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, its values from the latest batch that emitted it."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return (updates.groupBy(*keys).agg(latest.alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))


# --- running word counts ---------------------------------------------------------

def word_count_stream(lines: DataFrame) -> DataFrame:
    """``(word, n)``: running occurrences of every token (stateful aggregation)."""
    words = lines.select(F.explode(split_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def run_word_count(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the running word counts of the lines arriving in ``source``; updates go to ``sink``."""
    stream = word_count_stream(line_stream(spark, source, max_files_per_trigger))
    return _to_log(stream, BatchLog(spark, sink), checkpoint, "update", available_now)


def read_word_count(spark: SparkSession, sink: str) -> DataFrame:
    """``(word, n)``: the current count of every word seen so far."""
    updates = BatchLog(spark, sink).read("word string, n bigint")
    return _latest_per_key(updates, ["word"], ["n"])


# --- running match counts ----------------------------------------------------------

def match_count_stream(lines: DataFrame, needles: Sequence[str]) -> DataFrame:
    """One running row: ``n0, n1, ...``, the matching rows per needle so far."""
    needles = check_needles(needles)
    line = F.col("line")
    return lines.agg(*[F.count_if(line.contains(F.lit(n))).alias(f"n{i}") for i, n in enumerate(needles)])


def run_match_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     needles: Sequence[str] = ("a", "B"), *, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the number of arriving lines that contain each needle."""
    stream = match_count_stream(line_stream(spark, source, max_files_per_trigger), needles)
    return _to_log(stream, BatchLog(spark, sink), checkpoint, "update", available_now)


def read_match_counts(spark: SparkSession, sink: str, needles: Sequence[str] = ("a", "B")) -> DataFrame:
    """``(needle, n)`` per needle, 0 for a needle never matched (or before any batch)."""
    needles = check_needles(needles)
    cols = ", ".join(f"n{i} bigint" for i in range(len(needles)))
    latest = (BatchLog(spark, sink).read(cols)
              .agg(*[F.max_by(f"n{i}", "batch_id").alias(f"n{i}") for i in range(len(needles))]))
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"),
                               F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("n"))
                      for i, n in enumerate(needles)])
    return latest.select(F.explode(pairs).alias("e")).select("e.needle", "e.n")


# --- running length totals --------------------------------------------------------------

def length_totals_stream(lines: DataFrame) -> DataFrame:
    """One running row ``(total_chars, total_words)``, counted per line without splitting it."""
    return lines.agg(F.sum(token_char_total("line")).cast("long").alias("total_chars"),
                     F.sum(token_count("line")).cast("long").alias("total_words"))


def run_mean_word_length(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the total token length and count of the arriving lines."""
    stream = length_totals_stream(line_stream(spark, source, max_files_per_trigger))
    return _to_log(stream, BatchLog(spark, sink), checkpoint, "update", available_now)


def read_mean_word_length(spark: SparkSession, sink: str) -> DataFrame:
    """One row ``(total_chars, total_words, mean_length)``; zeros and a null mean before any token."""
    latest = (BatchLog(spark, sink).read("total_chars bigint, total_words bigint")
              .agg(F.max_by("total_chars", "batch_id").alias("c"), F.max_by("total_words", "batch_id").alias("w")))
    chars = F.coalesce(F.col("c"), F.lit(0)).cast("long")
    words = F.coalesce(F.col("w"), F.lit(0)).cast("long")
    return latest.select(chars.alias("total_chars"), words.alias("total_words"),
                         F.when(words > 0, chars / words).cast("double").alias("mean_length"))


# --- hourly word counts, late files included ------------------------------------------

def hourly_partial_counts(lines: DataFrame) -> DataFrame:
    """``(window_start, word, n)`` within one micro-batch: hour of ``file_time`` (UTC) and token."""
    # Whole UTC hours from epoch microseconds, whatever the session time zone.
    micros = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("file_time") / micros) * micros).alias("window_start")
    words = lines.select(hour, F.explode(split_tokens("line")).alias("word"))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))


def run_windowed_word_count(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Count tokens per one-hour tumbling window of file time; late rows count in their own hour."""
    log = BatchLog(spark, sink)
    stream = line_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: log.write(hourly_partial_counts(df), batch_id))
    return _start(writer, checkpoint, available_now)


def read_windowed_word_count(spark: SparkSession, sink: str) -> DataFrame:
    """``(window_start, word, n)``: the counts so far, partial counts of all batches summed."""
    partials = BatchLog(spark, sink).read("window_start timestamp, word string, n bigint")
    return partials.groupBy("window_start", "word").agg(F.sum("n").cast("long").alias("n"))


# --- anagram classes seen so far ------------------------------------------------------------

def new_signature_stream(lines: DataFrame) -> DataFrame:
    """``(signature)``: each anagram signature the first time it arrives.

    Words are made distinct within the micro-batch first, so characters are
    sorted once per distinct word; the state keeps the signatures seen.
    """
    words = lines.select(F.explode(split_tokens("line")).alias("word"))
    return words.select(anagram_signature("word").alias("signature")).dropDuplicates(["signature"])


def run_anagram_class_count(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Append each newly seen anagram signature to a Parquet file sink."""
    stream = new_signature_stream(line_stream(spark, source, max_files_per_trigger))
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now)


def read_anagram_class_count(spark: SparkSession, sink: str) -> DataFrame:
    """One row ``(n_classes)``: signatures committed to the sink so far."""
    signatures = _committed(spark, sink, "signature string")
    return signatures.agg(F.count(F.lit(1)).alias("n_classes"))


# --- line search ------------------------------------------------------------------------------

def line_search_stream(lines: DataFrame, needles: Sequence[str]) -> DataFrame:
    """``(needle, path, line_no, line)`` per arriving row and needle it contains."""
    needles = check_needles(needles)
    line = F.col("line")
    found = F.filter(F.array(*[F.lit(n) for n in needles]), lambda n: line.contains(n))
    return lines.select(F.explode(found).alias("needle"), "path", "line_no", "line")


def run_line_search(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    needles: Sequence[str] = ("a", "B"), *, max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Append the matches of the arriving lines to a Parquet file sink."""
    stream = line_search_stream(line_stream(spark, source, max_files_per_trigger), needles)
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now)


def read_line_search(spark: SparkSession, sink: str) -> DataFrame:
    """The matches committed to the sink so far."""
    return _committed(spark, sink, "needle string, path string, line_no bigint, line string")


def _committed(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows a file sink has committed; its metadata log hides files of unfinished batches."""
    if not HadoopFiles(spark, sink).exists(f"{sink.rstrip('/')}/_spark_metadata"):
        return literal_rows(spark, [], schema)
    return spark.read.schema(schema).parquet(sink)

