"""Streaming and incremental text jobs over the ``text_lines`` table of a folder.

The table's files are the arriving input: each job streams them through its
Structured Streaming query until everything available is processed, then
returns the sink read back. The checkpoint and sink of a job live in the
session's shared folder under a name derived from the job and its input
files, so calling a job again resumes its query: rows already processed are
not counted twice, and new files in the input are picked up.

:func:`upsert_word_counts` merges the lines day by day (UTC day of
``file_time``) into a persistent word-count table, skipping days already
merged.
"""

from __future__ import annotations

import datetime
import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.functions import split_tokens
from sextant.operators.upsert import PartTable
from sextant.session import shared_root
from sextant.sources.tables import read_table, table_glob, table_path
from sextant.streaming import text as streams


def stream_folders(spark: SparkSession, job: str, source: str, *params) -> tuple[str, str]:
    """``(sink, checkpoint)`` of ``job`` over the location ``source``.

    They stay the same when files arrive there, so a rerun takes up only the new ones.
    """
    key = [job, source, list(params)]
    digest = hashlib.sha256(json.dumps(key, default=str).encode()).hexdigest()[:20]
    base = f"{shared_root(spark)}/sextant-streams/{job}/{digest}"
    return f"{base}/sink", f"{base}/checkpoint"


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)``: running token counts once every available line is processed."""
    source = table_glob(folder, "text_lines")
    sink, checkpoint = stream_folders(spark, "streaming_word_count", source)
    streams.run_word_count(spark, source, sink, checkpoint)
    return streams.read_word_count(spark, sink)


def streaming_match_counts(spark: SparkSession, folder: str,
                           needles: Sequence[str] = ("a", "B")) -> DataFrame:
    """``(needle, n)``: running matching-line counts per needle."""
    source = table_glob(folder, "text_lines")
    sink, checkpoint = stream_folders(spark, "streaming_match_counts", source, *needles)
    streams.run_match_counts(spark, source, sink, checkpoint, needles)
    return streams.read_match_counts(spark, sink, needles)


def streaming_mean_word_length(spark: SparkSession, folder: str) -> DataFrame:
    """``(total_chars, total_words, mean_length)`` of all lines processed."""
    source = table_glob(folder, "text_lines")
    sink, checkpoint = stream_folders(spark, "streaming_mean_word_length", source)
    streams.run_mean_word_length(spark, source, sink, checkpoint)
    return streams.read_mean_word_length(spark, sink)


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(window_start, word, n)``: token counts per UTC hour of file time, late files included."""
    source = table_glob(folder, "text_lines")
    sink, checkpoint = stream_folders(spark, "windowed_word_count", source)
    streams.run_windowed_word_count(spark, source, sink, checkpoint)
    return streams.read_windowed_word_count(spark, sink)


def streaming_anagram_class_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(n_classes)``: distinct anagram signatures among all tokens processed."""
    source = table_glob(folder, "text_lines")
    sink, checkpoint = stream_folders(spark, "streaming_anagram_class_count", source)
    streams.run_anagram_class_count(spark, source, sink, checkpoint)
    return streams.read_anagram_class_count(spark, sink)


def streaming_line_search(spark: SparkSession, folder: str,
                          needles: Sequence[str] = ("a", "B")) -> DataFrame:
    """``(needle, path, line_no, line)`` for every processed row and needle it contains."""
    source = table_glob(folder, "text_lines")
    sink, checkpoint = stream_folders(spark, "streaming_line_search", source, *needles)
    streams.run_line_search(spark, source, sink, checkpoint, needles)
    return streams.read_line_search(spark, sink)


# --- incremental merge -----------------------------------------------------------------

_EPOCH = datetime.date(1970, 1, 1)


def utc_day_number(ts: str = "file_time"):
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session time zone."""
    return F.floor(F.unix_seconds(ts) / 86400)


def utc_day(ts: str = "file_time"):
    """The UTC calendar day of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(F.date_from_unix_date(utc_day_number(ts).cast("int")), "yyyy-MM-dd")


def _day_label(number: int) -> str:
    return (_EPOCH + datetime.timedelta(days=number)).isoformat()


def _day_number(label: str) -> int:
    return (datetime.date.fromisoformat(label) - _EPOCH).days


def daily_word_counts(lines: DataFrame) -> DataFrame:
    """``(day, word, n)``: token counts per UTC calendar day of ``file_time``."""
    words = lines.select(utc_day().alias("day"), F.explode(split_tokens("line")).alias("word"))
    return words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def _on_days(days: Sequence[str]):
    """Rows whose ``file_time`` falls on one of ``days`` (UTC).

    The span from the first day to the end of the last is a literal time
    range that reaches the Parquet scan as a pushed filter; the exact day
    test then runs per row.
    """
    first, last = min(days), max(days)
    after = (datetime.date.fromisoformat(last) + datetime.timedelta(days=1)).isoformat()
    span = ((F.col("file_time") >= F.lit(f"{first}T00:00:00Z").cast("timestamp"))
            & (F.col("file_time") < F.lit(f"{after}T00:00:00Z").cast("timestamp")))
    return span & utc_day_number().isin([_day_number(d) for d in days])


def merge_daily_counts(table: PartTable, lines: DataFrame) -> list[str]:
    """Bring the daily counts in ``table`` up to date with all ``lines``; returns the days replaced.

    A day is counted if it is new or its rows have changed since, which a hash of
    their file names, line numbers and lines tells. A day that has no rows any more
    loses its counts. The day test is a ``file_time`` range that reaches the Parquet
    scan as a pushed filter.
    """
    rows = F.sum(F.xxhash64("path", "line_no", "line").cast("decimal(38,0)"))
    found = lines.groupBy(utc_day_number().alias("d")).agg(F.count(F.lit(1)).alias("n"), rows.alias("h")).collect()
    known = table.parts()
    versions = {day: "0:0" for day in known} | {_day_label(r.d): f"{r.n}:{r.h}" for r in found}
    changed = {day: v for day, v in versions.items() if known.get(day) != v}
    if changed:
        table.replace(daily_word_counts(lines.where(_on_days(list(changed)))), changed)
    return sorted(changed)


def upsert_word_counts(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the lines, batched by UTC day of file time, into a persistent word-count table.

    The table (``table_dir``, by default a folder in the shared folder named for the
    input's location) holds the counts of each day. Running the job again counts only
    days whose rows are new, changed or gone, so the result is that of the whole table as
    it is now. The number of days is bounded by the calendar span of the data.
    """
    if table_dir is None:
        table_dir = stream_folders(spark, "upsert_word_counts", table_path(folder, "text_lines"))[0]
    table = PartTable(spark, table_dir, "day", "day string, word string, n bigint")
    merge_daily_counts(table, read_table(spark, folder, "text_lines"))
    return table.read().groupBy("word").agg(F.sum("n").alias("n"))


# --- DuckDB statements of the same results --------------------------------------------

WINDOWED_WORD_COUNT_SQL = """
WITH tokens AS (
  SELECT time_bucket(INTERVAL 1 HOUR, file_time::TIMESTAMP) AS window_start,
         unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
SELECT window_start, word, count(*)::BIGINT AS n FROM tokens GROUP BY window_start, word
"""
