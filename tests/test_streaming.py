"""Streaming jobs: several micro-batches, files arriving late, restarts, replays and merges."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from sextant.operators import search, text
from sextant.operators.upsert import PartTable
from sextant.plans.streams import daily_word_counts, merge_daily_counts, utc_day
from sextant.streaming import text as st
from sextant.streaming.sinks import BatchLog
from tests.conftest import bag


@pytest.fixture()
def landing(spark, small, tmp_path):
    """The small lines table split into four groups of files, to be dropped in one at a time."""
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    parts = lines.withColumn("g", F.pmod(F.xxhash64("path"), F.lit(4)))
    staged = str(tmp_path / "staged")
    parts.write.partitionBy("g").parquet(staged)
    folder = tmp_path / "incoming"
    folder.mkdir()

    def arrive(g):
        spark.read.parquet(f"{staged}/g={g}").write.parquet(str(folder / f"drop-{g}"))

    return lines, str(folder), arrive


def _run_in_stages(spark, tmp_path, landing, run, read, **kw):
    lines, source, arrive = landing
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # The late groups arrive after a restart; the second run must add them exactly once.
    for g in (2, 0):
        arrive(g)
    run(spark, source + "/*", sink, ckpt, max_files_per_trigger=1, **kw)
    run(spark, source + "/*", sink, ckpt, max_files_per_trigger=1, **kw)
    for g in (3, 1):
        arrive(g)
    run(spark, source + "/*", sink, ckpt, max_files_per_trigger=2, **kw)
    return lines, read(spark, sink, **kw)


def test_word_count_restarts(spark, tmp_path, landing):
    lines, got = _run_in_stages(spark, tmp_path, landing, st.run_word_count, st.read_word_count)
    assert bag(got.collect()) == bag(text.word_count(lines).collect())


def test_match_counts_restart(spark, tmp_path, landing):
    lines, got = _run_in_stages(spark, tmp_path, landing, st.run_match_counts, st.read_match_counts,
                                needles=["a", "B", "never-there"])
    want = search.count_matching_lines(lines, ["a", "B", "never-there"])
    assert bag(got.collect()) == bag(want.collect())


def test_mean_word_length_restarts(spark, tmp_path, landing):
    lines, got = _run_in_stages(spark, tmp_path, landing, st.run_mean_word_length, st.read_mean_word_length)
    assert bag(got.collect()) == bag(text.mean_word_length(lines).collect())


def test_windowed_counts_keep_late_rows(spark, tmp_path, landing):
    lines, got = _run_in_stages(spark, tmp_path, landing, st.run_windowed_word_count,
                                st.read_windowed_word_count)
    assert bag(got.groupBy("word").agg(F.sum("n")).collect()) == bag(text.word_count(lines).collect())
    hours = got.select("window_start").distinct().collect()
    assert all(r.window_start.minute == 0 and r.window_start.second == 0 for r in hours)


def test_anagram_classes_restart(spark, tmp_path, landing):
    lines, got = _run_in_stages(spark, tmp_path, landing, st.run_anagram_class_count, st.read_anagram_class_count)
    assert got.first().n_classes == text.count_anagram_classes(lines).first().n_classes


def test_line_search_restarts(spark, tmp_path, landing):
    lines, got = _run_in_stages(spark, tmp_path, landing, st.run_line_search, st.read_line_search)
    assert bag(got.collect()) == bag(search.match_lines(lines, ["a", "B"]).collect())


def test_empty_sinks_read_as_zero(spark, tmp_path):
    assert bag(st.read_match_counts(spark, str(tmp_path / "none")).collect()) == bag([("a", 0), ("B", 0)])
    assert tuple(st.read_mean_word_length(spark, str(tmp_path / "none")).first()) == (0, 0, None)


def test_replayed_batch_is_skipped(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    rows = spark.createDataFrame([("x", 1)], "word string, n bigint")
    log.write(rows, 0)
    log.write(spark.createDataFrame([("x", 5)], "word string, n bigint"), 0)
    log.write(spark.createDataFrame([("x", 2)], "word string, n bigint"), 1)
    assert bag(log.read("word string, n bigint").collect()) == bag([("x", 1, 0), ("x", 2, 1)])


def test_daily_merge_counts_late_rows_once(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    days = sorted(r.day for r in daily_word_counts(lines).select("day").distinct().collect())
    table = PartTable(spark, str(tmp_path / "counts"), "day", "day string, word string, n bigint")

    def totals():
        return bag(table.read().groupBy("word").agg(F.sum("n").alias("n")).collect())

    early = lines.where("line_no % 3 > 0")
    assert merge_daily_counts(table, early) == days
    assert totals() == bag(text.word_count(early).collect())
    first = lines.where(utc_day() == days[0])
    before = set((tmp_path / "counts").glob("data/*/day=*"))
    assert merge_daily_counts(table, early.where(utc_day() != days[0]).union(first)) == [days[0]]
    assert [p.name for p in set((tmp_path / "counts").glob("data/*/day=*")) - before] == [f"day={days[0]}"]
    assert merge_daily_counts(table, lines) == days[1:]
    assert merge_daily_counts(table, lines) == []
    assert totals() == bag(text.word_count(lines).collect())


def test_daily_merge_follows_corrected_and_moved_files(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "counts"), "day", "day string, word string, n bigint")

    def merged(*rows):
        lines = spark.createDataFrame(rows, "path string, line_no long, line string, file_time string")
        days = merge_daily_counts(table, lines.withColumn("file_time", F.col("file_time").cast("timestamp")))
        return days, sorted((r.word, r.n) for r in table.read().collect())

    first, second, third = (f"2026-01-0{d}" for d in (1, 2, 3))
    assert merged(("a", 1, "old", first), ("b", 1, "kept", second)) == ([first, second], [("kept", 1), ("old", 1)])
    assert merged(("a", 1, "new", first), ("b", 1, "kept", second)) == ([first], [("kept", 1), ("new", 1)])
    assert merged(("a", 1, "new", third), ("b", 1, "kept", second)) == ([first, third], [("kept", 1), ("new", 1)])
    assert merged(("a", 1, "new", third), ("b", 1, "kept", second)) == ([], [("kept", 1), ("new", 1)])
    assert merged(("a", 1, "new", first)) == ([first, second, third], [("new", 1)])


def test_hours_and_days_are_utc_in_any_session_time_zone(spark):
    import datetime

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # Made-up rows: 23:45 UTC on one day, and 00:15 UTC on the next.
        rows = [("p", 1, "a b", datetime.datetime(2026, 1, 1, 23, 45, tzinfo=datetime.timezone.utc)),
                ("p", 2, "a", datetime.datetime(2026, 1, 2, 0, 15, tzinfo=datetime.timezone.utc))]
        lines = spark.createDataFrame(rows, st.TEXT_LINES_SCHEMA)
        hours = st.hourly_partial_counts(lines).select(
            F.unix_micros("window_start").alias("us"), "word", "n").collect()
        assert bag(hours) == bag([(1767311100000000 - 45 * 60 * 1_000_000, "a", 1),
                                  (1767311100000000 - 45 * 60 * 1_000_000, "b", 1),
                                  (1767312000000000, "a", 1)])
        assert sorted(r.d for r in lines.select(utc_day().alias("d")).collect()) == ["2026-01-01", "2026-01-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_running_query_stopped_and_started_again(spark, tmp_path, landing):
    lines, source, arrive = landing
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    arrive(1)
    query = st.run_word_count(spark, source + "/*", sink, ckpt, available_now=False)
    query.processAllAvailable()
    query.stop()
    for g in (0, 2, 3):
        arrive(g)
    query = st.run_word_count(spark, source + "/*", sink, ckpt, available_now=False)
    query.processAllAvailable()
    query.stop()
    assert bag(st.read_word_count(spark, sink).collect()) == bag(text.word_count(lines).collect())
