"""Tokenizing, word statistics and search on small hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sextant.operators import search, text
from sextant.sources.text_files import read_numbered_lines
from tests.conftest import bag

# Made-up lines for the test: a doubled space, a trailing space, an empty line and a line of spaces.
F1 = ["chien niche chine", "Bac a sable", "a  bac ", "", "   ", " Bob chien"]


@pytest.fixture()
def f1(spark):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(F1)], "line_no long, line string")


def test_tokens_per_line(f1):
    rows = text.tokens_per_line(f1, keep=("line_no",)).orderBy("line_no").collect()
    assert [r.n_tokens for r in rows] == [3, 3, 3, 1, 0, 3]


def test_tokenize_positions(f1):
    rows = text.tokenize(f1, keep=("line_no",)).where("line_no = 3").orderBy("pos").collect()
    assert [(r.pos, r.word) for r in rows] == [(0, "a"), (1, ""), (2, "bac")]


def test_word_count(f1):
    got = dict(text.word_count(f1).collect())
    assert got == {"": 3, "a": 2, "chien": 2, "Bac": 1, "Bob": 1, "bac": 1, "chine": 1, "niche": 1, "sable": 1}


def test_length_histogram_and_mean(f1):
    assert dict(text.word_length_histogram(f1).collect()) == {0: 3, 1: 2, 3: 3, 5: 5}
    row = text.mean_word_length(f1).first()
    assert (row.total_chars, row.total_words) == (36, 13)
    assert row.mean_length == pytest.approx(36 / 13)


def test_mean_of_one_length_and_of_nothing(spark):
    one = spark.createDataFrame([("aa bb cc",)], "line string")
    assert tuple(text.mean_word_length(one).first()) == (6, 3, 2.0)
    empty = spark.createDataFrame([], "line string")
    assert tuple(text.mean_word_length(empty).first()) == (0, 0, None)


def test_anagram_classes(f1):
    sigs = {r.signature for r in text.anagram_signatures(f1).collect()}
    assert sigs == {"", "Bac", "Bbo", "a", "abc", "abels", "cehin"}
    assert text.count_anagram_classes(f1).first().n_classes == 7


def test_anagram_groups(f1):
    rows = text.anagram_groups(f1).collect()
    assert [(r.signature, r.n_words, list(r.words), r.n_occurrences) for r in rows] == [
        ("cehin", 3, ["chien", "chine", "niche"], 4)]


def test_search_is_literal_and_case_sensitive(f1):
    assert sorted(r.line_no for r in search.filter_lines(f1, "a").collect()) == [2, 3]
    assert sorted(r.line_no for r in search.filter_lines(f1, "B").collect()) == [2, 6]
    matches = search.match_lines(f1, ["a", "B"], keep=("line_no",)).collect()
    assert bag(matches) == bag([("a", 2), ("a", 3), ("B", 2), ("B", 6)])
    assert dict(search.count_matching_lines(f1, ["a", "B", "zz"]).collect()) == {"a": 2, "B": 2, "zz": 0}


def test_needles_are_validated(f1):
    with pytest.raises(ValueError):
        search.match_lines(f1, ["a", "a"])
    with pytest.raises(ValueError):
        search.filter_lines(f1, "")


def test_unicode_lengths_and_signatures(spark):
    # A character outside the Basic Multilingual Plane counts two; a decomposed accent is two code points.
    lines = spark.createDataFrame([("\U0001F600x é é",)], "line string")
    assert dict(text.word_length_histogram(lines).collect()) == {3: 1, 2: 1, 1: 1}
    sigs = {r.signature for r in text.anagram_signatures(lines).collect()}
    assert sigs == {"x\U0001F600", "é", "é"}


def test_tabs_and_no_break_spaces_do_not_split(spark):
    lines = spark.createDataFrame([("a\tb c d",)], "line string")
    assert sorted(r.word for r in text.words(lines).collect()) == ["a\tb", "c d"]


def test_sums_agree(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    total = text.mean_word_length(lines).first()
    assert text.word_count(lines).agg(F.sum("n")).first()[0] == total.total_words
    hist = text.word_length_histogram(lines).agg(F.sum("n"), F.sum(F.col("n") * F.col("length"))).first()
    assert tuple(hist) == (total.total_words, total.total_chars)
    assert text.tokenize(lines).count() == total.total_words


def test_word_count_plan_has_one_shuffle_and_no_python(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    plan = text.word_count(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_match_lines_scans_once(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    plan = search.match_lines(lines, ["a", "B"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_top_k_and_approximations(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    exact = text.count_distinct_words(lines).first().n_words
    estimate = text.approx_distinct_words(lines).first().estimate
    assert abs(estimate - exact) / exact < 0.05
    exact_cls = text.count_anagram_classes(lines).first().n_classes
    assert abs(text.approx_anagram_class_count(lines).first().estimate - exact_cls) / exact_cls < 0.05
    top = text.top_words(lines, 5).orderBy("rank").collect()
    counts = text.word_count(lines).orderBy(F.col("n").desc(), "word").limit(5).collect()
    assert [(r.word, r.n) for r in top] == [(r.word, r.n) for r in counts]
    total = text.mean_word_length(lines).first().total_words
    heavy = {r.word for r in text.heavy_hitter_words(lines, 0.01).collect()}
    assert heavy == {r.word for r in text.word_count(lines).where(F.col("n") >= 0.01 * total).collect()}


def test_length_quantiles_within_rank_error(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    lengths = sorted(r.length for r in text.words(lines).select(
        text.utf16_length("word").alias("length")).collect())
    total = len(lengths)
    for r in text.approx_word_length_quantiles(lines, (0.5, 0.9, 0.99), accuracy=10000).collect():
        # The reported length must sit at a rank within total / accuracy of q * total.
        lo = sum(1 for x in lengths if x < r.length)
        hi = sum(1 for x in lengths if x <= r.length)
        target = r.q * total
        assert lo - total / 10000 - 1 <= target <= hi + total / 10000 + 1


def test_results_do_not_depend_on_partitioning(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    for op in (text.word_count, text.anagram_signatures, text.word_length_histogram):
        assert bag(op(lines.repartition(7)).collect()) == bag(op(lines.coalesce(1)).collect())


def test_large_text_file_is_numbered_across_blocks(spark, tmp_path):
    expected = [f"line {i}" * (i % 7) for i in range(5000)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("\n".join(expected) + "\n")
    (tmp_path / "in" / "b.txt").write_bytes(b"one\r\n\r\nthree")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_numbered_lines(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in sorted(rows, key=lambda r: r.line_no) if r.path.endswith("a.txt")] == expected
    assert sorted((r.line_no, r.line) for r in rows if r.path.endswith("b.txt")) == [(1, "one"), (2, ""), (3, "three")]


def test_many_small_text_files_share_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(300):
        (tmp_path / "in" / f"{i}.txt").write_text("".join(f"{i} {k}\n" for k in range(1, i % 4 + 2)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        rows = read_numbered_lines(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert bag((r.line_no, r.line) for r in rows) == bag((k, f"{i} {k}") for i in range(300) for k in range(1, i % 4 + 2))
    assert len(list((tmp_path / "work").glob("part-*"))) <= 4 * spark.sparkContext.defaultParallelism
