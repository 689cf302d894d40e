"""Word statistics over a table of text lines.

Every operator takes a DataFrame with a string column (``line`` by default)
and returns a DataFrame. Every input row counts, repeated rows included.
Tokens follow :func:`sextant.functions.split_tokens`; lengths are UTF-16
code units (:func:`sextant.functions.utf16_length`).

Scale notes: per-word and per-length counts are hash aggregations with a
map-side partial step, so a very frequent word or one huge file collapses to
one partial row per task before the shuffle. Totals that need no token
(``token_count``, ``token_char_total``) are computed per line without
exploding it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.functions import (
    anagram_signature,
    is_space_only,
    split_tokens,
    token_char_total,
    token_count,
    utf16_length,
)


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no"),
             line_col: str = "line") -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_tokens(line_col)).alias("pos", "word"))


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The bag of tokens, one ``word`` row per occurrence."""
    return lines.select(F.explode(split_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every distinct token."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(lines: DataFrame, *keys: str, line_col: str = "line") -> DataFrame:
    """``(keys..., word, n)``: occurrences of every token within each key, e.g. per file."""
    exploded = lines.select(*keys, F.explode(split_tokens(line_col)).alias("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def tokens_per_line(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no"),
                    line_col: str = "line") -> DataFrame:
    """``(keep..., n_tokens)`` for every input row."""
    return lines.select(*keep, token_count(line_col).alias("n_tokens"))


def word_length_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(length, n)``: token occurrences per UTF-16 length; length 0 counts empty tokens."""
    return (words(lines, line_col)
            .groupBy(utf16_length("word").alias("length"))
            .agg(F.count(F.lit(1)).alias("n")))


def _mean(total_chars: Column, total_words: Column) -> Column:
    return F.when(total_words > 0, total_chars / total_words).cast("double")


def mean_word_length(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row ``(total_chars, total_words, mean_length)`` over all token occurrences.

    64-bit sums; with no tokens the totals are 0 and the mean is null.
    """
    totals = lines.agg(
        F.coalesce(F.sum(token_char_total(line_col)), F.lit(0)).cast("long").alias("total_chars"),
        F.coalesce(F.sum(token_count(line_col)), F.lit(0)).cast("long").alias("total_words"))
    return totals.withColumn("mean_length", _mean(F.col("total_chars"), F.col("total_words")))


def mean_word_length_by(lines: DataFrame, *keys: str, line_col: str = "line") -> DataFrame:
    """``(keys..., total_chars, total_words, mean_length)`` per key, e.g. per file."""
    totals = lines.groupBy(*keys).agg(
        F.sum(token_char_total(line_col)).cast("long").alias("total_chars"),
        F.sum(token_count(line_col)).cast("long").alias("total_words"))
    return totals.withColumn("mean_length", _mean(F.col("total_chars"), F.col("total_words")))


def distinct_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word)``: the distinct tokens."""
    return words(lines, line_col).distinct()


def count_distinct_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row ``(n_words)``."""
    return distinct_words(lines, line_col).agg(F.count(F.lit(1)).alias("n_words"))


def with_signature(word_rows: DataFrame) -> DataFrame:
    """Adds the anagram ``signature`` of the ``word`` column."""
    return word_rows.withColumn("signature", anagram_signature("word"))


def anagram_signatures(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(signature)``: one row per distinct anagram signature.

    Words are made distinct before their characters are sorted, so the sort
    runs once per vocabulary entry rather than once per occurrence.
    """
    return with_signature(distinct_words(lines, line_col)).select("signature").distinct()


def count_anagram_classes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row ``(n_classes)``: the number of distinct anagram signatures."""
    return anagram_signatures(lines, line_col).agg(F.count(F.lit(1)).alias("n_classes"))


def anagram_groups(lines: DataFrame, min_words: int = 2, line_col: str = "line") -> DataFrame:
    """``(signature, n_words, words, n_occurrences)`` for signatures with ``min_words`` members.

    One aggregation over the vocabulary (the word counts): member count,
    occurrences and the member list per signature, then the filter. A
    group's list is the output itself and is bounded by the distinct words
    sharing its letters.
    """
    counted = with_signature(word_count(lines, line_col))
    return (counted.groupBy("signature")
            .agg(F.count(F.lit(1)).alias("n_words"),
                 F.sort_array(F.collect_list("word")).alias("words"),
                 F.sum("n").cast("long").alias("n_occurrences"))
            .where(F.col("n_words") >= min_words)
            .select("signature", "n_words", "words", "n_occurrences"))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-task top-k merged once, so only k rows
    per task travel; the rank is then numbered over those k rows.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), "*")


def file_keywords(lines: DataFrame, k: int = 10, line_col: str = "line") -> DataFrame:
    """``(path, rank, word, n, score)``: the k tokens that best tell each file from the others.

    ``score`` is the token's count in the file times ``ln(files / files with the
    token)``, rounded to 6 decimals; ties go by word. Spark keeps only k rows per file
    and task before the ranking shuffle, so a file with a huge vocabulary stays cheap.
    """
    n_files = lines.select("path").distinct().count()
    counts = word_count_by(lines, "path", line_col=line_col)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("n") * F.log(F.lit(float(n_files)) / F.col("files")), 6))
    best_first = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("path", "rank", "word", "n", "score"))


def top_words(lines: DataFrame, k: int = 100, line_col: str = "line") -> DataFrame:
    """``(rank, word, n)``: the k most frequent tokens, ties by word."""
    return top_k(word_count(lines, line_col), k, [F.col("n").desc(), F.col("word").asc()])


def largest_anagram_groups(lines: DataFrame, k: int = 20, line_col: str = "line") -> DataFrame:
    """``(rank, signature, n_words)``: the k signatures with the most distinct words."""
    sizes = (with_signature(distinct_words(lines, line_col))
             .groupBy("signature").agg(F.count(F.lit(1)).alias("n_words")))
    return top_k(sizes, k, [F.col("n_words").desc(), F.col("signature").asc()])


def longest_words(lines: DataFrame, k: int = 20, line_col: str = "line") -> DataFrame:
    """``(rank, word, length)``: the k longest distinct tokens, ties by word."""
    lengths = distinct_words(lines, line_col).withColumn("length", utf16_length("word"))
    return top_k(lengths, k, [F.col("length").desc(), F.col("word").asc()])


def file_line_stats(lines: DataFrame, key: str = "path", line_col: str = "line") -> DataFrame:
    """Per file: rows, empty and space-only lines, tokens, longest line, line-number range."""
    line = F.col(line_col)
    return lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(line == "").alias("n_empty"),
        F.count_if(is_space_only(line)).alias("n_space_only"),
        F.sum(token_count(line)).cast("long").alias("n_tokens"),
        F.max(utf16_length(line)).alias("max_length"),
        F.min("line_no").alias("min_line_no"),
        F.max("line_no").alias("max_line_no"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01, line_col: str = "line") -> DataFrame:
    """One row ``(estimate)`` from a HyperLogLog++ sketch of the tokens.

    Sketches merge by register-wise maximum, so the estimate does not depend
    on how the input is split into tasks, and no per-word shuffle happens.
    """
    return words(lines, line_col).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def approx_anagram_class_count(lines: DataFrame, rsd: float = 0.01,
                               line_col: str = "line") -> DataFrame:
    """One row ``(estimate)``: sketched count of distinct anagram signatures.

    Each task first drops its repeated words (partial aggregation), so the
    character sort runs on the vocabulary, then a single sketch is merged.
    """
    vocabulary = distinct_words(lines, line_col)
    return vocabulary.agg(
        F.approx_count_distinct(anagram_signature("word"), rsd).cast("double").alias("estimate"))


def approx_word_length_quantiles(lines: DataFrame, probabilities=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000, line_col: str = "line") -> DataFrame:
    """``(q, length)`` per probability from a mergeable quantile sketch.

    The rank error is at most total_words / ``accuracy``.
    """
    probs = [float(p) for p in probabilities]
    sketch = words(lines, line_col).agg(
        F.percentile_approx(utf16_length("word"), probs, accuracy).alias("lengths"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"),
                          F.coalesce(F.col("lengths"),
                                     F.array(*[F.lit(None).cast("int")] * len(probs))).alias("length"))
    return (sketch.select(F.explode(zipped).alias("e"))
            .select(F.col("e.q").alias("q"), F.col("e.length").cast("int").alias("length")))


def heavy_hitter_words(lines: DataFrame, share: float = 0.01, line_col: str = "line") -> DataFrame:
    """``(word, n_estimate)`` for tokens making up at least ``share`` of all occurrences.

    The total is one scalar from a per-line sum (no tokens are materialized
    for it); the counts come from the partially aggregated word count, so they
    are exact.
    """
    total = mean_word_length(lines, line_col).first()["total_words"]
    return (word_count(lines, line_col)
            .where(F.col("n") >= F.lit(share * total))
            .select("word", F.col("n").alias("n_estimate")))


def row_multiplicity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(columns..., c)``: every distinct row with the number of times it occurs."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("c"))


def repeated_rows(df: DataFrame, columns: Sequence[str], counted: DataFrame | None = None) -> DataFrame:
    """Rows that occur more than once: ``columns`` plus ``n_extra``, the copies beyond the first.

    ``counted`` may pass in :func:`row_multiplicity` already computed.
    """
    cols = list(columns)
    counted = counted if counted is not None else row_multiplicity(df, cols)
    return counted.where(F.col("c") > 1).select(*cols, (F.col("c") - 1).alias("n_extra"))


def checks_frame(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """One-row frame of count columns named ``names`` → ``(check, n)`` rows, in that order."""
    pairs = F.array(*[F.struct(F.lit(n).alias("check"),
                               F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n"))
                      for n in names])
    return counts.select(F.explode(pairs).alias("e")).select("e.check", "e.n")


def text_line_checks(lines: DataFrame, key: Sequence[str] = ("path", "line_no"),
                     line_col: str = "line",
                     columns: Sequence[str] = ("path", "line_no", "line", "file_time"),
                     long_line: int = 10000, counted: DataFrame | None = None) -> DataFrame:
    """``(check, n)`` for the defects of a lines table, every check listed.

    One shuffle groups identical rows (or ``counted`` passes them in); the
    per-line checks are evaluated once per distinct row and weighted by its
    multiplicity, and a second, smaller aggregation over the distinct rows
    counts positions holding different rows.
    """
    line = F.col(line_col)
    grouped = counted if counted is not None else row_multiplicity(lines, columns)
    weighted = grouped.agg(
        F.sum(F.col("c") - 1).alias("repeated_row"),
        F.sum(F.when(line == "", F.col("c"))).alias("empty_line"),
        F.sum(F.when(is_space_only(line), F.col("c"))).alias("space_only_line"),
        F.sum(F.when(line.contains("\t"), F.col("c"))).alias("tab"),
        F.sum(F.when(utf16_length(line) > F.length(line), F.col("c"))).alias("outside_bmp"),
        F.sum(F.when(F.length(line) > long_line, F.col("c"))).alias("long_line"))
    positions = (grouped.groupBy(*key).agg(F.count(F.lit(1)).alias("k"))
                 .agg(F.sum(F.col("k") - 1).alias("same_position_differs")))
    first = checks_frame(weighted, ["repeated_row"])
    second = checks_frame(positions, ["same_position_differs"])
    rest = checks_frame(weighted, ["empty_line", "space_only_line", "tab", "outside_bmp", "long_line"])
    return first.unionByName(second).unionByName(rest)
