"""Text jobs over the ``text_lines`` table of a folder.

Each job takes the session and the folder holding ``text_lines.parquet`` and
returns its result as a DataFrame. Jobs that publish a table or a text report
write it to a fresh run folder (``output_dir`` or the session's shared folder)
and return the stored copy.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``text_lines``; the tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators import search, spelling, text
from sextant.session import job_folder
from sextant.sources.sinks import format_report, write_table, write_text
from sextant.sources.tables import read_table
from sextant.sources.text_files import read_numbered_lines

LINE_COLUMNS = ("path", "line_no", "line", "file_time")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


# --- ingestion and checks -------------------------------------------------

def load_text_lines(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Publish the lines table with exact repeated rows (files delivered twice) removed."""
    lines = text_lines(spark, folder).select(*LINE_COLUMNS).distinct()
    return write_table(lines, f"{job_folder(spark, 'load_text_lines', output_dir)}/lines")


def validate_text_lines(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Count each kind of defect; repeated rows are written to a quarantine table."""
    lines = text_lines(spark, folder)
    run = job_folder(spark, "validate_text_lines", output_dir)
    # Identical rows are grouped once; the quarantine and every check read that grouping.
    counted = text.row_multiplicity(lines, LINE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(text.repeated_rows(lines, LINE_COLUMNS, counted), f"{run}/quarantine_repeated")
        return write_table(text.text_line_checks(lines, counted=counted), f"{run}/checks")
    finally:
        counted.unpersist()


# --- tokens ----------------------------------------------------------------

def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence with its file, line number and 0-based position."""
    return text.tokenize(text_lines(spark, folder)).select("path", "line_no", "pos", "word")


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every input row."""
    return text.tokens_per_line(text_lines(spark, folder))


def word_count(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Occurrences of every distinct token, published as a table."""
    counts = text.word_count(text_lines(spark, folder))
    return write_table(counts, f"{job_folder(spark, 'word_count', output_dir)}/word_counts")


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token within each file."""
    return text.word_count_by(text_lines(spark, folder), "path")


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k words that best characterise each file: frequent in it, rare in the others."""
    return text.file_keywords(text_lines(spark, folder), k)


def ingest_text_files(spark: SparkSession, files: str, output_dir: str | None = None) -> DataFrame:
    """Write the lines of the text files below ``files`` as a table with path, line number and file time."""
    run = job_folder(spark, "ingest_text_files", output_dir)
    return write_table(read_numbered_lines(spark, files, f"{run}/blocks"), f"{run}/lines")


def distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.count_distinct_words(text_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return text.top_words(text_lines(spark, folder), k)


def longest_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return text.longest_words(text_lines(spark, folder), k)


def word_count_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The word counts as ``word : n`` text lines, written as a text folder."""
    counts = text.word_count(text_lines(spark, folder))
    report = format_report(counts, "%s : %d", "word", "n")
    return write_text(report, f"{job_folder(spark, 'word_count_report', output_dir)}/report")


# --- lengths -----------------------------------------------------------------

def mean_word_length(spark: SparkSession, folder: str) -> DataFrame:
    return text.mean_word_length(text_lines(spark, folder))


def mean_word_length_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return text.mean_word_length_by(text_lines(spark, folder), "path")


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_length_histogram(text_lines(spark, folder))


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    return text.file_line_stats(text_lines(spark, folder))


# --- anagrams ----------------------------------------------------------------

def close_spellings(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """Pairs of words at most ``max_distance`` letters apart, with how often each occurs."""
    words = text.word_count(text_lines(spark, folder)).where("word <> ''")
    return spelling.close_spellings(words, max_distance)


def anagram_signatures(spark: SparkSession, folder: str) -> DataFrame:
    return text.anagram_signatures(text_lines(spark, folder))


def anagram_class_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.count_anagram_classes(text_lines(spark, folder))


def anagram_groups(spark: SparkSession, folder: str) -> DataFrame:
    return text.anagram_groups(text_lines(spark, folder))


def largest_anagram_groups(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return text.largest_anagram_groups(text_lines(spark, folder), k)


# --- search --------------------------------------------------------------------

def lines_containing(spark: SparkSession, folder: str, needle: str = "a") -> DataFrame:
    return search.filter_lines(text_lines(spark, folder), needle).select(*LINE_COLUMNS)


def match_lines(spark: SparkSession, folder: str,
                needles: Sequence[str] = ("a", "B")) -> DataFrame:
    return search.match_lines(text_lines(spark, folder), needles)


def count_matching_lines(spark: SparkSession, folder: str,
                         needles: Sequence[str] = ("a", "B")) -> DataFrame:
    return search.count_matching_lines(text_lines(spark, folder), needles)


def match_counts_per_file(spark: SparkSession, folder: str,
                          needles: Sequence[str] = ("a", "B")) -> DataFrame:
    return search.match_counts_by(text_lines(spark, folder), needles, "path")


def line_search_a_b(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Lines containing ``a`` and lines containing ``B``, found in one scan.

    The matches are published once; the per-needle summary, zeros included,
    is computed from the published matches rather than by a second scan.
    """
    needles = ["a", "B"]
    run = job_folder(spark, "line_search_a_b", output_dir)
    matches = write_table(search.match_lines(text_lines(spark, folder), needles), f"{run}/matches")
    write_table(line_search_summary(matches, needles), f"{run}/summary")
    return matches


def line_search_summary(matches: DataFrame, needles: Sequence[str] = ("a", "B")) -> DataFrame:
    """``(needle, n)`` from the rows of :func:`line_search_a_b`, zeros included."""
    needles = list(needles)
    counted = matches.agg(*[F.count_if(F.col("needle") == n).alias(f"n{i}")
                            for i, n in enumerate(needles)])
    return search.unpivot_counts(counted, needles)


# --- sketches --------------------------------------------------------------------

def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.approx_distinct_words(text_lines(spark, folder))


def approx_anagram_class_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.approx_anagram_class_count(text_lines(spark, folder))


def approx_word_length_quantiles(spark: SparkSession, folder: str,
                                 probabilities: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    return text.approx_word_length_quantiles(text_lines(spark, folder), probabilities)


def heavy_hitter_words(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return text.heavy_hitter_words(text_lines(spark, folder), share)


# --- DuckDB statements of the same results ------------------------------------

# Tokens of every row: none for a line of spaces, else the right-trimmed line
# split at single spaces (an empty line is one empty token).
TOKENS_SQL = """
SELECT path, line_no, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM text_lines
"""

# UTF-16 length: code points plus one more for each code point above U+FFFF.
UTF16_LENGTH_SQL = "(length({0}) + length(regexp_replace({0}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

WORD_COUNT_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word
"""

DISTINCT_WORD_COUNT_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT count(DISTINCT word)::BIGINT AS n_words FROM tokens
"""

WORD_COUNT_PER_FILE_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT path, word, count(*)::BIGINT AS n FROM tokens GROUP BY path, word
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_PER_FILE_SQL}),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
scored AS (
  SELECT path, word, n, round(n * ln((SELECT count(DISTINCT path) FROM text_lines)::DOUBLE / files), 6) AS score
  FROM counts JOIN spread USING (word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM scored)
SELECT path, rank::INTEGER AS rank, word, n, score FROM ranked WHERE rank <= 10
"""

TOKENIZE_LINES_SQL = """
WITH split AS (
  SELECT path, line_no, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM text_lines)
SELECT path, line_no, (unnest(generate_series(1, len(words))) - 1)::INTEGER AS pos, unnest(words) AS word
FROM split
"""

HEAVY_HITTER_WORDS_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
counts AS (SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word)
SELECT word, n AS n_estimate FROM counts
WHERE n >= 0.01::DOUBLE * (SELECT count(*) FROM tokens)
"""

TOKENS_PER_LINE_SQL = """
SELECT path, line_no,
       (CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN 0
             ELSE len(string_split(rtrim(line, ' '), ' ')) END)::INTEGER AS n_tokens
FROM text_lines
"""

MEAN_WORD_LENGTH_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
totals AS (
  SELECT coalesce(sum({UTF16_LENGTH_SQL.format('word')}), 0)::BIGINT AS total_chars,
         count(word)::BIGINT AS total_words
  FROM tokens)
SELECT total_chars, total_words,
       CASE WHEN total_words > 0 THEN total_chars / total_words END::DOUBLE AS mean_length
FROM totals
"""

MEAN_WORD_LENGTH_PER_FILE_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
files AS (SELECT DISTINCT path FROM text_lines),
totals AS (
  SELECT path, sum({UTF16_LENGTH_SQL.format('word')})::BIGINT AS total_chars,
         count(word)::BIGINT AS total_words
  FROM tokens GROUP BY path)
SELECT f.path, coalesce(total_chars, 0)::BIGINT AS total_chars,
       coalesce(total_words, 0)::BIGINT AS total_words,
       CASE WHEN total_words > 0 THEN total_chars / total_words END::DOUBLE AS mean_length
FROM files f LEFT JOIN totals t ON t.path = f.path
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT {UTF16_LENGTH_SQL.format('word')}::INTEGER AS length, count(*)::BIGINT AS n
FROM tokens GROUP BY 1
"""

# Anagram signature: the word's code points sorted and joined.
SIGNATURE_SQL = "array_to_string(list_sort(regexp_extract_all({0}, '.', 0)), '')"

ANAGRAM_SIGNATURES_SQL = f"""
WITH tokens AS ({TOKENS_SQL}), vocabulary AS (SELECT DISTINCT word FROM tokens)
SELECT DISTINCT {SIGNATURE_SQL.format('word')} AS signature FROM vocabulary
"""

ANAGRAM_CLASS_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n_classes FROM ({ANAGRAM_SIGNATURES_SQL})
"""

ANAGRAM_GROUPS_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word),
signed AS (SELECT {SIGNATURE_SQL.format('word')} AS signature, word, n FROM counts)
SELECT signature, count(*)::BIGINT AS n_words, list_sort(list(word)) AS words,
       sum(n)::BIGINT AS n_occurrences
FROM signed GROUP BY signature HAVING count(*) >= 2
"""

LARGEST_ANAGRAM_GROUPS_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
vocabulary AS (SELECT DISTINCT word FROM tokens),
sizes AS (SELECT {SIGNATURE_SQL.format('word')} AS signature, count(*)::BIGINT AS n_words
          FROM vocabulary GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n_words DESC, signature))::INTEGER AS rank, signature, n_words
FROM sizes ORDER BY n_words DESC, signature LIMIT 20
"""

TOP_WORDS_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
counts AS (SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 100
"""

LONGEST_WORDS_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
vocabulary AS (SELECT DISTINCT word, {UTF16_LENGTH_SQL.format('word')}::INTEGER AS length FROM tokens)
SELECT (row_number() OVER (ORDER BY length DESC, word))::INTEGER AS rank, word, length
FROM vocabulary ORDER BY length DESC, word LIMIT 20
"""

FILE_LINE_STATS_SQL = f"""
SELECT path, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_empty,
       count(*) FILTER (WHERE line <> '' AND rtrim(line, ' ') = '')::BIGINT AS n_space_only,
       sum(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(line, ' '), ' ')) END)::BIGINT AS n_tokens,
       max({UTF16_LENGTH_SQL.format('line')})::INTEGER AS max_length,
       min(line_no)::BIGINT AS min_line_no, max(line_no)::BIGINT AS max_line_no
FROM text_lines GROUP BY path
"""

LOAD_TEXT_LINES_SQL = "SELECT DISTINCT path, line_no, line, file_time FROM text_lines"

LINES_CONTAINING_SQL = """
SELECT path, line_no, line, file_time FROM text_lines WHERE contains(line, 'a')
"""

MATCH_LINES_SQL = """
SELECT 'a' AS needle, path, line_no, line FROM text_lines WHERE contains(line, 'a')
UNION ALL
SELECT 'B' AS needle, path, line_no, line FROM text_lines WHERE contains(line, 'B')
"""

COUNT_MATCHING_LINES_SQL = """
SELECT needle, (SELECT count(*) FROM text_lines WHERE contains(line, needle))::BIGINT AS n
FROM (VALUES ('a'), ('B')) v(needle)
"""

MATCH_COUNTS_PER_FILE_SQL = """
SELECT path, needle, count(*) FILTER (WHERE contains(line, needle))::BIGINT AS n
FROM text_lines, (VALUES ('a'), ('B')) v(needle)
GROUP BY path, needle
"""

WORD_COUNT_REPORT_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT word || ' : ' || count(*)::VARCHAR AS report_line FROM tokens GROUP BY word
"""

VALIDATE_TEXT_LINES_SQL = f"""
WITH grouped AS (
  SELECT path, line_no, line, file_time, count(*) AS c
  FROM text_lines GROUP BY ALL),
checks AS (
  SELECT 'repeated_row' AS "check", (SELECT coalesce(sum(c - 1), 0) FROM grouped) AS n
  UNION ALL SELECT 'same_position_differs',
    (SELECT coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM grouped GROUP BY path, line_no))
  UNION ALL SELECT 'empty_line', (SELECT count(*) FROM text_lines WHERE line = '')
  UNION ALL SELECT 'space_only_line',
    (SELECT count(*) FROM text_lines WHERE line <> '' AND rtrim(line, ' ') = '')
  UNION ALL SELECT 'tab', (SELECT count(*) FROM text_lines WHERE contains(line, chr(9)))
  UNION ALL SELECT 'outside_bmp',
    (SELECT count(*) FROM text_lines WHERE regexp_matches(line, '[\\x{{10000}}-\\x{{10FFFF}}]'))
  UNION ALL SELECT 'long_line', (SELECT count(*) FROM text_lines WHERE length(line) > 10000))
SELECT "check", n::BIGINT AS n FROM checks
"""
