"""Pairs of words that a few single-letter edits turn into each other."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shifts(edits: int, lengthened: int) -> list[tuple[int, ...]]:
    """How far the text after each edited part may have moved, if all edits lengthen the word by ``lengthened``."""
    steps = product(range(-edits, edits + 1), repeat=edits)
    return [tuple(sum(s[:i + 1]) for i in range(edits)) for s in steps
            if sum(map(abs, s)) <= edits and sum(s) == lengthened]


def _keyed(words: DataFrame, prefix: str, shifts: list[tuple[int, ...]], edits: int, parts: int) -> DataFrame:
    """One row per word and way to leave out ``edits`` of ``parts`` parts, with a hash of the rest as ``key``.

    The parts are those of a word that the edits have not yet moved. Its length follows from the last shift.
    """
    patterns = F.array(*(F.struct(*(F.lit(g).alias(f"g{i}") for i, g in enumerate(gaps)), *(F.lit(s).alias(f"s{i}") for i, s in enumerate(shift)))
                         for gaps in combinations(range(parts), edits) for shift in shifts))
    rows = (words.select(F.col("word").alias(f"{prefix}_word"), F.col("n").alias(f"{prefix}_n"), F.explode(patterns).alias("p"))
            .withColumn("size", F.length(f"{prefix}_word") - F.col(f"p.s{edits - 1}")))

    def bound(part: Column) -> Column:
        return F.floor(part * F.col("size") / parts).cast("int")

    word, kept, spans, end, moved, filled = F.col(f"{prefix}_word"), [], [], F.lit(0), F.lit(0), F.lit(True)
    for i in range(edits):
        gap = F.col(f"p.g{i}")
        kept.append(F.substring(word, end + moved + 1, bound(gap) - end))
        filled &= bound(gap + 1) > bound(gap)
        spans += [bound(gap), bound(gap + 1)]
        end, moved = bound(gap + 1), F.col(f"p.s{i}")
    kept.append(F.substring(word, end + moved + 1, F.col("size") - end))
    # Leaving out a part without letters is needed only in words with too few other parts.
    return (rows.where((F.col("size") > 0) & (filled | (F.col("size") < edits)))
            .select(f"{prefix}_word", f"{prefix}_n", F.xxhash64("size", *spans, *kept).alias("key")))


def close_spellings(words: DataFrame, max_distance: int = 2, parts: int | None = None) -> DataFrame:
    """``(word_a, word_b, distance, n_a, n_b)``: pairs of ``words (word, n)`` at most ``max_distance`` edits apart.

    An edit inserts, deletes or replaces one code point. Words are taken to be distinct and not
    empty; ``word_a`` is the first of the two by code point.

    Each word is cut into ``parts`` parts (by default four more than ``max_distance``). The edits
    touch at most ``max_distance`` of them, and the others occur unchanged in the other word, moved by as many
    places as letters came or went before them. So words meet in a join on all that is left without some parts,
    and only words that agree in most of their letters are compared. The number of keys of a word does not depend on its length.
    """
    if max_distance < 1:
        raise ValueError("max_distance must be at least 1")
    parts = parts or max_distance + 4
    as_they_are = _keyed(words, "x", [(0,) * max_distance], max_distance, parts)
    # Only the shorter word of a pair is looked up; words of one length find each other both ways.
    moved = [s for fewer in range(max_distance + 1) for s in _shifts(max_distance, -fewer)]
    looked_up = _keyed(words, "y", moved, max_distance, parts)
    x, y = F.struct(F.col("x_word").alias("word"), F.col("x_n").alias("n")), F.struct(F.col("y_word").alias("word"), F.col("y_n").alias("n"))
    return (as_they_are.join(looked_up, "key")
            .where((F.length("x_word") > F.length("y_word")) | (F.col("x_word") < F.col("y_word")))
            .withColumn("distance", F.levenshtein("x_word", "y_word", max_distance)).where("distance > 0")
            .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), "distance").distinct()
            .select(F.col("a.word").alias("word_a"), F.col("b.word").alias("word_b"), "distance",
                    F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")))
