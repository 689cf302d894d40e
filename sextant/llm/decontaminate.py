"""Benchmark items leaked into documents, found through a BM25 index of the items.

The items are indexed and the documents are the queries. A document is read in
overlapping passages, each long enough to hold any item whole. A term's weight in
an item is its BM25 weight divided by the sum over the item, so that a passage with
all terms of an item scores 1 for it.

Passages are pruned as in block-max WAND: first by the sum of each term's largest
weight anywhere, then, for each block of items, by the sum of the largest weights in
the block. Only the items of blocks that can still reach the threshold are scored,
and all items above it are retrieved. What is retrieved is then verified: the share
of the item's word runs that the passage repeats, for the question and the answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import map_batches, stored

WORDS = re.compile(r"\w+")
BLOCK_ITEMS = 64
K1, B = 1.2, 0.75


def words_of(text: str | None) -> list[str]:
    return WORDS.findall(text.lower()) if text else []


def runs_of(words: list[str], length: int) -> set[tuple[str, ...]]:
    """Distinct runs of ``length`` words; a shorter text is one run."""
    if not words:
        return set()
    length = min(length, len(words))
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


class Lists:
    """Pairs of (position, weight) for each term, one term after the other in flat arrays."""

    def __init__(self, positions: list[np.ndarray], weights: list[np.ndarray]):
        self.starts = np.cumsum([0] + [len(p) for p in positions])
        self.positions = np.concatenate([np.zeros(0, np.int64), *positions])
        self.weights = np.concatenate([np.zeros(0), *weights])

    def of_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and weights of several terms together."""
        starts, lengths = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return self.positions[at], self.weights[at]


class Totals(NamedTuple):
    """What the weights and passages of an index depend on, over all items of a benchmark."""

    items: int
    words: int
    longest: int
    frequency: Mapping[str, int]  # items that hold a word


class ItemIndex:
    """Inverted index of benchmark items with normalised BM25 weights and block maxima."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], run_words: int, totals: Totals | None = None):
        """``items`` holds (id, question, answer); the answer may be null.

        Where they are a part of a benchmark, ``totals`` are those of the whole, so that
        an item has the same weights in any part.
        """
        self.run_words = run_words
        items = sorted((i for i in items if words_of(i[1])), key=lambda i: i[0])
        self.ids = [i[0] for i in items]
        self.questions = [runs_of(words_of(i[1]), run_words) for i in items]
        self.answers = [runs_of(words_of(i[2]), run_words) for i in items]
        texts = [words_of(i[1]) + words_of(i[2]) for i in items]
        counts = [Counter(words) for words in texts]
        own = Counter(word for c in counts for word in c)
        n_items, n_words, self.longest, frequency = totals or Totals(
            len(texts), sum(map(len, texts)), max(map(len, texts), default=1), own)
        mean = n_words / max(1, n_items)
        self.terms = {word: t for t, word in enumerate(sorted(own))}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for item, (words, count) in enumerate(zip(texts, counts)):
            weight = {}
            for word, n in count.items():
                idf = math.log(1 + (n_items - frequency[word] + 0.5) / (frequency[word] + 0.5))
                weight[word] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
            total = sum(weight.values())
            for word, w in weight.items():
                postings[self.terms[word]].append((item, w / total))
        found = [np.array([i for i, _ in p], np.int64) for p in postings]
        weights = [np.array([w for _, w in p]) for p in postings]
        blocks = [np.unique(f // BLOCK_ITEMS, return_index=True) for f in found]
        self.postings = Lists(found, weights)
        self.block_maxima = Lists([b for b, _ in blocks],
                                  [np.maximum.reduceat(w, first) for w, (_, first) in zip(weights, blocks)])
        # The last entry stands for words that no item has.
        self.maxima = np.array([w.max() for w in weights] + [0.0])

    def retrieve(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items (by position) that the distinct terms score at least ``threshold`` for."""
        if self.maxima[terms].sum() < threshold:
            return []
        alive = np.bincount(*self.block_maxima.of_terms(terms)) >= threshold
        if not alive.any():
            return []
        items, weights = self.postings.of_terms(terms)
        kept = alive[items // BLOCK_ITEMS]
        scores = np.bincount(items[kept], weights[kept])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold)]

    def search(self, text: str | None, threshold: float, overlap: float) -> list[tuple[int, float, float, float | None]]:
        """Leaked items of a text as (id, score, question overlap, answer overlap)."""
        words = words_of(text)
        if not words or not self.ids:
            return []
        lookup = self.terms.get
        terms = np.fromiter(map(lookup, words, repeat(-1)), np.int64, len(words))
        # No passage scores more than the whole document, which settles most documents at once.
        if not self.retrieve(np.unique(terms[terms >= 0]), threshold):
            return []
        reach = np.concatenate([[0.0], np.cumsum(self.maxima[terms])])
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        best: dict[int, tuple] = {}
        for p in np.flatnonzero(reach[ends] - reach[starts] >= threshold - 1e-9):
            inside = np.unique(terms[starts[p]:ends[p]])
            found = self.retrieve(inside[inside >= 0], threshold)
            runs = runs_of(words[starts[p]:ends[p]], self.run_words) if found else set()
            for item, score in found:
                question = self._share(self.questions[item], runs, words[starts[p]:ends[p]])
                answer = self._share(self.answers[item], runs, words[starts[p]:ends[p]]) if self.answers[item] else None
                if question >= overlap and (answer is None or answer >= overlap):
                    best[item] = max(best.get(item, (0.0,)), (score, question, -1.0 if answer is None else answer))
        return [(self.ids[i], s, q, None if a < 0 else a) for i, (s, q, a) in sorted(best.items())]

    def _share(self, wanted: set[tuple[str, ...]], runs: set[tuple[str, ...]], words: list[str]) -> float:
        """Share of the wanted runs that a passage holds; a single shorter run is looked up as such."""
        length = len(next(iter(wanted)))
        return len(wanted & (runs if length == self.run_words else runs_of(words, length))) / len(wanted)


def totals_by_part(items: DataFrame) -> Callable[[int], Totals]:
    """A function from a part to the totals of all items, with the frequencies of the part's words.

    ``items`` holds ``question``, ``answer`` and ``part``.
    """
    def make():
        def work(batch):
            texts = [(part, words_of(question) + words_of(answer)) for part, question, answer in
                     zip(*(batch[c].to_pylist() for c in ("part", "question", "answer"))) if words_of(question)]
            return {"part": [p for p, _ in texts], "length": [len(t) for _, t in texts], "words": [sorted(set(t)) for _, t in texts]}
        return work

    texts = stored(map_batches(items, "part int, length long, words array<string>", make), "benchmark-words")
    sums = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.max("length"), F.lit(1))).first()
    frequency = stored(texts.select("part", F.explode("words").alias("word")).groupBy("word")
                       .agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts")), "benchmark-frequencies")
    return lambda part: Totals(*sums, {r["word"]: r["n"] for r in frequency.where(F.array_contains("parts", part))
                                       .select("word", "n").collect()})


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5,
                    run_words: int = 5, items_per_index: int = 50_000, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """One row per document and benchmark item that it repeats.

    Returns the document's id, the item's id, ``score`` (0 to 1), ``question_overlap``
    and ``answer_overlap`` (null for items without an answer). Null and empty texts
    on either side match nothing. Repeated rows of one document give repeated rows;
    an item id that occurs twice may appear twice.

    An index of at most ``items_per_index`` items is sent to the tasks. Larger
    benchmarks are split into several indexes, each with its own pass over the
    documents, so that memory stays bounded and no item is left out. The result does not
    depend on the split.
    """
    spark = docs.sparkSession
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    known = (items.select(F.col(item_col).cast("long").alias("item"), F.col(question_col).alias("question"),
                          answer.alias("answer")).where("question IS NOT NULL"))
    parts = max(1, math.ceil(known.count() / items_per_index))
    known = known.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(parts)))
    totals_of = totals_by_part(known) if parts > 1 else lambda part: None
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def leaks(part: int) -> DataFrame:
        own = known.where(F.col("part") == part).drop("part")
        held = spark.sparkContext.broadcast(([tuple(r) for r in own.collect()], totals_of(part)))

        def make():
            own_items, totals = held.value
            index = ItemIndex(own_items, run_words, totals)

            def work(batch):
                rows = [(doc, *leak) for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist())
                        for leak in index.search(text, threshold, overlap)]
                return {name: [r[i] for r in rows] for i, name in enumerate(
                    (id_col, item_col, "score", "question_overlap", "answer_overlap"))}
            return work

        return map_batches(given, f"`{id_col}` long, `{item_col}` long, score double, question_overlap double, "
                                  "answer_overlap double", make)

    out = leaks(0)
    for part in range(1, parts):
        out = out.unionByName(leaks(part))
    return out
