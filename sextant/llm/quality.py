"""Text quality from how well good and bad texts help to compress a document.

Two zstandard dictionaries of equal size are built, one from texts labelled good and one
from texts labelled bad. A document is compressed with each, in pieces that all start
from the dictionary, so that the end of a long text counts as much as its start. The difference
of the two sizes, divided by the document's own size, tells which kind it resembles. A logistic
curve, fitted on labelled documents that the dictionaries have not seen, turns the
difference into the probability that the document is good.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import add_columns, map_batches, sample_share, stored

DICTIONARY_CHARS = 512 * 1024
PART_CHARS = 500  # a text too long for its dictionary gives parts of about this length
PIECE_BYTES = 16 * 1024
LEVEL = 3


class QualityModel(NamedTuple):
    """Dictionaries and the curve's slope and intercept; without dictionaries the score is constant."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def scorer(self):
        """A function from a text to the probability that it is good."""
        difference = size_difference(self.good, self.bad) if self.slope else lambda text: 0.0
        return lambda text: float(_curve(self.slope * difference(text) + self.intercept))


def _curve(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def size_difference(good: bytes, bad: bytes):
    """A function from a text to its compressed size with ``bad`` less that with ``good``, by byte of text.

    Within one frame the text's own history would soon take the dictionary's place, so
    each piece of ``PIECE_BYTES`` is compressed by itself.
    """
    def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False,
                                        write_content_size=False, write_dict_id=False)

    with_good, with_bad = compressor(good), compressor(bad)

    def difference(text: str | None) -> float:
        data = (text or "").encode()
        pieces = (data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES))
        return sum(len(with_bad.compress(p)) - len(with_good.compress(p)) for p in pieces) / (len(data) + 1)

    return difference


def fit_curve(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression with a slight pull towards zero."""
    scale = x.std() or 1.0
    points = np.stack([x / scale, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = _curve(points @ beta)
        curvature = (points * (weights * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ points + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, points.T @ (weights * (good - p)) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def even_share(lengths: list[int], room: int) -> int:
    """The most characters that each text may give so that all together give at most ``room`` (at least one each)."""
    for done, length in enumerate(ordered := sorted(lengths)):
        if length * (len(ordered) - done) >= room:
            return max(1, room // (len(ordered) - done))
        room -= length
    return max(1, *lengths)


def spread_parts(text_col: str, share: int) -> Column:
    """The text, or ``share`` characters of it in equal parts spread from its start to its end."""
    text, parts = F.col(text_col), max(1, share // PART_CHARS)
    size, stretch = share // parts, F.length(text) / parts
    spread = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                         lambda i: F.substring(text, F.floor(i * stretch + (stretch - size) / 2).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) > share, F.array_join(spread, "")).otherwise(text)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit a model on about ``sample_docs`` documents of each label (1 good, 0 bad).

    ``labels`` holds the ids to learn from. Other labels and null ones are passed over;
    of repeated labels the lowest counts. Half of the documents make the dictionaries. Both hold
    the same number of characters: ``DICTIONARY_CHARS``, or all texts of the label that has fewer.
    Long texts give equal shares, spread over their length. The curve is fitted on the other half,
    whole. If one of the labels has fewer than two documents or no text, the score is the share of good ones (0.5 without any).
    """
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).cast("int").alias("good")))
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    share = F.when(F.col("good") == 1, F.lit(min(1.0, sample_docs / counts.get(1, 1)))).otherwise(
        F.lit(min(1.0, sample_docs / counts.get(0, 1))))
    # The sampled ids are few by construction, so the documents stay where they are.
    chosen = F.broadcast(known.where(sample_share(F.col("id"), share)))
    texts = stored(docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(chosen, "id"), "quality-sample")
    lengths = texts.select("id", "good", F.length("text").alias("length")).collect()
    ids = [sorted({r["id"] for r in lengths if r["good"] == good}) for good in (0, 1)]
    learnt = {i for own in ids for i in own[::2]}
    sizes = [[r["length"] for r in lengths if r["good"] == good and r["id"] in learnt] for good in (0, 1)]
    room = min(DICTIONARY_CHARS, *map(sum, sizes))
    if min(map(len, ids)) < 2 or not room:
        total = sum(counts.values())
        p = np.clip(counts.get(1, 0) / total, 1e-3, 1 - 1e-3) if total else 0.5
        return QualityModel(b"", b"", 0.0, float(np.log(p / (1 - p))))

    parts = [spread_parts("text", even_share(own, room)) for own in sizes]
    rows = texts.select("id", "good", F.when(F.col("good") == 1, parts[1]).otherwise(parts[0]).alias("text")).collect()
    rows.sort(key=lambda r: (r["id"], r["text"]))
    bad, good = ("".join(r["text"] for r in rows if r["good"] == label and r["id"] in learnt).encode() for label in (0, 1))
    held = docs.sparkSession.sparkContext.broadcast((good, bad, learnt))

    def make():
        *dictionaries, passed = held.value
        difference = size_difference(*dictionaries)

        def work(batch):
            new = [(g, difference(t)) for i, g, t in zip(*(batch[c].to_pylist() for c in ("id", "good", "text")))
                   if i not in passed]
            return {"good": [g for g, _ in new], "difference": [d for _, d in new]}
        return work

    measured = sorted(map(tuple, map_batches(texts.select("id", "good", "text"), "good int, difference double", make).collect()))
    label, x = (np.array(column, dtype=float) for column in zip(*measured))
    sizes = [int((label == g).sum()) for g in (0, 1)]
    weights = np.repeat([counts[0] / sizes[0], counts[1] / sizes[1]], sizes)
    slope, intercept = fit_curve(x, label, weights * len(x) / weights.sum())
    return QualityModel(good, bad, slope, intercept)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability (0 to 1) that the whole text is good.

    A null text counts as empty. A column that has this name already is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make():
        score = QualityModel(*held.value).scorer()
        return lambda batch: {score_col: [score(t) for t in batch[text_col].to_pylist()]}

    return add_columns(docs, f"`{score_col}` double", make)
