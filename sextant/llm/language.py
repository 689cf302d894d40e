"""Language identification with unigram pieces, summed over all segmentations.

Each language is a distribution over the pieces of a fixed public vocabulary. The
probability of a word is the sum over every way to cut it into pieces, which a
forward pass computes without listing them; a text is scored by the product over
its words. The piece probabilities are fitted by expectation maximisation on a
bounded sample of labelled documents: the forward-backward pass gives each
piece's expected count over all segmentations.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import add_columns, map_batches, sample_share, stored

LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"
RESCALE = 24  # letters after which the products of a word are scaled, long before they underflow
UNSEEN_LETTER = 1e-7  # probability of a letter that the vocabulary lacks, in every language
UNKNOWN = "und"


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> dict[str, int]:
    """Ids of the lower-case letter pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts = (model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    kept = {t for t in texts if t == t.lower() and (t == WORD_START or LETTERS.fullmatch(t.removeprefix(WORD_START)))}
    return {t: i for i, t in enumerate(sorted(kept))}


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    return LETTERS.findall(text.lower()) if text else []


def lattice(word: str, pieces: dict[str, int], longest: int) -> list[tuple[int, int, int]]:
    """Every piece in the word as (start, end, piece), by end; -1 stands for an unseen letter."""
    arcs = []
    for end in range(1, len(word) + 1):
        single = False
        for start in range(max(0, end - longest), end):
            piece = pieces.get(word[start:end])
            if piece is not None:
                arcs.append((start, end, piece))
                single |= start == end - 1
        if not single:
            arcs.append((end - 1, end, -1))
    return arcs


def forward(arcs: list[tuple[int, int, int]], p: list[float]) -> list[float]:
    """Logarithm of the total probability of all segmentations up to each position.

    ``arcs`` are those of :func:`lattice`; ``p[-1]`` is the unseen letter's.
    """
    totals = [0.0]
    for _, ending in groupby(arcs, key=itemgetter(1)):
        last = totals[-1]
        totals.append(last + math.log(sum(math.exp(totals[start] - last) * p[piece] for start, _, piece in ending)))
    return totals


def expected_counts(word: str, n: int, pieces: dict[str, int], longest: int, p: list[float],
                    into: dict[int, float]) -> None:
    """Add each piece's expected number of uses in ``n`` copies of the word."""
    arcs = lattice(word, pieces, longest)
    totals = forward(arcs, p)
    # Probability that a piece ends at a position, from the last one back.
    cut = [0.0] * len(word) + [1.0]
    for start, end, piece in reversed(arcs):
        used = math.exp(totals[start] - totals[end]) * p[piece] * cut[end]
        cut[start] += used
        if piece >= 0:
            into[piece] = into.get(piece, 0.0) + n * used


class PieceTree:
    """The pieces as a tree of letters in flat arrays, walked from many places of a text at once."""

    LETTER_BITS = 21

    def __init__(self, pieces: dict[str, int]):
        self.longest = max(map(len, pieces))
        beginnings = sorted({text[:n] for text in pieces for n in range(1, len(text) + 1)})
        node = {text: i for i, text in enumerate(["", *beginnings])}
        steps = np.array([node[text[:-1]] << self.LETTER_BITS | ord(text[-1]) for text in beginnings], np.int64)
        order = np.argsort(steps)
        self.steps, self.nodes = steps[order], order + 1
        self.pieces = np.array([pieces.get(text, -1) for text in beginnings], np.int64)[order]

    def find(self, letters: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in the letters as (start, length, piece); ``room`` is how long one may be at each start.

        A letter that is no piece itself is listed as piece -1.
        """
        found = []
        start, node, length = np.arange(len(letters)), np.zeros(len(letters), np.int64), 1
        while len(start):
            step = node << self.LETTER_BITS | letters[start + length - 1]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            piece = np.where(known, self.pieces[at], -1)
            listed = slice(None) if length == 1 else piece >= 0
            found.append((start[listed], np.full(len(start[listed]), length), piece[listed]))
            further = known & (room[start] > length)
            start, node, length = start[further], self.nodes[at[further]], length + 1
        return tuple(np.concatenate(column) for column in zip(*found))


class WordScores(dict):
    """Row of ``table`` that holds a word's log-probability in each language, computed once."""

    def __init__(self, pieces: dict[str, int], probabilities: np.ndarray, limit: int = 400_000):
        super().__init__()
        self.tree, self.limit = PieceTree(pieces), limit
        self.of_piece = np.ascontiguousarray(probabilities.T)  # the last row is the unseen letter's
        self.table = np.zeros((1024, len(probabilities)))

    def learn(self, words: list[str]) -> None:
        """Score new words with one forward pass over all of them, letter by letter."""
        first = len(self)
        if first + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((first + len(words), self.table.shape[1]))])
        lengths = np.array([len(word) + 1 for word in words])
        ends = np.cumsum(lengths)
        letters = np.frombuffer("".join(WORD_START + word for word in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(letters)) - (ends - lengths)[word]

        start, length, piece = self.tree.find(letters, lengths[word] - place)
        order = np.argsort(place[start], kind="stable")
        start, length, weight = start[order], length[order], self.of_piece[piece[order]]
        # A word has one entry more than letters: the probability of all segmentations up to there.
        total = np.zeros((len(letters) + len(words), self.table.shape[1]))
        entry = ends - lengths + np.arange(len(words))
        total[entry] = 1
        scores = np.zeros((len(words), self.table.shape[1]))
        begin = start + word[start]
        bounds = np.searchsorted(place[start], np.arange(lengths.max() + 1)).tolist()
        for at, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if at and at % RESCALE == 0:
                # What is reached so far becomes 1 again in the words that go on, and its logarithm is kept.
                going = np.flatnonzero(lengths > at)
                scale = total[entry[going] + at]
                scores[going] += np.log(scale)
                for ahead in range(self.tree.longest + 1):
                    inside = lengths[going] >= at + ahead
                    total[entry[going[inside]] + at + ahead] /= scale[inside]
            # Pieces that start at the same letter of their words never end at the same entry.
            total[begin[low:high] + length[low:high]] += total[begin[low:high]] * weight[low:high]
        self.table[first:first + len(words)] = scores + np.log(total[entry + lengths])
        self.update(zip(words, range(first, first + len(words))))

    def of_texts(self, texts: Iterable[str | None], together: int = 50_000) -> Iterator[np.ndarray | None]:
        """Log-probability of each text in each language, or None if it has no letter.

        New words are scored for several texts at once, about ``together`` words.
        """
        held, count = [], 0
        for text in texts:
            held.append(words_of(text))
            count += len(held[-1])
            if count >= together:
                yield from self._of_words(held)
                held, count = [], 0
        yield from self._of_words(held)

    def _of_words(self, texts: list[list[str]]) -> Iterator[np.ndarray | None]:
        if len(self) > self.limit:  # the words of these texts more may be held
            self.clear()
        new = list({word for words in texts for word in words if word not in self})
        for i in range(0, len(new), 4096):  # bounds the memory of a pass
            self.learn(new[i:i + 4096])
        for words in texts:
            yield self.table[list(map(self.__getitem__, words))].sum(axis=0) if words else None


class LanguageModel:
    """Piece probabilities of each language, and how common the languages are."""

    def __init__(self, languages: list[str], shares: np.ndarray, probabilities: np.ndarray, vocabulary: str):
        self.languages, self.shares = languages, shares
        self.probabilities, self.vocabulary = probabilities, vocabulary

    def scorer(self):
        """A function from texts to the language of each and that language's probability."""
        if not self.languages:
            return lambda texts: [(UNKNOWN, 0.0) for _ in texts]
        scores, prior = WordScores(read_vocabulary(self.vocabulary), self.probabilities), np.log(self.shares)

        def choose(found: np.ndarray | None) -> tuple[str, float]:
            if found is None:
                return UNKNOWN, 0.0
            found = found + prior
            best = int(found.argmax())
            return self.languages[best], float(1 / np.exp(found - found[best]).sum())

        return lambda texts: list(map(choose, scores.of_texts(texts)))


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fit_languages(docs: DataFrame, vocabulary: str | None = None, sample_docs: int = 400, rounds: int = 3,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on about ``sample_docs`` labelled documents of each language.

    Rows without a language or text are passed over. Without any labelled row the
    model knows no language and answers ``und``. The number of languages is taken
    to be small (each adds one row of piece probabilities to the model).
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or default_vocabulary()
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    size = len(read_vocabulary(vocabulary))
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, size + 1)), vocabulary)

    shares = spark.createDataFrame([(x, min(1.0, sample_docs / counts[x])) for x in languages], "lang string, share double")
    sample = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
              .join(F.broadcast(shares), "lang").where(sample_share(F.col("id"), F.col("share"))))

    def split_words():
        def work(batch):
            rows = [(lang, WORD_START + word) for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())
                    for word in words_of(text)]
            return {"lang": [r[0] for r in rows], "word": [r[1] for r in rows]}
        return work

    words = stored(map_batches(sample.select("lang", "text"), "lang string, word string", split_words)
                   .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language-words")

    probabilities = np.full((len(languages), size + 1), 1.0 / size)
    for _ in range(rounds):
        probabilities[:, -1] = UNSEEN_LETTER
        current = spark.sparkContext.broadcast(probabilities)

        def count_pieces():
            pieces = read_vocabulary(vocabulary)
            longest, p = max(map(len, pieces)), [row.tolist() for row in current.value]

            def work(batch):
                sums: list[dict[int, float]] = [{} for _ in languages]
                for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n"))):
                    k = languages.index(lang)
                    expected_counts(word, n, pieces, longest, p[k], sums[k])
                return {"lang": [k for k, s in enumerate(sums) for _ in s], "piece": [x for s in sums for x in s],
                        "n": [v for s in sums for v in s.values()]}
            return work

        found = (map_batches(words, "lang int, piece int, n double", count_pieces)
                 .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
        probabilities = np.full((len(languages), size + 1), 0.01)
        for lang, piece, n in found:
            probabilities[lang, piece] += n
        probabilities /= probabilities[:, :-1].sum(axis=1, keepdims=True)
    probabilities[:, -1] = UNSEEN_LETTER
    total = sum(counts.values())
    return LanguageModel(languages, np.array([counts[x] / total for x in languages]), probabilities, vocabulary)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's probability.

    Whole texts are scored. A null text or one without letters gets ``und`` and 0.
    Ties go to the language that sorts first. Columns that have these names already
    are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.shares, model.probabilities, model.vocabulary))

    def make():
        predict = LanguageModel(*held.value).scorer()

        def work(batch):
            found = predict(batch[text_col].to_pylist())
            return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
        return work

    return add_columns(docs, "lang_pred string, score double", make)
