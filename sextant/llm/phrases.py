"""Collocations: phrases whose words stand together more often than their parts suggest.

Counts are kept as streams in phrase order, so that everything beginning alike stands
together, and never as one large table in memory:

1. every task numbers the words of a block of texts alphabetically and sorts its phrases as
   numbers. It writes each phrase once, with its count, in order. Words and pairs come first, then
   phrases of three words and so on; a phrase with a part that is not frequent is left out.
2. the streams of all blocks are merged, which brings equal phrases together; their counts
   are added up, and frequent phrases are kept.
3. each way to cut a phrase in two gives two shorter phrases. Two merge joins, one ordered by
   first parts and one by last parts, walk along the cuts and the counts together
   and give the left count and the right count. The number of phrases that extend a part
   comes from the same order; parts with very many extensions (``of``, ``the``) are joined apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.common import map_batches, stored
from sextant.operators.joins import hot_threshold, join_group_names

END = b"."  # stands for every character that ends a piece of text, so no word holds it
PIECE_ENDS = b",;:!?\n\x0b\x0c\r"
LETTERS = bytes.maketrans(PIECE_ENDS + b"\t", END * len(PIECE_ENDS) + b" ")
CHUNK = 1 << 20  # bytes of a text that are split into words together
BLOCK_WORDS = 1 << 20
BLOCK_VOCABULARY = 1 << 18
ROWS = 1 << 16
BITS = 1 << 25  # of the table of frequent phrases: 4 MB, whatever the corpus
MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])


class WordNumbers(dict):
    """Number of each word in order of appearance; ends of pieces are 0."""

    def __init__(self):
        super().__init__({END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of_text(self, text: bytes) -> list[np.ndarray]:
        out, begin = [], 0
        while begin < len(text):
            # A space ends a word, so a long text can be taken in parts.
            cut = text.find(b" ", begin + CHUNK)
            part = text[begin:cut if cut >= 0 else len(text)]
            words = part.lower().translate(LETTERS).replace(END, b" . ").split()
            out.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
            begin += len(part)
        return out


class FrequentPhrases:
    """Bits of all phrases of ``size`` words that are frequent, in a table of fixed size.

    A longer phrase can only be frequent if its parts are. A phrase whose parts have no bit is
    left out before anything is shuffled; one that shares a bit by chance is counted in vain.
    """

    def __init__(self, size: int, counts: DataFrame):
        self.size, self.bits = size, np.zeros(BITS // 64, np.int64)

        def places(batch):
            words = pc.list_flatten(pc.split_pattern(batch["phrase"], " ")).to_pylist()
            words = word_hashes(map(str.encode, words)).reshape(-1, size)
            return {"bit": place(np.array([seed_of(x) for x in batch["lang"].to_pylist()], np.uint64), words.T)}

        found = (map_batches(counts.where("phrase != ''"), "bit long", lambda: places)
                 .groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))).toArrow()
        self.bits[found["word"].to_numpy()] = found["bits"].to_numpy()

    def among(self, lang: str, hashes: list[np.ndarray]) -> np.ndarray:
        """Which of the phrases, given as one array of word hashes for each place, may be frequent."""
        bit = place(seed_of(lang), hashes)
        return (self.bits[bit >> 6] >> (bit & 63)) & 1 == 1


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def seed_of(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))


def place(seed, hashes: Iterable[np.ndarray]) -> np.ndarray:
    for h in hashes:
        seed = (seed ^ h) * MIX
        seed ^= seed >> np.uint64(32)
    return (seed % np.uint64(BITS)).astype(np.int64)


class Alphabet:
    """The words of a block in ascending order, and the place of each word's number in it; place 0 ends a piece."""

    def __init__(self, numbers: WordNumbers, hashed: bool):
        words = sorted(numbers.keys() - {END})
        self.places = np.zeros(len(numbers), np.int64)
        self.places[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))] = np.arange(1, len(words) + 1)
        self.hashes = word_hashes([END, *words]) if hashed else None
        self.words = pa.array([END, *words], pa.binary()).cast(pa.string())


def phrase_counts(sequence: np.ndarray, alphabet: Alphabet, size: int, lang: str = "",
                  frequent: FrequentPhrases | None = None) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``size`` words in ascending order, with their counts.

    ``sequence`` holds places in the alphabet. Phrases start at one of the first
    ``BLOCK_WORDS`` words; what follows only completes them.
    """
    words, n_words = alphabet.words, len(alphabet.words)
    n = min(BLOCK_WORDS, len(sequence) - size + 1)
    whole = np.ones(max(n, 0), bool)
    for i in range(size if len(whole) else 0):
        whole &= sequence[i:i + n] > 0
    starts = np.flatnonzero(whole)
    if frequent:
        hashes = alphabet.hashes
        for i in range(size - frequent.size + 1):
            starts = starts[frequent.among(lang, [hashes[sequence[starts + i + j]] for j in range(frequent.size)])]
    phrases, group = words, sequence[starts]
    if size == 1:
        counts = np.bincount(group, minlength=n_words)
        found = np.flatnonzero(counts)
        return phrases.take(pa.array(found)), counts[found]
    for i in range(1, size):
        keys = group * n_words + sequence[starts + i]
        if i < size - 1:
            found, group = np.unique(keys, return_inverse=True)
        else:
            found, counts = np.unique(keys, return_counts=True)
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(found // n_words)),
                                              words.take(pa.array(found % n_words)), " ")
    return phrases, counts


def _count_blocks(sizes: tuple[int, ...], frequent: FrequentPhrases | None):
    """Counts of the phrases of so many words in each block of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, waiting, n_words = WordNumbers(), {}, 0

        def counted():
            alphabet = Alphabet(numbers, frequent is not None)
            for lang, parts in waiting.items():
                sequence = alphabet.places[np.concatenate(parts)]
                for begin, size in product(range(0, len(sequence), BLOCK_WORDS), sizes):
                    phrases, counts = phrase_counts(sequence[begin:begin + BLOCK_WORDS + size - 1], alphabet, size, lang, frequent)
                    if size == 1:
                        # The empty phrase stands at every word.
                        phrases = pa.concat_arrays([pa.array([""]), phrases])
                        counts = np.concatenate([[counts.sum()], counts])
                    for at in range(0, len(phrases), ROWS):
                        part = phrases[at:at + ROWS]
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(part)), part, pa.array(counts[at:at + ROWS])], schema=COUNTS)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found = numbers.of_text(text.encode())
                n_words += sum(map(len, found)) + 1
                waiting.setdefault(lang, []).extend([*found, np.zeros(1, np.int32)])
                if n_words >= BLOCK_WORDS or len(numbers) >= BLOCK_VOCABULARY:
                    yield from counted()
                    numbers, waiting, n_words = WordNumbers(), {}, 0
        yield from counted()
    return run


def _add_up(least: int):
    """Total counts of phrases that arrive in order, without those below ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if open_row is None else [open_row, batch]).combine_chunks()
            lang, phrase = (rows[c].chunk(0) for c in ("lang", "phrase"))
            new = pc.or_(pc.not_equal(phrase[1:], phrase[:-1]), pc.not_equal(lang[1:], lang[:-1]))
            first = np.flatnonzero(np.concatenate([[True], new.to_numpy(zero_copy_only=False)]))
            totals = np.add.reduceat(rows["f"].to_numpy(), first)
            # The last phrase may go on in the next batch.
            open_row = pa.RecordBatch.from_arrays([lang[first[-1]:][:1], phrase[first[-1]:][:1], pa.array(totals[-1:])], schema=COUNTS)
            frequent = np.flatnonzero(totals[:-1] >= least)
            kept = pa.array(first[frequent])
            yield pa.RecordBatch.from_arrays([lang.take(kept), phrase.take(kept), pa.array(totals[frequent])], schema=COUNTS)
        if open_row is not None and open_row["f"][0].as_py() >= least:
            yield open_row
    return run


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language, by how firmly their words belong together.

    Words are lower-cased (A-Z) and end at spaces, tabs and punctuation that ends a piece;
    phrases stay within a piece. A phrase that occurs ``a`` times, at least ``least``, is cut into
    two parts that occur ``l`` and ``r`` times; its score is ``floor(1000000 * a * a / (l * r))``
    at the weakest cut, the first of equal ones. A phrase goes if a longer one holds it and occurs
    at least ``covered_percent`` as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all words of the language.
    Null texts are empty, a null language is ``und``, and repeated rows count each time. A table without
    phrases gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text != ''")
    n_words = F.size(F.split("phrase", " "))
    streams, frequent = [], None
    # Hardly any pair has a rare word, so single words and pairs are counted in one pass.
    for sizes in [(1, 2), *((size,) for size in range(3, longest + 1))]:
        if sizes[-1] > 2:
            frequent = FrequentPhrases(sizes[-1] - 1, streams[-1].where(n_words == sizes[-1] - 1))
        streams.append(stored(texts.mapInArrow(_count_blocks(sizes, frequent), "lang string, phrase string, f long")
                              .repartition("phrase", "lang").sortWithinPartitions("phrase", "lang")
                              .mapInArrow(_add_up(least), "lang string, phrase string, f long"), f"phrases-{sizes[-1]}"))
    counts = reduce(DataFrame.union, streams)

    cuts = (counts.withColumn("size", n_words).where("size > 1")
            .select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "last": F.expr("substring_index(phrase, ' ', k - size)")}))
    threshold = hot_threshold(counts.count())

    def with_counts(rows: DataFrame, part: str, name: str) -> DataFrame:
        """Add how often each row's ``part`` occurs."""
        extensions = rows.groupBy("lang", part).agg(F.count(F.lit(1)).alias("extensions"))
        totals = counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)).join(extensions.hint("merge"), ["lang", part])
        return join_group_names(rows, totals.hint("merge"), ["lang", part], "extensions", threshold)

    cuts = stored(with_counts(with_counts(cuts, "first", "l"), "last", "r"), "phrases-cuts")
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # What a longer phrase holds and covers is covered by one that is a single word longer, too.
    covered = cuts.where("size > 2").select("lang", F.explode(F.array(
        F.when((F.col("k") == F.col("size") - 1) & (100 * F.col("a") >= covered_percent * F.col("l")), F.col("first")),
        F.when((F.col("k") == 1) & (100 * F.col("a") >= covered_percent * F.col("r")), F.col("last")))).alias("phrase"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    return (scored.join(covered.where("phrase IS NOT NULL").distinct(), ["lang", "phrase"], "left_anti")
            .select("lang", "phrase", "a", "cut.*")
            # The best of each part first, so that no task orders all phrases of a language.
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
            .join(counts.where("phrase = ''").select("lang", F.col("f").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
