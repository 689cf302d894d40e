"""Mined phrases against a plain count of everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from sextant.llm.phrases import mine_phrases


def plain(rows, longest, least, top, covered):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_rows(seed):
    """Random texts of few words, some of which mostly follow one another."""
    rng = random.Random(seed)
    words = ["New", "york", "city", "the", "of", "É", "a\x01", "a", "🙂", "￿", "x" * 40, "don't", "1st"]
    rows = [(None, "und und"), ("und", "x und"), ("en", None), ("en", ""), (None, None), ("de", " \t \n. ,")]
    for _ in range(80):
        text = []
        for _ in range(rng.randint(0, 60)):
            text.append("New york city" if rng.random() < 0.1 else rng.choice(words))
            text.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]))
        rows.append((rng.choice(["en", "en", "en", "fr", None]), "".join(text)))
    return rows + rows[10:14]


@pytest.mark.parametrize("longest, least, top, covered", [(3, 10, 2000, 50), (4, 2, 7, 30), (2, 1, 50, 50)])
def test_same_as_plain_count(spark, longest, least, top, covered):
    rows = made_up_rows(longest)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(4)
    found = mine_phrases(docs, longest, least, top, covered).collect()
    assert found and sorted(map(tuple, found)) == plain(rows, longest, least, top, covered)


def test_long_text_is_one_sequence_of_words(spark):
    text = "same two words " * 1_500_000
    rows = mine_phrases(spark.createDataFrame([("en", text)], "lang string, text string"), longest=2).collect()
    assert {(r.phrase, r.a, r.n) for r in rows} == {("same two", 1_500_000, 4_500_000), ("two words", 1_500_000, 4_500_000),
                                                    ("words same", 1_499_999, 4_500_000)}


def test_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
