"""Close spellings against the edit distance of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from sextant.operators.spelling import close_spellings
from sextant.plans import text
from tests.conftest import duck


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def made_up_words() -> dict[str, int]:
    """Random words of 1 to 40 letters with edited copies; some letters take two, three or four bytes."""
    rng, letters = random.Random(5), "abcé語😀"
    words = {"".join(rng.choices(letters, k=k)) for k in [*range(1, 12)] * 4 + [25, 40]}
    for word in sorted(words):
        copy = list(word)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(copy) + 1)
            copy[at:at + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
        words.add("".join(copy))
    return {word: i for i, word in enumerate(sorted(words - {""}))}


@pytest.mark.parametrize("most", [1, 2, 3])
def test_equals_all_pairs(spark, most):
    words = made_up_words()
    wanted = [(a, b, d, words[a], words[b]) for a, b in combinations(words, 2) if (d := edit_distance(a, b)) <= most]
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, close_spellings(table, most).collect())) == wanted


def test_no_words(spark):
    assert close_spellings(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_the_lines(spark, small):
    wanted = duck(small, """
        WITH w AS (SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
                   WHERE word <> '' AND regexp_full_match(word, '[ -~]+') GROUP BY word)
        SELECT a.word, b.word, levenshtein(a.word, b.word), a.n, b.n FROM w a JOIN w b ON a.word < b.word
        WHERE levenshtein(a.word, b.word) <= 2""")
    found = [tuple(r) for r in text.close_spellings(spark, small).collect()]
    assert sorted(r for r in found if (r[0] + r[1]).isascii() and (r[0] + r[1]).isprintable()) == sorted(wanted)
