"""Removal of repeated strings against a plain search, and the sort it uses against Python's."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sextant.llm import repeated_strings
from sextant.llm.repeated_strings import remove_repeated_strings
from sextant.llm.suffix_sort import deep_shallow_sort, shared_prefix


@settings(max_examples=300, deadline=None)
@given(st.lists(st.builds(lambda common, n, own: common[:n] + own, st.just(b"abcabcabc\0\0\0\0abcabcabcabc\0\0\0"),
                          st.integers(0, 28), st.binary(max_size=12)), max_size=30))
def test_order_and_shared_bytes(strings):
    order, shared = deep_shallow_sort(strings)
    in_order = [strings[i] for i in order]
    assert in_order == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert shared == [shared_prefix(a, b) for a, b in zip([b"", *in_order], in_order)]


def plain(texts, length):
    """Kept bytes, removed bytes and removed runs of every text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone),
                    sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))))
    return out


def made_up_texts(rng: random.Random, n: int) -> list[str | None]:
    """Random texts with copied passages that overlap, repeat inside one text and end anywhere."""
    letters = "abcdefgh é日"
    passages = ["".join(rng.choices(letters, k=rng.randint(30, 400))) for _ in range(6)]
    texts: list[str | None] = [None, "", "a" * 900, "ab" * 300, "a" * 199 + "b"]
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 4)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 2)
            parts += [p[a:a + rng.randint(20, 400)], "".join(rng.choices(letters, k=rng.randint(0, 60)))]
        texts.append("".join(parts))
    return texts + texts[5:8]


@pytest.mark.parametrize("length, crowd, n", [(200, 20_000, 60), (60, 1, 60), (3, 20_000, 60), (16, 20_000, 600)])
def test_same_as_plain_search(spark, length, crowd, n):
    texts = made_up_texts(random.Random(length + crowd), n)
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int").repartition(5)
    rows = sorted(remove_repeated_strings(docs, length, crowd=crowd).collect())
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows] == plain(texts, length)


@pytest.mark.parametrize("chunk", [50, 1 << 20])
def test_every_window_has_one_context(monkeypatch, chunk):
    monkeypatch.setattr(repeated_strings, "CHUNK", chunk)
    text = random.Random(1).randbytes(700) + b"z" * 300
    seen = []
    for _, first, count, ahead in repeated_strings.contexts_of(text, 100):
        assert (ahead >= count - 1).all() and (ahead + 32 <= 100).all()
        seen += [i for a, c in zip(first, count) for i in range(a, a + c)]
    assert seen == list(range(901))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "".join(random.Random(5).choices("xyz ", k=400))
    rows = [(None, text), (1, text), (1, text), (2, text[:150]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = remove_repeated_strings(docs).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in out) == [(0, 0, 0), (150, 0, 0)] + 3 * [(400, 400, 1)]
    assert remove_repeated_strings(docs.limit(0)).collect() == []
