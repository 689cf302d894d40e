"""Fill-in-the-middle texts against a plain version that slices strings."""

from __future__ import annotations

import hashlib

import pytest

from sextant.llm import fill_in_middle as fim

# Made-up texts: several scripts, markers inside the text, empty and missing ones, one longer than a block.
TEXTS = ["plain words", "", None, "é" * 31, "日本語のテキスト", "a<P>b", "<M>", "x", "🙂🙂 two", "tail < P > ok", "ab" * 700_000 + "é"]


def sliced(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in fim.MARKERS) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [7, fim.BLOCK])
def test_moves_and_restores_like_slices(block, monkeypatch):
    import numpy as np
    import pyarrow as pa
    monkeypatch.setattr(fim, "BLOCK", block)
    texts = [t for t in TEXTS if t is None or len(t) < 1000] * 8
    plain = [sliced(i, t) for i, t in enumerate(texts)]
    cuts = np.array([(a or 0, (a or 0) + (m or 0)) for _, _, a, m, _ in plain])
    forms = [p[1] for p in plain]
    assert {"plain", "spm", "psm"} == set(forms)
    moved = fim._move_parts(pa.array(texts, pa.string()), np.array([p[0] for p in plain]), cuts, forms)
    assert moved.to_pylist() == [p[4] for p in plain]
    assert fim._restore_parts(moved, forms).to_pylist() == [t or "" for t in texts]


def test_rows_of_a_table(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id at all", None), (3, TEXTS[3], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = fim.restore_texts(fim.fill_in_middle(docs)).collect()
    assert sorted([(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in out], key=str) == sorted(
        [(i, *sliced(i, t), t or "") for i, t, _ in rows], key=str)
    assert fim.restore_texts(fim.fill_in_middle(docs.limit(0))).collect() == []
