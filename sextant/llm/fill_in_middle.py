"""Fill-in-the-middle training texts: the middle of a text moves behind its end.

A text is cut into prefix, middle and suffix at two points that depend only on its
document's id. ``psm`` texts give the model prefix and suffix before the middle,
``spm`` texts start with the suffix, and ``plain`` texts stay as they are. Markers
stand before the three parts.

The bytes of many texts are moved at once. Every part keeps its bytes together, so a
part is a place in the input and a displacement. Differences between neighbouring
parts are written at the parts' starts; their running sum is the displacement of each
single byte, by which the bytes are scattered into the output. The way back finds the
markers and gathers the bytes with the same sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import add_columns

MARKERS = ("<P>", "<S>", "<M>")
BLOCK = 1 << 20  # bytes moved at a time, which bounds the memory for displacements
# Order of prefix (0), middle (1) and suffix (2) in the output, and the marker before each.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARKER_OF = (0, 2, 1)


def displacements(starts: np.ndarray, shifts: np.ndarray, size: int):
    """Yield ``(from, to, shift of every byte)`` for blocks of ``size`` bytes.

    Part ``i`` begins at ``starts[i]`` and moves by ``shifts[i]``. Of parts that begin at
    the same byte, the last one holds it; the others are empty.
    """
    steps = np.diff(shifts, prepend=0)
    for begin in range(0, size, BLOCK):
        end = min(begin + BLOCK, size)
        first, last = np.searchsorted(starts, [begin, end])
        change = np.zeros(end - begin, np.int64)
        change[0] = steps[:first].sum()
        np.add.at(change, starts[first:last] - begin, steps[first:last])
        yield begin, end, np.cumsum(change)


def scatter(data: np.ndarray, starts: np.ndarray, shifts: np.ndarray, out: np.ndarray) -> None:
    for begin, end, shift in displacements(starts, shifts, len(data)):
        out[np.arange(begin, end) + shift] = data[begin:end]


def gather(data: np.ndarray, starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    out = np.empty(size, np.uint8)
    for begin, end, shift in displacements(starts, shifts, size):
        out[begin:end] = data[np.arange(begin, end) + shift]
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts and the offset of each text; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def as_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def character_starts(data: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Byte at which each of the given characters starts, counted over all of ``data`` in ascending order."""
    out, seen = np.full(len(characters), len(data), np.int64), 0
    for begin in range(0, len(data), BLOCK):
        found = np.flatnonzero((data[begin:begin + BLOCK] & 0xC0) != 0x80)
        first, last = np.searchsorted(characters, [seen, seen + len(found)])
        out[first:last] = begin + found[characters[first:last] - seen]
        seen += len(found)
    return out


def _move_parts(texts: pa.Array, n_chars: np.ndarray, cuts: np.ndarray, forms: list[str]) -> pa.Array:
    data, offsets = text_bytes(texts)
    marks = [np.frombuffer(m.encode(), np.uint8) for m in MARKERS]
    before = np.cumsum(n_chars) - n_chars
    at = character_starts(data, (before[:, None] + cuts).ravel()).reshape(-1, 2)
    # A cut after a text's last character must not reach past it.
    edges = np.column_stack([offsets[:-1], np.minimum(at, offsets[1:, None]), offsets[1:]])
    lengths = np.diff(edges, axis=1)
    moved = np.array([form != "plain" for form in forms], bool)
    sizes = np.diff(offsets) + moved * sum(map(len, marks))
    ends = np.cumsum(sizes)
    targets = (ends - sizes)[:, None] + np.cumsum(lengths, axis=1) - lengths
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for form, order in ORDERS.items():
        rows = np.flatnonzero([f == form for f in forms])
        place = (ends - sizes)[rows]
        for part in order:
            mark = marks[MARKER_OF[part]]
            out[place[:, None] + np.arange(len(mark))] = mark
            targets[rows, part] = place + len(mark)
            place = place + len(mark) + lengths[rows, part]
    scatter(data, edges[:, :3].ravel(), (targets - edges[:, :3]).ravel(), out)
    return as_texts(out, np.concatenate([[0], ends]))


def _restore_parts(outputs: pa.Array, forms: list[str]) -> pa.Array:
    data, offsets = text_bytes(outputs)
    marks = [m.encode() for m in MARKERS]
    starts, sources, sizes = [], [], []
    place = 0
    for form, begin, end in zip(forms, offsets[:-1].tolist(), offsets[1:].tolist()):
        before = place
        if form == "plain":
            parts = [(begin, end)]
        else:
            whole, cursor, found = data[begin:end].tobytes(), 0, []
            for part in ORDERS[form]:
                cursor = whole.index(marks[MARKER_OF[part]], cursor)
                found.append((part, cursor, cursor + len(marks[MARKER_OF[part]])))
            stops = [at for _, at, _ in found[1:]] + [len(whole)]
            parts = [(begin + first, begin + stop) for (_, _, first), stop in sorted(zip(found, stops))]
        for first, stop in parts:
            starts.append(place)
            sources.append(first)
            place += stop - first
        sizes.append(place - before)
    starts, sources = np.array(starts, np.int64), np.array(sources, np.int64)
    return as_texts(gather(data, starts, sources - starts, place), np.concatenate([[0], np.cumsum(sizes)]))


def with_cuts(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n`` (characters), ``form``, ``prefix_chars`` and ``middle_chars`` to every document.

    Everything random comes from a hash of ``seed`` and the id, so a rerun cuts alike; a
    null id counts as an empty one. Empty texts and texts that hold a marker are plain.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    n = F.length(text).cast("long")
    one, two = draw(0) % (n + 1), draw(1) % (n + 1)
    plain = (n == 0) | (draw(2) % 100 >= 100 - plain_percent)
    for mark in MARKERS:
        plain = plain | text.contains(mark)
    form = F.when(plain, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    return docs.withColumns({
        "n": n, "form": form, "prefix_chars": F.when(~plain, F.least(one, two)),
        "middle_chars": F.when(~plain, F.abs(one - two))})


def fill_in_middle(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Documents with the columns of :func:`with_cuts` and ``output``, the text to train on.

    Every row gives one row, repeated ones too; a null text counts as empty. Columns of
    these names are replaced, others are kept. An empty table gives an empty result.
    """
    def make():
        def work(batch):
            n, first, middle = (np.array(batch[c].fill_null(0)) for c in ("n", "prefix_chars", "middle_chars"))
            return {"output": _move_parts(batch[text_col], n, np.column_stack([first, first + middle]),
                                          batch["form"].to_pylist())}
        return work
    return add_columns(with_cuts(docs, text_col=text_col, **options), "output string", make)


def restore_texts(docs: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, rebuilt from ``output`` and ``form`` alone."""
    return add_columns(docs, "restored string", lambda: lambda batch: {
        "restored": _restore_parts(batch["output"], batch["form"].to_pylist())})
