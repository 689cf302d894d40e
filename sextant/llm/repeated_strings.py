"""Remove every long string that a corpus holds more than once, byte for byte.

A string of ``length`` bytes is called a window here. Windows are never sent around or
hashed one by one. Each belongs to an anchor: the 64-byte piece inside it (fewer for short
windows) whose hash is smallest. Equal windows have equal anchors at the same place, so

1. every text is cut into contexts, the runs of windows that share an anchor, and
   only hashes of contexts are shuffled. A context that occurs twice repeats as a whole.
2. contexts that share an anchor but differ somewhere (at the ends of a copied passage) are
   sorted: the suffixes that start at the anchors, and what stands before the anchors read
   backwards, each by deep-shallow sorting. What sorted neighbours share tells at every
   distance from the anchor which windows are equal.
3. an anchor with too many different contexts for one task (a frequent passage with ever other
   surroundings) has its windows counted by hash instead, which needs no groups at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.common import add_columns, map_batches, stored
from sextant.llm.suffix_sort import deep_shallow_sort
from sextant.operators.joins import hot_threshold, join_group_names

MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20  # windows of a text looked at together
PLACE_BITS = np.uint64(21)
KEY = 8  # bytes of an anchor's hash
SORTED_TOGETHER = 4096


def anchor_size(length: int) -> int:
    """Bytes of an anchor: a power of two, at most 64 and about a third of a window."""
    return 1 << min(6, max(0, (length // 3).bit_length() - 1))


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes (a power of two) from each position on."""
    out, width = data.astype(np.uint64), 1
    while width < size:
        left, right = out[:-width], out[width:]
        if width < 8:
            out = left | (right << np.uint64(8 * width))
        else:
            out = left * MIX
            out ^= out >> np.uint64(32)
            out += right
        width *= 2
    out = out * MIX
    out ^= out >> np.uint64(32)
    return out * MIX


def contexts_of(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Contexts of a text: ``(anchor hashes, first windows, numbers of windows, anchors' distances)`` by chunk."""
    size = anchor_size(length)
    for begin in range(0, len(text) - length + 1, CHUNK):
        hashes = piece_hashes(np.frombuffer(text, np.uint8)[begin:begin + CHUNK + length - 1], size)
        # The place in the low bits makes the leftmost of equal anchors the smallest.
        least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        span, reach = length - size + 1, 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < span:
            least = np.minimum(least[:reach - span], least[span - reach:])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        anchors = (least[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        yield hashes[anchors], begin + first, np.diff(first, append=len(least)), anchors - first


def _find_contexts(length: int):
    """One row per context of each text; a run of equal contexts, as in ``=====``, is one row that covers them all."""
    names = ("anchor", "context", "first", "windows", "ahead", "covers")

    def work(batch):
        rows, parts = [np.zeros(0, np.int64)], [np.zeros((len(names), 0), np.int64)]
        for i, text in enumerate(batch["text"].to_pylist()):
            text = text.encode()
            for hashes, first, windows, ahead in contexts_of(text, length):
                end = first + windows
                context = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(
                    first.tolist(), (end + length - 1).tolist())], np.uint64).view(np.int64)
                new = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (windows[1:] != windows[:-1])]))
                last = np.append(new[1:], len(context)) - 1
                parts.append(np.stack([hashes.view(np.int64)[new], context[new], first[new], windows[new], ahead[new],
                                       end[last] + length - 1 - first[new]]))
                rows.append(np.full(len(new), i))
        return {"owner": batch["owner"].take(pa.array(np.concatenate(rows))), **dict(zip(names, np.concatenate(parts, axis=1)))}
    return work


def equal_windows(anchors: np.ndarray, texts: list[bytes], windows: np.ndarray, ahead: np.ndarray,
                  length: int) -> np.ndarray:
    """For each context (row) and window (column): does another context of the same anchor hold the same window?

    An anchor stands ``ahead`` bytes into its context.
    """
    n = len(texts)
    names = anchors.astype(">i8").tobytes()
    names = [names[i:i + KEY] for i in range(0, KEY * n, KEY)]

    def sort(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        order, shared = deep_shallow_sort(strings)
        return np.array(order), np.array(shared) - KEY

    after, after_shared = sort([name + t[a:] for name, t, a in zip(names, texts, ahead)])
    before, before_shared = sort([name + t[:a][::-1] for name, t, a in zip(names, texts, ahead)])
    found = np.zeros((n, int(windows.max())), bool)
    classes = np.empty((2, n), np.int64)
    for distance in range(int(ahead.max()) + 1):
        # A window that begins `distance` bytes before the anchor equals another one if both sides agree that far.
        classes[0, after] = np.cumsum(after_shared < length - distance)
        classes[1, before] = np.cumsum(before_shared < distance)
        window = ahead - distance
        members = np.flatnonzero((window >= 0) & (window < windows))
        _, group, size = np.unique(classes[0, members] * (n + 1) + classes[1, members], return_inverse=True, return_counts=True)
        repeated = size[group] > 1
        found[members[repeated], window[members[repeated]]] = True
    return found


def _sort_contexts(length: int):
    """Repeated runs of contexts that arrive ordered by anchor."""
    schema = pa.schema([("owner", pa.binary()), ("from", pa.int64()), ("to", pa.int64())])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        anchors, first, windows, ahead = (rows[c].to_numpy() for c in ("anchor", "first", "windows", "ahead"))
        found = equal_windows(anchors, rows["piece"].to_pylist(), windows, ahead, length)
        found[rows["repeated"].to_numpy()] = False  # known to repeat as a whole
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        return pa.RecordBatch.from_arrays([rows["owner"].combine_chunks().take(pa.array(row)), pa.array(first[row] + start),
                                           pa.array(first[row] + end + length - 1)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < SORTED_TOGETHER:
                continue
            rows = pa.Table.from_batches(waiting)
            # The last anchor may go on in the next batch.
            whole = pa.compute.index(rows["anchor"], rows["anchor"][-1]).as_py()
            if whole:
                yield compare(rows[:whole])
            waiting = rows[whole:].to_batches()
        if waiting:
            yield compare(pa.Table.from_batches(waiting))
    return run


def _hash_windows(length: int):
    def work(batch):
        out = [(owner, first + i, xxhash.xxh3_128_digest(piece[i:i + length])) for owner, first, piece in zip(
            *(batch[c].to_pylist() for c in ("owner", "first", "piece"))) for i in range(len(piece) - length + 1)]
        return dict(zip(("owner", "from", "window"), zip(*out)))
    return work


def _cut_out(text_col: str):
    def work(batch):
        out: dict[str, list] = {c: [] for c in ("kept", "n_bytes", "n_removed", "n_spans")}
        spans = batch["_spans"]
        for i, text in enumerate(batch[text_col].to_pylist()):
            text = (text or "").encode()
            kept, runs, done, removed = [], 0, -1, 0
            if spans[i].is_valid:
                found = spans[i].values
                begin, end = found.field("from").to_numpy(), found.field("to").to_numpy()
                order = np.argsort(begin, kind="stable")
                begin, end = begin[order], np.maximum.accumulate(end[order])
                starts = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]]))
                begin, end = begin[starts].tolist(), end[np.append(starts[1:], len(end)) - 1].tolist()
                runs, removed = len(begin), sum(end) - sum(begin)
                kept = [text[a:b] for a, b in zip([0, *end], [*begin, len(text)])]
            out["kept"].append(b"".join(kept) if runs else text)
            out["n_bytes"].append(len(text))
            out["n_removed"].append(removed)
            out["n_spans"].append(runs)
        return out
    return work


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                            crowd: int = 20_000) -> DataFrame:
    """Drop each byte that lies in a string of ``length`` bytes found anywhere else, in any text or the same one.

    Adds ``kept`` (the remaining bytes; a cut may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs) to every row. All copies of a string go, the
    first one too, and strings are judged on the texts as given. Repeated rows are copies
    of each other; a null text counts as empty. An empty table gives an empty result.

    ``crowd`` is the number of different contexts of an anchor up to which one task sorts them.
    """
    owner: Column = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.col(id_col).cast("string"), text_col), 256), 1, 32))
    texts = docs.select(owner.alias("owner"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    found = map_batches(texts, "owner binary, anchor long, context long, first long, windows long, ahead long, covers long",
                        lambda: _find_contexts(length)).repartition("anchor")  # serves all three windows
    alike = Window.partitionBy("anchor", "context")
    marks = (found.withColumns({"n": F.count(F.lit(1)).over(alike), "place": F.row_number().over(alike.orderBy("owner", "first"))})
             .withColumn("contexts", F.count(F.when(F.col("place") == 1, 1)).over(Window.partitionBy("anchor")))
             .withColumn("repeated", (F.col("n") > 1) | (F.col("covers") >= F.col("windows") + length)))
    marks = stored(marks.where("repeated OR contexts > 1").drop("n"), "repeats-marks")

    wanted = marks.where("place = 1 AND contexts > 1").groupBy("owner").agg(F.collect_list(
        F.struct("anchor", "first", "windows", "ahead", "repeated", "contexts")).alias("wanted"))
    pieces = stored(texts.join(wanted, "owner").select("owner", F.encode("text", "UTF-8").alias("text"), F.explode("wanted").alias("w"))
                    .select("owner", "w.*", F.expr(f"substring(text, int(w.first + 1), int(w.windows + {length - 1}))").alias("piece")),
                    "repeats-pieces")
    spans = marks.where("repeated").select("owner", F.col("first").alias("from"), (F.col("first") + F.col("covers")).alias("to"))
    spans = spans.union(pieces.where(F.col("contexts") <= crowd).repartition("anchor").sortWithinPartitions("anchor")
                        .mapInArrow(_sort_contexts(length), "owner binary, from long, to long"))
    crowded = pieces.where(F.col("contexts") > crowd)
    if crowded.take(1):
        windows = stored(map_batches(crowded.select("owner", "first", "piece"), "owner binary, from long, window binary",
                                     lambda: _hash_windows(length)), "repeats-windows")
        counts = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        spans = spans.union(join_group_names(windows, counts, ["window"], "n", hot_threshold(windows.count()))
                            .select("owner", "from", (F.col("from") + length).alias("to")))

    spans = spans.groupBy("owner").agg(F.collect_list(F.struct("from", "to")).alias("_spans"))
    found = docs.withColumn("owner_", owner).join(spans.withColumnRenamed("owner", "owner_"), "owner_", "left")
    return add_columns(found.select(*[docs[c] for c in docs.columns], "_spans"),
                       "kept binary, n_bytes long, n_removed long, n_spans long", lambda: _cut_out(text_col)).drop("_spans")
