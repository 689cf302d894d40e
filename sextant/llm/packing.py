"""Training sequences of fixed length, filled by harmonic packing.

A sequence of ``capacity`` tokens is divided into classes: class j holds j pieces of
``capacity // j`` tokens. Whatever a document has beyond full sequences is cut into
pieces that fit their class exactly, the longest first, so a document of any length
takes few pieces and a sequence is full after j of them. Classes and workers are
independent of each other: each task fills its own sequences, with no shuffle.

What a task has left in open sequences at its end is laid out again in sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.tokens import TokenIds, default_ranks

PIECE_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
ID_BYTES = 4
SEPARATOR = b"\0" * ID_BYTES  # id 0 ends every document


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, then the longest class that fits, and so on."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        pieces = -(-capacity // rest)  # the first class whose pieces are no longer than the rest
        lengths.append(capacity // pieces)
        rest -= lengths[-1]
    return lengths


class Packer:
    """Open sequences of one task, one for each class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        """Put a document in; yields the pieces of every sequence that this fills."""
        tokens = len(ids) // ID_BYTES
        start = 0
        for length in piece_lengths(tokens, self.capacity):
            held = self.open.setdefault(length, [])
            held.append((doc, start, ids[start * ID_BYTES:(start + length) * ID_BYTES], tokens))
            start += length
            if len(held) == self.capacity // length:
                yield from self._sequence(self.open.pop(length))

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, tokens in pieces:
            length = len(ids) // ID_BYTES
            yield doc, start, length, zlib.crc32(ids), tokens, self.next_id, offset, ids
            offset += length
        self.next_id += 1

    def finish(self) -> Iterator[tuple]:
        """Lay out what is left in sequences of the capacity, then of ever smaller powers of two."""
        left = [piece for length in sorted(self.open, reverse=True) for piece in self.open[length]]
        self.open = {}
        total = sum(len(piece[2]) for piece in left) // ID_BYTES
        while total:
            room = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
            total -= room
            taken = []
            while room:
                doc, start, ids, tokens = left.pop(0)
                head, tail = ids[:room * ID_BYTES], ids[room * ID_BYTES:]
                taken.append((doc, start, head, tokens))
                room -= len(head) // ID_BYTES
                if tail:
                    left.insert(0, (doc, start + len(head) // ID_BYTES, tail, tokens))
            yield from self._sequence(taken)


def pack_documents(docs: DataFrame, capacity: int = 1024, ranks: str | None = None, with_ids: bool = True,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's token ids into pieces and place them in sequences.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian 4-byte integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the ``ids``
    themselves (null if ``with_ids`` is false). Every document ends with id 0, so a null or empty text has one token.
    Repeated rows are packed as often as they occur. Sequences shorter than
    ``capacity`` are padded up to it, unless their length is a power of two.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ranks = ranks or default_ranks()
    schema = f"`{id_col}` long, {PIECE_COLUMNS}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenIds(ranks)
        # The number of the partition, not of the attempt: a repeated task gives the same result.
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(arrow)
            if not with_ids:
                columns[-1] = [None] * len(rows)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                rows.extend(packer.add(doc, ids.of_text(text or "") + SEPARATOR))
                if len(rows) >= 10_000:
                    yield taken()
        rows.extend(packer.finish())
        yield taken()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
