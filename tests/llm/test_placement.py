"""Sharding, top-k search and packing against plain versions of themselves."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sextant.llm.packing import pack_documents, piece_lengths
from sextant.llm.sharding import balance_shards, longest_first
from sextant.llm.tokens import default_ranks
from sextant.llm.topk import best_in_block, top_k_inner_product

TEXTS = [None, "", "a", "a", "a", "ä", "long " * 3000, "b c", "long " * 3000, "ß" * 500] + [f"text {i} " * (i % 17) for i in range(200)]
DOCS = "doc_id long, text string, shard string, size string"


def documents(spark):
    """Rows with null, empty, repeated and long texts, and columns named like results."""
    rows = [(i, t, "x", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:4], DOCS)


def test_longest_first_is_the_textbook_schedule():
    assert longest_first([(7, 1), (3, 1), (5, 1), (4, 1)], 2) == [[1, 0], [1, 0], [0, 1], [0, 1]]
    rng = np.random.default_rng(11)
    for shards in (1, 3, 8):
        sizes = {int(size): int(n) for size, n in zip(rng.integers(1, 5000, 40) ** 2 // 1000 + 1, rng.integers(1, 90, 40))}
        loads, plain = [0] * shards, {size: [0] * shards for size in sizes}
        for size in sorted(sizes, reverse=True):
            for _ in range(sizes[size]):
                shard = loads.index(min(loads))
                loads[shard] += size
                plain[size][shard] += 1
        assert longest_first(list(sizes.items()), shards) == list(plain.values())


def test_many_small_groups_are_scheduled_by_size(spark):
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 7).cast("int")).alias("text"))
    texts = texts.withColumn("text", F.concat("text", F.col("doc_id").cast("string")))
    loads = [r.bytes for r in balance_shards(texts).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(loads) == 8 and max(loads) - min(loads) <= 5  # the smallest groups even out the rest


def test_shards_are_balanced_whole_groups_with_gapless_slots(spark):
    rows = balance_shards(documents(spark), shards=4).collect()
    assert len(rows) == len(TEXTS) + 1
    shards, loads = defaultdict(set), defaultdict(int)
    for r in rows:
        text = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards[text].add(r.shard)
        loads[r.shard] += r.size
    assert all(len(s) == 1 for s in shards.values())
    # The two long texts are equal, so their group alone exceeds a fair share; the others share the rest.
    others = sorted(loads.values())[:-1]
    assert max(others) - min(others) <= 20
    for shard in loads:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_of_an_empty_table(spark):
    assert balance_shards(documents(spark).limit(0)).collect() == []


def plain_top_k(vectors, queries, k):
    out = []
    for q, x in queries:
        scores = sorted((-int(np.dot(np.floor(256 * np.array(x, float)), np.floor(256 * np.array(y, float)))), i)
                        for i, y in vectors if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(v) for v in rng.normal(size=20).astype(np.float32)]) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 340)]  # ties
    odd = [(400, None), (401, [float("nan")] * 20), (402, [None] * 20), (403, [float("inf")] * 20), (None, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    for block in (2048, 50):
        found = top_k_inner_product(table, table.where("vec_id % 7 = 0"), k=5, block_rows=block, block_queries=block)
        assert sorted(map(tuple, found.collect())) == plain_top_k(vectors, [v for v in vectors if v[0] % 7 == 0], 5)


def test_top_k_of_repeated_queries(spark):
    vectors = [(i, [float(i), 1.0]) for i in range(10)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    asked = [vectors[3], vectors[3], (4, [1.0, 0.0]), (4, [-1.0, 0.0])]
    found = top_k_inner_product(table, spark.createDataFrame(asked, table.schema), k=5).collect()
    assert sorted(map(tuple, found)) == plain_top_k(vectors, asked[1:], 5)


def test_top_k_with_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5, 2.0]), (2, [])], "vec_id long, embedding array<double>")
    found = top_k_inner_product(table, table.where("vec_id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 128 * 256), (0, 2, 2, 0)]
    assert top_k_inner_product(table.limit(0), table.limit(0)).collect() == []


@given(st.integers(1, 9), st.integers(1, 5), st.integers(0, 2**32 - 1), st.sampled_from([3, 1000, 2**40]))
def test_branch_and_bound_drops_no_result(dims, k, seed, top):
    rng = np.random.default_rng(seed)
    rows, queries = rng.integers(-top, top, (dims, 40)), rng.integers(-top // 2**20 - 3, top // 2**20 + 3, (dims, 3))
    ids = rng.permutation(40)
    for q, (found, scores) in enumerate(best_in_block(queries, np.array([0, 1, 99]), rows, ids, k, step=2)):
        every = sorted((-int(s), int(i)) for s, i in zip(queries[:, q] @ rows, ids) if i != [0, 1, 99][q])[:k]
        assert [(-int(s), int(i)) for s, i in zip(scores, found)] == every


@given(st.integers(0, 5000))
def test_pieces_fill_a_document(tokens):
    lengths = piece_lengths(tokens, 1024)
    assert sum(lengths) == tokens and all(0 < n <= 1024 for n in lengths)


@pytest.mark.parametrize("partitions", [1, 3])
def test_packing_round_trip(spark, partitions):
    docs = documents(spark).dropDuplicates(["doc_id"]).repartition(partitions)
    rows = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(default_ranks().replace(".tiktoken", ".json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        own = sorted(pieces[doc], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == ids
        for r in own:
            part = ids[4 * r.start:4 * (r.start + r.length)]
            assert (r.ids, r.ids_crc32, r.doc_tokens) == (part, zlib.crc32(part), len(ids) // 4)
    padding = 0
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
        padding += 0 if end & (end - 1) == 0 else 1024 - end
    assert padding < 0.01 * sum(r.length for r in rows)
