"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full sets.

1. Each text becomes the set of its word shingles. Texts with equal sets form a
   class, and one document, its smallest id, stands for the class from here on.
2. ``bands * rows`` minima are taken over the set. Sets that agree on all rows of a
   band share a bucket. Two sets of similarity 0.8 miss each other in all 32 bands
   of 5 rows with a probability of 3 in a million.
3. Of each minimum only the low 2 bits are kept, packed into longs. Counting equal
   bits, corrected for chance agreement, estimates the similarity of a candidate
   pair; pairs far below the threshold are dropped.
4. The remaining pairs are confirmed by intersecting the full sets.

A bucket of near copies may hold a large share of all documents, so its pairs are
never listed. First every member is compared only with the smallest and the largest
member of its buckets, which joins most of a group through links that are
confirmed. Then only members of buckets that still hold several components are looked
at. Of these, two are compared if they are in different components and share one of
their rarest shingles, which similar texts always do.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import map_batches, stored
from sextant.operators.components import connected_components
from sextant.operators.joins import hot_threshold, join_group_names

LOW_BITS = 2
EVEN_BITS = 0x5555555555555555
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    with fewer words has its whole sequence as its only shingle; one without words
    has none.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:len(hashes) - width + 1 + i]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


class MinHasher:
    """Minima of a shingle set under fixed random permutations, as band keys and packed low bits."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        self.factors = (np.random.default_rng(7).integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2)
                        + np.uint32(1))[:, None]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        step = 2048  # keeps the products in the processor's cache, however long the text
        return np.min([(self.factors * low[i:i + step]).min(axis=1) for i in range(0, len(low), step)], axis=0)

    def band_keys(self, minima: np.ndarray) -> list[int]:
        table = np.ascontiguousarray(minima.reshape(self.bands, self.rows))
        return [xxhash.xxh3_64_intdigest(row.tobytes(), seed=band) - 2**63 for band, row in enumerate(table)]

    def packed(self, minima: np.ndarray) -> list[int]:
        """Low bits of all minima, 32 to a long; the last long is filled up with zeros."""
        # A minimum itself is small for a large set; its mixed bits are evenly spread.
        mixed = (minima * np.uint32(0x85EBCA6B)) >> np.uint32(32 - LOW_BITS)
        bits = np.zeros(-(-len(mixed) // 32) * 32, np.uint64)
        bits[:len(mixed)] = mixed
        shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
        return np.bitwise_or.reduce(bits.reshape(-1, 32) << shifts, axis=1).view(np.int64).tolist()


def estimated_similarity(a: str, b: str, minima: int):
    """Similarity of two packed signatures, corrected for minima that agree by chance."""
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda total, x: total + F.bit_count(
        x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(EVEN_BITS))))
    chance = 2.0 ** -LOW_BITS
    return (1 - differing / minima - chance) / (1 - chance)


def pairs_sharing_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: all pairs of different labels in ``sets (node, label, shingles)`` that may be similar enough.

    Shingles are put in order, the rarest first. Of two sets with a similarity of ``percent``, each lacks at
    most a fixed share of its own shingles in the other, so they have a shingle in common among the first few
    of both. Only those few are joined: the number of pairs follows how many sets share the rare shingles, not how
    many share a bucket. The place of the common shingle and the sizes rule out further pairs.
    """
    given = sets.select("node", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = given.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    # More than this many shingles of a set cannot be missing from a similar one.
    first = F.expr(f"int(size - ceil({percent} * size / 100) + 1)")
    ordered = (given.join(counts, "shingle").groupBy("node", "label", "size")
               .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ordered")))
    few = ordered.select("node", "label", "size", F.posexplode(F.slice("ordered", F.lit(1), first)).alias("place", "rare")).where(
        "rare.n > 1").select("node", "label", "size", "place", "rare.shingle")
    x, y = few.alias("x"), few.alias("y")
    return x.join(y, F.expr(
        "x.shingle = y.shingle AND x.node < y.node AND x.label != y.label"
        f" AND {percent} * greatest(x.size, y.size) <= 100 * least(x.size, y.size)"
        f" AND {100 + percent} * (least(x.size - x.place, y.size - y.place)) >= {percent} * (x.size + y.size)"
    )).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 32, rows: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (true for that smallest id). Documents without words are linked with
    nothing. An empty table gives an empty result; other columns are ignored.
    """
    minima = bands * rows
    # Five standard deviations below the threshold: a true link stays with near certainty.
    lowest = percent / 100 - 5 * (0.25 / minima) ** 0.5

    def describe():
        hasher = MinHasher(bands, rows)

        def work(batch):
            out: dict[str, list] = {c: [] for c in ("digest", "n_shingles", "keys", "bits")}
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, shingle_words)
                found = hasher.minima(shingles) if len(shingles) else None
                out["digest"].append(None if found is None else hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                out["n_shingles"].append(len(shingles))
                out["keys"].append(None if found is None else hasher.band_keys(found))
                out["bits"].append(None if found is None else hasher.packed(found))
            return {"id": batch["id"], **out}
        return work

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    facts = stored(map_batches(given, "id long, digest binary, n_shingles int, keys array<long>, bits array<long>",
                               describe), "dedup-facts")
    classes = stored(facts.where("n_shingles > 0").groupBy("digest")
                     .agg(F.min("id").alias("node"), F.first("keys").alias("keys"), F.first("bits").alias("bits")),
                     "dedup-classes")

    in_band = classes.select("node", F.posexplode("keys").alias("band", "key"))
    shared = (in_band.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first < last"))
    members = stored(in_band.join(shared, "key"), "dedup-members")

    def texts_of(nodes: DataFrame) -> DataFrame:
        """Full shingle sets of some nodes."""
        def make():
            return lambda batch: {"node": batch["id"],
                                  "shingles": [shingle_set(t, shingle_words).view(np.int64) for t in batch["text"].to_pylist()]}
        wanted = given.join(nodes.select(F.col("node").alias("id")), "id", "left_semi")
        return map_batches(wanted, "node long, shingles array<long>", make).dropDuplicates(["node"])

    sets = stored(texts_of(members.select("node").distinct()), "dedup-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that are similar enough, first by their packed bits, then by their full sets."""
        def side(name: str, column: str, table: DataFrame) -> DataFrame:
            return table.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))

        likely = (pairs.join(side("a", "bits", classes), "a").join(side("b", "bits", classes), "b")
                  .where(estimated_similarity("bits_a", "bits_b", minima) >= lowest).select("a", "b"))
        both = likely.join(side("a", "shingles", sets), "a").join(side("b", "shingles", sets), "b")
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - common
        return both.where(100 * common >= percent * union).select("a", "b")

    ends = F.explode(F.array("first", "last"))
    to_ends = members.select("node", ends.alias("end")).where("node != end")
    links = stored(confirmed(to_ends.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b"))
                             .distinct()), "dedup-links")
    found = connected_components(links)

    labelled = (members.select("band", "key", "node").join(found.withColumnRenamed("id", "node"), "node", "left")
                .select("band", "key", "node", F.coalesce("component", "node").alias("label")))
    mixed = (labelled.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("one"), F.max("label").alias("other"))
             .where("one < other").select("key", "n"))
    nodes = stored(join_group_names(labelled, mixed, ["key"], "n", hot_threshold(members.count()))
                   .select("node", "label").distinct(), "dedup-open")
    apart = pairs_sharing_rare_shingles(sets.join(nodes, "node"), percent)
    more = stored(confirmed(apart), "dedup-more-links")
    if more.take(1):
        found = connected_components(links.union(more))

    named = classes.select("digest", "node").join(found.withColumnRenamed("id", "node"), "node", "left")
    return (facts.select("id", "digest", "n_shingles")
            .join(named.select("digest", F.coalesce("component", "node").alias("component")), "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n_shingles").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
