"""Corpus jobs over a folder of tables, each called as ``job(spark, folder)``.

Tables read: ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id,
quality, toxic)``, ``embeddings (vec_id, embedding)``, ``benchmark (item_id, text)``
and ``pages (page_id, url, html)``.

Models are fitted on labelled documents except one fifth, which is held out by a
hash of the id; every job's result covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.common import held_out
from sextant.llm.decontaminate import benchmark_leaks
from sextant.llm.dedup import near_duplicates
from sextant.llm.fill_in_middle import fill_in_middle, restore_texts
from sextant.llm.language import fit_languages, identify_languages
from sextant.llm.packing import pack_documents
from sextant.llm.phrases import mine_phrases
from sextant.llm.quality import fit_quality, score_quality
from sextant.llm.repeated_strings import remove_repeated_strings
from sextant.llm.secret_scan import find_secrets
from sextant.llm.sharding import balance_shards
from sextant.llm.token_counts import apply_edits, with_redactions, with_token_trees
from sextant.llm.topk import top_k_inner_product
from sextant.llm.warc import archive_pages
from sextant.sources.tables import read_table

GOOD_FROM = 0.3  # quality score from which a document counts as good


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard (0 to 7) and slot of every document; shards have nearly equal sizes and equal texts stay together."""
    return balance_shards(read_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every fiftieth vector, against all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_inner_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document and its probability."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs have a similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document."""
    return (find_secrets(read_table(spark, folder, "documents"))
            .select("doc_id", "n_assign", "n_access", "n_hex", F.col("spans_sha256").alias("base_sha256"), "spans"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how much of it is repeated."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after its secrets are replaced, counted by editing its token tree."""
    counted = with_token_trees(read_table(spark, folder, "documents").select("doc_id", "text"))
    edited = apply_edits(with_redactions(counted.withColumn("tokens_before", F.col("tree.tokens")[1]))
                         .withColumn("n_edits", F.size("edits")))
    return edited.select("doc_id", "tokens_before", F.col("tree.tokens")[1].alias("tokens_after"), "n_edits",
                         "reencoded_chars", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), capacity=1024, with_ids=False).drop("ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive of all pages in which equal pages are stored once."""
    return archive_pages(read_table(spark, folder, "pages"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of its training text and of the text rebuilt from that."""
    texts = restore_texts(fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left, with its digest, when all strings of 200 bytes that occur more than once go."""
    return remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of two or three words in each language."""
    return mine_phrases(read_table(spark, folder, "documents"), longest=3, least=10, top=2000)
