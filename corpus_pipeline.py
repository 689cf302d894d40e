"""Turn raw documents into training sequences.

Documents pass five stages: poor texts go, one document of each group of near copies
stays, documents that repeat benchmark items go, secrets are replaced, and what is
left is packed into sequences. Every stage takes ``(spark, docs, folder)``, works on
all that the one before it kept, and is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.common import held_out, stored
from sextant.llm.decontaminate import benchmark_leaks
from sextant.llm.dedup import near_duplicates
from sextant.llm.jobs import GOOD_FROM
from sextant.llm.packing import pack_documents
from sextant.llm.quality import fit_quality, score_quality
from sextant.llm.secret_scan import redact_secrets
from sextant.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects; it is fitted on the folder's labels."""
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model, score_col="_quality").where(F.col("_quality") >= GOOD_FROM).drop("_quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word runs, keep the one with the smallest id.

    Rows that repeat both its id and its text go as well.
    """
    others = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat an item of the folder's benchmark."""
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def replace_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of each secret in its place; ``n_chars`` follows the new text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
