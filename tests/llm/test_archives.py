"""Archives read back, and the whole corpus pipeline."""

from __future__ import annotations

import base64
import hashlib

import corpus_pipeline
from sextant.llm.common import stored
from sextant.llm.warc import archive_pages, read_archive, write_archive

# Made-up pages, one of which holds a copy of an archive's own lines.
PAGES = [(1, "http://a.example/", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b.example/\r\nX: y", "<p>same</p>"),
         (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nWARC/1.1\r\n"),
         (6, "u", "é" * 50000), (7, "u", "\r\n\r\n"), (8, "u", " \n")]
SCHEMA = "page_id long, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archive_round_trip(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    rows = {r.page_id: tuple(r)[1:] for r in archive_pages(pages).collect()}
    original = {}
    for page, _, html in PAGES:
        original[html or ""] = max(page, original.get(html or "", 0))
    assert rows == {page: (len((html or "").encode()), digest(html), "response" if original[html or ""] == page else "revisit",
                           None if original[html or ""] == page else original[html or ""]) for page, _, html in PAGES}
    assert archive_pages(pages.limit(0)).collect() == []


def test_pages_without_an_id_are_archived(spark):
    pages = spark.createDataFrame([(None, "u", "alone"), (None, "u", "same"), (1, "u", "same")], SCHEMA)
    rows = {(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in archive_pages(pages).collect()}
    assert rows == {(None, digest("alone"), 5, "response", None), (None, digest("same"), 4, "revisit", 1),
                    (1, digest("same"), 4, "response", None)}


def test_small_payloads_are_all_responses(spark):
    rows = archive_pages(spark.createDataFrame(PAGES, SCHEMA), least_bytes=12).collect()
    assert {r.record_type for r in rows} == {"response"}


def test_payloads_are_stored_once_and_unchanged(spark, tmp_path):
    write_archive(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/archive", "made-up-id", "2026-01-01T00:00:00Z")
    records = read_archive(spark, f"{tmp_path}/archive", "made-up-id").collect()
    assert {r.page_id: r.payload for r in records if r.payload is not None} == {
        p: html or "" for p, _, html in PAGES if p not in (1, 2, 3)}


def test_repeated_rows_of_a_kept_document_go(spark, small):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "One two three four five six"),
            (3, "something else"), (3, "under the same id"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, small).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_pipeline_packs_what_its_stages_keep(spark, small):
    docs, kept = spark.read.parquet(f"{small}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small), "pipeline-test")
        kept.append(docs.select("doc_id").distinct().count())
        assert name == "packing" or docs.columns == columns
    assert kept == sorted(kept, reverse=True) and kept[-1] == kept[-2] > 100
    tokens = [{tuple(r) for r in pieces.groupBy("doc_id", "doc_tokens").sum("length").collect()}
              for pieces in (docs, corpus_pipeline.run(spark, small))]
    assert tokens[0] == tokens[1] and all(n == total for _, n, total in tokens[0])
