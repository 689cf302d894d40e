"""WARC archives in which equal payloads are stored once.

The digests of all payloads are grouped; the record with the largest id of each
group becomes a response with the full payload, the others become revisit records
that refer to it. The archives are written by Spark as files of one record after the
other, with new headers, and read back by splitting at the line that opens a record.

That line names the archive's ``warcinfo`` id, which is drawn anew for each run, so
no payload can contain it, not even a copy of an archive. The files are compressed with
gzip; one task reads a whole file, record by record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.common import stored
from sextant.session import job_folder

LINE = "\r\n"
HTTP_HEAD = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written: 5 bytes become 8 letters."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), digits, letters)


def record_id(id_column: Column, archive: str) -> Column:
    """URN of a record, the same whenever the record is written again."""
    h = F.md5(F.concat(id_column.cast("string"), F.lit(archive)))
    cuts = [F.substring(h, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def opening(archive: str) -> str:
    """The first lines of every record of an archive."""
    return LINE.join(["WARC/1.1", f"WARC-Warcinfo-ID: <urn:uuid:{archive}>", ""])


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                     least_bytes: int = 0) -> DataFrame:
    """Digest, size and original of every payload, without the payloads themselves.

    Returns ``id``, ``payload_digest``, ``payload_bytes`` and ``refers_to``, which is null
    for the original: the largest id among equal payloads. Payloads below
    ``least_bytes`` are all originals, and so are payloads that only rows without an id
    have. A null payload counts as empty.
    """
    payload = F.coalesce(payload_col, F.lit("")).cast("binary")
    heads = stored(pages.select(F.col(id_col).cast("long").alias("id"), base32_sha1(payload).alias("payload_digest"),
                                F.octet_length(payload).cast("long").alias("payload_bytes")), "warc-heads")
    originals = (heads.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                 .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (heads.join(originals, "payload_digest", "left")
            .select("id", "payload_digest", "payload_bytes",
                    F.when((F.col("payload_bytes") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("original")),
                           F.col("original")).alias("refers_to")))


def write_archive(pages: DataFrame, folder: str, archive: str, date: str, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> None:
    """Write every page as a WARC record to a new ``folder``; ``archive`` is the id of this archive.

    Every row gives a record; repeated ids, and null ones, give records with the same id.
    """
    heads = (resolve_revisits(pages, id_col, payload_col, least_bytes).dropDuplicates(["id", "payload_digest"])
             .withColumnsRenamed({"id": "head_id", "payload_digest": "head_digest"}))
    given = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(payload_col, F.lit("")).alias("payload"))
    digest = base32_sha1(F.col("payload").cast("binary"))
    rows = (given.withColumn("payload_digest", digest)
            .join(heads, F.expr("payload_digest = head_digest AND id <=> head_id")))
    revisit = F.col("refers_to").isNotNull()
    content = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("payload")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    head = F.concat_ws(
        LINE,  # null fields are left out
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", record_id(F.coalesce(F.col("id").cast("string"), F.lit("")), archive)),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("X-Page-ID", F.col("id").cast("string")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("WARC-Refers-To", record_id(F.col("refers_to"), archive)),
        field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(content).cast("string")))
    (rows.select(F.concat(F.lit(opening(archive)), head, F.lit(LINE * 2), content).alias("value"))
     .write.mode("errorifexists").option("lineSep", LINE * 2).option("compression", "gzip").text(folder))


def read_archive(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """Records of an archive that :func:`write_archive` wrote.

    Returns ``page_id``, ``record_id``, ``record_type``, ``url``, ``payload_digest``,
    ``refers_to_record`` and ``payload`` (null for revisits). A record whose content is
    not as long as its header says raises an error.
    """
    split = F.instr("value", LINE * 2)
    head, rest = F.expr("left(value, split - 1)"), F.expr("substring(value, split + 4)")
    # Splitting at the opening lines leaves an empty piece before the first record of a file.
    records = (spark.read.option("lineSep", opening(archive)).text(folder).where("value != ''")
               .withColumn("split", split).select(head.alias("head"), rest.alias("rest")))

    def field(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?m)^{name}: ([^\r\n]*)", 1)
        return F.when(found != "", found)

    # What follows the content is the record's end, two line breaks.
    content = F.expr("left(rest, length(rest) - 4)")
    checked = F.when(F.octet_length("content") == field("Content-Length").cast("long"), F.col("content")).otherwise(
        F.raise_error(F.concat(F.lit("Content-Length differs in record "), field("WARC-Record-ID"))))
    return (records.withColumn("content", content).withColumn("content", checked)
            .select(field("X-Page-ID").cast("long").alias("page_id"), field("WARC-Record-ID").alias("record_id"),
                    field("WARC-Type").alias("record_type"), field("WARC-Target-URI").alias("url"),
                    F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
                    field("WARC-Refers-To").alias("refers_to_record"),
                    F.when(field("WARC-Type") == "response", F.expr(f"substring(content, {len(HTTP_HEAD) + 1})"))
                    .alias("payload")))


def archive_pages(pages: DataFrame, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0,
                  id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write the pages as a deduplicated archive, read it back and resolve its revisits.

    Returns per record ``page_id``, ``payload_bytes`` and ``payload_digest`` (both of the full
    payload, for revisits that of the response they refer to), ``record_type`` and
    ``refers_to`` (the response's page id).
    """
    spark, archive = pages.sparkSession, str(uuid.uuid4())
    folder = job_folder(spark, "warc")
    write_archive(pages, folder, archive, date, id_col, url_col, payload_col, least_bytes)
    payload = F.col("payload").cast("binary")
    records = stored(read_archive(spark, folder, archive).select(
        "page_id", "record_id", "record_type", "refers_to_record", F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.coalesce(base32_sha1(payload), "payload_digest").alias("payload_digest")), "warc-records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    responses = records.where("record_type = 'response'")
    targets = responses.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), "payload_bytes")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes").join(
        targets.dropDuplicates(["refers_to_record"]), "refers_to_record", "left")
    return (responses.select(*columns, F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits.select(*columns, "refers_to")))
