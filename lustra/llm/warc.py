"""WARC archives in which a repeated payload is stored once.

Pages with equal payloads are found by payload digest. The one with the smallest id is written as a
``response`` record; the others become ``revisit`` records that name it and carry no payload. When
archives are read, revisits are joined to their responses, which gives them their payload's size and
digest again, or the payload itself.
"""

from __future__ import annotations

import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.session import fresh_folder, materialize

#: Smaller payloads are always stored; a revisit record would not be shorter.
LEAST_BYTES = 100
#: Records in one archive file.
FILE_RECORDS = 20_000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = ("record_id string, record_type string, page_id long, url string, refers_to_record string, "
           "declared_digest string, payload_bytes long, payload_digest string")


def _record_id(page_id: F.Column, url: F.Column) -> F.Column:
    """A name-based UUID, so that writing a page again gives the same record id."""
    h = F.md5(F.concat_ws("\n", page_id.cast("string"), url))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-5"), parts[2], F.lit("-a"), parts[3], F.lit("-"), parts[4], F.lit(">"))


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Records for (page_id, url, html): each with its type, digest and, for revisits, the response
    it refers to (``first_id``, ``first_url``).

    Null payloads count as empty. Rows that repeat the smallest id of their payload are responses.
    """
    records = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = records.where(F.octet_length("payload") >= LEAST_BYTES).groupBy("digest").agg(
        F.count("*").alias("times"), F.min(F.struct("page_id", "url")).alias("first")).where("times > 1")
    revisit = F.col("first").isNotNull() & (F.col("page_id") != F.col("first.page_id"))
    return records.join(firsts, "digest", "left").select(
        "page_id", "url", "digest", "payload", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first.page_id")).alias("first_id"), F.when(revisit, F.col("first.url")).alias("first_url"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write resolved records to gzipped WARC files below ``path``."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    refers = F.when(revisit, F.concat(
        F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), _record_id(F.col("first_id"), F.col("first_url")),
        F.lit("\r\nWARC-Refers-To-Target-URI: "), F.col("first_url"), F.lit("\r\n"))).otherwise("")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"), F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id"), F.col("url")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\n"), refers,
        F.lit("Page-ID: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"), F.lit(_END))
    # Two line ends close a record, so the text writer's line separator completes each one.
    records.withColumn("block", block).select(F.concat(header, F.col("block")).alias("value")).write.option(
        "lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _records(file):
    """(header fields, block) of every record of an open archive."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all archives below ``path``. Size and digest are those of the payload that the
    record holds; revisits hold none. With ``payloads``, a binary column ``payload`` is added."""

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                with gzip.open(io.BytesIO(content.as_buffer())) as file:
                    rows, size = [], 0
                    for fields, block in _records(file):
                        held = block.partition(b"\r\n\r\n")[2]
                        page = fields.get("page-id")
                        rows.append((
                            fields["warc-record-id"], fields["warc-type"], int(page) if page else None, fields.get("warc-target-uri"),
                            fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha256:"),
                            len(held), hashlib.sha256(held).hexdigest(), *([held] if payloads else [])))
                        size += len(held) if payloads else 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    schema = _FIELDS + (", payload binary" if payloads else "")
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in schema.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, schema)


def restored(records: DataFrame) -> DataFrame:
    """One row per record, revisits with the size and digest of the response they refer to."""
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest")).dropDuplicates(["refers_to_record"])
    return records.join(originals, "refers_to_record", "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, repeated payloads once, and describe the records read back."""
    path = fresh_folder(spark, "archives")
    write_archives(resolve_revisits(spark.read.parquet(f"{folder}/pages.parquet")), path)
    return restored(materialize(read_archives(spark, path), "archive-records"))
