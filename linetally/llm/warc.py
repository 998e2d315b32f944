"""WARC archives: writing pages, and reading them back from segmented records.

A page's HTTP response is stored with chunked transfer framing. A response longer than one
segment is spread over a first record and continuation records, which may lie in different
files. Of pages with equal payloads one is stored as a response and the others as revisits
of it.

Reading groups continuation records by their origin's id, orders them by segment number,
checks the total length, and decodes the chunked framing.

A null payload counts as empty and a null address gets a URN. A page id that comes with
several payloads gives one record each; repeated rows come back as often as they were given.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from linetally.llm.tables import pin, read_table
from linetally.session import fresh_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SEGMENT_BYTES = 128 << 10
CHUNK_BYTES = 32 << 10
RECORDS_PER_FILE = 4000      # with the segment size, this bounds what reading one file needs
CRLF = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: five hexadecimal digits make four characters."""
    hexadecimal = F.sha1(payload)
    return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(part, shift).bitwiseAND(31).cast("int") + 1, F.lit(1))
                      for at in range(1, 41, 5)
                      for part in [F.conv(F.substring(hexadecimal, at, 5), 16, 10).cast("long")]
                      for shift in (15, 10, 5, 0)])


def _slices(data: Column, size: int) -> Column:
    """The bytes in slices of ``size``; at least one, which may be empty."""
    count = F.greatest(F.ceil(F.octet_length(data) / size), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _chunked(payload: Column) -> Column:
    framed = F.transform(F.filter(_slices(payload, CHUNK_BYTES), lambda part: F.octet_length(part) > 0),
                         lambda part: F.concat(F.hex(F.octet_length(part)), F.lit(CRLF), part.cast("string"), F.lit(CRLF)))
    return F.concat(F.array_join(framed, ""), F.lit(f"0{CRLF}{CRLF}"))


def _header(*fields: tuple[str, Column]) -> Column:
    """A record's header; fields that are null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit("")) for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), *lines, F.lit(CRLF))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, captured: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files under a new folder.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest id becomes the response.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload")))
    shared = pin(pages.filter(F.octet_length("payload") >= least_bytes)
                 .groupBy(F.col("digest").alias("shared_digest")).agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
                 .filter("n > 1").drop("n"), "shared-payloads")
    pages = pages.join(shared, F.col("digest") == F.col("shared_digest"), "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(":"), F.col("digest"), F.lit(">"))
    http = "HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF
    block = F.when(revisit, F.concat(F.lit(f"{http}Content-Length: "), F.octet_length("payload"), F.lit(CRLF + CRLF))) \
        .otherwise(F.concat(F.lit(f"{http}Transfer-Encoding: chunked{CRLF}{CRLF}"), _chunked(F.col("payload"))))
    parts = (pages.select("page_id", "url", "digest", revisit.alias("revisit"), "first_id", block.cast("binary").alias("block"))
             .select("page_id", "url", "digest", "revisit", "first_id", F.octet_length("block").alias("total"),
                     F.posexplode(_slices(F.col("block"), SEGMENT_BYTES)).alias("part", "data")))
    segmented = F.col("total") > SEGMENT_BYTES
    later = F.col("part") > 0
    ends = (F.col("part") + 1) * SEGMENT_BYTES >= F.col("total")
    own_id = record_id(F.col("page_id"))
    header = _header(
        ("WARC-Type", F.when(later, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(later, F.concat(F.rtrim(own_id, F.lit(">")), F.lit(":"), F.col("part") + 1, F.lit(">"))).otherwise(own_id)),
        ("WARC-Date", F.lit(captured)),
        ("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.concat(F.lit("urn:page:"), "page_id"))),
        ("WARC-Payload-Digest", F.when(~later, F.concat(F.lit("sha1:"), "digest"))),
        ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(F.col("revisit"), record_id(F.col("first_id")))),
        ("WARC-Segment-Number", F.when(segmented, F.col("part") + 1)),
        ("WARC-Segment-Origin-ID", F.when(later, own_id)),
        ("WARC-Segment-Total-Length", F.when(segmented & ends, F.col("total"))),
        ("Content-Type", F.when(~later, "application/http; msgtype=response")),
        ("Content-Length", F.octet_length("data")))
    (parts.select(F.concat(header, F.col("data").cast("string")).alias("value"))
     .write.option("lineSep", CRLF + CRLF).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and blocks of an archive's records."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split(CRLF)[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        at = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4:at]
        at += 4


RECORD_FIELDS = {"warc-type": "record_type", "warc-record-id": "record_id", "warc-target-uri": "url",
                 "warc-payload-digest": "digest", "warc-refers-to": "refers_to", "warc-segment-number": "segment",
                 "warc-segment-origin-id": "origin_id", "warc-segment-total-length": "total"}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path`` as they are stored, one row each with header fields and ``block``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(_records(gzip.decompress(content.as_py())))
                columns = [pa.array([fields.get(name) for fields, _ in rows], pa.string()) for name in RECORD_FIELDS]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([block for _, block in rows], pa.binary())],
                                                 names=[*RECORD_FIELDS.values(), "block"])

    schema = ", ".join(f"{name} string" for name in RECORD_FIELDS.values()) + ", block binary"
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
            .mapInArrow(parse, schema))


def reassemble(records: DataFrame) -> DataFrame:
    """Responses and revisits with their whole blocks; fails if segments are missing."""
    fields = ["record_type", "record_id", "url", "digest", "refers_to"]
    first = F.col("segment") == "1"
    parts = F.array_sort(F.collect_set(F.struct(F.col("segment").cast("int").alias("segment"), "block")))
    joined = (records.filter("segment is not null")
              .groupBy(F.coalesce("origin_id", "record_id").alias("whole_id"))
              .agg(*[F.max(F.when(first, F.col(name))).alias(name) for name in fields],
                   F.max(F.col("total").cast("long")).alias("total"), F.count_if(first).alias("times"), parts.alias("parts"))
              .withColumn("block", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"])))
              .withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block"))
                          .otherwise(F.raise_error(F.concat(F.lit("incomplete segments of "), "whole_id"))))
              .select(*fields, "block", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))).alias("copy")))
    return records.filter("segment is null").select(*fields, "block").unionByName(joined.drop("copy"))


def _unchunk(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


@F.pandas_udf(BinaryType())
def http_payload(blocks: pd.Series) -> pd.Series:
    """The body of an HTTP response without its transfer framing."""
    def decode(block: bytes) -> bytes:
        head, _, body = block.partition(b"\r\n\r\n")
        return _unchunk(body) if b"transfer-encoding: chunked" in head.lower() else body

    return blocks.map(decode)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of archives: ids, address, record type, payload (null for revisits), its size and digest."""
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+):", 1).cast("long")
    whole = reassemble(read_records(spark, path)).withColumn("revisit", F.col("record_type") == "revisit")
    responses = (whole.filter("not revisit").withColumn("payload", http_payload("block"))
                 .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                 .withColumn("payload_digest", payload_digest(F.col("payload"))))
    revisits = (whole.filter("revisit").withColumn("payload", F.lit(None).cast("binary"))
                .withColumn("payload_bytes", F.regexp_extract(F.col("block").cast("string"), r"Content-Length: (\d+)", 1).cast("long"))
                .withColumn("payload_digest", F.substring_index("digest", ":", -1)))
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), "url", "record_type", page("refers_to").alias("refers_to"),
        "payload", "payload_bytes", "payload_digest")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list them as they are read back."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
