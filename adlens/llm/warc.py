"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Headers are shuffled by payload digest to find the first page with each payload.  That page
becomes a response record; the others become revisit records that refer to it.  Payloads move once, unless the
revisits are few enough to be broadcast, to meet what was found about them.  Reading joins revisits back
to their responses.

The archives are UTF-8 text, so Spark's text writer makes them: its line separator is the blank lines that end
a WARC record.  They can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 64_000_000  # payload that one archive holds, about
BATCH_BYTES = 8_000_000  # payload that a reader hands on at once

_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORDS = "record_type string, page_id long, refers_to long, url string, payload_digest string, payload string"
_FIELDS = ["record_type", "page_id", "refers_to", "url", "payload_digest", "payload"]


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages whose payload an earlier page has: page_id, digest and refers_to, the smallest id with that payload."""
    headers = pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes"))
    headers = headers.where(F.col("bytes") >= min_bytes).select("page_id", "digest")
    first = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    return headers.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _record(date: str) -> Column:
    """A page's record without the blank lines that end it."""

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def urn(page_id: str) -> Column:
        return F.when(F.col(page_id).isNotNull(), F.format_string("<urn:page:%d>", F.col(page_id)))

    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), F.col("payload")))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        F.coalesce(header("WARC-Record-ID", urn("page_id")), header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        header("WARC-Date", F.lit(date)),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))),
        F.when(again, F.concat(header("WARC-Refers-To", urn("refers_to")), header("WARC-Profile", F.lit(_IDENTICAL)))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 100) -> None:
    """Write a record for each row of `pages` (page_id, url and html) to gzip-compressed archives in a new folder.

    Of rows with equal payloads of at least `min_bytes` bytes, that with the smallest page_id is the
    response and the others revisit it; rows that repeat that page_id are responses too.  Rows that share a
    page_id but not their payload are told apart by its digest, and each keeps its own.  A NULL html is an
    empty payload.  A row without page_id is a response with a random record id.  A NULL url has no header;
    line breaks in a url become spaces.  An empty table gives a folder without records.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    size, rows = pages.agg(F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)), F.count("*")).first()
    records = pages.withColumn("digest", F.sha2("payload", 256)).join(revisits(pages, min_bytes), ["page_id", "digest"], "left").select(_record(date))
    per_file = max(1, rows * FILE_BYTES // max(size, FILE_BYTES)) if rows else 1
    records.write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=per_file).text(folder)


def _parse(content: bytes) -> Iterator[tuple]:
    """The records of one archive, in the order of _FIELDS; a revisit has no payload."""
    stream = gzip.GzipFile(fileobj=BytesIO(content))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode().partition(": ")
            headers[name.lower()] = value
        http, _, payload = stream.read(int(headers["content-length"])).partition(b"\r\n\r\n")
        kind = headers["warc-type"]
        ids = [int(x[10:-1]) if (x := headers.get(name, "")).startswith("<urn:page:") else None for name in ("warc-record-id", "warc-refers-to")]
        yield kind, *ids, headers.get("warc-target-uri"), headers["warc-payload-digest"].removeprefix("sha256:"), None if kind == "revisit" else payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder: record_type, page_id, refers_to, url, payload_digest and payload.

    A revisit has a NULL payload; `resolve` gives it the size of the one it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload", pa.string())])
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in _parse(content.as_py()):
                    rows.append(record)
                    held += len(record[-1] or b"")
                    if held >= BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, _RECORDS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    *columns, payloads = zip(*rows, strict=True)
    return pa.record_batch([*(pa.array(x, f.type) for x, f in zip(columns, schema, strict=False)), pa.array(payloads, pa.binary()).cast(pa.string())], schema=schema)


def resolve(records: DataFrame) -> DataFrame:
    """Records with `payload_bytes` of the full payload, which for a revisit is that of its response."""
    sized = records.select("record_type", "page_id", "refers_to", "url", "payload_digest", F.octet_length("payload").cast("long").alias("own_bytes"))
    responses = sized.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("own_bytes").alias("their_bytes"))
    referred = sized.where("record_type = 'revisit'").select("refers_to", "payload_digest").distinct()
    known = responses.join(referred, ["refers_to", "payload_digest"])
    return sized.join(known, ["refers_to", "payload_digest"], "left").withColumn("payload_bytes", F.coalesce("own_bytes", "their_bytes")).drop("own_bytes", "their_bytes")
