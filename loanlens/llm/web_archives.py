"""WARC archives in which each payload is stored once and its repeats are revisit records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import read_corpus, shared_folder, stored

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers write it: four groups of ten hexadecimal digits are eight letters each."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Choose, for payloads that occur more than once, which record keeps them.

    Returns ``pages`` (``page_id``, ``url``, ``html``) with ``payload_digest``,
    ``payload_bytes`` and ``refers_to``: the largest page_id with the same
    payload, or NULL for that page itself and for payloads below
    ``least_bytes``. A NULL html is an empty payload. Only digests and ids are
    grouped; payloads travel once, to the join.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
        payload_digest(html).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"),
    )
    counted = digests.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    repeated = counted.agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    joined = digests.join(stored(repeated, "originals"), "payload_digest", "left")
    return joined.select(
        "page_id", "url", "html", "payload_digest", "payload_bytes",
        F.when((F.col("page_id") != F.col("original")) & (F.col("payload_bytes") >= least_bytes), F.col("original")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC record per page under the new folder ``path``, as gzip files.

    The page that :func:`resolve_revisits` chose for a payload is a ``response``
    record (if its page_id repeats, so are all rows of it); the others are ``revisit`` records, which hold the HTTP header
    without the payload. Record ids are made from page_id. Control characters
    and spaces in a URL are written as %20; a page without a URL gets its
    record id as one.
    """
    records = resolve_revisits(pages, least_bytes)
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    url = F.coalesce(F.nullif(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("")), urn("page_id"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(END),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    reference = F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <"), urn("refers_to"), F.lit(">\r\n"))
    lines = [
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), urn("page_id"),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"), F.lit("\r\n"),
        F.when(revisit, reference).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"), F.lit(END),
        http, F.when(revisit, "").otherwise(F.col("html")),
    ]
    # Every record ends with two line breaks, which is the text writer's line separator here.
    records.select(F.concat(*lines).alias("value")).write.text(path, compression="gzip", lineSep=END)


def _fields(file: io.BufferedIOBase) -> dict[str, str]:
    """The header lines up to an empty one; names in lower case."""
    found = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def _records(content: bytes) -> Iterator[dict]:
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(file)
        block = io.BytesIO(file.read(int(head["content-length"])))
        block.readline()
        http = _fields(block)
        payload = block.read() if head["warc-type"] == "response" else None
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if payload is not None and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
        yield {
            "page_id": _page(head["warc-record-id"]), "url": head["warc-target-uri"], "record_type": head["warc-type"],
            "refers_to": _page(head.get("warc-refers-to")), "payload_digest": digest,
            "payload_bytes": int(http["content-length"]), "payload": payload,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; revisits have no payload.

    Records are cut by their stated lengths, so payloads may hold anything. A
    payload that does not match its digest is an error.
    """
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in RECORDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in _records(content.as_py()):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``pages`` as archives without repeated payloads and list the records read back."""
    path = shared_folder(spark, "archives")
    write_archives(read_corpus(spark, source_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
