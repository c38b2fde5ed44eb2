"""WARC archives in which repeated payloads are stored once.

Headers are shuffled by payload digest. The record with the smallest page
number of each digest stays a response; the others become revisit records that
point at it and carry no payload. Archives are gzip files written and read by
Spark, so they can lie in any store that Spark reaches.

A null payload is empty. Payloads under ``min_bytes`` are always responses. A
repeated smallest page number gives equal responses; a null url leaves out the
target header. No pages give archives without records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_BYTES = 100
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"
_CRLF = "\r\n"


def resolve_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
                     min_bytes: int = MIN_BYTES) -> DataFrame:
    """Give every page its digest, size and ``refers_to``, the page that holds the same payload.

    First pages per digest are found by a combined count and minimum; only
    digests that occur twice are joined back, and a hot digest is split by
    adaptive execution as it stands on one side of a left join.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    heads = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload"),
                         F.octet_length(body).cast("long").alias("payload_bytes"),
                         F.sha2(body, 256).alias("payload_digest"))
    firsts = (heads.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                   .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"))
    refers = F.when(F.col("first_page") < F.col("page_id"), F.col("first_page"))
    return heads.join(firsts, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest", refers.alias("refers_to"))


def write_archives(resolved: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write resolved pages as WARC 1.1 records with new headers, one gzip file per partition."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_CRLF))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
                    line("Content-Length", F.col("payload_bytes")), F.lit(_CRLF))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    page = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    rows = resolved.withColumn("block", block)
    header = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page(F.col("page_id"))),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")), F.lit("")),
        line("WARC-Date", F.lit(stamp)),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", page(F.col("refers_to"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block")), F.lit(_CRLF))
    rows.select(F.concat(header, F.col("block")).alias("value")).write.option(
        "lineSep", _CRLF * 2).option("compression", "gzip").text(path)


class _Records:
    """Puts the lines of archive files together into records."""

    def __init__(self) -> None:
        self.head: dict[bytes, bytes] | None = None
        self.left = 0
        self.block: list[bytes] = []

    def feed(self, line: bytes) -> tuple | None:
        """Take one line without its ``\\n``; give a record when its block is complete."""
        if self.left > 0:
            self.left -= len(line) + 1
            self.block.append(line)
            return self._finish() if self.left <= 0 else None
        if self.head is None:
            if line.startswith(b"WARC/"):
                self.head = {}
        elif line == b"\r":
            self.left = int(self.head[b"content-length"])
        else:
            name, _, value = line.partition(b":")
            self.head[name.strip().lower()] = value.strip()
        return None

    def _finish(self) -> tuple:
        head, size = self.head, int(self.head[b"content-length"])
        http, _, payload = b"\n".join([*self.block, b""])[:size].partition(b"\r\n\r\n")
        self.head, self.left, self.block = None, 0, []
        digest = head[b"warc-payload-digest"].removeprefix(b"sha256:").decode()
        revisit = head[b"warc-type"] == b"revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {head[b'warc-record-id'].decode()}")
        number = lambda name: int(head[name].rpartition(b":")[2].rstrip(b">")) if name in head else None
        length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        url = head.get(b"warc-target-uri")
        return (number(b"warc-record-id"), url and url.decode(), head[b"warc-type"].decode(),
                number(b"warc-refers-to"), digest, length, None if revisit else payload.decode())


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    records = _Records()
    for batch in batches:
        lines = batch.column(0).cast(pa.binary()).to_pylist()
        found = [r for r in map(records.feed, lines) if r is not None]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
    if records.head is not None:
        raise ValueError("an archive ends within a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back, one row per record; payloads are checked against their digests.

    Compressed files are read whole and in order by one task each, line by
    line, so a task holds one batch of lines and the record it is in.
    """
    return spark.read.option("lineSep", "\n").text(path).mapInArrow(_parse, RECORD)
