"""WARC archives: one request, response and metadata record for each capture, written and read by Spark.

Records follow WARC 1.1.  The blank lines that must end a record serve as the text
writer's line separator, so Spark's own committed, compressed writer makes the archives
and lost tasks leave no broken files.  Payloads of at least ``least_bytes`` that are
equal are stored once: the capture with the largest page_id is a response, the others
are revisit records that refer to it.

Reading splits archives at their records' declared lengths, so payloads may contain
anything, also what looks like a record.  The records of a capture are joined through
their WARC-Concurrent-To ids into one nested row.

A null html is an empty payload and a null url an empty one.  Captures are told apart by
page_id, url and payload; rows that are equal in all three are one capture.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
LEAST_REVISIT_BYTES = 1000
#: Captures in one archive; archives are read whole.
ARCHIVE_CAPTURES = 2000
RECORD_SCHEMA = ("record_id string, warc_type string, concurrent_to string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes bigint, content binary, page_id bigint")
_RECORD_ARROW = pa.schema([
    ("record_id", pa.string()), ("warc_type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("content", pa.binary()), ("page_id", pa.int64())])


def _record_id(*parts: Column | str) -> Column:
    """A urn:uuid that depends on the parts alone, so that a repeated task writes the same record."""
    h = F.md5(F.to_json(F.struct(*(F.lit(p) if isinstance(p, str) else p for p in parts))))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(h, a, n) for a, n in (
        (1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def _record(kind: Column | str, record_id: Column, uri: Column, date: str, content_type: str, block: Column,
            **more: Column) -> Column:
    """One record without its final blank lines; null headers are left out."""
    headers = {"WARC-Type": kind if isinstance(kind, Column) else F.lit(kind), "WARC-Record-ID": record_id,
               "WARC-Date": F.lit(date), "WARC-Target-URI": uri, **{k.replace("_", "-"): v for k, v in more.items()},
               "Content-Type": F.lit(content_type), "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, out: str, date: str = "2025-01-01T00:00:00Z",
                   least_bytes: int = LEAST_REVISIT_BYTES, archive_captures: int = ARCHIVE_CAPTURES) -> None:
    """Write ``pages`` (page_id, url, html) as archives in the folder ``out``."""
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.lit("")
                                                                     ).alias("uri"),
        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    rows = rows.withColumn("record_id", _record_id("capture", F.col("page_id"), F.col("uri"), F.col("digest")))
    largest = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max_by("record_id", F.struct("page_id", "record_id")).alias("original"), F.count("*").alias("copies")
    ).where("copies > 1").drop("copies")
    marked = rows.join(largest, "digest", "left")
    revisit = F.col("original") != F.col("record_id")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    path = F.regexp_extract("uri", r"^[^/]*//[^/]*(/.*)$", 1)
    request = F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(f" HTTP/1.1{CRLF}Host: "),
                       F.regexp_extract("uri", r"^[^/]*//([^/]*)", 1), F.lit(CRLF * 2))
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF))
    capture, uri = F.col("record_id"), F.col("uri")
    stays = F.coalesce(~revisit, F.lit(True))
    records = F.concat_ws(
        CRLF * 2,
        _record("request", _record_id("request", capture), uri, date, "application/http; msgtype=request", request,
                WARC_Concurrent_To=capture),
        _record(F.when(stays, "response").otherwise("revisit"), capture, uri, date,
                "application/http; msgtype=response", F.when(stays, F.concat(http, F.col("html"))).otherwise(http),
                WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                WARC_Refers_To=F.when(~stays, F.col("original")),
                WARC_Profile=F.when(~stays, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _record("metadata", _record_id("metadata", capture), uri, date, "application/warc-fields", about,
                WARC_Concurrent_To=capture))
    (marked.select(records.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", archive_captures).text(out))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields (lower-case names) and block of every record of an uncompressed archive."""
    place, view = 0, memoryview(archive)
    while place < len(archive):
        end = archive.index(b"\r\n\r\n", place)
        lines = archive[place:end].decode().split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {place}")
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        size = int(fields["content-length"])
        yield fields, view[end + 4:end + 4 + size]
        place = end + 4 + size + 4


def read_records(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; without ``content`` payloads stay behind.

    ``payload_digest`` is computed from the payload, or taken from the header where a
    revisit has none.
    """
    import hashlib
    import zlib

    length = re.compile(rb"\r\nContent-Length: (\d+)\r\n", re.I)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                data = zlib.decompress(archive.as_buffer(), wbits=47)
                rows, held = [], 0
                for fields, block in parse_records(data):
                    kind = fields["warc-type"]
                    row = {"record_id": fields["warc-record-id"], "warc_type": kind,
                           "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
                           "target_uri": fields.get("warc-target-uri")}
                    body = bytes(block)
                    if kind in ("response", "revisit"):
                        head, _, body = body.partition(b"\r\n\r\n")
                        row["payload_bytes"] = len(body) if kind == "response" else int(length.search(head + b"\r\n")[1])
                        row["payload_digest"] = (hashlib.sha1(body).hexdigest() if kind == "response"
                                                 else fields["warc-payload-digest"].removeprefix("sha1:"))
                    elif kind == "metadata" and (found := re.search(rb"^page-id: (-?\d+)", body)):
                        row["page_id"] = int(found[1])
                    if content:
                        row["content"] = body
                        held += len(body)
                    rows.append(row)
                    if held > 1 << 24 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its page_id and its request, response (or revisit) and metadata records.

    ``refers_to`` is the page_id of the response that a revisit repeats.  A capture
    without one of the three records has null there.
    """
    capture = F.coalesce("concurrent_to", "record_id")
    is_response = F.col("warc_type").isin("response", "revisit")
    of = lambda kind, column: F.max(F.when(kind, F.col(column)))
    request, metadata = F.col("warc_type") == "request", F.col("warc_type") == "metadata"
    joined = records.groupBy(capture.alias("capture_id")).agg(
        of(metadata, "page_id").alias("page_id"), of(request, "record_id").alias("request_id"),
        of(request, "content").alias("request_content"), of(metadata, "record_id").alias("metadata_id"),
        of(is_response, "warc_type").alias("record_type"), of(is_response, "target_uri").alias("target_uri"),
        of(is_response, "payload_digest").alias("payload_digest"), of(is_response, "payload_bytes").alias("payload_bytes"),
        of(is_response, "refers_to").alias("original"), of(is_response, "content").alias("payload"))
    # A response looks itself up, so that rows without an original don't share one key.
    originals = joined.where("record_type = 'response'").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("original_page"))
    joined = joined.withColumn("original", F.coalesce("original", "capture_id")).join(originals, "original", "left")
    return joined.withColumn("refers_to", F.when(F.col("record_type") == "revisit", F.col("original_page"))).select(
        "page_id", F.struct(F.col("request_id").alias("record_id"), F.col("request_content").alias("content")).alias("request"),
        F.struct(F.col("capture_id").alias("record_id"), "record_type", "target_uri", "payload_digest", "payload_bytes",
                 "payload", "refers_to").alias("response"),
        F.struct(F.col("metadata_id").alias("record_id")).alias("metadata"))
