"""WARC archives: write captures as linked records, read records, assemble them into captures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.session import stage

#: Payloads shorter than this are written in full each time.
LEAST_SHARED_BYTES = 100
#: Records per archive file: a file is read by one task.
RECORDS_PER_FILE = 10_000
_RECORD_COLUMNS = {
    "record_id": "string", "type": "string", "concurrent_to": "array<string>", "target_uri": "string",
    "refers_to": "string", "payload_digest": "string", "http_headers": "string", "payload": "binary",
    "payload_bytes": "long", "payload_sha256": "string",
}
_CRLF = "\r\n"


def _record(kind: str, record_id, headers: dict, block) -> object:
    """Column with one WARC record's text; null headers are left out."""
    lines = [F.lit(f"WARC/1.1{_CRLF}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    lines += [F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, page_id: str, url: str, payload: str) -> None:
    """Write each page as a response (or revisit), a request and a metadata record.

    The request and the metadata name the response in WARC-Concurrent-To. Of equal payloads of
    at least ``LEAST_SHARED_BYTES`` the one with the smallest id (a null id comes last) is
    written; the others are revisits that refer to it. A null payload is empty, a null URL is
    left out. Rows that repeat id, URL and payload are the same capture. Line breaks and spaces
    in URLs are percent-encoded, as headers need. Records are dated with the time of writing. Spark's text writer makes the files, gzipped.
    """
    text = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    uri = F.replace(F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(" "), F.lit("%20"))
    captures = pages.select(
        F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("place"), uri.alias("uri"),
        text.alias("payload"), F.sha2(text.cast("binary"), 256).alias("digest"),
    )
    key = F.concat(F.lit("<urn:capture:"), F.coalesce("id", F.lit("")), F.lit(":"), F.md5(F.concat_ws("|", "uri", "digest")))
    captures = captures.withColumn("key", key)
    first = F.min(F.struct(F.col("place").isNull(), "place", "key"))["key"]
    shared = (
        captures.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first")
    )
    # A written table on this side lets Spark split the pages that share one payload.
    written = captures.join(stage(shared, "warc_shared").hint("merge"), "digest", "left")

    response = F.concat("key", F.lit(":response>"))
    again = F.col("first") != F.col("key")
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), size, F.lit(_CRLF * 2))
    about = {"WARC-Target-URI": F.col("uri"), "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
    to = {"WARC-Target-URI": F.col("uri"), "WARC-Concurrent-To": response}
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    revisit = {"WARC-Refers-To": F.concat("first", F.lit(":response>")), "WARC-Profile": profile}
    records = F.concat_ws(
        _CRLF * 2,
        F.when(again, _record("revisit", response, about | revisit, http)).otherwise(
            _record("response", response, about, F.concat(http, "payload"))
        ),
        _record("request", F.concat("key", F.lit(":request>")), to, F.lit(f"GET / HTTP/1.1{_CRLF * 2}")),
        _record("metadata", F.concat("key", F.lit(":metadata>")), to, F.concat(F.lit("pageId: "), F.coalesce("id", F.lit("")), F.lit(_CRLF))),
    )
    (
        written.select(records.alias("value"))
        .write.option("lineSep", _CRLF * 2).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def _parse(record: bytes) -> tuple | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers.setdefault(name.strip().lower(), []).append(value.strip())
    one = lambda name: headers.get(name, [None])[0]
    block = rest[: int(one("content-length") or 0)]
    http = None
    if one("warc-type") in ("response", "revisit", "request"):
        start, _, block = block.partition(b"\r\n\r\n")
        http = start.decode("utf-8", "replace")
    return (
        one("warc-record-id"), one("warc-type"), headers.get("warc-concurrent-to", []), one("warc-target-uri"),
        one("warc-refers-to"), one("warc-payload-digest"), http, block, len(block), hashlib.sha256(block).hexdigest(),
    )


def _whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join pieces of records whose content holds the text that the reader splits at."""
    parts: list[bytes] = []
    file, missing = None, 0

    def ended() -> list[tuple]:
        return [_parse(b"WARC/1.".join(parts))] if parts else []

    for batch in batches:
        rows: list[tuple] = []
        for name, piece in zip(batch["file"], batch["value"]):
            if name == file and missing > 0:
                parts.append(piece)
                missing -= len(piece) + len(b"WARC/1.")
                continue
            rows += ended()
            file, parts, missing = name, [], 0
            head, found, rest = piece.partition(b"\r\n\r\n")
            if found:
                size = next((int(x[15:]) for x in head.split(b"\r\n") if x[:15].lower() == b"content-length:"), 0)
                parts, missing = [piece], size - len(rest)
        yield pd.DataFrame(rows, columns=list(_RECORD_COLUMNS))
    yield pd.DataFrame(ended(), columns=list(_RECORD_COLUMNS))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read gzipped WARC files record by record; memory holds one record, not one file.

    The text reader splits at the version line that starts a record; pieces that a payload's
    own text cut apart are joined again by Content-Length.
    """
    raw = spark.read.option("lineSep", "WARC/1.").option("pathGlobFilter", "*.gz").text(path)
    pieces = raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    return pieces.mapInPandas(_whole_records, ", ".join(f"{name} {kind}" for name, kind in _RECORD_COLUMNS.items()))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: response or revisit, with its request and metadata records.

    Requests and metadata join the record that their concurrent-to identifiers name; records
    that name none, or one that isn't there, belong to no capture. A record id that occurs
    again (a copied archive) counts once. A capture without a request has a null there.
    Columns: capture_id, type, target_uri, refers_to, response (http_headers, payload_digest,
    payload, payload_bytes, payload_sha256: the last two as read), request (record_id, http_headers) and metadata (record_id, content).
    """
    records = records.where(F.col("record_id").isNotNull())
    beside = records.where(F.col("type").isin("request", "metadata")).select(
        F.explode("concurrent_to").alias("capture_id"), "type",
        F.struct("record_id", F.coalesce("http_headers", F.col("payload").cast("string")).alias("content")).alias("record"),
    )
    beside = beside.groupBy("capture_id").agg(
        F.min(F.when(F.col("type") == "request", F.col("record"))).alias("request"),
        F.min(F.when(F.col("type") == "metadata", F.col("record"))).alias("metadata"),
    )
    main = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), "type", "target_uri", "refers_to",
        F.struct("http_headers", "payload_digest", "payload", "payload_bytes", "payload_sha256").alias("response"),
    )
    once = Window.partitionBy("capture_id").orderBy("type", "target_uri")
    main = main.withColumn("_copy", F.row_number().over(once)).where("_copy = 1").drop("_copy")
    return main.join(beside, "capture_id", "left")
