"""WARC archives of web captures: writing, reading and assembling whole transactions.

An archive holds three records per capture: the response (or a revisit record,
if an earlier capture has the same payload), the request and a metadata record.
Request and metadata name the response in WARC-Concurrent-To; joining on it
gives one nested row per capture. Files are written and read through Spark's
text source, so any file system that Spark knows will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custflow.llm.rows import store_with_row_ids
from custflow.session import cut_lineage, new_shared_path

CRLF = "\r\n"
# Equal payloads of at least this many bytes are stored once.
SMALLEST_REVISITED = 100
RECORD_SCHEMA = ("warc_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
                 "warc_date string, http_header binary, payload binary")
_HEADER_COLUMNS = {
    b"warc-type": "warc_type", b"warc-record-id": "record_id", b"warc-concurrent-to": "concurrent_to",
    b"warc-refers-to": "refers_to", b"warc-target-uri": "target_uri", b"warc-date": "warc_date",
}
# Records are handed on in batches of about this many bytes.
_BATCH_BYTES = 16 << 20


def _record_id(kind: str, row_id: Column) -> Column:
    digits = F.md5(F.concat_ws(":", F.lit(kind), row_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(fields: dict[str, Column], block: Column) -> Column:
    """One WARC record without the two line ends that close it; fields with NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block))),
                    F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a capture for each row of ``pages`` (page_id, url, html) as gzipped WARC files below the new folder ``path``.

    NULL html is an empty payload. Of equal payloads of at least
    ``SMALLEST_REVISITED`` bytes the row with the smallest page_id is stored,
    the others become revisit records that refer to it.
    """
    html = F.coalesce(F.col("doc.html").cast("string"), F.lit(""))
    stored = store_with_row_ids(pages)
    rows = stored.select("row_id", F.col("doc.page_id").alias("page_id"), F.col("doc.url").cast("string").alias("url"),
                         html.alias("html"), F.octet_length(html).alias("n_bytes"), F.sha2(html, 256).alias("digest"))
    originals = (rows.where(F.col("n_bytes") >= SMALLEST_REVISITED).groupBy("digest")
                 .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "row_id"))["row_id"].alias("original"),
                      F.count(F.lit(1)).alias("copies"))
                 .where("copies > 1").drop("copies"))
    rows = rows.join(originals, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("row_id"), F.lit(False))
    # A URL never contains white space or control characters; such would break the header lines.
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    capture = _record_id("capture", F.col("row_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("n_bytes"), F.lit(CRLF * 2))
    main = _record({"WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": capture,
                    "WARC-Date": now, "WARC-Target-URI": uri,
                    "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
                    "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    "WARC-Refers-To": F.when(revisit, _record_id("capture", F.col("original"))),
                    "Content-Type": F.lit("application/http;msgtype=response")},
                   F.when(revisit, http).otherwise(F.concat(http, "html")))
    request = _record({"WARC-Type": F.lit("request"), "WARC-Record-ID": _record_id("request", F.col("row_id")),
                       "WARC-Date": now, "WARC-Target-URI": uri, "WARC-Concurrent-To": capture,
                       "Content-Type": F.lit("application/http;msgtype=request")},
                      F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{CRLF * 2}")))
    metadata = _record({"WARC-Type": F.lit("metadata"), "WARC-Record-ID": _record_id("metadata", F.col("row_id")),
                        "WARC-Date": now, "WARC-Target-URI": uri, "WARC-Concurrent-To": capture,
                        "Content-Type": F.lit("application/warc-fields")},
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF)))
    (rows.select(F.concat_ws(CRLF * 2, main, request, metadata))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path))


def _parse_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records from the lines of whole archives, in order; a record's length comes from its header."""
    lines = (bytes(line) + b"\n" for batch in batches for line in batch["line"])
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    records, size = [], 0
    for line in lines:
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        record, length = dict.fromkeys(columns), None
        for line in lines:
            name, _, value = line.partition(b":")
            if not value:
                break
            if name.lower() == b"content-length":
                length = int(value)
            elif column := _HEADER_COLUMNS.get(name.lower()):
                record[column] = value.strip().decode("utf-8", "replace")
        if length is None:
            raise ValueError("WARC record without Content-Length")
        parts, got = [], 0
        while got < length + 4:
            line = next(lines, None)
            if line is None:
                raise ValueError("archive ends within a record")
            parts.append(line)
            got += len(line)
        block = b"".join(parts)[:length]
        if record["warc_type"] in ("response", "revisit", "request"):
            record["http_header"], _, record["payload"] = block.partition(b"\r\n\r\n")
        else:
            record["payload"] = block
        records.append(record)
        size += length
        if size > _BATCH_BYTES or len(records) >= 5000:
            yield pd.DataFrame(records, columns=columns)
            records, size = [], 0
    yield pd.DataFrame(records, columns=columns)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files below ``path``; each file is read as a stream by one task."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))
    return lines.mapInPandas(_parse_records, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with its request and metadata records nested in it.

    ``records`` has record_id, concurrent_to and warc_type; it is read three
    times, so pass a stored frame. A capture without request or metadata record
    has NULL there.
    """
    captures = records.where(F.col("warc_type").isin("response", "revisit"))
    for kind in ("request", "metadata"):
        side = records.where(F.col("warc_type") == kind).select(F.col("concurrent_to").alias("_capture"), F.struct("*").alias(kind))
        captures = captures.join(side, F.col("record_id") == F.col("_capture"), "left").drop("_capture")
    return captures


def capture_report(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives below ``path``, read them back and say how each page is stored.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page_id that a revisit refers to). Size and digest of a revisit are
    those of the payload that it refers to.
    """
    write_archives(pages, path)
    records = cut_lineage(read_records(pages.sparkSession, path).select(
        "warc_type", "record_id", "concurrent_to", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        F.when(F.col("warc_type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), r"page-id: (-?\d+)", 1)).alias("page_id")))
    captures = assemble_captures(records).select(
        F.expr("try_cast(metadata.page_id AS bigint)").alias("page_id"), "record_id", "warc_type", "refers_to", "payload_bytes", "payload_digest")
    originals = captures.where(F.col("warc_type") == "response").select(
        F.col("record_id").alias("_original"), F.col("page_id").alias("_page_id"), F.col("payload_bytes").alias("_bytes"),
        F.col("payload_digest").alias("_digest"))
    return (captures.join(originals, F.col("refers_to") == F.col("_original"), "left")
            .select("page_id", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"),
                    F.coalesce("_digest", "payload_digest").alias("payload_digest"),
                    F.col("warc_type").alias("record_type"), F.col("_page_id").alias("refers_to")))


def run_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back."""
    return capture_report(spark.read.parquet(f"{data_dir}/pages.parquet"), new_shared_path(spark, "warc"))
