"""Web archives (WARC 1.1): writing captures, reading records, assembling transactions.

A capture is written as three records: the request, the response and metadata.
The first and the last name the response in ``WARC-Concurrent-To``. A payload
that another capture already holds is written as a revisit of that one, without
the payload. Reading gives records in any order; captures are put together again
by those identifiers.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.session import stored

# Payloads under this size are always written in full.
MIN_REVISIT_BYTES = 1000
# Keeps a file small enough to be read by one task.
RECORDS_PER_FILE = 6000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = r"'\r\n'"


def _record(kind: str, headers: list[str], content_type: str, block: str) -> str:
    """SQL for one record; ``headers`` and ``block`` are SQL strings, null headers are left out."""
    fixed = [
        "'WARC/1.1'",
        f"concat('WARC-Type: ', {kind})",
        "concat('WARC-Date: ', written_at)",
        "concat('WARC-Target-URI: ', uri)",
        *headers,
        f"'Content-Type: {content_type}'",
        f"concat('Content-Length: ', octet_length({block}))",
    ]
    return f"concat(concat_ws({_CRLF}, {', '.join(fixed)}), {_CRLF}, {_CRLF}, {block})"


def write_warc(
    pages: DataFrame,
    path: str,
    written_at: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files to a new folder ``path``.

    ``written_at`` is the date for all records, such as ``2024-05-01T00:00:00Z``.
    Of captures with the same payload of at least ``min_revisit_bytes``, the one
    with the largest ``page_id`` holds it. A null payload is an empty one, a null
    ``url`` is left out. Every row is a capture of its own, also one that repeats
    another.
    """
    numbered = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        F.regexp_replace("url", r"[\r\n]", "").alias("uri"),
        F.coalesce("html", F.lit("")).alias("payload"),
        F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"),
        F.lit(written_at).alias("written_at"),
    )
    # Written once, so that a row has the same number wherever it is read.
    captures = stored(numbered, "numbered-pages")
    shared = stored(
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy(F.col("digest").alias("shared_digest"))
        .agg(F.max(F.struct("page_id", "row")).alias("holder"), F.count("*").alias("_captures"))
        .filter("_captures > 1")
        .drop("_captures"),
        "shared-payloads",
    )
    name = "concat('<urn:capture:', coalesce(cast({0}page_id as string), ''), ':', digest, ':', {0}row, ':{1}>')"
    own = name.format("", "response")
    http = (
        "concat('HTTP/1.1 200 OK\\r\\nContent-Type: text/html; charset=utf-8\\r\\nContent-Length: ', "
        "octet_length(payload), '\\r\\n\\r\\n', if(revisit, '', payload))"
    )
    request = (
        "concat('GET ', coalesce(try_parse_url(uri, 'PATH'), '/'), ' HTTP/1.1\\r\\nHost: ', "
        "coalesce(try_parse_url(uri, 'HOST'), ''), '\\r\\n\\r\\n')"
    )
    facts = (
        "concat('payloadLength: ', octet_length(payload), '\\r\\n', "
        "coalesce(concat('pageId: ', page_id, '\\r\\n'), ''))"
    )
    concurrent = f"concat('WARC-Concurrent-To: ', {own})"

    def identified(kind: str) -> str:
        return f"concat('WARC-Record-ID: ', {name.format('', kind)})"

    response = _record(
        "if(revisit, 'revisit', 'response')",
        [
            identified("response"),
            "concat('WARC-Payload-Digest: sha1:', digest)",
            f"if(revisit, concat('WARC-Refers-To: ', {name.format('holder.', 'response')}), null)",
            f"if(revisit, 'WARC-Profile: {REVISIT_PROFILE}', null)",
        ],
        "application/http; msgtype=response",
        http,
    )
    records = [
        _record("'request'", [identified("request"), concurrent], "application/http; msgtype=request", request),
        response,
        _record("'metadata'", [identified("metadata"), concurrent], "application/warc-fields", facts),
    ]
    (
        captures.join(shared, captures.digest == shared.shared_digest, "left")
        .withColumn("revisit", F.expr("holder is not null and row <> holder.row"))
        .select(F.expr(f"explode(array({', '.join(records)}))").alias("value"))
        # A record ends with two line ends, which is what stands between lines here.
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each record of one archive file."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            field, _, value = line.decode("utf-8", "replace").partition(":")
            fields[field.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archive files in ``path``.

    ``payload`` is the body of a response and the block of any other record; it
    is null without ``payloads``. ``payload_digest`` (hexadecimal SHA-1) and
    ``payload_bytes`` are taken from the body of a response; a revisit has the
    digest of its header and no size. ``fields`` holds metadata lines.
    """
    schema = pa.schema(
        {
            "record_id": pa.string(),
            "record_type": pa.string(),
            "concurrent_to": pa.string(),
            "refers_to": pa.string(),
            "uri": pa.string(),
            "payload_digest": pa.string(),
            "payload_bytes": pa.int64(),
            "payload": pa.binary(),
            "fields": pa.map_(pa.string(), pa.string()),
        }
    )

    def row(head: dict[str, str], block: bytes) -> dict:
        kind = head.get("warc-type")
        body = block.partition(b"\r\n\r\n")[2] if kind == "response" else block
        digest = head.get("warc-payload-digest", "").rpartition(":")[2] or None
        lines = block.decode("utf-8", "replace").splitlines() if kind == "metadata" else []
        return {
            "record_id": head.get("warc-record-id"),
            "record_type": kind,
            "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"),
            "uri": head.get("warc-target-uri"),
            "payload_digest": hashlib.sha1(body).hexdigest() if kind == "response" else digest,
            "payload_bytes": len(body) if kind == "response" else None,
            "payload": body if payloads else None,
            "fields": [tuple(line.split(": ", 1)) for line in lines if ": " in line],
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for head, block in parse_records(content.as_py()):
                    rows.append(row(head, block))
                    held += len(block) + 500
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(
            read,
            "record_id string, record_type string, concurrent_to string, refers_to string, "
            "uri string, payload_digest string, payload_bytes long, payload binary, "
            "fields map<string, string>",
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with nested ``response``, ``request`` and ``metadata``.

    Requests and metadata meet their response, or revisit, through the record
    that they are concurrent to. What is missing is null.
    """
    is_hub = F.col("record_type").isin("response", "revisit")
    whole = F.struct(*[name for name in records.columns if name != "concurrent_to"])

    def part(kind) -> F.Column:
        return F.first(F.when(kind, whole), ignorenulls=True)

    return (
        records.withColumn("capture_id", F.when(is_hub, F.col("record_id")).otherwise(
            F.coalesce("concurrent_to", "record_id")))
        .groupBy("capture_id")
        .agg(
            part(is_hub).alias("response"),
            part(F.col("record_type") == "request").alias("request"),
            part(F.col("record_type") == "metadata").alias("metadata"),
        )
    )
