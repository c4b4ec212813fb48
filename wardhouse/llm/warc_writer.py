"""Write web pages to WARC archives with deduplicated payloads."""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from wardhouse.files import Folder
from wardhouse.llm.batches import python_values, split_batches
from wardhouse.llm.corpus import stored
from wardhouse.llm.task_files import resolve_filesystem
from wardhouse.llm.warc_format import compute_digest, format_record
from wardhouse.operators.joins import join_parent

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "path string, length long"
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
INVALID_URI_BYTE_PATTERN = re.compile(rb"[^\x21-\x7e]")


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the file manifest.

    The payload is the UTF-8 encoded HTML. Among identical payloads of at least `min_revisit_bytes`,
    the page with the largest id gets a `response` record and the rest get `revisit` records that
    refer to it. Files roll over after the record that brings them to `file_bytes`. `captured_at`
    defaults to the current time.

    Each task attempt writes to unique file names, and Spark commits the manifest last, so files
    from failed attempts are never listed or read. Fails if the folder already has a manifest.

    Null `html` becomes an empty payload. A null or empty `url` becomes `about:blank`, and bytes
    that are invalid in a URI are percent-encoded. Null ids sort lowest. Rows tied for the largest
    id are all written as responses. Empty input produces no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder_uri = Folder(spark, location).uri()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc.gz" if compress else ".warc"

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(*_build_page_record(*page, warc_date), compress)
            for batch in split_batches(batches)
            for page in zip(*map(python_values, batch.columns), strict=True)
        )
        for first_record in records:
            uri = f"{folder_uri}/{uuid4().hex}{suffix}"
            length = _write_archive_file(
                uri, chain([first_record], records), file_bytes
            )
            yield pa.record_batch({"path": [uri], "length": [length]})

    manifest = _with_original_page_id(pages, min_revisit_bytes).mapInArrow(
        write_files, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder_uri}/{MANIFEST}/files")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder_uri}/{MANIFEST}/files")


def _with_original_page_id(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload` and, for revisits, the id of the `original` page.

    Groups by digest rather than by payload, and joins back only the duplicate digests.
    """
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        coalesce("html", lit("")).alias("payload"),
    )
    # Deduplicate on SHA-256: the archive identifies payloads by SHA-1, which has known collisions.
    payloads = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    duplicate_digests = (
        payloads.filter(octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("largest"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_parent(
        payloads,
        stored(duplicate_digests, "payloads"),
        ["digest"],
        "left",
        spread_by=["page_id", "url"],
    )
    original_id = when(~col("largest").eqNullSafe(col("page_id")), col("largest"))
    return joined.select("page_id", "url", "payload", original_id.alias("original"))


def _build_page_record(
    page_id: int | None,
    url: bytes,
    payload: bytes,
    original_id: int | None,
    warc_date: str,
) -> tuple[dict, bytes]:
    digest = compute_digest(payload)
    target_uri = INVALID_URI_BYTE_PATTERN.sub(
        lambda match: quote(match[0]).encode(), url
    ).decode()
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE % len(payload)
    if original_id is None:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, digest),
    }
    return fields | revisit_fields, http_header


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid5(NAMESPACE_URL, f'urn:sha1:{digest}#{page_id}').urn}>"


def _write_archive_file(uri: str, records: Iterator[bytes], target_bytes: int) -> int:
    """Write records until exhausted or the file reaches `target_bytes`; return its length."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=2**20
    ) as file:
        length = 0
        for record in records:
            length += file.write(record)
            if length >= target_bytes:
                break
    return length
