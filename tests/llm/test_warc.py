import base64
import gzip
import hashlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from wardhouse.llm import queries
from wardhouse.llm.warc_reader import list_archives, read_warc, resolve_revisits
from wardhouse.llm.warc_writer import write_warc

SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_resource_record(block: bytes) -> bytes:
    """Build a synthetic resource record as a third-party WARC writer might format it."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n\tline\r\nContent-Length:%d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


def expected_record_metadata(pages: list[tuple], min_bytes: int = 0) -> Counter:
    rows = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same_payload_ids = [
            other_id for other_id, _, text in pages if (text or "") == (html or "")
        ]
        canonical_id = max(
            same_payload_ids, key=lambda other_id: (other_id is not None, other_id or 0)
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows[page_id, len(payload), digest, *type_and_reference] += 1
    return rows


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_pages(either_spark, tmp_path, compress):
    embedded_records = (make_resource_record(b"inner") * 30).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        embedded_records,
        embedded_records,
        "\r\n\r\n",
        generate_text(0, 20_000),
        *["<p>hot</p>"] * 30,
    ]
    pages = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [
        pages[-1],
        pages[-2],
        (None, None, "one"),
        (None, "", "alone"),
        (None, None, "alone"),
    ]
    pages_df = with_conflicting_columns(create_df(either_spark, SCHEMA, pages))
    manifest_df = write_warc(
        pages_df, str(tmp_path / "a b"), compress=compress, file_bytes=4_000
    )
    records_df = resolve_revisits(read_warc(manifest_df, range_bytes=3_000))

    assert to_multiset(records_df, *METADATA_COLUMNS) == expected_record_metadata(pages)
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in pages)
    assert to_multiset(records_df, "page_id", "payload") == expected


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("range_bytes", [37, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, compress, range_bytes):
    def encode_record(block: bytes) -> bytes:
        return (
            gzip.compress(make_resource_record(block), 0)
            if compress
            else make_resource_record(block)
        )

    # When uncompressed, the last embedded record shares the enclosing record's terminator,
    # so its successor is a real record.
    blocks = [
        b"",
        encode_record(b"decoy") * 5,
        b"WARC/1.1\r\n\x1f\x8b\x08",
        encode_record(b"decoy")[:-4],
        b"end",
    ]
    members = list(map(encode_record, blocks))
    (tmp_path / ("made.warc.gz" if compress else "made.warc")).write_bytes(
        b"".join(members)
    )
    (tmp_path / "empty.warc").touch()

    archives_df = list_archives(spark, str(tmp_path))
    records_df = read_warc(archives_df.union(archives_df), range_bytes)
    offsets = accumulate(map(len, members), initial=0)
    expected = {
        (offset, block, "folded line"): 1 for offset, block in zip(offsets, blocks)
    }
    assert to_multiset(records_df, "offset", "payload", "fields.note") == expected


@pytest.mark.parametrize(
    "contents",
    # Intentionally corrupt inputs: truncated, garbage between records, and not a WARC file.
    [
        (make_resource_record(b"x" * 99) * 3)[:-9],
        make_resource_record(b"x") + b"?" + make_resource_record(b"y" * 300),
        b"plain text",
    ],
    ids=["cut", "junk", "foreign"],
)
def test_corrupt_archive_raises_error(spark, tmp_path, contents):
    (tmp_path / "damaged.warc").write_bytes(contents)
    with pytest.raises(PythonException, match="no whole WARC record at offset"):
        read_warc(list_archives(spark, str(tmp_path)), range_bytes=200).collect()


def test_skips_revisits_for_small_payloads_and_prevents_header_injection(
    spark, tmp_path
):
    url = "http://é/a b\r\nWARC-Type: x"
    pages = [(1, url, "ab"), (2, url, "ab"), (3, url, "abc"), (4, url, "abc")]
    manifest_df = write_warc(
        create_df(spark, SCHEMA, pages), str(tmp_path), min_revisit_bytes=3
    )
    records_df = resolve_revisits(read_warc(manifest_df))
    assert to_multiset(records_df, *METADATA_COLUMNS) == expected_record_metadata(
        pages, min_bytes=3
    )
    assert to_multiset(records_df, "url") == {
        ("http://%C3%A9/a%20b%0D%0AWARC-Type:%20x",): 4
    }
    contents = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        contents.count(b"\r\n\r\nabc\r\n\r\n")
        == contents.count(b"WARC-Refers-To:")
        == 1
    )


def test_reads_only_manifest_files_and_rejects_overwrite(spark, tmp_path):
    pages_df = create_df(spark, SCHEMA, [(1, "u", "kept")])
    write_warc(pages_df, str(tmp_path))
    (tmp_path / "failed-attempt.warc").write_bytes(make_resource_record(b"stray"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages_df, str(tmp_path))
    assert to_multiset(read_warc(list_archives(spark, str(tmp_path))), "payload") == {
        (b"kept",): 1
    }


def test_empty_input_returns_no_records(spark, tmp_path):
    manifest_df = write_warc(create_df(spark, SCHEMA, []), str(tmp_path))
    assert resolve_revisits(read_warc(manifest_df)).collect() == []


def test_archived_pages_query_matches_reference(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.01" / "pages.parquet")
    pages = [(row["page_id"], row["url"], row["html"]) for row in table.to_pylist()]
    assert to_multiset(
        queries.archived_pages(spark, str(data_dir / "sf0.01"))
    ) == expected_record_metadata(pages)
