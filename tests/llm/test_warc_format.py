"""Record-level WARC tests that run without Spark. All false and corrupt records are synthetic."""

import gzip
import io
import random
import tracemalloc

import pytest

from wardhouse.llm.warc_format import (
    COMPRESSED_CHUNK_BYTES,
    DECOMPRESSED_CHUNK_BYTES,
    ArchiveReader,
    format_record,
)

LARGE_PAYLOAD_BYTES = 32 * 2**20
FALSE_RECORD_FACTORIES = {
    "gzip of something else": lambda: gzip.compress(bytes(LARGE_PAYLOAD_BYTES), 1),
    "gzip with bytes after its record": lambda: gzip.compress(
        format_record({}, bytes(LARGE_PAYLOAD_BYTES), compress=False) + b"more", 1
    ),
    "false length": lambda: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n"
    % LARGE_PAYLOAD_BYTES
    + bytes(LARGE_PAYLOAD_BYTES + 4),
}


def make_archive(contents: bytes) -> ArchiveReader:
    return ArchiveReader(io.BytesIO(contents), len(contents))


@pytest.mark.parametrize("decoy", FALSE_RECORD_FACTORIES)
def test_rejects_large_false_record_with_bounded_memory(decoy):
    archive = make_archive(FALSE_RECORD_FACTORIES[decoy]())
    tracemalloc.start()
    try:
        assert archive.successor_of(0) is None
        assert tracemalloc.get_traced_memory()[1] < LARGE_PAYLOAD_BYTES // 16
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("compress", [False, True])
def test_reads_blocks_ending_near_chunk_boundaries(compress):
    sizes = [
        0,
        *(
            chunk_size + delta
            for chunk_size in (COMPRESSED_CHUNK_BYTES, DECOMPRESSED_CHUNK_BYTES)
            for delta in range(-70, 3)
        ),
    ]
    blocks = [
        make_bytes(size)
        for size in sizes
        for make_bytes in (bytes, random.Random(0).randbytes)
    ]
    records = [format_record({}, block, compress) for block in blocks]
    archive = make_archive(b"".join(records))
    offset = 0
    for block, record_bytes in zip(blocks, records, strict=True):
        record, next_offset = archive.record_at(offset)
        assert record.block == block
        assert next_offset == archive.successor_of(offset) == offset + len(record_bytes)
        offset = next_offset


@pytest.mark.parametrize("compress", [False, True])
def test_rejects_record_truncated_at_any_length(compress):
    record_bytes = format_record({"WARC-Type": "resource"}, b"some payload", compress)
    for length in range(len(record_bytes)):
        archive = make_archive(record_bytes[:length])
        assert archive.record_at(0) is None and archive.successor_of(0) is None
