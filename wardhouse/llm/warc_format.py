"""Parse and serialize WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
HEADER_FIELD_PATTERN = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
COMPRESSED_CHUNK_BYTES = 2**13
DECOMPRESSED_CHUNK_BYTES = 2**16


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block, or its body if it is an HTTP message. Transfer encodings are not decoded."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def compute_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding `Content-Length` and omitting fields whose value is None."""
    header_fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in header_fields.items()
        if value is not None
    )
    record = b"".join([VERSION_LINES[-1], header.encode(), LINE_END, block, BLANK_LINE])
    return zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_WBITS) if compress else record


class ArchiveReader:
    """Random-access reader for the records in an open WARC file."""

    def __init__(self, file: BinaryIO, length: int):
        self._file, self._length = file, length
        self._is_compressed = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return candidate record offsets in a byte range. Payloads can cause false positives."""
        magic = GZIP_MAGIC if self._is_compressed else PLAIN_MAGIC
        self._file.seek(start)
        contents = self._file.read(end - start + len(magic) - 1)
        return [
            start + match.start() for match in re.finditer(re.escape(magic), contents)
        ]

    def record_at(self, offset: int) -> tuple[WarcRecord, int] | None:
        """Return the record at `offset` and the next record's offset, or None if malformed."""
        return self._read(offset, keep_block=True)

    def successor_of(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no well-formed record starts at `offset`.

        The block is not kept in memory, since a false positive can declare any length.
        """
        result = self._read(offset, keep_block=False)
        return result and result[1]

    def _read(self, offset: int, keep_block: bool) -> tuple[WarcRecord, int] | None:
        self._file.seek(offset)
        if not self._is_compressed:
            record = _parse_record(self._file, keep_block, self._length)
            return record and (record, self._file.tell())
        member = io.BufferedReader(GzipMember(self._file), DECOMPRESSED_CHUNK_BYTES)
        try:
            record = _parse_record(member, keep_block)
            return (record, member.raw.end()) if record and not member.read(1) else None
        except (zlib.error, EOFError):
            return None


class GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at a file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            if not (
                chunk := self._inflater.unconsumed_tail
                or self._file.read(COMPRESSED_CHUNK_BYTES)
            ):
                raise EOFError("the file ends inside a gzip member")
            decompressed = self._inflater.decompress(chunk, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def end(self) -> int:
        """Return the file offset just past this member, which must have been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)


def _parse_record(
    stream: BinaryIO, keep_block: bool, end: int | None = None
) -> WarcRecord | None:
    if stream.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        return None
    fields, name = {}, None
    while (line := stream.readline()) != LINE_END:
        if match := HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,19}", length) or (
        end and stream.tell() + int(length) > end
    ):
        return None
    block = _read_block(stream, int(length), keep_block)
    return (
        WarcRecord(fields, block)
        if stream.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )


def _read_block(stream: BinaryIO, length: int, keep_block: bool) -> bytes:
    """Consume a block and return its contents, or empty bytes if `keep_block` is false.

    Reads in chunks because the declared length cannot be trusted.
    """
    if not keep_block and stream.seekable():
        stream.seek(length, io.SEEK_CUR)
        return b""
    chunks = []
    while chunk := stream.read(min(length, DECOMPRESSED_CHUNK_BYTES)):
        length -= len(chunk)
        if keep_block:
            chunks.append(chunk)
    return b"".join(chunks)
