"""Read WARC archives in parallel byte ranges, with verified record boundaries.

A task that starts mid-file cannot trust the first apparent record, because a payload may contain
entire archives. Boundaries are therefore verified in three steps:

1. Each range emits its well-formed candidate records with the offsets of their successors.
2. A candidate is valid if and only if it is reachable from offset 0 via successors. Pointer jumping
   first finds each candidate's exit offset from its range, within the task. It then continues
   across ranges, using a number of joins logarithmic in the number of ranges per file.
3. Each range reads its records starting from its first valid offset.
"""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.files import Folder
from wardhouse.llm.batches import MAX_BATCH_BYTES, flat_map_rows
from wardhouse.llm.corpus import stored
from wardhouse.llm.task_files import resolve_filesystem
from wardhouse.llm.warc_format import ArchiveReader, compute_digest
from wardhouse.llm.warc_writer import MANIFEST, MANIFEST_SCHEMA, PAGE_ID_FIELD
from wardhouse.operators.joins import join_parent
from wardhouse.scratch import release

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
# Header fields promoted to top-level columns.
FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
}
PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """List the `path` and `length` of a folder's archives, using its manifest if present."""
    if Folder(spark, location).has(MANIFEST):
        if not Folder(spark, f"{location}/{MANIFEST}/files").has("_SUCCESS"):
            raise ValueError(f"writing the archives in {location} has not finished")
        return spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{location}/{MANIFEST}/files"
        )
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(location, "binaryFile").select("path", "length")


def read_warc(archives: DataFrame, range_bytes: int = 4 * 2**20) -> DataFrame:
    """Read the listed files, uncompressed or gzipped per record, into one row per record.

    Returns `path`, `offset`, all header `fields`, the `FIELD_COLUMNS`, `page_id`, and the record's
    own `payload` with `payload_bytes` and `payload_digest` computed from it. Missing fields are
    null. Records may span any number of ranges. A file listed twice is read once; empty files and
    empty listings produce no rows. A corrupt or truncated file raises an error with the offset.
    """
    files = archives.select("path", "length").dropna().where("length > 0").distinct()
    max_file_bytes, total_bytes = (
        files.agg(F.max("length"), F.sum("length")).fillna(1).first()
    )
    # Use enough tasks to occupy all cores, with at most a few dozen ranges per task.
    num_ranges = math.ceil(total_bytes / range_bytes)
    num_partitions = max(
        archives.sparkSession.sparkContext.defaultParallelism, num_ranges // 32
    )

    start = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    candidates = flat_map_rows(
        files.withColumn("start", start).repartition(num_partitions),
        ["path", "length", "start"],
        lambda path, length, start: _find_candidate_offsets(
            path.decode(), length, start, start + range_bytes
        ),
        "offset long, successor long, exit long",
        carry=["path", "length"],
    )
    candidates = stored(candidates, "warc-candidates")
    start_offsets = _find_range_start_offsets(
        files, candidates, math.ceil(max_file_bytes / range_bytes)
    )
    release(candidates)

    records = start_offsets.repartition(num_partitions).mapInArrow(
        lambda batches: _read_record_batches(batches, range_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )
    fields = col("fields")
    return records.withColumns(
        {column: fields[name] for column, name in FIELD_COLUMNS.items()}
        | {
            "page_id": fields[PAGE_ID_FIELD.lower()].try_cast("long"),
            "payload_bytes": octet_length("payload").cast("long"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its response's payload columns and page id (as `refers_to`).

    Only the `PAYLOAD_COLUMNS` present in `records` are copied, so drop `payload` first unless it is
    needed. They are null if a revisit's response is missing. `records` is scanned multiple times.
    """
    payload_columns = [name for name in PAYLOAD_COLUMNS if name in records.columns]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = join_parent(
        records.where(is_revisit).drop("refers_to", *payload_columns),
        responses.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
        spread_by=["path", "offset"],
    )
    non_revisits = records.where(~is_revisit).drop("refers_to")
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


@contextmanager
def _opened(uri: str, length: int) -> Iterator[ArchiveReader]:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        yield ArchiveReader(io.BufferedReader(file, 2**20), length)


def _find_candidate_offsets(
    uri: str, length: int, start: int, end: int
) -> tuple[np.ndarray, ...]:
    """Return the start, successor and exit offsets of the candidate records in a byte range.

    The exit offset is where a candidate's successor chain leaves the range, or where it breaks if
    that happens inside the range.
    """
    with _opened(uri, length) as archive:
        magic_offsets = archive.magic_offsets(start, end)
        links = [
            (offset, successor)
            for offset in magic_offsets
            if (successor := archive.successor_of(offset))
        ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    exit_offsets = successors
    while True:
        target_indices = np.searchsorted(offsets, exit_offsets).clip(
            max=len(offsets) - 1
        )
        can_jump = offsets[target_indices] == exit_offsets
        if not can_jump.any():
            return offsets, successors, exit_offsets
        exit_offsets = np.where(can_jump, exit_offsets[target_indices], exit_offsets)


def _find_range_start_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Return `path`, `length` and `offset` for the first valid record in each range that has one.

    After n iterations, the pointers skip 2**n ranges and the first 2**n start offsets are known. A
    pointer's target is included even if it has no candidate, so reading it reports the corruption.
    """
    join_keys = ["path", "length", "offset"]
    reachable = files.withColumn("offset", lit(0).cast("long"))
    edges = candidates.where(col("exit") < col("length")).select(*join_keys, "exit")
    targets = edges.select("path", "length", col("exit").alias("offset")).union(
        reachable
    )
    pointers = edges.join(targets.distinct(), join_keys)
    for _ in range(math.ceil(math.log2(max_ranges))):
        pointers = stored(pointers, "warc-pointers")
        next_offsets = reachable.join(pointers, join_keys).drop("offset")
        reachable = stored(reachable.union(next_offsets), "warc-entries")
        next_jump = pointers.toDF("path", "length", "exit", "beyond")
        doubled_pointers = pointers.join(next_jump, ["path", "length", "exit"])
        pointers = doubled_pointers.select(*join_keys, col("beyond").alias("exit"))
    return reachable


def _read_record_batches(
    offset_batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for range_start in (
        range_start for batch in offset_batches for range_start in batch.to_pylist()
    ):
        for row in _read_range_records(**range_start, range_bytes=range_bytes):
            rows.append(row)
            batch_bytes += len(row["payload"]) + sum(map(len, row["fields"].values()))
            if batch_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_range_records(
    path: str, length: int, offset: int, range_bytes: int
) -> Iterator[dict]:
    """Yield consecutive records from `offset` that start within the same byte range."""
    end = min((offset // range_bytes + 1) * range_bytes, length)
    with _opened(path, length) as archive:
        while offset < end:
            if not (result := archive.record_at(offset)):
                raise ValueError(f"{path} has no whole WARC record at offset {offset}")
            record, successor = result
            payload = record.payload
            values = (path, offset, record.fields, payload, compute_digest(payload))
            yield dict(zip(RECORD_SCHEMA.names, values, strict=True))
            offset = successor
