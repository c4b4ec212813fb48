"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails midway. Instead, a load only writes
new folders and then publishes a small version file listing the folders that make up each
partition. Readers use the latest version, so they never see a failed or partial load:

    <warehouse>/<table>/batch-<id>/part=<n>/*.parquet
    <warehouse>/<table>/_versions/<number>.json

Tables that must stay consistent with each other share one table's version files.

Published data is never deleted. `Table.superseded` lists the folders a retention job may remove.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from wardhouse.files import Folder
from wardhouse.operators.schema import conform, empty_dataframe
from wardhouse.operators.sizing import is_broadcastable, repartition_if_small
from wardhouse.scratch import new_scratch_path

# Maps each non-empty partition to its folders, relative to the table location.
Partitions = Mapping[int, tuple[str, ...]]

DEFAULT_PARTITION = 0
WRITERS_PER_PARTITION = 8
MAX_FILES_PER_TASK = 32

_publish_lock = threading.Lock()


class ConcurrentLoadError(RuntimeError):
    """Raised when another load committed to the same partitions first. Retry the load to resolve."""


class StaleRunError(ValueError):
    """Raised when the warehouse already holds a later run than the one being loaded."""


class Watermark(NamedTuple):
    """A job's last processed position, committed atomically with the data to keep them in sync."""

    job: str
    position: int


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and load configuration.

    `keys` is the optional unique key. `update` lists the columns that an upsert overwrites on a
    key match. `partition_by` is a SQL expression that evaluates to a non-null integer.
    `published_with` names the table whose version files this one shares. `arrives_grouped` means
    the input is usually clustered by partition, so a load checks whether it can skip the shuffle.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    update: tuple[str, ...] = ()
    partition_by: str | None = None
    published_with: str | None = None
    arrives_grouped: bool = False

    def partition(self) -> Column:
        """Return the expression that computes a row's partition ID."""
        return expr(self.partition_by or str(DEFAULT_PARTITION)).cast("bigint")

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct partition IDs of the rows."""
        return [part for (part,) in rows.select(self.partition()).distinct().collect()]

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast columns to match the table schema, followed by `extra_columns`."""
        return conform(rows, self.schema, *extra_columns)


@dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table. Version 0 is the empty table."""

    number: int = 0
    partitions: Partitions = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def has_reached(self, watermark: Watermark) -> bool:
        return (
            watermark.job in self.marks
            and self.marks[watermark.job] >= watermark.position
        )


class TableChange(NamedTuple):
    """New folders for some of a table's partitions, and the base version they were computed from."""

    table: Table
    base: TableVersion
    partitions: Partitions


class Table:
    """A versioned Parquet table in the given warehouse."""

    def __init__(self, spark: SparkSession, warehouse: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = f"{warehouse}/{spec.name}"
        self._versions = Folder(
            spark, f"{warehouse}/{spec.published_with or spec.name}/_versions"
        )
        self._staged: set[str] = set()

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, or the latest by default."""
        if number is None:
            number = self._latest_number()
        tables, watermarks = self._read_version(number)
        return TableVersion(number, tables.get(self.spec.name, {}), watermarks)

    def _read_version(
        self, number: int
    ) -> tuple[dict[str, Partitions], dict[str, int]]:
        """Read each table's partitions and the watermarks from a version file."""
        if number == 0:
            return {}, {}
        manifest = json.loads(self._versions.read_text(_version_filename(number)))
        tables = {
            name: {int(part): tuple(paths) for part, paths in partitions.items()}
            for name, partitions in manifest["tables"].items()
        }
        return tables, manifest["marks"]

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search. Relies on gapless numbering."""
        latest, stride = 0, 1
        while stride:
            if self._versions.has(_version_filename(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest

    def read(self, only: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the partitions in `only`."""
        return self.rows_in(self.version().partitions, only)

    def rows_in(
        self, partitions: Partitions, only: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given published or staged partitions."""
        partition_ids = partitions if only is None else only
        paths = [
            f"{self.location}/{path}"
            for part in partition_ids
            for path in partitions.get(part, ())
        ]
        if not paths:
            return empty_dataframe(self.spark, self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def stage(self, rows: DataFrame, into: Collection[int] | None = None) -> Partitions:
        """Write rows to a new batch folder that is invisible to readers until published.

        `into` lists the possible target partitions, if known. It only affects the file layout.
        """
        batch = f"batch-{uuid4().hex}"
        folder = f"{self.location}/{batch}"
        rows = self.spec.conform(rows)
        if self.spec.partition_by is None:
            rows.write.parquet(f"{folder}/part={DEFAULT_PARTITION}")
        else:
            rows = rows.withColumn("part", self.spec.partition())
            rows = _repartition_for_write(rows, self.spec, into)
            rows.write.partitionBy("part").parquet(folder)
        partition_folders = [
            name
            for name in Folder(self.spark, folder).names()
            if name.startswith("part=")
        ]
        self._staged.update(f"{batch}/{name}" for name in partition_folders)
        return {
            int(name.removeprefix("part=")): (f"{batch}/{name}",)
            for name in partition_folders
        }

    def discard(self, staged_paths: Partitions) -> None:
        """Delete folders that will not be published, skipping any not staged by this instance."""
        for path in self._staged.intersection(
            chain.from_iterable(staged_paths.values())
        ):
            Folder(self.spark, f"{self.location}/{path}").remove()

    def publish(
        self,
        base_version: TableVersion,
        changes: Partitions,
        *marks: Watermark,
        along: Sequence[TableChange] = (),
    ) -> TableVersion:
        """Atomically replace the folders of the changed partitions. An empty tuple clears one.

        `base_version` is the version the changes were computed from. Commits made to other
        partitions since then are preserved. `along` adds changes to the same commit, for tables
        that share this table's version files.
        """
        if any(other.table._versions.uri() != self._versions.uri() for other in along):
            raise ValueError(
                "only tables that share their version files can change together"
            )
        with _publish_lock:
            while True:
                latest = self._latest_number()
                tables, watermarks = self._read_version(latest)
                for change in (TableChange(self, base_version, changes), *along):
                    name = change.table.spec.name
                    tables[name] = _apply_change(tables.get(name, {}), change)
                watermarks |= dict(marks)
                manifest = json.dumps({"tables": tables, "marks": watermarks}, indent=1)
                if self._versions.create_text(_version_filename(latest + 1), manifest):
                    return TableVersion(latest + 1, tables[self.spec.name], watermarks)

    def superseded(self, keep_versions: int = 2) -> list[str]:
        """List the folders not referenced by any of the last `keep_versions` versions.

        Call this only when no load is running, because staged folders are also unreferenced.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        latest = self.version().number
        retained = (
            self.version(n)
            for n in range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        referenced_paths = {
            path
            for version in retained
            for paths in version.partitions.values()
            for path in paths
        }
        return [
            f"{self.location}/{batch}/{part}"
            for batch in Folder(self.spark, self.location).names()
            if batch.startswith("batch-")
            for part in Folder(self.spark, f"{self.location}/{batch}").names()
            if part.startswith("part=") and f"{batch}/{part}" not in referenced_paths
        ]


def _apply_change(latest: Partitions, change: TableChange) -> Partitions:
    if any(
        latest.get(part) != change.base.partitions.get(part)
        for part in change.partitions
    ):
        raise ConcurrentLoadError(f"{change.table.location} changed during this load")
    merged = {**latest, **change.partitions}
    return {part: merged[part] for part in sorted(merged) if merged[part]}


def _repartition_for_write(
    rows: DataFrame, spec: TableSpec, into: Collection[int] | None
) -> DataFrame:
    """Repartition rows by table partition to avoid writing many small files.

    A small load writes one file per partition. A large load is salted across several writers per
    partition, and rebalancing splits skewed partitions further. That shuffle is skipped if `into`
    has so few partitions that every task can write a file for each, or if the input is already
    clustered well enough that tasks average at most `MAX_FILES_PER_TASK` files.
    """
    if is_broadcastable(rows):
        return repartition_if_small(rows, "part")
    if into is not None and len(into) <= MAX_FILES_PER_TASK:
        return rows
    if spec.arrives_grouped and _estimate_files_per_task(rows) <= MAX_FILES_PER_TASK:
        return rows
    salt = pmod(xxhash64(*(spec.keys or rows.columns)), lit(WRITERS_PER_PARTITION))
    return (
        rows.withColumn("_writer", salt)
        .hint("rebalance", "part", "_writer")
        .drop("_writer")
    )


def _estimate_files_per_task(rows: DataFrame) -> float:
    """Estimate the average number of files a task would write without repartitioning."""
    files = rows.select(spark_partition_id().alias("task"), "part").distinct()
    return files.groupBy("task").count().agg(avg("count")).first()[0] or 0


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


def resolve_warehouse(spark: SparkSession, warehouse: str | None) -> str:
    """Return `warehouse` if set, or a new temporary location that lasts until the application ends."""
    return warehouse or new_scratch_path(spark, "warehouse")
