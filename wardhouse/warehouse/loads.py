"""Load strategies: append, full refresh, partition overwrite, insert-only and upsert.

Each strategy does all the work that can fail up front and returns a `PreparedLoad` without
modifying the table. Call its `publish` method to commit the change.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct

from wardhouse.operators.merge import (
    keep_first,
    filter_new_keys,
    filter_new_or_changed,
    upsert_columns,
)
from wardhouse.warehouse.store import (
    DEFAULT_PARTITION,
    TableChange,
    Watermark,
    Partitions,
    Table,
    TableSpec,
    TableVersion,
)

logger = logging.getLogger(__name__)

# Whether an empty extract keeps or clears the rows it would overwrite. The default is "keep",
# because an empty extract more often means a broken source than a closed clinic.
OnEmpty = Literal["keep", "clear"]

# Deduplication keeps a batch's first row per key in this order. If empty, duplicates must be equal.
SortOrder = Sequence[Column | str]

Staged = TypeVar("Staged")


def should_clear_on_empty(on_empty: OnEmpty) -> bool:
    """Return whether `on_empty` is "clear". Invalid values raise rather than default to "keep"."""
    if on_empty not in ("keep", "clear"):
        raise ValueError(f"on_empty must be 'keep' or 'clear', not {on_empty!r}")
    return on_empty == "clear"


class DuplicateKeyError(ValueError):
    """Raised when an extract has a null key or conflicting rows for the same key."""


class StagedExtract(NamedTuple):
    """An extract staged in a table's folder, with its row count per partition."""

    partitions: Partitions
    counts: Mapping[int, int]


@dataclass(frozen=True)
class PreparedLoad:
    """A prepared change to a table, with the staged extract and its row count per partition."""

    table: Table
    before: TableVersion
    extract: Partitions
    extracted: Mapping[int, int]
    changes: Partitions

    @property
    def extracted_rows(self) -> int:
        return sum(self.extracted.values())

    def stored(self, only: Collection[int] | None = None) -> DataFrame:
        """Read the table as it was before this load."""
        return self.table.rows_in(self.before.partitions, only)

    def incoming(self, only: Collection[int] | None = None) -> DataFrame:
        """Read the staged extract."""
        return self.table.rows_in(self.extract, only)

    def written(self) -> DataFrame:
        """Read the rows in the folders that this load adds to the table."""
        stored_paths = self.before.partitions
        added_paths = {
            part: tuple(
                path for path in paths if path not in stored_paths.get(part, ())
            )
            for part, paths in self.changes.items()
        }
        return self.table.rows_in(added_paths)

    def publish(
        self, *marks: Watermark, along: Sequence[PreparedLoad] = ()
    ) -> PreparedLoad:
        """Atomically commit this load, the watermarks and the loads in `along`."""
        other_changes = [
            TableChange(load.table, load.before, load.changes) for load in along
        ]
        version = self.table.publish(
            self.before, self.changes, *marks, along=other_changes
        )
        for load in (self, *along):
            spec = load.table.spec
            row_count = load.extracted_rows
            detail = (
                f", by {spec.partition_by}: {load.extracted}"
                if spec.partition_by
                else ""
            )
            logger.info(
                "%s v%d: %d rows extracted%s",
                spec.name,
                version.number,
                row_count,
                detail,
            )
        return self

    def discard_extract(self) -> None:
        """Delete the staged folders that were only merge input and are not part of the table.

        `incoming` cannot be read afterwards.
        """
        self.table.discard(
            {
                part: tuple(path for path in paths if path not in self.changes[part])
                for part, paths in self.extract.items()
            }
        )


def stage_deduplicated(
    spec: TableSpec,
    rows: DataFrame,
    order: SortOrder,
    write: Callable[[DataFrame], Staged],
    read: Callable[[Staged], DataFrame],
) -> tuple[Staged, dict[int, int]]:
    """Stage rows deduplicated by key; return the result of `write` and row counts per partition.

    Exact duplicates are dropped. For conflicting rows, the first by `order` is kept. Null keys, or
    conflicts without an order, raise `DuplicateKeyError`. Shared by all warehouse backends.
    """
    staged = write(keep_first(rows, spec.keys, order) if order and spec.keys else rows)
    counts, is_unique = _count_and_check_keys(spec, read(staged))
    if not is_unique:
        staged = write(read(staged).distinct())
        counts, is_unique = _count_and_check_keys(spec, read(staged))
    if not is_unique:
        raise DuplicateKeyError(f"{spec.name}: {spec.keys} must be unique and not null")
    return staged, counts


def stage_extract(
    table: Table,
    rows: DataFrame,
    check_keys: bool = True,
    order: SortOrder = (),
    into: Collection[int] | None = None,
) -> StagedExtract:
    """Materialize the rows, count them and validate their keys with `stage_deduplicated`.

    The load strategies call this automatically when given a DataFrame. See `Table.stage` for `into`.
    """
    spec = table.spec if check_keys else replace(table.spec, keys=())
    staged, counts = stage_deduplicated(
        spec, rows, order, partial(table.stage, into=into), table.rows_in
    )
    return StagedExtract({part: staged[part] for part in counts}, counts)


def append_rows(table: Table, rows: DataFrame | StagedExtract) -> PreparedLoad:
    """Append the rows, even if already stored. Existing files are neither read nor rewritten."""
    load = _init_load(table, rows)
    return _with_appended_folders(load, load.extract, to=load.extract)


def full_refresh(
    table: Table, rows: DataFrame | StagedExtract, on_empty: OnEmpty = "keep"
) -> PreparedLoad:
    """Overwrite the whole table with the given rows."""
    load = _init_load(table, rows)
    should_overwrite = should_clear_on_empty(on_empty) or load.extracted_rows > 0
    return _with_cleared_partitions(
        load, load.before.partitions if should_overwrite else ()
    )


def merge_rows(
    table: Table,
    rows: DataFrame | StagedExtract,
    replacing: Collection[int] = (),
    on_empty: OnEmpty = "keep",
    order: SortOrder = (),
) -> PreparedLoad:
    """Upsert the rows by the table's keys. Partitions in `replacing` are overwritten instead.

    The upsert inserts new keys, sets only the `update` columns on matched keys and never deletes
    rows. Partitions without incoming rows are not read, and only those with a new or changed row
    are rewritten. A table without `update` columns is insert-only, so its new rows are appended
    without rewriting existing files.
    """
    keys = table.spec.keys
    update_columns = table.spec.update
    load = _with_cleared_partitions(
        _init_load(table, rows, order),
        replacing if should_clear_on_empty(on_empty) else (),
    )
    merge_partitions = [
        part for part in _overlapping_partitions(load) if part not in replacing
    ]
    if not merge_partitions:
        return load
    if not keys:
        raise ValueError(f"{table.spec.name} has no key to merge by")
    stored = load.stored(merge_partitions)
    incoming = load.incoming(merge_partitions)
    if not update_columns:
        return _with_appended_folders(
            load,
            table.stage(filter_new_keys(stored, incoming, keys), merge_partitions),
            to=merge_partitions,
        )

    changed_rows = filter_new_or_changed(stored, incoming, keys, update_columns)
    changed_partitions = table.spec.partitions_of(changed_rows)
    load = _with_appended_folders(load, {}, to=merge_partitions)
    if not changed_partitions:
        return load
    merged = upsert_columns(
        load.stored(changed_partitions),
        load.incoming(changed_partitions),
        keys,
        update_columns,
    )
    return _with_changes(load, table.stage(merged, changed_partitions))


def merge_aggregates(
    table: Table, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> PreparedLoad:
    """Incrementally update an aggregate table, rewriting only the affected partitions.

    `aggregate` reduces rows in the table's schema to one row per key. It runs on the union of new
    and stored rows, so it must be associative. Its output becomes the extract of the returned
    load.
    """
    spec = table.spec
    base_version = table.version()
    rows = table.spec.conform(rows)
    affected_partitions = (
        spec.partitions_of(rows) if spec.partition_by else [DEFAULT_PARTITION]
    )
    combined = table.rows_in(base_version.partitions, affected_partitions).unionByName(
        rows
    )
    extract = stage_extract(
        table, aggregate(combined), check_keys=False, into=affected_partitions
    )
    return PreparedLoad(table, base_version, *extract, changes=extract.partitions)


def _init_load(
    table: Table, rows: DataFrame | StagedExtract, order: SortOrder = ()
) -> PreparedLoad:
    """Create a load that overwrites exactly the partitions present in the extract."""
    extract = (
        rows
        if isinstance(rows, StagedExtract)
        else stage_extract(table, rows, order=order)
    )
    return PreparedLoad(table, table.version(), *extract, changes=extract.partitions)


def _count_and_check_keys(
    spec: TableSpec, rows: DataFrame
) -> tuple[dict[int, int], bool]:
    """Return the row count per partition and whether all keys are unique and non-null."""
    distinct_keys = count_distinct(*spec.keys) if spec.keys else count("*")
    counts = sorted(
        rows.groupBy(spec.partition()).agg(count("*"), distinct_keys).collect()
    )
    return {part: n_rows for part, n_rows, _ in counts}, all(
        n_rows == n_keys for _, n_rows, n_keys in counts
    )


def _overlapping_partitions(load: PreparedLoad) -> list[int]:
    """Return the partitions with both stored and incoming rows."""
    return [part for part in load.extract if part in load.before.partitions]


def _with_changes(load: PreparedLoad, changes: Partitions) -> PreparedLoad:
    return replace(load, changes={**load.changes, **changes})


def _with_cleared_partitions(
    load: PreparedLoad, partition_ids: Collection[int]
) -> PreparedLoad:
    """Return a load that also clears any of `partition_ids` missing from the extract."""
    return _with_changes(
        load, {part: () for part in partition_ids if part not in load.extract}
    )


def _with_appended_folders(
    load: PreparedLoad, staged_paths: Partitions, to: Collection[int]
) -> PreparedLoad:
    """Return a load that sets each partition in `to` to its stored folders plus the staged ones."""
    stored_paths = load.before.partitions
    return _with_changes(
        load,
        {part: stored_paths.get(part, ()) + staged_paths.get(part, ()) for part in to},
    )
