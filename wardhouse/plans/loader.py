"""Base classes for load jobs, which prepare a run's extract and then apply it to the warehouse.

Every load commits a run watermark with its rows. Runs older than the watermark are never applied,
so a rerun cannot overwrite newer rows, even temporarily, unless the caller passes `rewind`.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from wardhouse.session import run_concurrently
from wardhouse.sources import Sources
from wardhouse.warehouse.loads import (
    StagedExtract,
    PreparedLoad,
    merge_rows,
    stage_extract,
)
from wardhouse.warehouse.store import (
    Watermark,
    StaleRunError,
    Table,
    TableSpec,
    resolve_warehouse,
)

logger = logging.getLogger(__name__)

Prepared = TypeVar("Prepared")
Outcome = TypeVar("Outcome")

RUN_WATERMARK = "run"
MAX_RETRIES = 1


class Loader(ABC, Generic[Prepared, Outcome]):
    """Loads source runs into one or more tables, using a scratch warehouse by default."""

    def __init__(self, sources: Sources, warehouse: str | None, *specs: TableSpec):
        self.sources = sources
        self.warehouse = resolve_warehouse(sources.spark, warehouse)
        self.tables = [Table(sources.spark, self.warehouse, spec) for spec in specs]

    @abstractmethod
    def prepare(self, run: int) -> Prepared:
        """Extract a run. This is most of the work, and it does not depend on the stored rows."""

    @abstractmethod
    def apply(self, prepared: Prepared, *watermarks: Watermark) -> Outcome:
        """Apply a prepared run to the target tables and publish the result with the watermarks."""

    def marks(self, run: int) -> list[Watermark]:
        """Return the watermarks to record when loading this run."""
        return [Watermark(RUN_WATERMARK, run)]

    def lacking(self, run: int) -> "Loader[Prepared, Outcome] | None":
        """Return a loader for the data whose watermark is behind `run`, or None if up to date."""
        version = self.tables[0].version()
        return None if all(map(version.has_reached, self.marks(run))) else self

    def load(self, run: int, rewind: bool = False) -> Outcome:
        """Load one run. On failure, raise the error and leave the stored rows unchanged."""
        return self._publish(run, self.prepare(run), rewind)

    def load_all(self, runs: Sequence[int]) -> dict[int, Outcome]:
        """Load the runs not superseded by a later one, and return the result of each.

        Runs are prepared concurrently and applied oldest first.
        """
        pending = {
            run: loader for run in sorted(runs) if (loader := self.lacking(run + 1))
        }
        for run in set(runs) - set(pending):
            logger.warning(
                "%s holds a later run; run %d is skipped", self.tables[0].spec.name, run
            )
        extracts = run_concurrently(
            self.sources.spark, (partial(pending[run].prepare, run) for run in pending)
        )
        return {
            run: pending[run]._publish(run, extract)
            for run, extract in zip(pending, extracts, strict=True)
        }

    def _publish(self, run: int, prepared: Prepared, rewind: bool = False) -> Outcome:
        table = self.tables[0]
        if not rewind and any(map(table.version().has_reached, self.marks(run + 1))):
            raise StaleRunError(f"{table.location} holds a later run than {run}")
        return self.apply(prepared, *self.marks(run))


class TableLoader(Loader[StagedExtract, PreparedLoad]):
    """Loads one table: `extract` returns a run's rows, and `rule` is the load strategy."""

    def __init__(
        self,
        sources: Sources,
        warehouse: str | None,
        spec: TableSpec,
        extract: Callable[[Sources], DataFrame],
        rule: Callable[[Table, StagedExtract], PreparedLoad] = merge_rows,
        keep_extracts: bool = False,
    ):
        super().__init__(sources, warehouse, spec)
        [self.table] = self.tables
        self._extract = extract
        self._rule = rule
        self._keep_extracts = keep_extracts

    def prepare(self, run: int) -> StagedExtract:
        return stage_extract(self.table, self._extract(self.sources.at(run)))

    def apply(self, prepared: StagedExtract, *watermarks: Watermark) -> PreparedLoad:
        load = self._rule(self.table, prepared).publish(*watermarks)
        if not self._keep_extracts:
            load.discard_extract()
        return load


def with_retries(name: object, load_fn: Callable[[], Outcome]) -> Outcome:
    """Run a load, retrying on any error except `StaleRunError`. Raise the last failure."""
    for _ in range(MAX_RETRIES):
        try:
            return load_fn()
        except StaleRunError:
            raise
        except Exception:
            logger.exception("%s failed and is tried again", name)
    return load_fn()
