"""Deliveries in a persistent landing folder, per source and run, and their completeness checks.

    <landing>/deliveries/<run>-<source>-<attempt>/<table>/*.parquet
    <landing>/deliveries/<run>-<source>-<attempt>/manifest.json

Every attempt has its own folder and writes its manifest last. Readers rely on the manifests, so
they never see a failed, incomplete or in-progress attempt, and nothing is ever overwritten.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardhouse.files import Folder
from wardhouse.operators.merge import union_all
from wardhouse.operators.schema import empty_dataframe
from wardhouse.sources.schemas import SCHEMAS

DELIVERIES_FOLDER = "deliveries"
MANIFEST = "manifest.json"
DELIVERY_NAME_PATTERN = re.compile(r"(\d+)-([\w.-]+)-(\d+)")

# Append-only tables and their timestamp columns. These land incrementally: a delivery stores only
# the rows missing from earlier deliveries.
LOG_TABLES = {"audit_log": "dt_log", "laudos_assinados": "dt_assinado"}


class RowCounts(NamedTuple):
    """A table's row counts at the source, on landing and in storage.

    For a log table, `stored_rows` is cumulative and includes earlier deliveries.
    """

    source_rows: int
    landed_rows: int
    stored_rows: int


@dataclass(frozen=True, order=True)
class Delivery:
    """One attempt to land a run of one source. `tables` is None until the manifest is written."""

    landing: str
    run: int
    source: str
    attempt: int
    tables: Mapping[str, RowCounts] | None = field(default=None, compare=False)
    page_outcomes: Mapping[str, int] = field(default_factory=dict, compare=False)

    @property
    def name(self) -> str:
        return f"{self.run}-{self.source}-{self.attempt}"

    @property
    def location(self) -> str:
        return f"{self.landing}/{DELIVERIES_FOLDER}/{self.name}"

    def finish(
        self,
        spark: SparkSession,
        tables: Mapping[str, RowCounts],
        page_outcomes: Mapping[str, int],
    ) -> Delivery:
        """Write the manifest and return the finished delivery."""
        row_counts = {table: counts._asdict() for table, counts in tables.items()}
        manifest = json.dumps(
            {"tables": row_counts, "page_outcomes": page_outcomes}, indent=1
        )
        if not Folder(spark, self.location).create_text(MANIFEST, manifest):
            raise FileExistsError(f"another job has finished {self.location}")
        return replace(self, tables=tables, page_outcomes=page_outcomes)

    def gaps(self) -> list[str]:
        """List what is missing according to the manifest. Empty if the delivery is complete."""
        if self.tables is None:
            return ["no manifest"]
        page_gaps = (
            f"{n} pages {outcome}"
            for outcome, n in self.page_outcomes.items()
            if outcome != "read"
        )
        table_gaps = (
            f"{table} has {counts.landed_rows} of {counts.source_rows} rows"
            for table, counts in self.tables.items()
            if counts.landed_rows != counts.source_rows
        )
        return [*table_gaps, *page_gaps]


def list_deliveries(spark: SparkSession, landing: str) -> list[Delivery]:
    """List all delivery attempts, oldest first."""
    deliveries = []
    folder_names = Folder(spark, f"{landing}/{DELIVERIES_FOLDER}").names()
    for match in filter(None, map(DELIVERY_NAME_PATTERN.fullmatch, folder_names)):
        delivery = Delivery(landing, int(match[1]), match[2], int(match[3]))
        folder = Folder(spark, delivery.location)
        if folder.has(MANIFEST):
            manifest = json.loads(folder.read_text(MANIFEST))
            tables = {
                table: RowCounts(**counts)
                for table, counts in manifest["tables"].items()
            }
            delivery = replace(
                delivery, tables=tables, page_outcomes=manifest["page_outcomes"]
            )
        deliveries.append(delivery)
    return sorted(deliveries)


def select_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    table: str,
    tolerated: Collection[str] = (),
) -> list[Delivery]:
    """Select the deliveries to read for a table.

    Uses the last complete attempt for each source and run. If there is none, a `tolerated` source
    falls back to its last incomplete attempt. Snapshot and log tables are read from every run, and
    other tables from each source's latest run.
    """

    def has_table(delivery: Delivery) -> bool:
        if delivery.tables is None:
            return Folder(spark, delivery.location).has(table)
        return table in delivery.tables

    eligible = (d for d in deliveries if d.source in tolerated or not d.gaps())
    complete_last = sorted(
        filter(has_table, eligible), key=lambda d: (d.run, not d.gaps())
    )
    per_run = table in LOG_TABLES or "run_no" in SCHEMAS[table].names
    return list(
        {(d.source, d.run if per_run else None): d for d in complete_last}.values()
    )


def read_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery], table: str
) -> DataFrame:
    if not deliveries:
        return empty_dataframe(spark, SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(
        *(f"{d.location}/{table}" for d in deliveries)
    )


def count_stored_rows(
    spark: SparkSession, deliveries_by_table: Mapping[str, Sequence[Delivery]]
) -> dict[str, int]:
    """Count the rows currently stored for each table in the given deliveries, in a single job."""

    def read_tagged_rows(table: str) -> DataFrame:
        existing = [
            d
            for d in deliveries_by_table[table]
            if Folder(spark, d.location).has(table)
        ]
        return read_deliveries(spark, existing, table).select(lit(table).alias("name"))

    counts = (
        union_all(map(read_tagged_rows, deliveries_by_table))
        .groupBy("name")
        .count()
        .collect()
    )
    return dict.fromkeys(deliveries_by_table, 0) | dict(counts)


class VerificationResult(NamedTuple):
    """The state of a source's run (`complete`, `short` or `unfinished`) and what is missing."""

    state: str
    gaps: Sequence[str] = ()


def verify_run(
    spark: SparkSession, deliveries: Sequence[Delivery], run: int, source: str
) -> VerificationResult:
    """Reconcile the row counts that a load of this source and run would read with the manifests."""
    source_deliveries = [d for d in deliveries if d.source == source]
    finished = [d for d in source_deliveries if d.run == run and d.tables is not None]
    if not finished:
        return VerificationResult("unfinished", ["no manifest"])
    if all(d.gaps() for d in finished):
        return VerificationResult("short", finished[-1].gaps())

    selected = {
        table: select_deliveries(
            spark,
            finished if "run_no" in SCHEMAS[table].names else source_deliveries,
            table,
        )
        for table in finished[-1].tables
    }
    expected = {
        table: selected[table][-1].tables[table].stored_rows for table in selected
    }
    actual = count_stored_rows(spark, selected)
    gaps = [
        f"{name} has {n} of {expected[name]} rows"
        for name, n in actual.items()
        if n != expected[name]
    ]
    return VerificationResult("short" if gaps else "complete", gaps)
