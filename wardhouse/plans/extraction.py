"""Extract each live source independently into a persistent landing directory."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from wardhouse.defaults import HELPDESK_SOURCE, SITE_REGISTRY_SOURCE
from wardhouse.operators.increments import find_added_rows
from wardhouse.operators.schema import conform
from wardhouse.operators.sizing import ensure_repeatable
from wardhouse.scratch import release
from wardhouse.session import run_concurrently
from wardhouse.sources import Site
from wardhouse.sources.clinic_databases import SourceReader, tables_of
from wardhouse.sources.deliveries import (
    DELIVERY_NAME_PATTERN,
    LOG_TABLES,
    RowCounts,
    Delivery,
    read_deliveries,
    select_deliveries,
    list_deliveries,
    count_stored_rows,
    verify_run,
)
from wardhouse.sources.landing import build_site_registry
from wardhouse.sources.paged import PageSource, scan_pages
from wardhouse.sources.schemas import SCHEMAS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LiveSources:
    """Sources to extract: the `databases`, read through `reader`, and the helpdesk `accounts`."""

    sites: Sequence[Site]
    databases: Sequence[str]
    reader: SourceReader
    helpdesk: PageSource | None = None
    accounts: Sequence[int] = ()


class LandingResult(NamedTuple):
    """Result for one source: `landed`, `kept` (already landed), `short` or `unreachable`."""

    outcome: str
    tables: Mapping[str, RowCounts]
    faults: Sequence[str] = ()


class LandingError(RuntimeError):
    """Raised when the sources in `failed` did not land completely. `report` covers all sources."""

    def __init__(self, report: Mapping[str, LandingResult]):
        self.report = report
        self.failed = {
            source: result.outcome for source, result in report.items() if result.faults
        }
        messages = (
            f"{s} is {outcome}: {', '.join(report[s].faults)}"
            for s, outcome in self.failed.items()
        )
        super().__init__("; ".join(messages))


def land_run(
    spark: SparkSession, landing: str, run: int, live: LiveSources
) -> dict[str, LandingResult]:
    """Extract a run into the landing directory and return the result for each source.

    Sources are extracted concurrently and fail independently: `LandingError` is raised at the
    end. Rerunning the job reads only the incomplete sources. Downstream loads see the same
    snapshot however often they are repeated. A source's runs must be landed in order.
    """
    existing_deliveries = list_deliveries(spark, landing)

    def build_next_delivery(source: str) -> Delivery:
        attempts = (
            d.attempt for d in existing_deliveries if (d.run, d.source) == (run, source)
        )
        delivery = Delivery(landing, run, source, max(attempts, default=0) + 1)
        if not DELIVERY_NAME_PATTERN.fullmatch(delivery.name):
            raise ValueError(f"run {run} of {source!r} cannot name a folder")
        return delivery

    def land_source(source: str) -> LandingResult:
        source_deliveries = [d for d in existing_deliveries if d.source == source]
        complete_deliveries = [d for d in source_deliveries if not d.gaps()]
        if verify_run(spark, source_deliveries, run, source).state == "complete":
            return LandingResult(
                "kept", max(d for d in complete_deliveries if d.run == run).tables
            )
        if any(d.run > run for d in complete_deliveries):
            raise ValueError(f"{source} has already landed a later run than {run}")
        delivery = build_next_delivery(source)
        try:
            if source == HELPDESK_SOURCE:
                delivery = _land_helpdesk(spark, delivery, live)
            else:
                prior_deliveries = [d for d in complete_deliveries if d.run < run]
                delivery = _land_database(
                    spark, delivery, live.reader, prior_deliveries
                )
        except Exception as error:
            logger.exception("%s could not be landed", source)
            return LandingResult("unreachable", {}, [type(error).__name__])
        return LandingResult(
            "short" if delivery.gaps() else "landed", delivery.tables, delivery.gaps()
        )

    _land_site_registry(spark, build_next_delivery(SITE_REGISTRY_SOURCE), live.sites)
    sources = [*live.databases, *([HELPDESK_SOURCE] if live.helpdesk else [])]
    report = dict(
        zip(
            sources, run_concurrently(spark, (partial(land_source, s) for s in sources))
        )
    )
    logger.info(
        "run %d: %s", run, {source: result.outcome for source, result in report.items()}
    )
    if any(result.faults for result in report.values()):
        raise LandingError(report)
    return report


def _land_database(
    spark: SparkSession,
    delivery: Delivery,
    reader: SourceReader,
    prior_deliveries: Sequence[Delivery],
) -> Delivery:
    """Copy a source's tables. For log tables, write only new rows, preserving duplicates."""
    source_counts = {}
    received_counts = {}
    prior_by_table = {}
    for table in tables_of(delivery.source):
        source_df, source_counts[table] = reader.read(
            delivery.source, table, delivery.run
        )
        output_path = f"{delivery.location}/{table}"
        prior_by_table[table] = (
            select_deliveries(spark, prior_deliveries, table)
            if table in LOG_TABLES
            else []
        )
        if prior_by_table[table]:
            incoming_df = ensure_repeatable(source_df, table)
            received_counts[table] = incoming_df.count()
            existing_df = read_deliveries(spark, prior_by_table[table], table)
            find_added_rows(incoming_df, existing_df, LOG_TABLES[table]).write.parquet(
                output_path
            )
            if incoming_df is not source_df:
                release(incoming_df)
        else:
            source_df.write.parquet(output_path)
    stored_counts = count_stored_rows(
        spark, {table: [*prior_by_table[table], delivery] for table in prior_by_table}
    )
    landed_counts = stored_counts | received_counts
    counts = {
        table: RowCounts(
            source_counts[table], landed_counts[table], stored_counts[table]
        )
        for table in stored_counts
    }
    return delivery.finish(spark, counts, {})


def _land_helpdesk(
    spark: SparkSession, delivery: Delivery, live: LiveSources
) -> Delivery:
    account_id = explode(lit(list(live.accounts)).cast("array<bigint>")).alias(
        "account_id"
    )
    listings = spark.range(1).select(account_id, lit(delivery.run).alias("run_no"))
    pages = scan_pages(listings, live.helpdesk, f"{delivery.location}/ticket_pages")
    outcome_counts = dict(pages.groupBy("outcome").count().collect())
    response_count = read_deliveries(spark, [delivery], "ticket_pages").count()
    return delivery.finish(
        spark, {"ticket_pages": RowCounts(*[response_count] * 3)}, outcome_counts
    )


def _land_site_registry(
    spark: SparkSession, delivery: Delivery, sites: Sequence[Site]
) -> None:
    registry = (
        build_site_registry(spark, sites).withColumn("site_name", lit(None)).coalesce(1)
    )
    conform(registry, SCHEMAS["site_registry"]).write.parquet(
        f"{delivery.location}/site_registry"
    )
    delivery.finish(spark, {"site_registry": RowCounts(*[len(sites)] * 3)}, {})
