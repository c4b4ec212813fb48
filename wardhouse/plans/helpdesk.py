"""Load helpdesk tickets and their custom fields, and quarantine invalid records."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wardhouse.extracts.helpdesk import (
    extract_custom_fields,
    extract_rejects,
    extract_tickets,
    parse_page_items,
)
from wardhouse.plans.loader import Loader
from wardhouse.scratch import materialize, release, new_scratch_path
from wardhouse.session import run_concurrently
from wardhouse.sources import Landing, Sources
from wardhouse.sources.paged import (
    LISTING_KEY,
    PageSource,
    RecordedPageSource,
    scan_pages,
)
from wardhouse.warehouse.loads import (
    StagedExtract,
    full_refresh,
    merge_rows,
    stage_extract,
)
from wardhouse.warehouse.store import Watermark, Table, resolve_warehouse
from wardhouse.warehouse.tables import CUSTOM_FIELDS, TICKET_QUARANTINE, TICKETS

logger = logging.getLogger(__name__)


class HelpdeskRun(NamedTuple):
    """Input counts and staged extracts for one helpdesk run."""

    run: int
    pages_read: int
    items_read: int
    tickets: StagedExtract
    fields: StagedExtract
    rejects: StagedExtract


class HelpdeskLoader(Loader[HelpdeskRun, HelpdeskRun]):
    """Fully refreshes tickets and custom fields from a run's pages, and quarantines its rejects.

    The pages are parsed once for all three tables, which are committed atomically.
    A run with no valid tickets leaves the ticket and custom field tables unchanged.
    """

    def __init__(self, sources: Sources, warehouse: str | None):
        super().__init__(sources, warehouse, TICKETS, CUSTOM_FIELDS, TICKET_QUARANTINE)
        self.tickets, self.fields, self.quarantine = self.tables

    def prepare(self, run: int) -> HelpdeskRun:
        pages = self.sources.at(run).table("ticket_pages")
        observation = Observation()
        observed_items = parse_page_items(pages).observe(
            observation, count("item_pos").alias("items")
        )
        items = materialize(observed_items, "helpdesk-items")
        jobs = [
            pages.count,
            # These extracts are already deduplicated by key, so skip the uniqueness check.
            lambda: stage_extract(
                self.tickets, extract_tickets(items), check_keys=False
            ),
            lambda: stage_extract(
                self.fields, extract_custom_fields(items), check_keys=False
            ),
            lambda: stage_extract(self.quarantine, extract_rejects(items)),
        ]
        pages_read, *extracts = run_concurrently(self.sources.spark, jobs)
        release(items)
        return HelpdeskRun(run, pages_read, observation.get["items"], *extracts)

    def apply(self, prepared: HelpdeskRun, *watermarks: Watermark) -> HelpdeskRun:
        run, pages_read, items_read, tickets, fields, rejects = prepared
        logger.info("run %d: %d pages and %d tickets read", run, pages_read, items_read)
        on_empty = "clear" if tickets.counts else "keep"
        related_loads = [
            full_refresh(self.fields, fields, on_empty),
            merge_rows(self.quarantine, rejects, replacing=[run], on_empty="clear"),
        ]
        full_refresh(self.tickets, tickets, on_empty).publish(
            *watermarks, along=related_loads
        )
        return prepared


def _load_runs(sources: Sources, warehouse: str | None) -> HelpdeskLoader:
    loader = HelpdeskLoader(sources, warehouse)
    loader.load_all(sources.runs("ticket_pages"))
    return loader


def load_helpdesk_tickets(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    run: int | None = None,
) -> DataFrame:
    """Load the helpdesk pages of one run, or of every run, and return the ticket table."""
    return _load_runs(Sources(spark, landing, run), warehouse).tickets.read()


def load_ticket_custom_fields(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    run: int | None = None,
) -> DataFrame:
    """Load the helpdesk pages of one run, or of every run, and return the custom field table."""
    return _load_runs(Sources(spark, landing, run), warehouse).fields.read()


def ticket_rejects(
    spark: SparkSession, landing: Landing, warehouse: str | None = None
) -> DataFrame:
    """Quarantine and return the invalid pages, tickets and fields of every landed run.

    The quarantine table also stores the raw text of each record so that it can be repaired.
    """
    sources = Sources(spark, landing)
    quarantine = Table(spark, resolve_warehouse(spark, warehouse), TICKET_QUARANTINE)
    rejects = extract_rejects(parse_page_items(sources.table("ticket_pages")))
    merge_rows(
        quarantine, rejects, sources.runs("ticket_pages"), on_empty="clear"
    ).publish()
    return quarantine.read().drop("raw_text")


def paged_ticket_scan(
    spark: SparkSession,
    landing: Landing,
    folder: str | None = None,
    service: PageSource | None = None,
) -> DataFrame:
    """Refetch every landed listing page by page, and report which pages are readable.

    Pages are fetched from `service`, which defaults to replaying the recorded responses, and
    written to `folder`, which must be a new directory.
    """
    recorded_pages = Sources(spark, landing).table("ticket_pages")
    return scan_pages(
        recorded_pages.select(*LISTING_KEY).distinct(),
        service or RecordedPageSource(recorded_pages),
        folder or new_scratch_path(spark, "ticket-pages"),
    )
