"""Streaming visit, ledger and ticket loads. They use the same extracts as the batch loads."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from wardhouse.defaults import HELPDESK_SOURCE
from wardhouse.extracts.helpdesk import (
    filter_valid_tickets,
    extract_rejects,
    parse_page_items,
)
from wardhouse.extracts.ledger import extract_ledger
from wardhouse.extracts.visits import (
    with_visit_labels,
    site_visits,
    join_patients,
    join_performing_doctors,
)
from wardhouse.functions.codes import decode
from wardhouse.operators.increments import prune_superseded_rows, reduce_duplicate_keys
from wardhouse.operators.merge import collapse_runs, keep_first
from wardhouse.plans.sites import replaced_sites
from wardhouse.session import run_concurrently
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import CODE, ID, columns
from wardhouse.streaming.arrivals import run_incremental_load
from wardhouse.warehouse.loads import (
    PreparedLoad,
    merge_aggregates,
    merge_rows,
    stage_extract,
)
from wardhouse.warehouse.store import Table, resolve_warehouse
from wardhouse.warehouse.tables import LEDGER, TICKET_QUARANTINE, TICKETS, VISITS

RUN_RANGE_EXPRS = ("run_no AS first_run", "run_no AS last_run")

STREAMED_LEDGER = replace(
    LEDGER,
    name="lancamentos_streamed",
    schema=columns(*LEDGER.schema, first_run=CODE, last_run=CODE),
)

# Ids that differ only in their last characters share a partition, so a page touches few partitions.
STREAMED_TICKETS = replace(
    TICKETS,
    name="chamados_streamed",
    schema=columns(*TICKETS.schema, run_no=CODE, fetch_id=ID, item_pos=CODE),
    partition_by="pmod(xxhash64(left(idchamado, length(idchamado) - 4)), 256)",
    arrives_grouped=True,
)


def stream_site_visit_loads(
    spark: SparkSession, landing: Landing, warehouse: str | None = None
) -> DataFrame:
    """Apply newly landed visit snapshots to the visits table, and return the table.

    A snapshot (all visits of one source and run) must land in full, after that run's patients and
    after the source's earlier runs. Snapshots that land together are combined into a single load,
    equivalent to applying them in run order.
    """
    sources = Sources(spark, landing)
    table = Table(spark, resolve_warehouse(spark, warehouse), VISITS)
    sites = sources.sites()
    sources, overwrite_site_ids = sources.with_sites(sites), replaced_sites(sites)

    def merge(batch_df: DataFrame) -> PreparedLoad:
        visits = VISITS.conform(join_patients(sources, batch_df), *RUN_RANGE_EXPRS)
        # For an overwritten site, only the latest non-empty run matters.
        site_id = col("cd_empresa")
        run = col("last_run")
        last_runs = dict(
            visits.filter(site_id.isin(overwrite_site_ids))
            .groupBy(site_id)
            .agg(F.max(run))
            .collect()
        )
        if last_runs:
            visits = visits.filter(run == coalesce(decode(site_id, last_runs), run))
        upsert = partial(collapse_runs, keys=VISITS.keys, update=VISITS.update)
        visits = reduce_duplicate_keys(visits, VISITS.keys, upsert)
        extract = stage_extract(
            table, visits, into=[site.warehouse_id for site in sites]
        )
        return merge_rows(table, extract, overwrite_site_ids)

    stream = site_visits(
        sources.with_table("atendimentos", sources.stream("atendimentos"))
    )
    stream = with_visit_labels(sources, join_performing_doctors(sources, stream))
    run_incremental_load(VISITS.conform(stream, "source_db", "run_no"), table, merge)
    return table.read()


def stream_ledger_upserts(
    spark: SparkSession, landing: Landing, warehouse: str | None = None
) -> DataFrame:
    """Upsert newly landed payments into the ledger table, and return the table.

    Each row tracks the first and last run it appeared in, so the result matches the batch load
    even when an older run's payments arrive late. A run's ledger entries must land before its
    payments.
    """
    sources = Sources(spark, landing)
    table = Table(spark, resolve_warehouse(spark, warehouse), STREAMED_LEDGER)
    upsert = partial(collapse_runs, keys=LEDGER.keys, update=LEDGER.update)

    def merge(batch_df: DataFrame) -> PreparedLoad:
        payments = extract_ledger(sources.with_table("pagamentos", batch_df))
        return merge_aggregates(
            table, LEDGER.conform(payments, *RUN_RANGE_EXPRS), upsert
        )

    run_incremental_load(
        sources.stream("pagamentos").filter(isnotnull("cd_lancamento")), table, merge
    )
    return table.read()


def _latest_ticket_versions(tickets: DataFrame) -> DataFrame:
    order_by = [-col("run_no"), "fetch_id", "item_pos"]
    tickets = prune_superseded_rows(
        tickets, TICKETS.keys, order_by, ["run_no", "fetch_id"], "item_pos"
    )
    return reduce_duplicate_keys(
        tickets, TICKETS.keys, lambda df: keep_first(df, TICKETS.keys, order_by)
    )


def stream_ticket_pages(
    spark: SparkSession, landing: Landing, warehouse: str | None = None
) -> DataFrame:
    """Parse newly landed helpdesk pages, and return the current version of every ticket ever seen.

    The current version is the first occurrence in the latest run that has the ticket. Invalid
    records go to the quarantine table without failing the stream. Tickets are never deleted, so
    pages from incomplete listings are processed too.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    table = Table(spark, warehouse, STREAMED_TICKETS)
    quarantine = Table(spark, warehouse, TICKET_QUARANTINE)

    def merge(batch_df: DataFrame) -> PreparedLoad:
        ticket_load, _ = run_concurrently(
            spark,
            [
                lambda: merge_aggregates(
                    table, filter_valid_tickets(batch_df), _latest_ticket_versions
                ),
                lambda: merge_aggregates(
                    quarantine, extract_rejects(batch_df), DataFrame.distinct
                ).publish(),
            ],
        )
        return ticket_load

    pages = Sources(spark, landing, tolerated=(HELPDESK_SOURCE,)).stream("ticket_pages")
    run_incremental_load(parse_page_items(pages), table, merge)
    return table.read().drop("item_pos")
