"""Load, export and paginate the payment ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.defaults import CURRENT_RUN, LEDGER_SOURCE
from wardhouse.extracts.ledger import extract_ledger, payment_ledger
from wardhouse.operators.paging import with_row_number, page_count, paginate
from wardhouse.plans.loader import TableLoader
from wardhouse.scratch import new_scratch_path
from wardhouse.sources import Landing, Sources
from wardhouse.warehouse.tables import LEDGER

LEDGER_ORDER = ("cd_lancamento", "cd_pagamento")
PAGE_ROWS = 500


def build_ledger_loader(sources: Sources, warehouse: str | None) -> TableLoader:
    """Build a loader that upserts payments, updating only the account and amount on a match."""
    return TableLoader(sources.of(LEDGER_SOURCE), warehouse, LEDGER, extract_ledger)


def load_payment_ledger(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    run: int | None = None,
) -> DataFrame:
    """Load one run, or every landed run, into the ledger, and return the table.

    Rows are never deleted, so a payment that moves to another entry appears under both.
    """
    sources = Sources(spark, landing, run)
    loader = build_ledger_loader(sources, warehouse)
    loader.load_all(sources.runs("pagamentos"))
    return loader.table.read()


def sorted_ledger_export(
    spark: SparkSession,
    landing: Landing,
    folder: str | None = None,
    run: int = CURRENT_RUN,
    page_size: int = PAGE_ROWS,
) -> DataFrame:
    """Export a run's ledger with row and page numbers to a new directory, and return the export.

    Reading the files in filename order yields rows sorted by ledger entry.
    """
    folder = folder or new_scratch_path(spark, "ledger-export")
    export_df = with_row_number(
        payment_ledger(spark, landing, run), LEDGER_ORDER
    ).select(
        "row_no",
        page_count(col("row_no"), page_size).alias("page_no"),
        *LEDGER.schema.names
    )
    export_df.write.parquet(folder)
    return spark.read.schema(export_df.schema).parquet(folder)


def ledger_slice(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    limit: int = PAGE_ROWS,
    offset: int = 100,
) -> DataFrame:
    """Return a page of a run's ledger in entry order. Consecutive pages have no gaps or overlap."""
    return paginate(payment_ledger(spark, landing, run), LEDGER_ORDER, limit, offset)
