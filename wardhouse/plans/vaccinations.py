"""Load the vaccinations table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import VACCINATION_COMPANY, VACCINATION_SOURCE
from wardhouse.extracts.vaccinations import extract_vaccinations
from wardhouse.plans.loader import TableLoader
from wardhouse.sources import Landing, Sources
from wardhouse.warehouse.loads import full_refresh
from wardhouse.warehouse.tables import VACCINATIONS


def build_vaccination_loader(
    sources: Sources, warehouse: str | None, company: int = VACCINATION_COMPANY
) -> TableLoader:
    """Build a full-refresh loader for vaccine doses. An empty run leaves the table unchanged."""
    extract_fn = partial(extract_vaccinations, company=company)
    return TableLoader(sources, warehouse, VACCINATIONS, extract_fn, full_refresh)


def load_vaccinations(
    spark: SparkSession,
    landing: Landing,
    warehouse: str | None = None,
    run: int | None = None,
    company: int = VACCINATION_COMPANY,
) -> DataFrame:
    """Load one run, or every landed run, into the vaccinations table, and return the table.

    The table has no primary key, so two identical doses in one visit are stored as two rows.
    """
    sources = Sources(spark, landing, run)
    loader = build_vaccination_loader(sources, warehouse, company)
    loader.load_all(sources.of(VACCINATION_SOURCE).runs("atendimentos"))
    return loader.table.read()
