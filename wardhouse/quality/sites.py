"""Site load checks for excluded visits, stale rows and potential data loss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    try_divide,
    when,
)

from wardhouse.defaults import CURRENT_RUN, PREVIOUS_RUN
from wardhouse.extracts.visits import (
    get_complete_visits,
    visit_facts,
    with_presence_flags,
)
from wardhouse.functions.times import month_start
from wardhouse.operators.joins import Dimension, left_join_dimensions
from wardhouse.operators.merge import detect_drift, upsert_columns
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.sources import Landing, Sources
from wardhouse.warehouse.store import Table
from wardhouse.warehouse.tables import VISITS


def visit_load_funnel(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Count all source visits per company and outcome: `loaded`, or the first exclusion reason.

    A high `unregistered` count usually means a new clinic is missing from the site registry.
    """
    sources = Sources(spark, landing, run)
    registry = sources.table("site_registry").selectExpr(
        "source_db", "source_id AS company", "true AS is_site"
    )
    visits = left_join_dimensions(
        with_presence_flags(sources, sources.table("atendimentos")),
        sources.lookup("salas", "cd_sala", parent="company").flagged("has_room"),
        sources.lookup("empresas", "company").flagged("has_company"),
        Dimension(registry.distinct(), ["source_db", "company"]),
    )
    outcome = (
        when(isnull("has_room"), "no_room")
        .when(isnull("has_company"), "no_company")
        .when(isnull("is_site"), "unregistered")
        .when(isnull("has_doctor"), "no_doctor")
        .when(isnull("has_patient"), "no_patient")
        .otherwise("loaded")
    )
    return visits.groupBy("source_db", "company", outcome.alias("outcome")).agg(
        count("*").alias("visits"), F.max("dt_data").alias("latest_visit")
    )


def extract_shrinkage(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    previous_run: int = PREVIOUS_RUN,
) -> DataFrame:
    """Return the months in which a site's visit extract has fewer rows than in the previous run.

    The load only guards against overwriting a site with an empty extract. Run this before a refresh
    to detect a truncated or purged source. `site_lost_share` covers all of the site's months.
    """
    visits = get_complete_visits(Sources(spark, landing)).filter(
        col("run_no").isin(previous_run, run)
    )
    site_window = Window.partitionBy("cd_empresa")
    lost_share = try_divide(
        F.sum("lost").over(site_window), F.sum("previous_visits").over(site_window)
    )
    return (
        visits.groupBy("cd_empresa", month_start(col("dt_data")).alias("month_start"))
        .agg(
            count_if(col("run_no") == previous_run).alias("previous_visits"),
            count_if(col("run_no") == run).alias("current_visits"),
        )
        .withColumn("lost", expr("greatest(previous_visits - current_visits, 0)"))
        .withColumn("site_lost_share", lost_share)
        .filter(col("lost") > 0)
    )


def _simulate_visit_loads(
    previous_df: DataFrame, current_df: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the visits table that would result from two consecutive loads."""
    overwrite_sites = registry.filter("clear_first").selectExpr(
        "warehouse_id AS cd_empresa"
    )
    # Safe to broadcast: at most one row per registered site.
    replaced_sites = broadcast(
        current_df.select("cd_empresa").distinct().join(overwrite_sites, "cd_empresa")
    )
    retained_df = previous_df.join(replaced_sites, "cd_empresa", "left_anti")
    return upsert_columns(retained_df, current_df, VISITS.keys, VISITS.update)


def warehouse_visit_drift(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    warehouse: str | None = None,
    previous_run: int = PREVIOUS_RUN,
) -> DataFrame:
    """Return stored visits that were changed (`stale`) or deleted (`gone`) at the source.

    At sites loaded by upsert, a visit keeps the status it had when first loaded, so cancellations
    are not propagated. Without a `warehouse`, check the simulated result of loading
    `previous_run` and then `run`.
    """
    current_df = visit_facts(spark, landing, run)
    if warehouse is None:
        current_df = materialize_if_large(current_df, "visits")
        registry = Sources(spark, landing).table("site_registry")
        stored_df = _simulate_visit_loads(
            visit_facts(spark, landing, previous_run), current_df, registry
        )
    else:
        stored_df = Table(spark, warehouse, VISITS).read()
    return detect_drift(stored_df, current_df, VISITS.keys).selectExpr(
        "cd_empresa",
        "cd_atendimento",
        "drift",
        "stale_columns",
        "old.ds_status AS stored_status",
        "new.ds_status AS current_status",
    )
