"""How many rows the extracts deliver, and where two of them disagree."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from wardhouse.defaults import CURRENT_RUN, PRODUCTION_END, PRODUCTION_START
from wardhouse.extracts.exams import (
    STOCK_KEY,
    filter_billable,
    get_billable_exams,
    join_visits,
)
from wardhouse.extracts.ledger import booked_payments
from wardhouse.extracts.patients import extract_patients
from wardhouse.extracts.teleradiology import reported_exams
from wardhouse.extracts.vaccinations import get_administered_doses
from wardhouse.extracts.visits import (
    get_complete_visits,
    site_visits,
    with_presence_flags,
)
from wardhouse.functions.amounts import billed_amount
from wardhouse.functions.times import month_start
from wardhouse.operators.merge import union_all
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import VISIT_KEY
from wardhouse.warehouse import tables
from wardhouse.warehouse.store import TableSpec


def extract_row_counts(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """The rows that each relational extract will deliver, per site where the table has sites.

    `source_rows` counts an exam once per stock row or signing, as a plain join would. Its gap to
    `extract_rows` is the detail that the warehouse collapses.
    """
    sources = Sources(spark, landing, run)
    site = col("cd_empresa")
    no_site = lit(None).cast("bigint")
    once = lit(1)
    per_child = coalesce("count", lit(1))

    def tally(
        spec: TableSpec, rows: DataFrame, group: Column, weight: Column
    ) -> DataFrame:
        return rows.groupBy(
            lit(spec.name).alias("target"), group.alias("cd_empresa")
        ).agg(F.sum(weight).alias("source_rows"), count("*").alias("extract_rows"))

    stock = sources.table("estoques_controle").groupBy(*STOCK_KEY).count()
    signed = sources.table("laudos_assinados")
    signings = signed.groupBy(col("cd_laudo").alias("cd_exame")).count()
    exams = get_billable_exams(sources).join(stock, STOCK_KEY, "left")
    production = reported_exams(sources, start, end).join(signings, "cd_exame", "left")
    return union_all(
        [
            tally(tables.VISITS, get_complete_visits(sources), site, once),
            tally(tables.EXAMS, exams, site, per_child),
            tally(tables.PATIENTS, extract_patients(sources), site, once),
            tally(tables.VACCINATIONS, get_administered_doses(sources), no_site, once),
            tally(tables.LEDGER, booked_payments(sources), no_site, once),
            tally(tables.TELERADIOLOGY, production, no_site, per_child),
        ]
    )


def find_incomplete_visits(sources: Sources) -> DataFrame:
    """The site visits that the visits table leaves out, with the `reason`."""
    visits = with_presence_flags(sources, site_visits(sources))
    no_doctor = isnull("has_doctor")
    no_patient = isnull("has_patient")
    reason = (
        when(~no_patient, "no_doctor").when(~no_doctor, "no_patient").otherwise("both")
    )
    return visits.filter(no_doctor | no_patient).withColumn("reason", reason)


def exams_without_loaded_visit(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Exams that reach the warehouse while their visit does not, for want of doctor or patient.

    Their revenue vanishes from any report that joins exams to visits.
    """
    sources = Sources(spark, landing, run)
    left_out = find_incomplete_visits(sources).select(
        *VISIT_KEY, "cd_empresa", "dt_data", "reason"
    )
    return filter_billable(
        sources, join_visits(sources.registered("exames"), left_out)
    ).select(
        "cd_empresa",
        "cd_exame",
        "cd_atendimento",
        "dt_data",
        "reason",
        billed_amount().alias("billed"),
    )


def teleradiology_site_reconciliation(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Each site's monthly exams beside the exams that teleradiology reported for it.

    Clients outside the group share the rows with a null site.
    """
    sources = Sources(spark, landing, run)
    site_month = ["cd_empresa", month_start(col("dt_data")).alias("month_start")]
    done = get_billable_exams(sources, "dt_data").filter(
        col("dt_data").between(start, end)
    )
    reported = reported_exams(sources, start, end)
    return (
        done.select(*site_month, lit(False).alias("remote"))
        .unionByName(reported.select(*site_month, lit(True).alias("remote")))
        .groupBy("cd_empresa", "month_start")
        .agg(
            count_if(~col("remote")).alias("site_exams"),
            count_if("remote").alias("tele_exams"),
        )
        .withColumns(
            {
                "difference": col("site_exams") - col("tele_exams"),
                "tele_share": try_divide("tele_exams", "site_exams"),
            }
        )
    )
