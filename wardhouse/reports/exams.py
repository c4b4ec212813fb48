"""Exam reports: revenue, top requesting doctors, price outliers and procedure co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    row_number,
    when,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.exams import get_billable_exams, with_requester
from wardhouse.functions.amounts import billed_amount, total_amount
from wardhouse.operators.baskets import co_occurrence
from wardhouse.operators.joins import join_parent, inner_join_dimensions
from wardhouse.operators.quantiles import lower_median, ranked_values, value_count
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import EXAM_AMOUNTS


def exam_revenue_rollup(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Aggregate exams and amounts by site, insurer and modality, with subtotals and a grand total.

    `detail_level` is the number of grouping columns and distinguishes a subtotal from a null label.
    Subtotals are rolled up from the finest-grain aggregates rather than from individual exams.
    """
    rollup_cols = ["cd_empresa", "ds_convenio", "ds_modalidade"]
    amount_aggs = [total_amount(col(name)).alias(name) for name in EXAM_AMOUNTS]
    detail_level = len(rollup_cols) - bit_count(grouping_id())
    return (
        get_billable_exams(Sources(spark, landing, run))
        .groupBy(*rollup_cols)
        .agg(count("*").alias("exams"), *amount_aggs)
        .rollup(*rollup_cols)
        .agg(
            detail_level.alias("detail_level"),
            F.sum("exams").alias("exams"),
            *amount_aggs
        )
        .filter(col("exams") > 0)
        .select("detail_level", *rollup_cols, "exams", *EXAM_AMOUNTS)
    )


def top_requesting_doctors(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN, top_n: int = 10
) -> DataFrame:
    """Return each site's top requesting doctors by revenue, identified by licence number (CRM)."""
    sources = Sources(spark, landing, run)
    crm_col = "ds_crm_solicitante"
    site_window = Window.partitionBy("cd_empresa")
    rank_window = site_window.orderBy(desc("billed"), desc("exams"), crm_col)
    return (
        with_requester(sources, get_billable_exams(sources))
        .groupBy("cd_empresa", crm_col, "ds_solicitante")
        .agg(count("*").alias("exams"), total_amount(billed_amount()).alias("billed"))
        # min() on the name requires a sort, so run it after the exams have been hash-aggregated.
        .groupBy("cd_empresa", crm_col)
        .agg(
            F.min("ds_solicitante").alias("ds_solicitante"),
            F.sum("exams").alias("exams"),
            total_amount(col("billed")).alias("billed"),
        )
        .withColumn("exam_share", col("exams") / F.sum("exams").over(site_window))
        .filter(isnotnull(crm_col))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            "cd_empresa",
            "rank_no",
            crm_col,
            "ds_solicitante",
            "exams",
            "billed",
            "exam_share",
        )
    )


def exam_price_outliers(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    factor: int = 3,
    min_peers: int = 3,
) -> DataFrame:
    """Return exams billed more than `factor` times above or below their procedure's median."""
    procedure_key = ["source_db", "cd_procedimento"]
    billed = col("billed")
    median = col("median_billed")
    exams = (
        Sources(spark, landing, run)
        .table("exames")
        .filter(isnotnull("cd_procedimento"))
        .withColumn("billed", billed_amount())
        .select("source_db", "cd_exame", "cd_procedimento", "cd_plano", "billed")
    )
    median_prices = (
        ranked_values(exams, procedure_key, billed)
        .groupBy(*procedure_key)
        .agg(lower_median().alias("median_billed"), value_count().alias("peers"))
        .filter((col("peers") >= min_peers) & (median > 0))
    )
    direction = when(billed > median * factor, "high").when(
        billed * factor < median, "low"
    )
    return (
        join_parent(
            exams,
            materialize_if_large(median_prices, "prices"),
            procedure_key,
            spread_by=["cd_exame"],
        )
        .select(*exams.columns, "median_billed", "peers", direction.alias("direction"))
        .filter(isnotnull("direction"))
    )


def procedures_ordered_together(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN, min_visits: int = 2
) -> DataFrame:
    """Return pairs of procedures that co-occur in a visit, matched by label across sources.

    `lift` is the ratio of observed co-occurrence to that expected if they were independent.
    """
    sources = Sources(spark, landing, run)
    exams = inner_join_dimensions(
        sources.table("exames"),
        sources.lookup("procedimentos", "cd_procedimento", "procedure"),
    ).filter(isnotnull("cd_atendimento") & isnotnull("procedure"))
    lift = (col("together") / col("count_a")) * (col("baskets") / col("count_b"))
    return (
        co_occurrence(exams, ["source_db", "cd_atendimento"], "procedure")
        .filter(col("together") >= min_visits)
        .select(
            col("a").alias("procedure_a"),
            col("b").alias("procedure_b"),
            col("together").alias("visits_together"),
            col("count_a").alias("visits_a"),
            col("count_b").alias("visits_b"),
            lift.alias("lift"),
        )
    )
