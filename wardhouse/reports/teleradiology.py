"""Teleradiology reports: turnaround time, backlog, radiologist production and peer review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    lit,
    stack,
    try_divide,
    when,
    xxhash64,
    year,
)

from wardhouse.defaults import CURRENT_RUN, PRODUCTION_END, PRODUCTION_START
from wardhouse.extracts.teleradiology import (
    reported_exams,
    with_modality,
    with_report_times,
)
from wardhouse.functions.times import elapsed_minutes, month_start
from wardhouse.operators.backlog import daily_backlog
from wardhouse.operators.joins import inner_join_dimensions
from wardhouse.operators.ordered import count_before, group_size, with_window_measures
from wardhouse.operators.quantiles import quantile, ranked_values, value_count
from wardhouse.sources import Landing, Sources

MINUTES_PER_DAY = 24 * 60

# Maps each audit score to the output column that counts it.
VERDICT_COLUMNS = {
    1: "agreed",
    2: "format_fixes",
    3: "partial_errors",
    4: "complete_errors",
}


def report_turnaround(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Compute exact turnaround quantiles per client, modality and month.

    Turnaround is the number of minutes from request to first signature. Exams with missing or
    out-of-order timestamps count towards `exams` but not `measured`.
    """
    sources = Sources(spark, landing, run)
    group_cols = ["empresa", "modalidade", "month_start"]
    exams = with_modality(
        sources, with_report_times(sources, reported_exams(sources, start, end))
    )
    requested_at = col("dthora_pedido_cliente")
    integration_minutes = elapsed_minutes(requested_at, col("dthora_integracao_tele"))
    is_on_time = col("value") <= MINUTES_PER_DAY
    return (
        ranked_values(
            exams.withColumn("month_start", month_start(col("dt_data"))),
            group_cols,
            elapsed_minutes(requested_at, col("dt_primeira_assinatura")),
            count("*").alias("exams"),
            count(integration_minutes).alias("integrated"),
            F.sum(integration_minutes).alias("integration_minutes"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("exams").alias("exams"),
            value_count().alias("measured"),
            F.sum(when(is_on_time, col("exams")).otherwise(0)).alias("within_24h"),
            quantile(0.5).alias("median_minutes"),
            quantile(0.9).alias("p90_minutes"),
            try_divide(F.sum("integration_minutes"), F.sum("integrated")).alias(
                "mean_integration_minutes"
            ),
        )
    )


def report_backlog_daily(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Count exams awaiting a first signature for each modality and day in the period."""
    sources = Sources(spark, landing, run)
    exams = with_modality(
        sources, with_report_times(sources, reported_exams(sources, start, end))
    )
    signed_on = col("dt_primeira_assinatura").cast("date")
    return daily_backlog(exams, ["modalidade"], col("dt_data"), signed_on, start, end)


def _signed_exams(sources: Sources, start: date, end: date) -> DataFrame:
    return reported_exams(sources, start, end).filter(isnotnull("dt_assinado"))


def radiologist_production(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Count reports performed and reviewed per doctor, signing month and modality.

    These counts determine doctors' pay.
    """
    sources = Sources(spark, landing, run)
    roles = stack(lit(2), "performer", lit(True), "cd_revisor", lit(False))
    is_performer = col("performs")
    exam_roles = (
        with_modality(sources, _signed_exams(sources, start, end))
        .withColumnRenamed("cd_medico", "performer")
        .select("*", roles.alias("cd_medico", "performs"))
    )
    return (
        inner_join_dimensions(
            exam_roles, sources.doctors("cd_medico", ds_medico="ds_medico")
        )
        .groupBy(
            "cd_medico",
            "ds_medico",
            month_start(col("dt_assinado")).alias("month_start"),
            "modalidade",
        )
        .agg(
            count_if(is_performer).alias("performed"),
            count_if(~is_performer).alias("reviewed"),
            count_if(is_performer & equal_null("performer", "cd_revisor")).alias(
                "self_reviewed"
            ),
            count_distinct(col("dt_assinado").cast("date")).alias("signing_days"),
        )
    )


def peer_review_scores(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Return audit coverage, verdicts and own vs. peer error rate per reporting doctor and year."""
    score = col("nr_score")
    audited = col("audited")
    errors = col("partial_errors") + col("complete_errors")
    year_window = Window.partitionBy("exam_year")
    return (
        reported_exams(Sources(spark, landing, run), start, end)
        .groupBy(
            "cd_medico",
            col("medico_executante").alias("ds_medico"),
            year("dt_data").alias("exam_year"),
        )
        .agg(
            count("*").alias("exams"),
            count_if(score.isin(*VERDICT_COLUMNS)).alias("audited"),
            *(
                count_if(score == code).alias(name)
                for code, name in VERDICT_COLUMNS.items()
            ),
        )
        .withColumns(
            {
                "coverage": audited / col("exams"),
                "error_rate": try_divide(errors, audited),
                "peer_error_rate": try_divide(
                    F.sum(errors).over(year_window) - errors,
                    F.sum(audited).over(year_window) - audited,
                ),
            }
        )
    )


def peer_review_sample(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    one_in: int = 20,
    seed: int = 1,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Sample 1 / `one_in` of the signed reports, stratified by doctor and month.

    Each stratum contributes at least one report. Exams are selected in order of a seeded hash of
    their id, so the sample is reproducible regardless of partitioning or row order.
    """
    stratum_cols = ["cd_medico", "month_start"]
    population = _signed_exams(Sources(spark, landing, run), start, end).select(
        "cd_exame",
        "cd_medico",
        month_start(col("dt_data")).alias("month_start"),
        xxhash64(lit(seed), "cd_exame").alias("lot"),
    )
    return (
        with_window_measures(
            population,
            stratum_cols,
            ["lot", "cd_exame"],
            drawn=count_before(),
            stratum_size=group_size(),
        )
        .filter(col("drawn") * one_in < col("stratum_size"))
        .select("cd_exame", *stratum_cols, "stratum_size")
    )
