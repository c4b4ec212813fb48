"""Integration and signature events that the production table collapses to one row per exam."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, zeroifnull

from wardhouse.defaults import (
    CURRENT_RUN,
    PRODUCTION_END,
    PRODUCTION_START,
    TELERADIOLOGY_SOURCE,
)
from wardhouse.extracts.change_log import (
    ORDER_BY_LOG_TIME,
    ORDER_BY_LOGGED_VALUE,
    get_exam_requests,
    is_integration,
    is_signature,
    filter_log_events,
)
from wardhouse.extracts.teleradiology import reported_exams
from wardhouse.functions.times import minutes_between
from wardhouse.operators.events import first_event_after
from wardhouse.operators.joins import join_children, join_parent
from wardhouse.operators.ordered import (
    count_before,
    group_size,
    with_window_measures,
    lag_value,
)
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.sources import Landing, Sources


def visit_integration_times(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return each exam's first teleradiology integration time, by visit id and by exam id.

    The log records the visit's insert, but the production table looks it up by exam id. That is
    correct only when the two ids happen to be equal; `differs` flags mismatched results.
    """
    sources = Sources(spark, landing, run).of(TELERADIOLOGY_SOURCE)
    inserts = (
        filter_log_events(sources.table("audit_log"), is_integration(), "id")
        .select("id", "dt_log")
        .distinct()
        .groupBy("id")
        .agg(F.min("dt_log").alias("first"), count("*").alias("times"))
    )
    inserts = materialize_if_large(inserts, "inserts")
    by_visit = inserts.toDF("cd_atendimento", "by_visit_id", "visit_inserts")
    by_exam = inserts.selectExpr("id AS cd_exame", "first AS by_exam_id")
    exams = sources.table("exames")
    return (
        join_parent(exams, by_visit, ["cd_atendimento"], "left", spread_by=["cd_exame"])
        .join(by_exam, "cd_exame", "left")
        .select(
            "cd_exame",
            "cd_atendimento",
            "by_visit_id",
            "by_exam_id",
            zeroifnull("visit_inserts").alias("visit_inserts"),
            (~equal_null("by_visit_id", "by_exam_id")).alias("differs"),
        )
    )


def first_signature_as_of(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Compare the first signature logged after each request with the production table's choice.

    That table selects the smallest logged value. `differs` flags rows where it was logged later.
    """
    sources = Sources(spark, landing, run)
    requests = materialize_if_large(get_exam_requests(sources), "requests")
    signatures = first_event_after(
        filter_log_events(sources.table("audit_log"), is_signature(), "cd_exame"),
        requests,
        key="cd_exame",
        time="dt_log",
        after="requested_at",
        by_time=ORDER_BY_LOG_TIME,
        by_value=ORDER_BY_LOGGED_VALUE,
    )
    return requests.join(signatures, "cd_exame", "left").select(
        "cd_exame",
        "requested_at",
        col("by_time.dt_log").alias("first_logged_at"),
        col("by_time.ds_after").alias("first_logged_value"),
        col("by_value.dt_log").alias("by_value_at"),
        (~equal_null("by_value.dt_log", "by_time.dt_log")).alias("differs"),
    )


def report_signature_versions(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Number each reported exam's distinct signatures by time. An unsigned exam gets one row."""
    sources = Sources(spark, landing, run)
    exams = reported_exams(sources, start, end).selectExpr(
        "cd_exame", "nr_controle AS protocolo", "medico_executante"
    )
    signatures = sources.table("laudos_assinados").selectExpr(
        "cd_laudo AS cd_exame", "dt_assinado"
    )
    signed_at = col("dt_assinado")
    signatures = materialize_if_large(signatures.distinct(), "signings")
    versions = join_children(
        materialize_if_large(exams, "exams"), signatures, ["cd_exame"]
    )
    return with_window_measures(
        versions.withColumn("is_undated", signed_at.isNull()),
        ["cd_exame"],
        ["is_undated", "dt_assinado"],
        earlier=count_before(),
        versions=group_size(),
        previous_at=lag_value(signed_at),
    ).select(
        "cd_exame",
        (col("earlier") + 1).cast("int").alias("version_no"),
        col("versions").cast("int"),
        "dt_assinado",
        minutes_between(col("previous_at"), signed_at).alias("minutes_since_previous"),
        "protocolo",
        "medico_executante",
    )
