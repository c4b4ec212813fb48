"""Historical field values from the change log, unaffected by duplicate rows or arrival order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from wardhouse.defaults import PREVIOUS_RUN_TIME
from wardhouse.extracts.change_log import filter_log_events
from wardhouse.functions.times import timestamp_ntz_literal
from wardhouse.operators.ordered import (
    count_before,
    lead_value,
    with_window_measures,
    lag_value,
)
from wardhouse.sources import Landing, Sources


def logged_values_as_of(
    spark: SparkSession, landing: Landing, as_of: datetime = PREVIOUS_RUN_TIME
) -> DataFrame:
    """Return the point-in-time value and change count of each logged field of each record.

    Timestamp ties resolve to the greatest value. A null value means the field was cleared.
    """
    field_key = ["ds_table", "cd_key", "ds_field"]
    return (
        Sources(spark, landing)
        .table("audit_log")
        .filter(col("dt_log") <= timestamp_ntz_literal(as_of))
        .dropna(subset=field_key)
        .groupBy(*field_key, "dt_log")
        .agg(F.max("ds_after").alias("ds_after"))
        .groupBy(*field_key)
        .agg(
            F.max("dt_log").alias("changed_at"),
            max_by("ds_after", "dt_log").alias("ds_after"),
            count("*").alias("change_times"),
        )
    )


def visit_status_history(spark: SparkSession, landing: Landing) -> DataFrame:
    """Return the status periods of each teleradiology visit. The last period is open-ended."""
    is_status = (col("ds_table") == "atendimentos") & (col("ds_field") == "ds_status")
    visit_key = ["cd_atendimento"]
    order_by = ["valid_from"]
    statuses = (
        filter_log_events(
            Sources(spark, landing).table("audit_log"), is_status, "cd_atendimento"
        )
        .groupBy("cd_atendimento", col("dt_log").alias("valid_from"))
        .agg(F.max("ds_after").alias("status_code"))
    )
    # Wrap in a struct to distinguish a cleared status from the null lag of a visit's first row.
    status = struct("status_code")
    changes = with_window_measures(
        statuses, visit_key, order_by, before=lag_value(status)
    )
    changes = changes.filter(~status.eqNullSafe(col("before"))).drop("before")
    return with_window_measures(
        changes,
        visit_key,
        order_by,
        earlier=count_before(),
        valid_to=lead_value(col("valid_from")),
    ).select(
        "cd_atendimento",
        (col("earlier") + 1).alias("period_no"),
        "status_code",
        "valid_from",
        "valid_to",
    )
