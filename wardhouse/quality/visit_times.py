"""Checks for misformatted and out-of-order visit timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.visits import site_visits
from wardhouse.functions.times import booking_time_text, request_time, seconds_between
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import MILESTONES


def corrected_booking_times(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return each site visit's correct booking time and the misformatted text in the visits table.

    `lead_hours` is the time from booking to appointment, and is negative for a late entry.
    """
    booked_at = col("dt_agendamento")
    lead_seconds = seconds_between(booked_at, request_time()).cast("double")
    return site_visits(Sources(spark, landing, run)).select(
        "cd_empresa",
        "cd_atendimento",
        booking_time_text(booked_at).alias("legacy_text"),
        booking_time_text(booked_at, corrected=True).alias("corrected_text"),
        request_time().alias("scheduled_at"),
        (lead_seconds / 3600).alias("lead_hours"),
    )


def _milestone_step(position: int) -> Column:
    """Build a struct pairing a milestone with the nearest preceding non-null milestone."""
    milestone = MILESTONES[position]
    preceding_cols = MILESTONES[position - 1 :: -1]
    return struct(
        lit(milestone).alias("milestone"),
        coalesce(*(when(isnotnull(c), c) for c in preceding_cols)).alias(
            "previous_milestone"
        ),
        col(milestone).alias("milestone_at"),
        coalesce(*preceding_cols).alias("previous_at"),
    )


def milestone_order_violations(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return milestones earlier than their predecessor, a sign of a clock or data entry error."""
    steps = array(*map(_milestone_step, range(1, len(MILESTONES))))
    milestone_at = col("milestone_at")
    previous_at = col("previous_at")
    return (
        Sources(spark, landing, run)
        .table("atendimentos")
        .select("source_db", "cd_atendimento", inline(steps))
        .filter(milestone_at < previous_at)
        .withColumn(
            "seconds_early", seconds_between(milestone_at, previous_at).cast("double")
        )
    )
