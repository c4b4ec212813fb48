"""Visit reports: status distribution, stage durations, site occupancy and room utilization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.visits import site_visits
from wardhouse.functions.codes import visit_status_label
from wardhouse.functions.times import (
    elapsed_minutes,
    month_index,
    month_start,
    seconds_between,
)
from wardhouse.operators.ordered import (
    lead_value,
    max_before,
    with_window_measures,
    sum_before,
)
from wardhouse.operators.quantiles import quantile, ranked_values, value_count
from wardhouse.sources import Landing, Sources

# Start and end timestamp columns for each stage of a visit.
STAGES = {
    "reception": ("dt_hora_entrada", "dt_hora_ficha"),
    "wait": ("dt_hora_ficha", "dt_hora_sala01"),
    "preparation": ("dt_hora_sala00", "dt_hora_sala10"),
    "exam": ("dt_hora_sala01", "dt_hora_sala02"),
    "stay": ("dt_hora_entrada", "dt_hora_saida"),
}


def monthly_site_visits(sources: Sources) -> DataFrame:
    """Return site visits with a non-null date, adding a `month_start` column."""
    dated_visits = site_visits(sources).filter(isnotnull("dt_data"))
    return dated_visits.withColumn("month_start", month_start(col("dt_data")))


def visit_status_mix(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Count visits per site, month and status, with status share and month-over-month change."""
    site_month_window = Window.partitionBy("cd_empresa", "month_start")
    prev_month_window = (
        Window.partitionBy("cd_empresa", "ds_status")
        .orderBy(month_index(col("month_start")))
        .rangeBetween(-1, -1)
    )
    visits = col("visits")
    return (
        monthly_site_visits(Sources(spark, landing, run))
        .withColumn("ds_status", visit_status_label(col("ds_status")))
        .groupBy("cd_empresa", "month_start", "ds_status")
        .agg(count("*").alias("visits"))
        .withColumns(
            {
                "share": visits / F.sum(visits).over(site_month_window),
                "monthly_change": visits
                - coalesce(F.sum(visits).over(prev_month_window), lit(0)),
            }
        )
    )


def visit_stage_durations(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Compute the mean, exact median and p90 duration in minutes per site, month and stage."""
    group_cols = ["cd_empresa", "month_start", "stage"]
    minutes = (
        elapsed_minutes(*map(col, cols)).alias(stage) for stage, cols in STAGES.items()
    )
    durations = (
        monthly_site_visits(Sources(spark, landing, run))
        .select("cd_empresa", "month_start", *minutes)
        .unpivot(["cd_empresa", "month_start"], list(STAGES), "stage", "minutes")
        .filter(isnotnull("minutes"))
    )
    return (
        ranked_values(
            durations, group_cols, col("minutes"), F.sum("minutes").alias("total")
        )
        .groupBy(*group_cols)
        .agg(
            value_count().alias("visits"),
            (F.sum("total") / value_count()).alias("mean_minutes"),
            quantile(0.5).alias("median_minutes"),
            quantile(0.9).alias("p90_minutes"),
        )
    )


def site_peak_occupancy(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return peak concurrent visits per site and day, and the time the peak was first reached.

    Occupancy is a running sum of arrivals (+1) and departures (-1), so visits may span days.
    """
    arrival = col("dt_hora_entrada")
    departure = col("dt_hora_saida")
    events = stack(lit(2), arrival, lit(1), departure, lit(-1)).alias("instant", "step")
    deltas = (
        site_visits(Sources(spark, landing, run))
        .filter(departure > arrival)
        .select("cd_empresa", events)
        .groupBy("cd_empresa", "instant")
        .agg(count_if(col("step") > 0).alias("arrivals"), F.sum("step").alias("change"))
    )
    occupancy = col("before") + col("change")
    return (
        with_window_measures(
            deltas, ["cd_empresa"], ["instant"], before=sum_before(col("change"))
        )
        .filter(col("arrivals") > 0)
        .groupBy("cd_empresa", col("instant").cast("date").alias("arrival_date"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.max(occupancy).alias("peak_present"),
            min_by("instant", struct(-occupancy, "instant")).alias("peak_at"),
        )
    )


def room_busy_time(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return busy time (with overlaps merged) and the overlapping exam count per room and day.

    Each exam is attributed entirely to its start date. Sorted by start time, an exam overlaps if
    an earlier one has not ended or the next starts before it ends, which avoids a self-join.
    """
    group_cols = ["source_db", "cd_sala", "exam_date"]
    start = col("start")
    end = col("end")
    max_prior_end = col("taken_until")
    intervals = (
        Sources(spark, landing, run)
        .table("atendimentos")
        .selectExpr(
            "source_db", "cd_sala", "dt_hora_sala01 AS start", "dt_hora_sala02 AS `end`"
        )
        .filter(isnotnull("cd_sala") & (end > start))
        .groupBy("source_db", "cd_sala", "start")
        .agg(
            count("*").alias("visits"),
            F.sum(seconds_between(start, end)).alias("seconds"),
            F.max(end).alias("end"),
        )
        .withColumn("exam_date", start.cast("date"))
    )
    windowed_intervals = with_window_measures(
        intervals,
        group_cols,
        ["start"],
        taken_until=max_before(end),
        next_start=lead_value(start),
    )
    added_seconds = seconds_between(
        greatest(start, max_prior_end), greatest(end, max_prior_end)
    )
    has_overlap = (
        (col("visits") > 1) | (max_prior_end > start) | (col("next_start") < end)
    )
    return windowed_intervals.groupBy(*group_cols).agg(
        F.sum("visits").alias("visits"),
        (F.sum("seconds").cast("double") / 60).alias("total_minutes"),
        (F.sum(added_seconds).cast("double") / 60).alias("busy_minutes"),
        count_if(max_prior_end.isNull() | (start > max_prior_end)).alias("busy_spans"),
        F.sum(when(has_overlap, col("visits")).otherwise(0)).alias(
            "overlapping_visits"
        ),
    )
