"""Detect anomalies in each site's daily volumes, using only earlier days as the baseline.

Expected visits come from the site's recent level and weekday seasonality, expected exams from the
day's visits, and expected billing from its exams. Missing data is therefore attributed to the table
where it originates. All windows run over one row per site and day, so the date range bounds them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    date_sub,
    exp,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    log,
    sequence,
    signum,
    sqrt,
    try_divide,
    weekday,
    when,
)

from wardhouse.defaults import CURRENT_RUN, RUN_DATES
from wardhouse.extracts.visits import site_visits
from wardhouse.functions.amounts import billed_amount, total_amount
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import VISIT_KEY

BASELINE_DAYS = 91
SEASONALITY_WEEKS = 52

# Minimum days of history before a site is scored.
WARM_UP_DAYS = 28

# Pseudo-count that smooths the weekday factors, spread uniformly over the week.
PRIOR_VISITS = 14.0

# A site is considered closed after more than this many consecutive days without visits.
CLOSED_AFTER_DAYS = 364

MEASURES = ("visits", "exams", "billed")


def _site_day_window() -> WindowSpec:
    return Window.partitionBy("cd_empresa").orderBy("dt_data")


def _trailing_agg(aggregate: Column, days: int = BASELINE_DAYS) -> Column:
    return aggregate.over(_site_day_window().rowsBetween(-days, -1))


def site_volumes(sources: Sources) -> DataFrame:
    """Return one row of `MEASURES` for each visit to a registered site."""
    visit_totals = (
        sources.registered("exames")
        .groupBy(*VISIT_KEY)
        .agg(F.count("*").alias("exams"), F.sum(billed_amount()).alias("billed"))
    )
    return (
        site_visits(sources)
        .join(visit_totals, VISIT_KEY, "left")
        .withColumn("visits", lit(1))
    )


def daily_volumes(volumes: DataFrame, as_of: date) -> DataFrame:
    """Sum `MEASURES` per site for every day from its first to the day before `as_of`.

    Missing days are zero-filled regardless of where the data ends, exposing truncated extracts.
    """
    daily_totals = materialize(
        volumes.filter(isnotnull("cd_empresa") & (F.col("dt_data") < as_of))
        .groupBy("cd_empresa", "dt_data")
        .agg(
            F.sum(greatest("visits", lit(0))).alias("visits"),
            F.sum(greatest("exams", lit(0))).alias("exams"),
            total_amount(F.col("billed")).alias("billed"),
        ),
        "daily-volumes",
    )
    day = F.col("dt_data")
    fill_until = date_sub(coalesce(lead(day).over(_site_day_window()), lit(as_of)), 1)
    zero_filled = (
        when(F.col("day") == day, F.col(name)).otherwise(0) for name in MEASURES
    )
    return (
        daily_totals.withColumn("until", fill_until)
        .withColumn("day", explode(sequence(day, F.col("until"))))
        .select("cd_empresa", "day", *zero_filled)
        .toDF("cd_empresa", "dt_data", *MEASURES)
    )


def _deviance_residual(count: Column, expected: Column) -> Column:
    """Return the signed Poisson deviance residual, which approximates a z-score for the count."""
    count = greatest(count, lit(0.0))
    log_ratio = when(count > 0, log(try_divide(count, expected))).otherwise(0.0)
    deviance = greatest(2 * (count * log_ratio - count + expected), lit(0.0))
    return when(expected > 0, signum(count - expected) * sqrt(deviance))


def _with_expected_values(daily_df: DataFrame) -> DataFrame:
    weekday_window = Window.partitionBy("cd_empresa", weekday("dt_data")).orderBy(
        "dt_data"
    )
    weekday_visits = F.sum("visits").over(
        weekday_window.rowsBetween(-SEASONALITY_WEEKS, -1)
    )
    total_visits = _trailing_agg(F.sum("visits"), 7 * SEASONALITY_WEEKS)
    weekday_factor = (7 * weekday_visits + PRIOR_VISITS) / (total_visits + PRIOR_VISITS)
    exams_per_visit = try_divide(
        _trailing_agg(F.sum("exams")), _trailing_agg(F.sum("visits"))
    )
    # Use the geometric mean so that one 100x bill does not make the next weeks look underbilled.
    daily_price = try_divide(F.col("billed").cast("double"), F.col("exams"))
    has_history = _trailing_agg(F.count("*")) >= WARM_UP_DAYS
    return daily_df.withColumns(
        {
            "expected_visits": when(
                has_history, _trailing_agg(avg("visits")) * weekday_factor
            ),
            "expected_exams": when(has_history, F.col("visits") * exams_per_visit),
            "price": when(has_history, exp(_trailing_agg(avg(log(daily_price))))),
            "active_days": count_if(F.col("visits") > 0).over(_site_day_window()),
        }
    ).withColumn("expected_billed", F.col("exams") * F.col("price"))


def flag_anomalies(daily_df: DataFrame, threshold: float) -> DataFrame:
    """Add expected values, scores, `status` and `anomaly` to the output of `daily_volumes`.

    Each score is a residual divided by the site's recent residual scale, floored at the Poisson
    noise level. Consecutive zero-visit days are scored together to detect outages at small sites.
    """
    visits = F.col("visits")
    gap_window = Window.partitionBy("cd_empresa", "active_days").orderBy("dt_data")
    missed_visits = F.sum(when(visits == 0, F.col("expected_visits"))).over(gap_window)
    # Score billing as the equivalent number of exams at the baseline price.
    priced_exams = when(isnotnull("price"), F.col("exams"))
    daily_df = _with_expected_values(daily_df).withColumns(
        {
            "visits_score": _deviance_residual(visits, F.col("expected_visits")),
            "exams_score": _deviance_residual(F.col("exams"), F.col("expected_exams")),
            "billed_score": _deviance_residual(
                F.col("billed") / F.col("price"), priced_exams
            ),
            "silence_score": _deviance_residual(visits, missed_visits),
            "is_closed": count_if(visits == 0).over(gap_window) > CLOSED_AFTER_DAYS,
        }
    )

    def estimate_scale(measure: str) -> Column:
        # For normal errors, the standard deviation is about 1.25 times the mean absolute error.
        return greatest(1.25 * _trailing_agg(avg(F.abs(f"{measure}_score"))), lit(1.0))

    scored_df = daily_df.withColumns(
        {
            "visits_score": coalesce("silence_score", "visits_score")
            / estimate_scale("visits"),
            "exams_score": F.col("exams_score") / estimate_scale("exams"),
            "billed_score": F.col("billed_score") / estimate_scale("billed"),
        }
    )
    anomaly = (
        when(F.col("is_closed"), None)
        .when((F.col("visits_score") < -threshold) & (visits == 0), "outage")
        .when(F.col("visits_score") < -threshold, "few_visits")
        .when(F.col("exams_score") < -threshold, "missing_exams")
        .when(F.col("billed_score") < -threshold, "missing_billing")
        .when(F.col("visits_score") > threshold, "excess_visits")
    )
    metric_cols = (
        col for name in MEASURES for col in (name, f"expected_{name}", f"{name}_score")
    )
    status = when(F.col("is_closed"), "closed").otherwise("open").alias("status")
    return scored_df.select(
        "cd_empresa", "dt_data", *metric_cols, status, anomaly.alias("anomaly")
    )


def detect_site_volume_anomalies(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    as_of: date | None = None,
    threshold: float = 4.0,
) -> DataFrame:
    """Return actual and expected volumes per site and day. `anomaly` is null on a normal day.

    Otherwise it is `outage`, `few_visits`, `missing_exams`, `missing_billing` or `excess_visits`.
    After a year without visits, a site's `status` is `closed` and its days are no longer flagged.
    `as_of` is the extraction date, and is required unless the run is in `RUN_DATES`.
    """
    volumes = site_volumes(Sources(spark, landing, run))
    return flag_anomalies(
        daily_volumes(volumes, as_of or _get_run_date(run)), threshold
    )


def detect_partner_volume_anomalies(
    spark: SparkSession,
    landing: Landing,
    as_of: date | None = None,
    threshold: float = 4.0,
) -> DataFrame:
    """Apply the site anomaly checks to partner hospitals' daily front-desk closing totals.

    `as_of` defaults to the date of the latest landed run, if that run is in `RUN_DATES`.
    """
    sources = Sources(spark, landing)
    as_of = as_of or _get_run_date(
        max(sources.runs("atendimentos"), default=CURRENT_RUN)
    )
    total_cols = ("nr_atendimentos", "nr_exames", "nr_vl_faturado")
    volumes = sources.table("fechamentos").withColumnsRenamed(
        dict(zip(total_cols, MEASURES))
    )
    return flag_anomalies(daily_volumes(volumes, as_of), threshold)


def _get_run_date(run: int) -> date:
    if run not in RUN_DATES:
        raise ValueError(f"give as_of, the day on which run {run} was extracted")
    return RUN_DATES[run]
