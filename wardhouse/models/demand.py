"""Forecast each site's daily visits for staffing.

A single site's daily counts are too noisy to fit a trend, so the forecast multiplies four
estimates: the group-wide daily mean over the last year, this period's historical ratio to its
preceding year (seasonality and growth combined), the site's recent share, and its weekday pattern.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from wardhouse.defaults import CURRENT_RUN, FORECAST_START
from wardhouse.extracts.visits import site_visits
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources

# Exactly 52 weeks, so that every weekday is equally represented.
YEAR_DAYS = 364
YEARS_COMPARED = 3
SHARE_HALF_LIFE_DAYS = 180

# Pseudo-count that shrinks estimates toward a neutral prior until observed visits outweigh it.
PRIOR_VISITS = 50.0

WEEKDAYS = [f"weekday_{index}" for index in range(7)]


def _site_history(daily_visits: DataFrame, start: date, days: int) -> DataFrame:
    """Aggregate the visits before `start` into one row of forecast inputs per site."""
    days_ago = datediff(lit(start), "forecast_date")

    def sum_visits_if(condition: Column) -> Column:
        return F.sum(when(condition, col("actual_visits")).otherwise(0))

    def in_prior_year(offset: int) -> Column:
        return days_ago.between(offset + 1, offset + YEAR_DAYS)

    # An earlier year is comparable only if the site was already open a full year before it.
    period_visits = lit(0)
    baseline_visits = lit(0)
    for offset in range(YEAR_DAYS, YEARS_COMPARED * YEAR_DAYS + 1, YEAR_DAYS):
        was_open = (F.max(days_ago) >= offset + YEAR_DAYS).cast("int")
        period_visits += was_open * sum_visits_if(
            days_ago.between(offset - days + 1, offset)
        )
        baseline_visits += (
            was_open * sum_visits_if(in_prior_year(offset)) * days / YEAR_DAYS
        )
    decayed_visits = col("actual_visits") * F.pow(0.5, days_ago / SHARE_HALF_LIFE_DAYS)
    return (
        daily_visits.filter(days_ago > 0)
        .groupBy("cd_empresa")
        .agg(
            period_visits.alias("same_days"),
            baseline_visits.alias("their_baseline"),
            F.sum(decayed_visits).alias("recent"),
            sum_visits_if(in_prior_year(0)).alias("last_year"),
            *(
                sum_visits_if(
                    in_prior_year(0) & (F.weekday("forecast_date") == index)
                ).alias(name)
                for index, name in enumerate(WEEKDAYS)
            ),
        )
    )


def forecast_site_demand(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual visits per site for `days` from `start`, fit on earlier data."""
    if not 0 < days <= YEAR_DAYS:
        raise ValueError(f"the forecast covers 1 to {YEAR_DAYS} days")
    daily_visits = materialize(
        site_visits(Sources(spark, landing, run))
        .groupBy("cd_empresa", col("dt_data").alias("forecast_date"))
        .agg(count("*").alias("actual_visits")),
        "daily-visits",
    )
    site_stats = _site_history(daily_visits, start, days)
    sum_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in site_stats.columns[1:]
    )
    totals = site_stats.agg(*sum_exprs).first()

    seasonal_factor = (totals.same_days + PRIOR_VISITS) / (
        totals.their_baseline + PRIOR_VISITS
    )
    weekly_visits = 7 * totals.last_year / YEAR_DAYS * seasonal_factor
    site_share = zeroifnull(try_divide("recent", lit(totals.recent)))
    weekday = F.weekday("forecast_date")
    weekday_prior = lit([totals[name] / max(totals.last_year, 1) for name in WEEKDAYS])
    weekday_visits = array(*WEEKDAYS)[weekday] + PRIOR_VISITS * weekday_prior[weekday]
    weekday_share = weekday_visits / (col("last_year") + PRIOR_VISITS)

    forecast_dates = sequence(lit(start), lit(start + timedelta(days=days - 1)))
    return (
        site_stats.withColumn("forecast_date", explode(forecast_dates))
        .join(daily_visits, ["cd_empresa", "forecast_date"], "left")
        .select(
            "cd_empresa",
            "forecast_date",
            zeroifnull("actual_visits").alias("actual_visits"),
            (weekly_visits * site_share * weekday_share).alias("forecast_visits"),
        )
    )
