"""Cash flow and open balance reports. Expenses are always negative."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from wardhouse.defaults import CLOSING_DATE, CURRENT_RUN
from wardhouse.extracts.ledger import booked_payments
from wardhouse.functions.amounts import (
    TOTAL_TYPE,
    total_amount,
    total_negative,
    total_positive,
)
from wardhouse.functions.codes import bucketize
from wardhouse.functions.times import month_start
from wardhouse.sources import Landing, Sources

# Inclusive upper bound of each aging band, in days.
AGING_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90, "91+": math.inf}


def monthly_cash_flow(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return settled inflow, outflow and running balance per company, account group and month."""
    amount = col("nr_realizado")
    settled = col("dt_realizacao")
    cumulative_window = Window.partitionBy("ds_empresa", "ds_grupo").orderBy(
        "month_start"
    )
    return (
        booked_payments(Sources(spark, landing, run))
        .filter(settled.isNotNull())
        .groupBy("ds_empresa", "ds_grupo", month_start(settled).alias("month_start"))
        .agg(
            count("*").alias("payments"),
            total_positive(amount).alias("inflow"),
            total_negative(amount).alias("outflow"),
            total_amount(amount).alias("net"),
        )
        .withColumn(
            "running_balance", F.sum("net").over(cumulative_window).cast(TOTAL_TYPE)
        )
    )


def open_payment_aging(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    closing_date: date = CLOSING_DATE,
) -> DataFrame:
    """Aggregate posted, unsettled payments as of `closing_date` by supplier/payer and age band."""
    amount, posted, settled = map(
        col, ("nr_realizado", "dt_lancamento", "dt_realizacao")
    )
    age_band = bucketize(datediff(lit(closing_date), posted), AGING_BANDS)
    return (
        booked_payments(Sources(spark, landing, run))
        .filter(
            (posted <= closing_date) & (settled.isNull() | (settled > closing_date))
        )
        .groupBy("ds_fornecedor", age_band.alias("age_band"))
        .agg(
            count("*").alias("payments"),
            total_positive(amount).alias("receivable"),
            total_negative(amount).alias("payable"),
            F.min(posted).alias("oldest_posted"),
        )
    )
