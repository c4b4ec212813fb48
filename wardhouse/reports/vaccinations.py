"""Vaccination reports. Every window partition is bounded by the number of dates or staff."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lag,
    lead,
    row_number,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.vaccinations import extract_vaccinations, get_administered_doses
from wardhouse.functions.amounts import total_amount
from wardhouse.sources import Landing, Sources


def vaccination_monthly_report(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return doses, patients, revenue and cumulative doses per vaccine and month."""
    cumulative_window = Window.partitionBy("ds_procedimento").orderBy("data_mes")
    return (
        get_administered_doses(Sources(spark, landing, run))
        .filter(isnotnull("dt_data"))
        .groupBy("data_mes", "ds_procedimento")
        .agg(
            count("*").alias("doses"),
            count_distinct("cd_paciente").alias("patients"),
            total_amount(col("nr_vl_particular")).alias("revenue"),
        )
        .withColumn("doses_to_date", F.sum("doses").over(cumulative_window))
    )


def vaccination_staff_production(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return doses and revenue per month, staff member and role (booking or reception).

    Doses with no recorded staff member are kept with a null `staff`, so shares sum to 1 per role.
    """
    roles = "stack(2, 'booking', ds_fun_marcacao, 'reception', ds_fun_recepcao) AS (role, staff)"
    month_role_window = Window.partitionBy("data_mes", "role")
    return (
        extract_vaccinations(Sources(spark, landing, run))
        .filter(isnotnull("dt_data"))
        .selectExpr("data_mes", "nr_vl_particular", roles)
        .groupBy("data_mes", "role", "staff")
        .agg(
            count("*").alias("doses"),
            total_amount(col("nr_vl_particular")).alias("revenue"),
        )
        .withColumn("dose_share", col("doses") / F.sum("doses").over(month_role_window))
    )


def vaccine_dose_intervals(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Number doses per patient and vaccine, adding days since the previous dose and the next date.

    Multiple rows on the same day are treated as a single dose billed multiple times.
    """
    dose_window = Window.partitionBy("cd_paciente", "ds_procedimento").orderBy(
        "dt_data"
    )
    return (
        get_administered_doses(Sources(spark, landing, run))
        .filter(isnotnull("dt_data") & isnotnull("ds_procedimento"))
        .groupBy("cd_paciente", "ds_procedimento", "dt_data")
        .agg(count("*").alias("billed_rows"))
        .withColumns(
            {
                "dose_no": row_number().over(dose_window),
                "days_since_previous": datediff(
                    "dt_data", lag("dt_data").over(dose_window)
                ),
                "next_dose_date": lead("dt_data").over(dose_window),
            }
        )
    )
