"""Patient reports: return visits, cohort retention, demographics and overlap between sites."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    day,
    explode,
    isnotnull,
    lit,
    month,
    struct,
    trim,
    unix_date,
    upper,
    when,
    year,
)

from wardhouse.defaults import CLOSING_DATE, CURRENT_RUN
from wardhouse.extracts.patients import extract_patients
from wardhouse.extracts.visits import site_visits
from wardhouse.functions.codes import bucketize
from wardhouse.functions.text import tax_key
from wardhouse.functions.times import month_index, month_start
from wardhouse.operators.baskets import co_occurrence
from wardhouse.operators.ordered import max_before, with_window_measures, sum_before
from wardhouse.sources import Landing, Sources

RECENT_DAYS = 30

# Inclusive upper bound of each age band. Ages above the last imply a placeholder birth date.
AGE_BANDS = {"0-17": 17, "18-39": 39, "40-59": 59, "60-79": 79, "80+": 115}


def _attended_visits(sources: Sources) -> DataFrame:
    """Return site visits with a date, patient id and control number (assigned on attendance)."""
    return site_visits(sources).filter(
        isnotnull("nr_controle") & isnotnull("dt_data") & isnotnull("cd_paciente")
    )


def patient_return_visits(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return attended visits with the patient's previous visit and 30-day visit count at the site.

    Each visit adds a +1 event on the next day and a -1 event 30 days after that. These events are
    ordered together with the visits, so a single running sum gives the rolling count.
    """
    delta = col("step")
    is_visit = delta == 0
    day_offset = when(is_visit, 0).when(delta > 0, 1).otherwise(RECENT_DAYS + 1)
    events = (
        _attended_visits(Sources(spark, landing, run))
        .select("cd_empresa", "cd_atendimento", "cd_paciente", "dt_data")
        .withColumn("step", explode(lit([0, 1, -1])))
        .withColumns({"day": unix_date("dt_data") + day_offset, "is_visit": is_visit})
    )
    return (
        with_window_measures(
            events,
            ["cd_empresa", "cd_paciente"],
            ["day", "is_visit", "cd_atendimento"],
            earlier=sum_before(is_visit.cast("int")),
            latest=max_before(when(is_visit, struct("dt_data", "cd_atendimento"))),
            visits_prior_30_days=sum_before(delta),
        )
        .filter(is_visit)
        .select(
            "cd_empresa",
            "cd_atendimento",
            "cd_paciente",
            "dt_data",
            (col("earlier") + 1).alias("visit_no"),
            col("latest.cd_atendimento").alias("previous_visit"),
            datediff("dt_data", "latest.dt_data").alias("days_since_previous"),
            "visits_prior_30_days",
        )
    )


def patient_cohort_retention(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Compute monthly patient retention for cohorts defined by site and month of first visit."""
    cohort_window = Window.partitionBy("cd_empresa", "cohort_month")
    month_offset = month_index(col("month")) - month_index(col("cohort_month"))
    return (
        _attended_visits(Sources(spark, landing, run))
        .groupBy("cd_empresa", "cd_paciente")
        # The set size is bounded by the number of months, regardless of the patient's visit count.
        .agg(collect_set(month_start(col("dt_data"))).alias("months"))
        .withColumn("cohort_month", array_min("months"))
        .withColumn("month", explode("months"))
        .groupBy("cd_empresa", "cohort_month", month_offset.alias("months_later"))
        .agg(count("*").alias("active_patients"))
        .withColumn("cohort_size", F.max("active_patients").over(cohort_window))
        .withColumn("retention", col("active_patients") / col("cohort_size"))
    )


def patient_demographics(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Each site's patients by sex, age band on the given day, and marital status."""
    sex_code = upper(trim("ds_sexo"))
    sex = when(sex_code.isin("F", "M"), sex_code).otherwise("unknown")
    dob = col("dt_nascimento")
    before_birthday = month(dob) * 100 + day(dob) > as_of.month * 100 + as_of.day
    age = as_of.year - year(dob) - before_birthday.cast("int")
    age_band = coalesce(when(dob <= as_of, bucketize(age, AGE_BANDS)), lit("unknown"))
    site_window = Window.partitionBy("cd_empresa")
    return (
        extract_patients(Sources(spark, landing, run))
        .groupBy("cd_empresa", sex.alias("sex"), age_band.alias("age_band"), "ds_civil")
        .agg(count("*").alias("patients"))
        .withColumn("share", col("patients") / F.sum("patients").over(site_window))
    )


def shared_patients_between_sites(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Count the patients shared by each pair of sites, matched on a usable tax number (CPF)."""
    patient_sites = extract_patients(Sources(spark, landing, run)).select(
        tax_key(col("ds_cpf")).alias("person"), "cd_empresa"
    )
    union_count = col("count_a") + col("count_b") - col("together")
    return co_occurrence(patient_sites.dropna(), ["person"], "cd_empresa").select(
        col("a").alias("site_a"),
        col("b").alias("site_b"),
        col("together").alias("shared_people"),
        col("count_a").alias("people_a"),
        col("count_b").alias("people_b"),
        (col("together") / union_count).alias("overlap"),
    )
