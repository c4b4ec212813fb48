"""Approximate reports that use bounded-size sketches to minimize shuffle, with known error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    isnotnull,
    percentile_approx,
    struct,
    xxhash64,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.visits import site_visits
from wardhouse.functions.times import elapsed_minutes
from wardhouse.reports.visits import monthly_site_visits
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import BYTES, COUNT, DAY, ID, columns
from wardhouse.warehouse.loads import full_refresh
from wardhouse.warehouse.store import Table, TableSpec, resolve_warehouse

# A sketch with 2^14 buckets takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
WAIT_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

MONTHLY_PATIENTS = TableSpec(
    "monthly_patient_sketches",
    columns(cd_empresa=ID, month_start=DAY, visits=COUNT, sketch=BYTES),
    keys=("cd_empresa", "month_start"),
)


def monthly_patient_sketches(sources: Sources) -> DataFrame:
    """Return the visit count and a HyperLogLog sketch of patients per site and month."""
    patient_hash = xxhash64("source_db", "cd_paciente")
    return (
        monthly_site_visits(sources)
        .filter(isnotnull("cd_paciente"))
        .groupBy(*MONTHLY_PATIENTS.keys)
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg(patient_hash, SKETCH_BITS).alias("sketch"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up visits and estimated distinct patients by site and month, by site, and overall."""
    rollup_cols = MONTHLY_PATIENTS.keys
    return (
        sketches.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("detail_level"),
            F.sum("visits").alias("visits"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
        .filter(col("visits") > 0)
        .select("detail_level", *rollup_cols, "visits", "patients")
    )


def approx_distinct_patients(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    warehouse: str | None = None,
) -> DataFrame:
    """Store a patient sketch per site and month, and estimate distinct patients from the sketches.

    Sketches are mergeable, so counts at a coarser grain do not require rescanning the visits.
    """
    table = Table(spark, resolve_warehouse(spark, warehouse), MONTHLY_PATIENTS)
    full_refresh(
        table, monthly_patient_sketches(Sources(spark, landing, run))
    ).publish()
    return roll_up_sketches(table.read())


def approx_wait_quantiles(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Estimate p50, p90 and p99 minutes from arrival to exam, per site and arrival hour."""
    arrival = col("dt_hora_entrada")
    wait_quantiles = percentile_approx(
        "wait", list(WAIT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        site_visits(Sources(spark, landing, run))
        .withColumn("wait", elapsed_minutes(arrival, col("dt_hora_sala01")))
        .filter(isnotnull("wait"))
        .groupBy("cd_empresa", hour(arrival).alias("arrival_hour"))
        .agg(count("*").alias("visits"), wait_quantiles.alias("waits"))
        .withColumns({name: col("waits")[i] for i, name in enumerate(WAIT_QUANTILES)})
        .drop("waits")
    )


def approx_hot_log_keys(
    spark: SparkSession, landing: Landing, one_in: int = 1_000
) -> DataFrame:
    """Find keys with at least 1 / `one_in` of the change log rows, to detect runaway integrations.

    `freqItems` returns at most 2 * `one_in` candidates with no false negatives, and a second pass
    counts only those. Neither pass shuffles one row per distinct key.
    """
    keys = (
        Sources(spark, landing)
        .table("audit_log")
        .select("cd_key")
        .filter(isnotnull("cd_key"))
    )
    frequent_items = keys.freqItems(["cd_key"], support=0.5 / one_in)
    candidates = frequent_items.select(explode("cd_key_freqItems").alias("candidate"))
    counts = (
        keys.join(broadcast(candidates), col("cd_key") == col("candidate"), "left")
        .groupBy(col("candidate").alias("cd_key"))
        .agg(count("*").alias("estimated_rows"))
    )
    # `counts` has one row per candidate, plus one null-key row covering all other keys.
    return (
        counts.agg(
            collect_list(struct("cd_key", "estimated_rows")).alias("counts"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(
            isnotnull("cd_key") & (col("estimated_rows") * one_in >= col("total_rows"))
        )
    )
