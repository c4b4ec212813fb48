"""Segment patients by visit recency, visit frequency and billed amount (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from wardhouse.defaults import CURRENT_RUN, CURRENT_RUN_DATE
from wardhouse.functions.amounts import billed_amount, total_amount
from wardhouse.functions.codes import decode
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import VISIT_KEY

MAX_ITERATIONS = 50

# K-means converges once no centroid moves more than this many standard deviations.
TOLERANCE = 0.01


def patient_activity(sources: Sources, as_of: date) -> DataFrame:
    """Return attended `visits`, `days_since_last` and total `billed` per patient up to `as_of`."""
    bills = (
        sources.table("exames")
        .groupBy(*VISIT_KEY)
        .agg(F.sum(billed_amount()).alias("billed"))
    )
    attended = (
        isnotnull("nr_controle")
        & isnotnull("cd_paciente")
        & (F.col("dt_data") <= as_of)
    )
    return (
        sources.table("atendimentos")
        .filter(attended)
        .join(bills, VISIT_KEY, "left")
        .groupBy("source_db", "cd_paciente")
        .agg(
            count("*").alias("visits"),
            datediff(lit(as_of), F.max("dt_data")).alias("days_since_last"),
            total_amount(F.col("billed")).alias("billed"),
        )
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over `df`, dropping constant features."""
    stats = (
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in features
    )
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
        if has_variance
    ]


def segment_patients(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    as_of: date = CURRENT_RUN_DATE,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return each patient's activity and k-means `segment`, numbered by ascending billing.

    Features are log-transformed so that outliers such as placeholder patients do not dominate.
    """
    patients = materialize(
        patient_activity(Sources(spark, landing, run), as_of), "activity"
    )
    log_billed = log1p(greatest(F.col("billed").cast("double"), lit(0.0)))
    features = _standardize_features(
        patients, [log_billed, log("visits"), log1p("days_since_last")]
    )
    if not features:
        return patients.withColumn("segment", lit(0))
    features_df = patients.withColumn("features", array_to_vector(array(*features)))
    estimator = KMeans(
        k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    model = estimator.fit(features_df)
    sorted_clusters = sorted(
        enumerate(model.clusterCenters()), key=lambda pair: tuple(pair[1])
    )
    cluster_to_segment = {
        cluster: segment for segment, (cluster, _) in enumerate(sorted_clusters)
    }
    segment = decode(F.col("prediction"), cluster_to_segment)
    return model.transform(features_df).select(
        *patients.columns, segment.alias("segment")
    )
