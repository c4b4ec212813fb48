"""Predict teleradiology turnaround time from request to final signed report."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    weekday,
)

from wardhouse.defaults import CURRENT_RUN, TELERADIOLOGY_SOURCE, TRAINING_CUTOFF
from wardhouse.extracts.exams import join_visits
from wardhouse.functions.times import minutes_between, request_time
from wardhouse.models.features import with_features
from wardhouse.operators.joins import left_join_dimensions
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources

# L2 regularization strength. It is divided by the training set size, so it weakens with more data.
L2_PENALTY = 10.0
MAX_ITERATIONS = 25
DEFAULT_TURNAROUND_MINUTES = 1440.0

# Categorical features available when a study arrives, excluding time features.
STUDY_FEATURES = (
    "cd_procedimento",
    "cd_modalidade",
    "cd_plano",
    "nr_aviso",
    "cd_complemento",
    "cd_medico",
    "cd_sala",
    "client",
)


def _signed_studies(sources: Sources) -> DataFrame:
    exams = left_join_dimensions(
        join_visits(sources.table("exames"), sources.table("atendimentos")),
        sources.lookup("procedimentos", "cd_procedimento", parent="cd_modalidade"),
        sources.lookup("salas", "cd_sala", parent="client"),
    )
    return exams.select(
        "cd_exame",
        *STUDY_FEATURES,
        request_time().alias("requested_at"),
        col("dt_assinado").cast("date").alias("signed_on"),
        minutes_between(request_time(), col("dt_assinado")).alias("actual_minutes"),
    ).filter(col("actual_minutes") > 0)


def predict_report_turnaround(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return predicted and actual minutes to final signature for exams requested from `cutoff` on.

    A ridge regression is trained on all exams signed before `cutoff`. The target is log-transformed
    because factors such as urgency and weekends have multiplicative rather than additive effects.
    """
    sources = Sources(spark, landing, run).of(TELERADIOLOGY_SOURCE)
    requested_at = col("requested_at")
    time_cols = {
        "weekday": weekday(requested_at.cast("date")),
        "hour": hour(requested_at),
    }
    study_cols = {name: col(name) for name in STUDY_FEATURES}
    studies = with_features(
        materialize(_signed_studies(sources), "studies"), study_cols | time_cols
    )
    train = studies.filter(col("signed_on") < cutoff)
    test = studies.filter(requested_at.cast("date") >= cutoff)
    actual = col("actual_minutes")
    train_count, min_time, max_time = train.agg(
        count("*"), F.min(actual), F.max(actual)
    ).first()
    predicted = lit(DEFAULT_TURNAROUND_MINUTES)
    if train_count:
        estimator = LinearRegression(
            regParam=L2_PENALTY / train_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(train.select("features", log(actual).alias("label")))
        test = model.transform(test)
        # Clip predictions to the training range so that they are positive and finite.
        lower_clipped = greatest("prediction", lit(math.log(min_time)))
        predicted = exp(least(lower_clipped, lit(math.log(max_time))))
    return test.select("cd_exame", actual, predicted.alias("predicted_minutes"))
