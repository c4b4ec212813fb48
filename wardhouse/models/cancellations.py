"""Predict booking cancellations so that sites can confirm appointments or overbook."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    hour,
    isnotnull,
    lit,
    log1p,
    weekday,
    when,
)

from wardhouse.defaults import CURRENT_RUN, TELERADIOLOGY_SOURCE, TRAINING_CUTOFF
from wardhouse.functions.codes import CANCELLED_STATUS
from wardhouse.functions.times import minutes_between, request_time
from wardhouse.models.features import with_features
from wardhouse.scratch import new_scratch_path
from wardhouse.sources import Landing, Sources

# L2 regularization strength. It is divided by the training set size, so it weakens with more data.
L2_PENALTY = 50.0
MAX_ITERATIONS = 25


def _booking_features(visits: DataFrame) -> DataFrame:
    """Build features using only data available at booking time, to avoid leakage."""

    def prefix_with_source(column: str) -> Column:
        return concat("source_db", lit(":"), column)

    appointment_time = coalesce(request_time(), col("dt_data").cast("timestamp_ntz"))
    lead_days = minutes_between(col("dt_agendamento"), appointment_time) / (24 * 60)
    log_lead = when(lead_days < 0, 0.0).otherwise(log1p(lead_days))
    categorical = {
        "source": col("source_db"),
        "room": prefix_with_source("cd_sala"),
        "doctor": prefix_with_source("cd_medico"),
        "notice": prefix_with_source("nr_aviso"),
        "location": prefix_with_source("cd_localizacao"),
        "weekday": weekday("dt_data"),
        "hour": hour(request_time()),
        "lead_band": coalesce(floor(log_lead), lit(-1)),
    }
    return with_features(visits, categorical, {"log_lead": log_lead})


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which is not serializable once it has observed any metrics.
    """
    path = new_scratch_path(spark, "cancellation-model")
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def predict_cancellations(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the cancellation probability and actual outcome of each clinic visit from `cutoff` on.

    A logistic regression is trained on all earlier visits. If they contain only one class, every
    visit gets their cancellation rate, or 0.5 if the training set is empty.
    """
    visits = (
        Sources(spark, landing, run)
        .table("atendimentos")
        .filter((col("source_db") != TELERADIOLOGY_SOURCE) & isnotnull("ds_status"))
        .withColumn("cancelled", col("ds_status") == CANCELLED_STATUS)
        .transform(_booking_features)
    )
    train = visits.filter(col("dt_data") < cutoff)
    test = visits.filter(col("dt_data") >= cutoff)
    train_count, cancelled_count = train.agg(count("*"), count_if("cancelled")).first()
    if 0 < cancelled_count < train_count:
        estimator = LogisticRegression(
            regParam=L2_PENALTY / train_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(
            train.selectExpr("features", "double(cancelled) AS label")
        )
        test = _strip_training_summary(spark, model).transform(test)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit(cancelled_count / train_count if train_count else 0.5)
    return test.select(
        "source_db", "cd_atendimento", "cancelled", probability.alias("probability")
    )
