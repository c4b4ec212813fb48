"""Classify helpdesk tickets by title, to route new tickets and backfill missing categories."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, regexp_extract_all

from wardhouse.defaults import CURRENT_RUN, TRAINING_CUTOFF
from wardhouse.extracts.helpdesk import get_current_tickets, typed
from wardhouse.functions.text import name_key
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources

NUM_HASH_FEATURES = 2**14

# Most hash buckets are empty, so the default Laplace smoothing would oversmooth rare categories.
SMOOTHING = 0.01


def classify_tickets(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the predicted and actual category of every ticket outside the training set.

    Naive Bayes is trained on the title tokens of all categorized tickets created before `cutoff`,
    ignoring case and accents. A ticket without a title gets the most frequent category.
    """
    is_training = isnotnull("categoria") & (typed("data_criacao").cast("date") < cutoff)
    tokens = regexp_extract_all(name_key(col("titulo")), lit(r"[\p{L}\p{N}]+"), 0)
    tickets = get_current_tickets(
        Sources(spark, landing, run), "titulo", "categoria", "data_criacao"
    )
    tickets = tickets.select(
        "idchamado",
        "categoria",
        tokens.alias("words"),
        is_training.eqNullSafe(True).alias("is_example"),
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    tickets = hashing_tf.transform(materialize(tickets, "titles"))
    train = tickets.filter("is_example")
    test = tickets.filter(~col("is_example"))
    if train.isEmpty():
        test = test.withColumn("predicted_categoria", lit(None).cast("string"))
    else:
        label_indexer = StringIndexer(inputCol="categoria", outputCol="label").fit(
            train
        )
        model = NaiveBayes(smoothing=SMOOTHING).fit(label_indexer.transform(train))
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_categoria",
            labels=label_indexer.labels,
        )
        test = label_decoder.transform(model.transform(test))
    return test.select("idchamado", "categoria", "predicted_categoria")
