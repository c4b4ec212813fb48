"""Deterministic entity resolution and fuzzy name matching for patient records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.functions.text import empty_as_null, name_key, tax_key
from wardhouse.operators.graph import connected_components
from wardhouse.operators.joins import join_parent
from wardhouse.operators.similarity import find_similar_strings
from wardhouse.operators.sizing import materialize_if_large, get_shuffle_partitions
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources

RECORD_KEY = ["source_db", "cd_paciente"]
BIRTH_DATE_COLUMN = "dt_nascimento"

# To limit skew when pairing a frequent name, use one salt bucket per this many records.
RECORDS_PER_SALT_BUCKET = 128


def with_match_keys(patients: DataFrame, *columns: str) -> DataFrame:
    """Return each record's `name` and `tax` keys (null if unusable), birth date and `columns`.

    The result is materialized because the keys are expensive to compute and used several times.
    """
    keyed = patients.select(
        *RECORD_KEY,
        name_key(col("ds_paciente")).alias("name"),
        tax_key(col("ds_cpf")).alias("tax"),
        BIRTH_DATE_COLUMN,
        *columns,
    )
    return materialize(
        keyed.withColumn("name", empty_as_null(col("name"))), "patient-keys"
    )


def _with_person_key(records: DataFrame) -> DataFrame:
    """Assign each record a `person` key that uniquely identifies the person it belongs to.

    The graph links tax IDs rather than records. Each name and birth date is anchored to its
    smallest tax ID, so an edge is needed only when it also appears with another tax ID.
    """
    records = records.select(
        *RECORD_KEY,
        "tax",
        concat(BIRTH_DATE_COLUMN, lit(" "), "name").alias("born_name"),
    )
    anchors = records.dropna().groupBy("born_name").agg(F.min("tax").alias("anchor"))
    anchored = join_parent(
        records, anchors, ["born_name"], "left", spread_by=RECORD_KEY
    )
    anchored = materialize_if_large(
        anchored.withColumn("node", coalesce("tax", "anchor")), "anchored"
    )
    components = connected_components(anchored.selectExpr("tax AS a", "anchor AS b"))
    person_key = coalesce(
        concat(lit("tax "), coalesce("component", "node")),
        concat(lit("name "), "born_name"),
        concat_ws(" ", lit("record"), "cd_paciente", "source_db"),
    )
    linked = join_parent(anchored, components, ["node"], "left", spread_by=RECORD_KEY)
    return linked.select(*RECORD_KEY, person_key.alias("person"))


def patient_identity_clusters(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Cluster patient records by person, identifying each cluster by its smallest record key.

    Two records match if they share a usable tax ID, or a name and a birth date. Matches are
    transitive, through chains of any length.
    """
    records = with_match_keys(Sources(spark, landing, run).table("pacientes"))
    records = materialize_if_large(_with_person_key(records), "persons")
    clusters = (
        records.groupBy("person")
        .agg(
            F.min(struct(*RECORD_KEY)).alias("first"),
            count("*").alias("records"),
            # The set is bounded by the number of source databases.
            size(collect_set("source_db")).cast("bigint").alias("sources"),
        )
        .selectExpr(
            "*", "first.source_db AS person_source", "first.cd_paciente AS person_id"
        )
    )
    return join_parent(records, clusters, ["person"], spread_by=RECORD_KEY).select(
        *RECORD_KEY, "person_source", "person_id", "records", "sources"
    )


def _expand_to_record_pairs(name_pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Expand each name pair into all of its record pairs `a`, `b` using a salted join.

    Side `a` is hashed into `tiles` salt buckets and side `b` is replicated to all of them. The
    partition count is explicit, or Spark would coalesce partitions before seeing the join fan-out.
    """

    def salt_side(side: str, salt: Column) -> DataFrame:
        name_keys = [BIRTH_DATE_COLUMN, f"text_{side}"]
        matched = join_parent(
            records.toDF(*name_keys, side), name_pairs, name_keys, spread_by=[side]
        )
        return matched.withColumn("tile", salt).repartition(
            get_shuffle_partitions(records), *join_keys
        )

    join_keys = [*name_pairs.columns, "tile"]
    left = salt_side("a", pmod(xxhash64("a"), "tiles") + 1)
    return left.join(salt_side("b", explode(sequence(lit(1), "tiles"))), join_keys)


def similar_patient_names(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return record pairs with the same birth date and names within an edit distance of two.

    Case and accents are ignored. Distinct names are matched first and then joined back to the
    records, so duplicate names add output rows but no extra comparisons.
    """
    records = with_match_keys(Sources(spark, landing, run).table("pacientes"))
    records = records.select(
        BIRTH_DATE_COLUMN, "name", struct(*RECORD_KEY).alias("record")
    ).dropna()
    bucket_count = ceil(count("*") / RECORDS_PER_SALT_BUCKET).alias("tiles")
    names = records.groupBy(BIRTH_DATE_COLUMN, "name").agg(
        bucket_count, (count("*") > 1).alias("is_shared")
    )
    names = materialize_if_large(names, "names").withColumnRenamed("name", "text_b")
    exact_matches = names.filter("is_shared").selectExpr(
        "*", "text_b AS text_a", "0 AS distance"
    )
    fuzzy_matches = find_similar_strings(names, BIRTH_DATE_COLUMN, "text_b").join(
        names, [BIRTH_DATE_COLUMN, "text_b"]
    )
    # Pairs can outnumber names, so materialize them to give the joins accurate size statistics.
    name_pairs = materialize(
        fuzzy_matches.unionByName(exact_matches).drop("is_shared"), "name-pairs"
    )
    pairs = _expand_to_record_pairs(name_pairs, records)
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        first["source_db"].alias("source_a"),
        first["cd_paciente"].alias("patient_a"),
        second["source_db"].alias("source_b"),
        second["cd_paciente"].alias("patient_b"),
        BIRTH_DATE_COLUMN,
        "distance",
    )
