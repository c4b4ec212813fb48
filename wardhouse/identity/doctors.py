"""Doctors across source databases, identified by an exact match on their licence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    zeroifnull,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.exams import join_visits
from wardhouse.functions.text import licence_id
from wardhouse.operators.graph import page_rank
from wardhouse.operators.joins import inner_join_dimensions
from wardhouse.sources import Landing, Sources

ROLES = ("performed", "reviewed", "requested")


def doctor_directory(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return one row per licence, with its record count and its activity count for each role."""
    sources = Sources(spark, landing, run)
    doctor_key = ["source_db", "cd_medico"]
    visit_roles = (
        "stack(2, 'performed', cd_medico, 'reviewed', cd_revisor) AS (role, cd_medico)"
    )
    role_counts = (
        sources.table("atendimentos")
        .selectExpr("source_db", visit_roles)
        .unionByName(
            sources.table("exames").select(*doctor_key, lit("requested").alias("role"))
        )
        .groupBy(*doctor_key)
        .agg(*(count_if(col("role") == role).alias(role) for role in ROLES))
    )
    return (
        sources.table("medicos")
        .withColumn("licence", licence_id(col("ds_crm_nr"), col("ds_crm_uf")))
        .filter(isnotnull("licence"))
        .join(role_counts, doctor_key, "left")
        .groupBy("licence")
        .agg(
            F.min("ds_medico").alias("doctor_name"),
            count("*").alias("records"),
            count_distinct("source_db").alias("sources"),
            *(F.sum(zeroifnull(role)).alias(role) for role in ROLES),
        )
    )


def build_referral_edges(sources: Sources) -> DataFrame:
    """Build edges from requesting to performing licence, weighted by exams, without self-loops."""
    exams = inner_join_dimensions(
        join_visits(sources.table("exames"), sources.table("atendimentos")),
        sources.doctors("cd_solicitante", source="licence"),
        sources.doctors("cd_medico", target="licence"),
    )
    return (
        exams.filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def referral_network_rank(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each doctor's PageRank in the exam referral graph.

    A doctor scores high when they receive many referrals from other high-scoring doctors.
    """
    ranks = page_rank(
        build_referral_edges(Sources(spark, landing, run)), iterations, damping
    )
    return ranks.selectExpr(
        "node AS licence",
        "weight_out AS referred_out",
        "weight_in AS referred_in",
        "score",
    )
