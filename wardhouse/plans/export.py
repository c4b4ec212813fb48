"""Pseudonymized exam export for external analysts, with patient identifiers removed."""

import hmac
import secrets
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    lit,
    pmod,
    sha2,
    struct,
    trim,
    unhex,
    upper,
    when,
    year,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.exams import get_billable_exams
from wardhouse.operators.joins import join_parent
from wardhouse.scratch import materialize, release, new_scratch_path
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import PATIENT_KEY

# Columns that could re-identify a patient when combined.
QUASI_IDENTIFIERS = ("cd_empresa", "visit_year", "sex", "birth_decade")
LABEL_COLUMNS = ("ds_modalidade", "ds_procedimento")

# The SHA-256 block size and the HMAC inner and outer pads (RFC 2104).
HMAC_BLOCK_BYTES = 64
HMAC_PADS = {"inner_key": 0x36, "outer_key": 0x5C}


def pseudonymized_exam_export(
    spark: SparkSession,
    landing: Landing,
    output_path: str | None = None,
    run: int = CURRENT_RUN,
    secret: str | None = None,
    min_patients: int = 5,
) -> DataFrame:
    """Export all sites' exams to a new folder with tokenized patient ids, and return the output.

    A token is the HMAC of a patient's id under the `secret`, so exports that share a secret can be
    linked. If no secret is given, a random one is generated and discarded. Where fewer than
    `min_patients` share a site, visit year, sex and birth decade, those columns and the token are
    set to null and the row is flagged as `suppressed`. No exams are dropped.
    """
    if secret == "":
        raise ValueError("the secret must not be empty")
    sources = Sources(spark, landing, run)
    exams = materialize(_exams_with_quasi_identifiers(sources), "export-exams")
    patient_counts = exams.groupBy("traits").agg(
        count_distinct("source_db", "patient").alias("patients")
    )
    databases = {site.source_db for site in sources.sites()}
    hmac_keys = broadcast(
        _derive_hmac_keys(spark, secret or secrets.token_hex(), databases)
    )

    meets_threshold = col("patients") >= min_patients
    export = (
        join_parent(exams, patient_counts, ["traits"], spread_by=["cd_exame"])
        .join(hmac_keys, "source_db")
        .select(
            when(meets_threshold, _hmac_token(col("patient"))).alias("patient_token"),
            *(
                when(meets_threshold, col("traits")[name]).alias(name)
                for name in QUASI_IDENTIFIERS
            ),
            *LABEL_COLUMNS,
            (~meets_threshold).alias("suppressed"),
            _hmac_token(col("cd_exame")).alias("lot"),
        )
    )
    # Reorder pseudorandomly: in join order, adjacent rows would leak a suppressed row's site.
    shuffled = export.repartition("lot").sortWithinPartitions("lot").drop("lot")
    output_path = output_path or new_scratch_path(spark, "exam-export")
    shuffled.write.parquet(output_path)
    release(exams)
    return spark.read.schema(shuffled.schema).parquet(output_path)


def _exams_with_quasi_identifiers(sources: Sources) -> DataFrame:
    """Return exams with their `LABEL_COLUMNS` and a `traits` struct of `QUASI_IDENTIFIERS`.

    `patient` holds the patient id, or null if there is no matching patient.
    """
    sex = upper(trim("ds_sexo"))
    birth_year = year("dt_nascimento")
    patients = sources.table("pacientes").select(
        *PATIENT_KEY,
        col("cd_paciente").alias("patient"),
        when(sex.isin("F", "M"), sex).alias("sex"),
        (birth_year - pmod(birth_year, lit(10))).alias("birth_decade"),
    )
    exams = get_billable_exams(sources, "cd_paciente", "dt_data")
    return (
        join_parent(exams, patients, PATIENT_KEY, "left", spread_by=["cd_exame"])
        .withColumn("visit_year", year("dt_data"))
        .select(
            "source_db",
            "cd_exame",
            "patient",
            struct(*QUASI_IDENTIFIERS).alias("traits"),
            *LABEL_COLUMNS,
        )
    )


def _derive_hmac_keys(
    spark: SparkSession, secret: str, databases: Iterable[str]
) -> DataFrame:
    """Derive the padded inner and outer HMAC keys for each source database.

    Passing the keys as rows instead of literals keeps them out of query plans and logs.
    """
    rows = []
    for source_db in databases:
        key = hmac.digest(secret.encode(), source_db.encode(), "sha256").ljust(
            HMAC_BLOCK_BYTES, b"\0"
        )
        padded_keys = {
            name: bytes(byte ^ pad for byte in key) for name, pad in HMAC_PADS.items()
        }
        rows.append({"source_db": source_db, **padded_keys})
    schema = pa.schema(
        {"source_db": pa.string(), **dict.fromkeys(HMAC_PADS, pa.binary())}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _hmac_token(value: Column) -> Column:
    inner_hash = sha2(concat("inner_key", value.cast("string").cast("binary")), 256)
    return sha2(concat("outer_key", unhex(inner_hash)), 256)
