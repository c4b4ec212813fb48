"""Map visits to sites and build the visits fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardhouse.defaults import CURRENT_RUN
from wardhouse.functions.codes import visit_status_label
from wardhouse.functions.times import booking_time_text
from wardhouse.operators.joins import (
    join_exists,
    left_join_dimensions,
    join_parent,
    inner_join_dimensions,
)
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import MILESTONES, PATIENT_KEY
from wardhouse.warehouse.tables import MILESTONE_COLUMNS, VISITS


def site_visits(sources: Sources) -> DataFrame:
    """Return source visits at registered sites, with the site id in `cd_empresa`."""
    return inner_join_dimensions(sources.table("atendimentos"), sources.site_of_room())


def join_patients(
    sources: Sources, visits: DataFrame, *patient_columns: str
) -> DataFrame:
    """Keep visits with a matching patient and add `patient_columns`.

    Each source assigns all unidentified patients to one placeholder, which skews the join key.
    """
    patients = sources.table("pacientes").select(*PATIENT_KEY, *patient_columns)
    join_fn = join_parent if patient_columns else join_exists
    return join_fn(visits, patients, PATIENT_KEY, spread_by=["cd_atendimento"])


def with_presence_flags(sources: Sources, visits: DataFrame) -> DataFrame:
    """Add `has_doctor` and `has_patient`: true if a matching row exists, otherwise null."""
    patients = sources.table("pacientes").select(
        *PATIENT_KEY, lit(True).alias("has_patient")
    )
    visits = join_parent(
        visits, patients, PATIENT_KEY, "left", spread_by=["cd_atendimento"]
    )
    return left_join_dimensions(
        visits, sources.doctors("cd_medico").flagged("has_doctor")
    )


def join_performing_doctors(sources: Sources, visits: DataFrame) -> DataFrame:
    """Keep visits with a matching performing doctor and add the doctor's name."""
    return inner_join_dimensions(
        visits, sources.doctors("cd_medico", ds_executante="ds_medico")
    )


def get_complete_visits(sources: Sources) -> DataFrame:
    """Return visits eligible for the warehouse: those with a site, performing doctor and patient."""
    return join_performing_doctors(
        sources, join_patients(sources, site_visits(sources))
    )


def with_visit_labels(sources: Sources, visits: DataFrame) -> DataFrame:
    """Add labels and map the time columns to the visits table's names and formats."""
    visits = left_join_dimensions(
        visits,
        sources.lookup("atendimentos_avisos", "nr_aviso", "ds_aviso"),
        sources.lookup("atendimentos_localizacao", "cd_localizacao", "ds_localizacao"),
    )
    return visits.withColumns(
        {
            "dt_agendamento": booking_time_text(col("dt_agendamento")),
            "ds_status": visit_status_label(col("ds_status")),
            **{
                target: col(source)
                for target, source in zip(MILESTONE_COLUMNS, MILESTONES)
            },
        }
    )


def extract_visits(sources: Sources) -> DataFrame:
    """Return one row per complete visit, with the columns of the visits table."""
    return with_visit_labels(sources, get_complete_visits(sources))


def visit_facts(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return all sites' visits for one run, without writing to the warehouse."""
    return VISITS.conform(extract_visits(Sources(spark, landing, run)))
