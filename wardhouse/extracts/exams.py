"""Join exams to visits and build the exams fact table."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.visits import site_visits
from wardhouse.operators.joins import (
    join_children,
    left_join_dimensions,
    join_parent,
    inner_join_dimensions,
)
from wardhouse.operators.merge import keep_first, nulls_last
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import VISIT_KEY
from wardhouse.warehouse.tables import EXAMS

STOCK_KEY = ["source_db", "cd_exame"]
STOCK_ORDER = ("cd_material", "ds_lote")


def join_visits(exams: DataFrame, visits: DataFrame) -> DataFrame:
    """Inner join exams to their visits.

    Both tables have `cd_medico`, so the exam's (the requesting doctor) is renamed `cd_solicitante`.
    """
    exams = exams.withColumnRenamed("cd_medico", "cd_solicitante")
    return join_parent(exams, visits, VISIT_KEY, spread_by=["cd_exame"])


def get_site_exams(sources: Sources, *visit_columns: str) -> DataFrame:
    """Return source exams at registered sites, with `cd_empresa` and the given visit columns."""
    visits = site_visits(sources).select(*VISIT_KEY, "cd_empresa", *visit_columns)
    return join_visits(sources.registered("exames"), visits)


def filter_billable(sources: Sources, exams: DataFrame) -> DataFrame:
    """Keep exams with a matching procedure, modality, plan and insurer, and add their labels."""
    return inner_join_dimensions(
        exams,
        sources.lookup(
            "procedimentos", "cd_procedimento", "ds_procedimento", "cd_modalidade"
        ),
        sources.lookup("modalidades", "cd_modalidade", "ds_modalidade"),
        sources.lookup("planos", "cd_plano", parent="cd_fornecedor"),
        sources.lookup("fornecedores", "cd_fornecedor", "ds_convenio"),
    )


def get_billable_exams(sources: Sources, *visit_columns: str) -> DataFrame:
    """Return the exams eligible for the warehouse, with their site and the given visit columns."""
    return filter_billable(sources, get_site_exams(sources, *visit_columns))


def with_requester(sources: Sources, exams: DataFrame) -> DataFrame:
    """Add the name and licence of each exam's requesting doctor."""
    return left_join_dimensions(
        exams,
        sources.doctors(
            "cd_solicitante", ds_solicitante="ds_medico", ds_crm_solicitante="licence"
        ),
    )


def extract_exams(sources: Sources) -> DataFrame:
    """Return billable exams with their requesting doctor and one of the material lots used.

    Exams do not require a matching doctor or patient, so an exam can be extracted even if its visit
    is not. Stock rows are deduplicated to the lowest material and lot to keep the join one-to-one.
    """
    first_lot = keep_first(
        sources.table("estoques_controle"), STOCK_KEY, nulls_last(*STOCK_ORDER)
    )
    return _with_labels(
        sources, get_site_exams(sources).join(first_lot, STOCK_KEY, "left")
    )


def extract_exam_lots(sources: Sources) -> DataFrame:
    """Return the exams from `extract_exams`, expanded to one row per stock record, if any."""
    exams = materialize_if_large(get_site_exams(sources), "site-exams")
    return _with_labels(
        sources, join_children(exams, sources.table("estoques_controle"), STOCK_KEY)
    )


def _with_labels(sources: Sources, exams: DataFrame) -> DataFrame:
    """Keep billable exams and add labels. Applied last so only ids and amounts are shuffled."""
    exams = with_requester(sources, filter_billable(sources, exams))
    return left_join_dimensions(
        exams, sources.lookup("materiais", "cd_material", "ds_material")
    )


def exam_facts(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return all sites' exams for one run, without writing to the warehouse."""
    return EXAMS.conform(extract_exams(Sources(spark, landing, run)))
