"""Build the vaccinations fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardhouse.defaults import CURRENT_RUN, VACCINATION_COMPANY, VACCINATION_SOURCE
from wardhouse.extracts.exams import join_visits
from wardhouse.extracts.visits import join_patients
from wardhouse.functions.times import month_label
from wardhouse.operators.joins import left_join_dimensions, inner_join_dimensions
from wardhouse.sources import Landing, Sources
from wardhouse.warehouse.tables import VACCINATIONS


def get_administered_doses(
    sources: Sources, company: int = VACCINATION_COMPANY
) -> DataFrame:
    """Return one row per dose, recorded as an exam on an attended vaccination clinic visit.

    Despite its name, `ds_med_solicitante` holds the short name of the administering doctor.
    """
    sources = sources.of(VACCINATION_SOURCE)
    visits = inner_join_dimensions(
        sources.table("atendimentos").filter(col("nr_controle").isNotNull()),
        sources.lookup("salas", "cd_sala", "ds_sala", parent="company"),
    ).filter(col("company") == company)
    visits = join_patients(sources, visits, "ds_paciente", "dt_nascimento")
    return inner_join_dimensions(
        join_visits(sources.table("exames"), visits),
        sources.lookup("empresas", "company", "ds_empresa"),
        sources.doctors("cd_medico", ds_med_solicitante="ds_guerra"),
        sources.lookup("planos", "cd_plano"),
        sources.lookup(
            "procedimentos", "cd_procedimento", "ds_procedimento", "cd_modalidade"
        ),
        sources.lookup("modalidades", "cd_modalidade", "ds_modalidade"),
    ).withColumn("data_mes", month_label(col("dt_data")))


def extract_vaccinations(
    sources: Sources, company: int = VACCINATION_COMPANY
) -> DataFrame:
    """Return doses enriched with the visit notice and the booking and reception staff."""
    return left_join_dimensions(
        get_administered_doses(sources, company),
        sources.lookup("atendimentos_avisos", "nr_aviso", "ds_aviso"),
        sources.lookup("funcionarios", "cd_funcionario_marcacao", "ds_fun_marcacao"),
        sources.lookup("funcionarios", "cd_funcionario_recepcao", "ds_fun_recepcao"),
    ).withColumn("nr_qtde", lit("1"))


def vaccination_facts(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    company: int = VACCINATION_COMPANY,
) -> DataFrame:
    """Return the vaccination clinic's doses for one run, without writing to the warehouse."""
    return VACCINATIONS.conform(
        extract_vaccinations(Sources(spark, landing, run), company)
    )
