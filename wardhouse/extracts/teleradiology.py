"""Build the teleradiology production table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wardhouse.defaults import (
    CURRENT_RUN,
    PRODUCTION_END,
    PRODUCTION_START,
    TELERADIOLOGY_SOURCE,
)
from wardhouse.extracts.change_log import (
    ORDER_BY_LOGGED_VALUE,
    is_integration,
    is_signature,
    filter_log_events,
)
from wardhouse.extracts.exams import join_visits
from wardhouse.extracts.visits import join_patients
from wardhouse.functions.codes import audit_score_label, site_crosswalk
from wardhouse.functions.text import complement_label
from wardhouse.functions.times import request_time
from wardhouse.operators.events import first_event, first_event_after
from wardhouse.operators.joins import left_join_dimensions, inner_join_dimensions
from wardhouse.operators.sizing import is_broadcastable
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import EXAM_AMOUNTS, MILESTONES
from wardhouse.warehouse.tables import TELERADIOLOGY


def reported_exams(
    sources: Sources, start: date = PRODUCTION_START, end: date = PRODUCTION_END
) -> DataFrame:
    """Return production exams: those attended in the date range and read by a reporting doctor."""
    sources = sources.of(TELERADIOLOGY_SOURCE)
    attended_visits = sources.table("atendimentos").filter(
        col("dt_data").between(start, end) & col("nr_controle").isNotNull()
    )
    visits = join_patients(sources, attended_visits, "ds_paciente")
    exams = sources.table("exames").filter(col("cd_procedimento").isNotNull())
    return (
        inner_join_dimensions(
            join_visits(exams, visits),
            sources.lookup("salas", "cd_sala", parent="client"),
            sources.lookup("empresas", "client", "empresa"),
            sources.doctors(
                "cd_medico",
                medico_executante="ds_medico",
                crm_medico_executante="ds_crm_nr",
                crm_uf_med_executante="ds_crm_uf",
                reports_exams="sn_clinico",
            ),
        )
        .filter("reports_exams")
        .withColumn("cd_empresa", site_crosswalk(col("client")))
    )


def with_modality(sources: Sources, exams: DataFrame) -> DataFrame:
    """Add the `procedimento` and `modalidade` labels, which are null if the lookup has no match."""
    return left_join_dimensions(
        exams,
        sources.lookup(
            "procedimentos", "cd_procedimento", "procedimento", "cd_modalidade"
        ),
        sources.lookup("modalidades", "cd_modalidade", "modalidade"),
    )


def with_report_times(sources: Sources, exams: DataFrame) -> DataFrame:
    """Add each exam's request, teleradiology integration and first signature timestamps.

    Both log events use the exam id as the join key, even the visit insert. If no signature was
    logged after the request, the first signature falls back to the exam's latest signature.
    """
    exams_with_request_time = exams.withColumn("dthora_pedido_cliente", request_time())
    exams = materialize(
        exams_with_request_time.drop(*EXAM_AMOUNTS, *MILESTONES), "reported-exams"
    )
    audit_log = sources.table("audit_log")
    if not is_broadcastable(audit_log):
        # Ids increase over time, so for short periods a range filter skips most of the log scan.
        min_exam_id, max_exam_id = exams.agg(
            F.min("cd_exame"), F.max("cd_exame")
        ).first()
        audit_log = audit_log.filter(col("cd_key").between(min_exam_id, max_exam_id))
    integrations = first_event(
        filter_log_events(audit_log, is_integration(), "cd_exame"),
        "cd_exame",
        "dt_log",
        "dthora_integracao_tele",
    )
    signatures = first_event_after(
        filter_log_events(audit_log, is_signature(), "cd_exame"),
        exams,
        key="cd_exame",
        time="dt_log",
        after="dthora_pedido_cliente",
        signature=ORDER_BY_LOGGED_VALUE,
    )
    return (
        exams.join(integrations, "cd_exame", "left")
        .join(signatures, "cd_exame", "left")
        .withColumn(
            "dt_primeira_assinatura", coalesce("signature.dt_log", "dt_assinado")
        )
    )


def extract_production(
    sources: Sources, start: date = PRODUCTION_START, end: date = PRODUCTION_END
) -> DataFrame:
    """One row per reported exam with its times, doctors, labels and audit verdict."""
    exams = with_report_times(sources, reported_exams(sources, start, end))
    return left_join_dimensions(
        with_modality(sources, exams),
        sources.doctors(
            "cd_revisor",
            medico_revisor="ds_medico",
            crm_medico_revisor="ds_crm_nr",
            crm_uf_med_revisor="ds_crm_uf",
        ),
        sources.lookup("atendimentos_avisos", "nr_aviso", "aviso"),
        sources.lookup("atendimentos_complementos", "cd_complemento", "ds_complemento"),
        sources.lookup("laudos_achados_tipos", "cd_achado", "ds_achado"),
    ).withColumns(
        {
            "data": col("dt_data"),
            "paciente": col("ds_paciente"),
            "protocolo": col("nr_controle"),
            "dt_hora_assinado": col("dt_assinado"),
            "ds_complemento": complement_label(col("ds_complemento")),
            "ds_auditoria": audit_score_label(col("nr_score")),
        }
    )


def teleradiology_production(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date = PRODUCTION_START,
    end: date = PRODUCTION_END,
) -> DataFrame:
    """Return teleradiology production for one run, without writing to the warehouse."""
    return TELERADIOLOGY.conform(
        extract_production(Sources(spark, landing, run), start, end)
    )
