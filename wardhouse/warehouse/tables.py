"""Specs for the eight warehouse tables and the quarantine table for rejected helpdesk data."""

from pyspark.sql.types import StructType

from wardhouse.sources.schemas import (
    AMOUNT,
    CODE,
    DAY,
    EXAM_AMOUNTS,
    ID,
    MEASURE,
    TEXT,
    TICKET_KEYS,
    TIME,
    columns,
)
from wardhouse.warehouse.store import TableSpec

# Column names of the eight milestones in the visits table, in process order.
MILESTONE_COLUMNS = (
    "entrada",
    "senha",
    "ficha",
    "entrada_preparo",
    "saida_preparo",
    "entrada_exame",
    "saida_exame",
    "saida",
)


def columns_except(schema: StructType, *excluded: str) -> tuple[str, ...]:
    """Return all column names except `excluded`, for use as a table's `update` list."""
    return tuple(name for name in schema.names if name not in excluded)


def id_range_partitioning(
    column: str, bits_per_range: int = 22, num_partitions: int = 1024
) -> str:
    """Build a SQL expression that partitions by ID range, so recent changes touch few partitions.

    Ranges are assigned round-robin to a fixed number of partitions, however sparse the IDs are.
    """
    return f"pmod(shiftright({column}, {bits_per_range}), {num_partitions})"


VISITS = TableSpec(
    "atendimentos",
    columns(
        cd_atendimento=ID,
        dt_data=DAY,
        dt_hora=TEXT,
        nr_controle=ID,
        dt_agendamento=TEXT,
        cd_empresa=ID,
        ds_executante=TEXT,
        ds_aviso=TEXT,
        **dict.fromkeys(MILESTONE_COLUMNS, TIME),
        ds_status=TEXT,
        cd_paciente=ID,
        ds_localizacao=TEXT,
    ),
    keys=("cd_atendimento", "cd_empresa"),
    update=("cd_paciente",),
    partition_by="cd_empresa",
)

EXAMS = TableSpec(
    "exames",
    columns(
        cd_atendimento=ID,
        cd_exame=ID,
        ds_convenio=TEXT,
        ds_modalidade=TEXT,
        ds_procedimento=TEXT,
        ds_solicitante=TEXT,
        ds_crm_solicitante=TEXT,
        **dict.fromkeys(EXAM_AMOUNTS, AMOUNT),
        cd_empresa=ID,
        ds_material=TEXT,
        ds_lote=TEXT,
    ),
    keys=("cd_exame", "cd_empresa"),
    partition_by="cd_empresa",
)

PATIENTS = TableSpec(
    "pacientes",
    columns(
        cd_paciente=ID,
        ds_paciente=TEXT,
        dt_nascimento=DAY,
        ds_cpf=TEXT,
        ds_sexo=TEXT,
        ds_civil=TEXT,
        nr_peso=MEASURE,
        nr_altura=MEASURE,
        ds_cidade=TEXT,
        ds_estado=TEXT,
        ds_profissao=TEXT,
        cd_empresa=ID,
    ),
    keys=("cd_paciente", "cd_empresa"),
    update=("ds_paciente",),
    partition_by="cd_empresa",
)

VACCINATIONS = TableSpec(
    "vacinacoes",
    columns(
        data_mes=TEXT,
        ds_aviso=TEXT,
        ds_procedimento=TEXT,
        ds_modalidade=TEXT,
        nr_controle=ID,
        dt_data=DAY,
        ds_paciente=TEXT,
        cd_paciente=ID,
        dt_nascimento=DAY,
        ds_sala=TEXT,
        ds_med_solicitante=TEXT,
        ds_fun_marcacao=TEXT,
        ds_fun_recepcao=TEXT,
        nr_qtde=TEXT,
        nr_vl_particular=AMOUNT,
        dt_hora=TEXT,
        ds_empresa=TEXT,
    ),
)

LEDGER = TableSpec(
    "lancamentos",
    columns(
        cd_pagamento=ID,
        cd_lancamento=ID,
        dt_lancamento=DAY,
        dt_realizacao=DAY,
        nr_realizado=AMOUNT,
        ds_grupo=TEXT,
        ds_fornecedor=TEXT,
        ds_forma=TEXT,
        ds_empresa=TEXT,
        ds_conta=TEXT,
    ),
    keys=("cd_lancamento", "cd_pagamento"),
    update=("ds_conta", "nr_realizado"),
    partition_by=id_range_partitioning("cd_pagamento"),
)

_PRODUCTION_COLUMNS = columns(
    empresa=TEXT,
    data=DAY,
    paciente=TEXT,
    protocolo=ID,
    aviso=TEXT,
    modalidade=TEXT,
    procedimento=TEXT,
    medico_executante=TEXT,
    medico_revisor=TEXT,
    cd_exame=ID,
    crm_medico_revisor=TEXT,
    crm_uf_med_revisor=TEXT,
    crm_medico_executante=TEXT,
    crm_uf_med_executante=TEXT,
    dthora_pedido_cliente=TIME,
    dthora_integracao_tele=TIME,
    dt_primeira_assinatura=TIME,
    dt_hora_assinado=TIME,
    ds_complemento=TEXT,
    ds_achado=TEXT,
    cd_empresa=ID,
    cd_auditor=ID,
    ds_auditoria=TEXT,
)

TELERADIOLOGY = TableSpec(
    "teleradiologia",
    _PRODUCTION_COLUMNS,
    keys=("cd_exame",),
    update=columns_except(_PRODUCTION_COLUMNS, "cd_exame", "cd_empresa"),
    partition_by=id_range_partitioning("cd_exame"),
)

TICKETS = TableSpec(
    "chamados", columns(**dict.fromkeys(TICKET_KEYS, TEXT)), keys=("idchamado",)
)

CUSTOM_FIELDS = TableSpec(
    "chamados_campos",
    columns(id=TEXT, idchamado=TEXT, label=TEXT, value=TEXT),
    keys=("id", "idchamado"),
    published_with=TICKETS.name,
)

TICKET_QUARANTINE = TableSpec(
    "chamados_quarentena",
    columns(
        fetch_id=ID,
        run_no=CODE,
        page_no=CODE,
        item_pos=CODE,
        field_pos=CODE,
        reason=TEXT,
        absent_keys=TEXT,
        raw_text=TEXT,
    ),
    partition_by="run_no",
    published_with=TICKETS.name,
)

WAREHOUSE_TABLES = (
    VISITS,
    EXAMS,
    PATIENTS,
    LEDGER,
    VACCINATIONS,
    TELERADIOLOGY,
    TICKETS,
    CUSTOM_FIELDS,
)
