"""Explicit schemas for the landed tables. Schemas are never inferred from the files.

Ids are scoped to their `source_db`. A table with `run_no` holds one full snapshot per extraction
run; a table without it is shared by all runs.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
CODE = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
MEASURE = DecimalType(8, 2)
BYTES = BinaryType()


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from the base fields followed by one nullable field per keyword."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


# A visit's milestone timestamps, in expected chronological order.
MILESTONES = (
    "dt_hora_entrada",
    "dt_hora_senha",
    "dt_hora_ficha",
    "dt_hora_sala00",
    "dt_hora_sala10",
    "dt_hora_sala01",
    "dt_hora_sala02",
    "dt_hora_saida",
)

# An exam's five price components, then the amounts billed to the patient and to the insurer.
EXAM_AMOUNTS = (
    "nr_vl_co",
    "nr_vl_hm",
    "nr_vl_mf",
    "nr_vl_ct",
    "nr_vl_md",
    "nr_vl_particular",
    "nr_vl_convenio",
)

SCHEMAS = {
    "site_registry": columns(
        warehouse_id=ID, site_name=TEXT, source_db=TEXT, source_id=ID, clear_first=FLAG
    ),
    "cadastros": columns(
        cd_item=ID,
        source_db=TEXT,
        ds_tabela=TEXT,
        ds_item=TEXT,
        cd_pai=ID,
        sn_despesa=FLAG,
    ),
    "medicos": columns(
        cd_medico=ID,
        source_db=TEXT,
        ds_medico=TEXT,
        ds_guerra=TEXT,
        ds_crm_nr=TEXT,
        ds_crm_uf=TEXT,
        sn_clinico=FLAG,
    ),
    "pacientes": columns(
        cd_paciente=ID,
        source_db=TEXT,
        run_no=CODE,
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
    ),
    "atendimentos": columns(
        cd_atendimento=ID,
        source_db=TEXT,
        run_no=CODE,
        cd_sala=ID,
        cd_medico=ID,
        cd_revisor=ID,
        cd_paciente=ID,
        cd_localizacao=ID,
        cd_complemento=ID,
        cd_auditor=ID,
        cd_funcionario_marcacao=ID,
        cd_funcionario_recepcao=ID,
        nr_aviso=ID,
        nr_controle=ID,
        nr_score=CODE,
        ds_status=CODE,
        dt_data=DAY,
        dt_hora=TEXT,
        dt_agendamento=TIME,
        **dict.fromkeys(MILESTONES, TIME),
    ),
    "exames": columns(
        cd_exame=ID,
        source_db=TEXT,
        run_no=CODE,
        cd_atendimento=ID,
        cd_procedimento=ID,
        cd_medico=ID,
        cd_plano=ID,
        cd_achado=ID,
        dt_assinado=TIME,
        **dict.fromkeys(EXAM_AMOUNTS, AMOUNT),
    ),
    "estoques_controle": columns(
        cd_exame=ID, source_db=TEXT, cd_material=ID, ds_lote=TEXT
    ),
    "laudos_assinados": columns(cd_laudo=ID, dt_assinado=TIME),
    "audit_log": columns(
        cd_key=ID,
        dt_log=TIME,
        ds_table=TEXT,
        ds_operation=TEXT,
        ds_field=TEXT,
        ds_after=TEXT,
    ),
    "lancamentos": columns(
        cd_lancamento=ID, run_no=CODE, cd_fornecedor=ID, cd_conta=ID, cd_empresa=ID
    ),
    "pagamentos": columns(
        cd_pagamento=ID,
        run_no=CODE,
        cd_lancamento=ID,
        cd_forma=ID,
        dt_lancamento=DAY,
        dt_realizacao=DAY,
        nr_realizado=AMOUNT,
    ),
    "ticket_pages": columns(
        fetch_id=ID, account_id=ID, run_no=CODE, page_no=CODE, body=TEXT
    ),
    "pacientes_parceiros": columns(
        cd_paciente=ID,
        ds_paciente=TEXT,
        dt_nascimento=DAY,
        ds_cpf=TEXT,
        ds_sexo=TEXT,
        ds_cidade=TEXT,
    ),
    "fechamentos": columns(
        cd_fechamento=ID,
        cd_empresa=ID,
        dt_data=DAY,
        nr_atendimentos=COUNT,
        nr_exames=COUNT,
        nr_vl_faturado=AMOUNT,
    ),
}

# The helpdesk page format: page size and the JSON keys for the total, tickets and custom fields.
PAGE_SIZE = 50
PAGE_TOTAL_KEY = "total_itens"
PAGE_ITEMS_KEY = "data"
CUSTOM_FIELDS_KEY = "campospersonalizados"

# Required keys of a helpdesk ticket, in the column order of the ticket table.
TICKET_KEYS = (
    "idchamado",
    "protocolo",
    "titulo",
    "email_cliente",
    "prioridade",
    "tempotrabalho",
    "tempoabertura",
    "data_criacao",
    "deadline",
    "nomecliente",
    "tipochamado",
    "avaliadoproblemaresolvido",
    "avaliadoatendimento",
    "avaliacaocomentario",
    "dataprimeiraresposta",
    "dataencerramento",
    "ultimasituacao",
    "dataultimasituacao",
    "sla_inicio",
    "sla_deadline",
    "sla_inicializacao_cumprido",
    "sla_deadline_cumprido",
    "descsituacao",
    "categoria",
    "departamento",
    "atendente",
    "id_cliente",
    "status",
    "dataultimostatus",
    "nomeorganizacao",
)

# Required keys of a ticket's custom field.
CUSTOM_FIELD_KEYS = ("id", "label", "value")

# Primary key columns of the snapshot tables.
PATIENT_KEY = ["source_db", "run_no", "cd_paciente"]
VISIT_KEY = ["source_db", "run_no", "cd_atendimento"]
ENTRY_KEY = ["run_no", "cd_lancamento"]
