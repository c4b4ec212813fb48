"""Generate small random source tables full of edge cases. All names and numbers are synthetic.

Values are sampled from short lists, so ties, duplicates, nulls and orphaned foreign keys are
common. All sources share the same IDs, key 1 is a hot key throughout, and there are three runs
instead of the usual two.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.support import make_page_body, ticket
from wardhouse.sources.schemas import EXAM_AMOUNTS, MILESTONES

RUNS = (1, 2, 3)
SOURCES = ("A", "B", "I", "T")
COMPANY_IDS = (3, 2, 21, 4, 11)
DAYS = [
    date(2018, 11, 4),
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2022, 5, 30),
    date(2022, 5, 31),
    date(2022, 6, 30),
    date(2022, 6, 30),
    date(2022, 7, 1),
    date(2022, 12, 31),
    date(2023, 1, 1),
]
SECONDS = [
    0,
    0.25,
    59,
    60,
    60.5,
    600,
    1800,
    1860.5,
    3600,
    5400.000001,
    43_200,
    86_399,
    90_000,
]
TIME_STRINGS = [
    "00:00:00",
    "00:01:00",
    "00:30:00",
    "00:30:00",
    "12:00:00",
    "24:00:00",
    "1:00:00",
]
NAMES = [
    "Ána Lobo",
    "ANA  LOBO ",
    "Ána lobo",
    "ANA LOBA",
    "ANNA LOBOS",
    "Bo",
    "B",
    " ",
    "Ivo Sá",
]
TAX_IDS = ["000.000.000-00", "", "123", "123456789012", "123.456.789-01", "12345678901"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-5.50", "10", "10", "10", "30", "30.01", "9999999.99")
]
LOOKUP_TABLES = (
    "procedimentos modalidades planos fornecedores contas contas_grupos materiais funcionarios "
    "lancamentos_formas atendimentos_avisos atendimentos_localizacao atendimentos_complementos "
    "laudos_achados_tipos"
).split()

# Valid values for rows with hot key 1, so no extract filters out them or their many child rows.
VALID_DEFAULTS = {
    **dict.fromkeys(
        ["cd_sala", "cd_medico", "cd_paciente", "cd_atendimento", "nr_controle"], 1
    ),
    **dict.fromkeys(["cd_procedimento", "cd_plano", "cd_fornecedor", "cd_conta"], 1),
    "cd_empresa": 3,
    "dt_data": date(2022, 5, 30),
    "dt_hora": "00:30:00",
}


class _EdgeCaseGenerator(random.Random):
    def maybe(self, values, null_rate=0.08):
        return None if self.random() < null_rate else self.choice(values)

    def id(self, max_id):
        """Return a foreign key in 1..`max_id`, skewed toward 1; occasionally null or orphaned."""
        if self.random() < 0.06:
            return self.choice([None, 2**40])
        return 1 if self.random() < 0.3 else self.randint(1, max_id)

    def moment(self, day=None):
        start = datetime.combine(day or self.choice(DAYS), time())
        return self.maybe([start + timedelta(seconds=seconds) for seconds in SECONDS])

    def snapshots(self, key_column, count, row_factory, **fixed_values):
        """Yield snapshot rows with random inserts, updates and deletes between runs."""
        for row_id in range(1, count + 1):
            values = row_factory()
            for run in RUNS:
                if self.random() < 0.4:
                    values = values | dict(self.sample(list(row_factory().items()), 2))
                if row_id == 1:
                    values = {
                        name: VALID_DEFAULTS.get(name, value)
                        for name, value in values.items()
                    }
                if row_id == 1 or self.random() < 0.9:
                    yield {key_column: row_id, "run_no": run, **fixed_values, **values}

    def lookups(self, source):
        def make_row(table, item_id, parent_id=None):
            labels = [
                f"{table} {item_id}",
                f"{table} {item_id}",
                f"0{item_id} - {source}{table}- é",
                "a-b",
            ]
            return {
                "source_db": source,
                "ds_tabela": table,
                "cd_item": item_id,
                "ds_item": self.maybe(labels),
                "cd_pai": parent_id,
                "sn_despesa": self.choice([True, False, None]),
            }

        yield from (make_row("empresas", company_id) for company_id in COMPANY_IDS)
        room_company_ids = [
            {"I": 21, "T": 4, "B": 2}.get(source, 3),
            *COMPANY_IDS,
            7,
            None,
        ]
        yield from (
            make_row("salas", room_id, company_id)
            for room_id, company_id in enumerate(room_company_ids, 1)
        )
        parent_ids = [1, 2, 2, 3, 4, 5, 1, 99]
        yield from (
            make_row(table, *item)
            for table in LOOKUP_TABLES
            for item in enumerate(parent_ids, 1)
        )

    def doctor(self, source, doctor_id):
        return {
            "source_db": source,
            "cd_medico": doctor_id,
            "ds_medico": self.maybe([f"Dr {source}{doctor_id}"]),
            "ds_guerra": self.maybe([f"{source}{doctor_id}"]),
            "ds_crm_nr": self.maybe(
                ["1", "01", "2", "3", "4", "5", "6", f"{source}{doctor_id}"]
            ),
            "ds_crm_uf": self.maybe(["GO", "go"]),
            "sn_clinico": doctor_id < 4 or self.choice([True, True, True, False, None]),
        }

    def patient(self):
        return {
            "ds_paciente": self.maybe(NAMES),
            "dt_nascimento": self.maybe(
                [
                    date(1900, 1, 1),
                    date(1907, 1, 1),
                    date(2004, 12, 31),
                    date(2005, 1, 1),
                    *DAYS,
                ]
            ),
            "ds_cpf": self.maybe(TAX_IDS + [f"9{self.randrange(25):010d}"] * 3),
            "ds_sexo": self.maybe(["F", " f ", "m", "X", ""]),
            "ds_civil": self.maybe(["1", "2", "3", "4", "5", "6", "7", " 1", "9"]),
            "nr_peso": self.maybe([Decimal("70.50"), Decimal("0")]),
            "nr_altura": self.maybe([Decimal("1.70"), Decimal("170")]),
            "ds_cidade": self.maybe(["Vila Alta", "Vila Baixa ", ""]),
            "ds_estado": self.maybe(["GO", "DF"]),
            "ds_profissao": self.maybe(["autonomo", "x" * 300]),
        }

    def visit(self):
        day = self.maybe(DAYS, 0.04)
        lookup_cols = ("cd_sala", "cd_localizacao", "cd_complemento", "nr_aviso")
        staff_cols = ("cd_funcionario_marcacao", "cd_funcionario_recepcao")
        return {
            **{name: self.id(8) for name in (*lookup_cols, *staff_cols)},
            **{name: self.id(14) for name in ("cd_medico", "cd_revisor", "cd_auditor")},
            **{name: self.moment(day) for name in MILESTONES},
            "cd_paciente": self.id(30),
            "nr_controle": self.maybe([1, 2, 2**33]),
            "nr_score": self.maybe(range(6)),
            "ds_status": self.maybe([1, 1, 1, *range(19)]),
            "dt_data": day,
            "dt_hora": self.maybe(TIME_STRINGS),
            "dt_agendamento": self.moment(),
        }

    def exam(self):
        return {
            **{
                name: self.id(8)
                for name in ("cd_procedimento", "cd_plano", "cd_achado")
            },
            **{name: self.maybe(AMOUNTS) for name in EXAM_AMOUNTS},
            "cd_atendimento": self.id(120),
            "cd_medico": self.id(14),
            "dt_assinado": self.moment(),
        }

    def stock_row(self, source):
        lot = self.maybe(["L1", "l1", " L1 ", "L2", "", " ", "É"])
        return dict(
            source_db=source, cd_exame=self.id(90), cd_material=self.id(8), ds_lote=lot
        )

    def log_row(self):
        return {
            "cd_key": self.id(60),
            "dt_log": self.moment(),
            "ds_table": self.maybe(
                ["atendimentos", "atendimentos", "ATENDIMENTOS", "exames"]
            ),
            "ds_operation": self.maybe(["INSERT", "insert", "UPDATE"]),
            "ds_field": self.maybe(
                ["dt_assinado", "dt_assinado", "ds_status", "ds_laudo"]
            ),
            "ds_after": self.maybe(
                ["1", "2", "10", "", "é😀", "x" * 40, "x" * 40 + "y"], 0.2
            ),
        }

    def entry(self):
        company_id = self.maybe([3, 3, 3, 2, 99])
        return {
            "cd_fornecedor": self.id(3),
            "cd_conta": self.id(8),
            "cd_empresa": company_id,
        }

    def payment(self):
        age_days = self.choice([-1, 0, 1, 3, 4, 7, 30, 31, 60, 90, 91])
        posting_date = date(2022, 12, 31) - timedelta(days=age_days)
        return {
            "cd_lancamento": self.id(40),
            "cd_forma": self.id(8),
            "dt_lancamento": self.maybe([posting_date]),
            "dt_realizacao": self.maybe(DAYS, 0.4),
            "nr_realizado": self.maybe(AMOUNTS),
        }

    def custom_field(self):
        field = {
            "id": self.maybe(["a", "b", "c", 4]),
            "label": self.maybe(["Unidade", "Setor", "Equipamento", "Ramal", "ramal"]),
            "value": self.maybe(["", " x ", 220, True], 0.2),
        }
        return self.choice(
            [field] * 8 + [field | {"idchamado": "other"}, {"id": "z"}, None, "a"]
        )

    def ticket(self):
        timestamps = [
            "2022-06-30 10:00:00",
            "2022-06-30 10:00:30",
            "2022-07-01 00:00:00",
        ] * 3
        timestamps += [
            "2018-11-04 00:30:00",
            "2022-02-30 00:00:00",
            "0000-00-00 00:00:00",
            "1/7/22",
            "",
        ]
        numbers = [0, 5, -3, "4", " 4", "", "x", 10**18]
        flags = [True, False, "true", "True", 1]
        choices = {
            "titulo": ["Erro senha", ' erro "senha" 😀\n'],
            "categoria": ["Acesso", "Laudos"],
            "departamento": ["Sistemas", "sistemas"],
            **dict.fromkeys(
                ["protocolo", "prioridade", "avaliadoatendimento"], numbers
            ),
            **dict.fromkeys(
                ["data_criacao", "dataprimeiraresposta", "dataencerramento"], timestamps
            ),
            **dict.fromkeys(
                ["sla_inicializacao_cumprido", "sla_deadline_cumprido"], flags
            ),
        }
        custom_fields = [self.custom_field() for _ in range(self.randrange(5))]
        record = ticket(
            self.maybe([f"t{self.id(60)}", self.id(60)], 0.03),
            self.choice([custom_fields] * 8 + [None, "none"]),
            self.choice(
                [[]] * 12
                + [["titulo"], ["status", "deadline"], ["campospersonalizados"]]
            ),
            **{key: self.maybe(values) for key, values in choices.items()},
        )
        return self.choice([record] * 30 + [None, 7, [record]])

    def pages(self):
        listings = [(run, account) for run in RUNS for account in (1, 2, 3)]
        requests = [
            (*listing, page)
            for listing in listings
            for page in self.choices([1, 1, 2, 3, 9], k=5)
        ]
        self.shuffle(requests)
        for fetch_id, (run, account, page) in enumerate(requests):
            total = self.choice([0, 50, 51, 151, 151, 151, -1, "51"])
            body = make_page_body(
                *(self.ticket() for _ in range(self.randrange(20))), total=total
            )
            body = self.choice(
                [body] * 12 + [None, body[:-2], "<html>", '{"data": {}}', "[]"]
            )
            yield dict(
                fetch_id=fetch_id,
                account_id=account,
                run_no=run,
                page_no=page,
                body=body,
            )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every landing table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)

    def generate_snapshots(key_column, count, row_factory):
        return [
            row
            for db in SOURCES
            for row in generator.snapshots(key_column, count, row_factory, source_db=db)
        ]

    sites = [
        (1, "A", 3, True),
        (2, "B", 2, False),
        (3, "B", 3, True),
        (4, "A", 2, True),
    ]
    sites += [(5, "I", 3, False), (6, "A", 7, True), (7, "A", 11, True)]
    # Room 6 is site 7's only room, so dropping its visits closes the site after the first run.
    visits = generate_snapshots("cd_atendimento", 120, generator.visit)
    return {
        "site_registry": [
            dict(
                warehouse_id=site_id,
                source_db=db,
                source_id=company_id,
                clear_first=clear_first,
            )
            for site_id, db, company_id, clear_first in sites
        ],
        "cadastros": [row for source in SOURCES for row in generator.lookups(source)],
        "medicos": [
            generator.doctor(source, doctor_id)
            for source in SOURCES
            for doctor_id in range(1, 15)
        ],
        "pacientes": generate_snapshots("cd_paciente", 30, generator.patient),
        "atendimentos": [
            row for row in visits if row["cd_sala"] != 6 or row["run_no"] == 1
        ],
        "exames": generate_snapshots("cd_exame", 200, generator.exam),
        "estoques_controle": [
            generator.stock_row(source) for source in SOURCES for _ in range(150)
        ],
        "laudos_assinados": [
            {"cd_laudo": generator.id(60), "dt_assinado": generator.moment()}
            for _ in range(400)
        ],
        "audit_log": generator.choices(
            [generator.log_row() for _ in range(2500)], k=2500
        ),
        "lancamentos": list(generator.snapshots("cd_lancamento", 40, generator.entry)),
        "pagamentos": list(generator.snapshots("cd_pagamento", 400, generator.payment)),
        "ticket_pages": list(generator.pages()),
    }
