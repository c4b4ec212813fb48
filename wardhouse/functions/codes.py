"""Code mappings for the clinic systems, and the expressions that decode them."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

# Labels for visit status codes.
VISIT_STATUS_LABELS = {
    1: "CANCELADO",
    2: "MARCADO",
    3: "CONFIRMADO",
    4: "BLOQUEADO",
    5: "ATENDIDO",
    6: "ENTREGA RESULTADO",
    7: "MODIFICACAO DADOS",
    8: "TRANSFERENCIA HORARIO",
    9: "IMPRESSAO FICHA",
    10: "DIGITACAO LAUDO",
    11: "RECEPCAO",
    12: "IMPRESSAO LAUDO",
    13: "IMPRESSAO ETIQUETA",
    14: "CONGELADO",
    15: "ASSINATURA LAUDO",
    16: "ASSINATURA PROVISORIA",
    17: "IMPRESSAO PROTOCOLO",
}
CANCELLED_STATUS = 1

# Labels for marital status codes, which the sources store as strings.
MARITAL_STATUS_LABELS = {
    "1": "SOLTEIRO(A)",
    "2": "CASADO(A)",
    "3": "DIVORCIADO(A)",
    "4": "DESQUITADO(A)",
    "5": "SEPARADO(A)",
    "6": "VIUVO(A)",
}
OTHER_MARITAL_STATUS = "OUTRO(A)"

# Medical audit verdicts for a report, keyed by score.
AUDIT_VERDICT_LABELS = {
    1: "Laudo em Concordancia",
    2: "Correcao do Formato do Laudo",
    3: "Erro Conceitual Parcial",
    4: "Erro Conceitual Completo",
}

# Maps company id to warehouse site id for teleradiology clients that belong to the group.
CLIENT_TO_SITE = {
    4: 1,
    11: 18,
    26: 10,
    69: 5,
    67: 6,
    56: 4,
    66: 9,
    62: 20,
    51: 2,
    40: 11,
    9: 19,
    60: 8,
    53: 3,
}


def decode(code: Column, mapping: Mapping) -> Column:
    """Look up `code` in `mapping`, returning null for a null or unknown code."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), code)


def visit_status_label(code: Column) -> Column:
    """Return the visit status label, or null if the code is unknown."""
    return decode(code, VISIT_STATUS_LABELS)


def marital_status_label(code: Column) -> Column:
    """The name of a marital status. Anything but an exact known code counts as "other"."""
    return coalesce(decode(code, MARITAL_STATUS_LABELS), lit(OTHER_MARITAL_STATUS))


def audit_score_label(score: Column) -> Column:
    """Return the verdict for an audit score, or null if the report was not audited."""
    return decode(score, AUDIT_VERDICT_LABELS)


def site_crosswalk(client_company: Column) -> Column:
    """Map a teleradiology client to its warehouse site id, or null if it is outside the group."""
    return decode(client_company, CLIENT_TO_SITE).cast("bigint")


def bucketize(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the label of the first bucket whose upper bound is at least `value`, else null."""
    return coalesce(
        *(when(value <= bound, label) for label, bound in upper_bounds.items())
    )
