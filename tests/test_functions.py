"""Table-driven tests for column expressions. Names and tax numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import create_df
from wardhouse.functions import amounts, codes, coercion, text, times

# This local time falls in a DST gap in the session time zone of `spark_at_scale`.
DST_GAP_TIME = datetime(2018, 11, 4, 0, 30)

CASES = {
    "visit status": (
        codes.visit_status_label,
        "code int",
        [(1, "CANCELADO"), (17, "IMPRESSAO PROTOCOLO"), (18, None), (None, None)],
    ),
    "marital status": (
        codes.marital_status_label,
        "code string",
        [("2", "CASADO(A)"), ("7", "OUTRO(A)"), (" 2", "OUTRO(A)"), (None, "OUTRO(A)")],
    ),
    "crosswalk": (
        codes.site_crosswalk,
        "id bigint",
        [(4, 1), (69, 5), (5, None), (2**32 + 4, None)],
    ),
    "audit verdict": (
        codes.audit_score_label,
        "score int",
        [(4, "Erro Conceitual Completo"), (0, None)],
    ),
    "signed amount": (
        amounts.signed_amount,
        "amount decimal(18,2), is_expense boolean",
        [(Decimal(10), True, -10), (Decimal(-10), True, 10), (Decimal(10), None, 10)],
    ),
    "licence": (
        text.licence_id,
        "number string, state string",
        [("0123", "GO", "0123-GO"), ("123", None, None)],
    ),
    "complement": (
        text.complement_label,
        "label string",
        [("01 - A", "A"), ("a- b- c", "b"), ("a-b", ""), ("", ""), (None, None)],
    ),
    "tax key": (
        text.tax_key,
        "number string",
        [
            ("123.456.789-01", "12345678901"),
            ("11111111112", "11111111112"),
            ("111.111.111-11", None),
            ("1234567890", None),
            ("123456789012", None),
            ("1234567890\N{ARABIC-INDIC DIGIT ONE}", None),
        ],
    ),
    "name key": (
        text.name_key,
        "name string",
        [
            ("  Conceição   Sá ", "CONCEICAO SA"),
            ("Jose\N{COMBINING ACUTE ACCENT}", "JOSE"),
            ("Nguyễn\tØ", "NGUYEN\tØ"),
            (None, ""),
        ],
    ),
    "legacy booking text": (
        times.booking_time_text,
        "moment timestamp_ntz",
        [
            (datetime(2021, 3, 9, 15, 47, 12, 999_999), "2021-03-09 03:03:12"),
            (datetime(2021, 12, 1, 0, 5), "2021-12-01 12:12:00"),
            (DST_GAP_TIME, "2018-11-04 12:11:00"),
            (None, None),
        ],
    ),
    "corrected booking text": (
        partial(times.booking_time_text, corrected=True),
        "moment timestamp_ntz",
        [(datetime(2021, 3, 9, 15, 47, 12, 5), "2021-03-09 15:47:12")],
    ),
    "date plus time": (
        times.combine_date_time,
        "day date, clock string",
        [
            (DST_GAP_TIME.date(), "00:30:00", DST_GAP_TIME),
            *(
                (date(2021, 1, 1), invalid, None)
                for invalid in ("24:00:00", "9:00:00", "09:00:00\n", "")
            ),
            (None, "09:00:00", None),
        ],
    ),
    "minutes across a clock change": (
        times.minutes_between,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2018, 11, 3, 23), datetime(2018, 11, 4, 3, 0, 30), 240.5)],
    ),
    "hour start": (
        times.hour_start,
        "moment timestamp_ntz",
        [(DST_GAP_TIME, datetime(2018, 11, 4))],
    ),
    "slots around the epoch": (
        partial(times.time_slot, seconds=1800),
        "moment timestamp_ntz",
        [(datetime(1969, 12, 31, 23, 40), -1), (datetime(1970, 1, 1, 0, 20), 0)],
    ),
    "month label": (
        times.month_label,
        "day date",
        [(date(2021, 3, 9), "2021/03"), (None, None)],
    ),
    "strict integer": (
        coercion.strict_integer,
        "text string",
        [
            ("-007", -7),
            *((invalid, None) for invalid in ("+1", " 1", "1\n", "1.0", "9" * 19, "")),
        ],
    ),
    "strict time": (
        coercion.strict_time,
        "text string",
        [
            ("0001-01-01 00:00:00", datetime.min),
            ("2018-11-04 00:30:00", DST_GAP_TIME),
            *(
                (f"{invalid} 00:00:00", None)
                for invalid in ("0000-01-01", "2021-02-29", "09/03/2021")
            ),
            ("2021-03-09", None),
        ],
    ),
    "strict flag": (
        coercion.strict_flag,
        "text string",
        [("true", True), ("false", False), ("True", None), ("1", None)],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_expression(spark_at_scale, case):
    function, schema, examples = CASES[case]
    input_df = create_df(spark_at_scale, schema, [example[:-1] for example in examples])
    results = input_df.select(function(*map(col, input_df.columns))).toArrow().column(0)
    assert results.to_pylist() == [example[-1] for example in examples]
