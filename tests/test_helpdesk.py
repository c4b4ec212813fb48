"""Tests for strict JSON parsing and paginated scans. The malformed pages and tickets are synthetic."""

import json

import pytest

from tests.support import (
    create_df,
    make_page_body,
    to_sorted_rows,
    ticket,
    write_landing,
)
from wardhouse.extracts import helpdesk
from wardhouse.operators.nested import parse_json_pages
from wardhouse.plans.helpdesk import HelpdeskLoader
from wardhouse.sources import Sources
from wardhouse.sources.paged import RecordedPageSource, UrlPageSource, scan_pages
from wardhouse.sources.schemas import SCHEMAS, TICKET_KEYS


def parse_page_bodies(spark, *bodies):
    pages = [(fetch_id, 1, 1, 1, body) for fetch_id, body in enumerate(bodies)]
    return helpdesk.parse_page_items(
        create_df(spark, SCHEMAS["ticket_pages"].toDDL(), pages)
    )


def make_custom_field(field_id, value):
    return {"id": field_id, "label": "Setor", "value": value}


def test_page_must_be_single_json_object_with_data_array(spark):
    valid = make_page_body(ticket("a"))
    malformed = [
        None,
        "",
        "null",
        valid[:-1],
        f"{valid} x",
        f"{valid}{valid}",
        f"{valid},{valid}",
        f"{valid}]",
    ]
    malformed += [
        f"[{valid}]",
        valid.replace('"', "'"),
        valid.replace("null", "NaN"),
        valid[:-2] + ",]}",
    ]
    malformed += [
        '{"data": null}',
        '{"Data": []}',
        json.dumps({"data": json.dumps([ticket("a")])}),
    ]
    malformed += [f'{valid},"end"', f'{valid},"end"]', "[" * 100_000]
    accepted = [f" \n{valid}\t", '{"data": []}', '{"data": 1, "data": []}']
    items_df = parse_page_bodies(spark, *malformed, *accepted)
    rejects_df = helpdesk.extract_rejects(items_df).select(
        "fetch_id", "reason", "raw_text"
    )
    assert to_sorted_rows(rejects_df) == [
        (fetch_id, "bad_page", body) for fetch_id, body in enumerate(malformed)
    ]
    assert to_sorted_rows(
        helpdesk.filter_valid_tickets(items_df).select("fetch_id")
    ) == [(len(malformed),)]


def test_rejected_item_does_not_affect_other_items(spark):
    fields = [
        make_custom_field(None, "x"),
        {"id": "b"},
        json.dumps(make_custom_field("c", "x")),
        make_custom_field("d", None),
    ]
    body = make_page_body(
        ticket("no title", [{}], without=["titulo"], Titulo="x"),
        ticket(None),
        json.dumps(ticket("text, not an object")),
        ticket("fine", fields),
        ticket("fields as text", json.dumps([make_custom_field("e", "x")])),
    )
    items_df = parse_page_bodies(spark, body)
    rejects_df = helpdesk.extract_rejects(items_df).drop(*helpdesk.PAGE_KEY, "raw_text")
    assert to_sorted_rows(rejects_df) == [
        (0, None, "missing_keys", "titulo"),
        (1, None, "null_id", None),
        (2, None, "missing_keys", ",".join(sorted(TICKET_KEYS))),
        (3, 0, "null_id", None),
        (3, 1, "missing_keys", "label,value"),
        (3, 2, "missing_keys", "id,label,value"),
    ]
    assert to_sorted_rows(helpdesk.extract_custom_fields(items_df)) == [
        ("d", "fine", "Setor", None)
    ]


def test_deduplication_keeps_first_ticket_and_adds_new_fields_from_duplicates(spark):
    title = ' "olá" 😀\n' * 3_000
    original = ticket(
        7,
        [make_custom_field("a", 1)],
        titulo=title,
        protocolo=10**25,
        status=True,
        deadline="null",
    )
    duplicate = ticket(
        "7",
        [make_custom_field("a", 2), make_custom_field("b", 3) | {"idchamado": "8"}],
        titulo="later",
    )
    items_df = parse_page_bodies(
        spark, make_page_body(original), make_page_body(duplicate)
    )
    tickets_df = helpdesk.extract_tickets(
        items_df, "titulo", "protocolo", "status", "deadline"
    )
    assert to_sorted_rows(tickets_df) == [("7", title, str(10**25), "true", "null")]
    fields_df = helpdesk.extract_custom_fields(items_df).drop("label")
    assert to_sorted_rows(fields_df) == [("a", "7", "1"), ("b", "7", "3")]


@pytest.mark.parametrize(
    "second_page, tickets, fields",
    [("<html>", ["old"], ["old"]), (make_page_body(ticket("new")), ["new"], [])],
    ids=["no ticket keeps both tables", "a ticket without fields replaces both"],
)
def test_fields_are_replaced_along_with_tickets(
    spark, tmp_path, second_page, tickets, fields
):
    bodies = {
        1: make_page_body(ticket("old", [make_custom_field("a", 1)]), 5),
        2: second_page,
    }
    pages = [dict(fetch_id=run, run_no=run, body=body) for run, body in bodies.items()]
    sources = Sources(spark, write_landing(tmp_path / "landing", ticket_pages=pages))
    loader = HelpdeskLoader(sources, str(tmp_path / "warehouse"))
    first_run_stats = loader.load_all([1, 2])[1]
    assert (first_run_stats.pages_read, first_run_stats.items_read) == (1, 2)
    assert [row.idchamado for row in loader.tickets.read().collect()] == tickets
    assert [row.idchamado for row in loader.fields.read().collect()] == fields
    assert loader.quarantine.read(only=[1]).first().raw_text == "5"


def test_scan_derives_page_count_from_first_page_and_writes_each_page_once(
    spark, tmp_path
):
    pages_by_account = {
        1: {
            1: make_page_body(1, 2, total=201),
            2: make_page_body(3, total=999),
            3: "<html>",
            6: make_page_body(),
        },
        2: {1: make_page_body(total=0)},
        3: {1: make_page_body(1, total=50.0)},
        4: {},
    }
    for account, pages in pages_by_account.items():
        (tmp_path / str(account)).mkdir()
        for page_no, body in pages.items():
            (tmp_path / str(account) / str(page_no)).write_text(body)
    # Create a directory at the path of page 5 so that every request for it fails.
    (tmp_path / "1" / "5").mkdir()
    base_urls = {
        account: (tmp_path / str(account)).as_uri() for account in pages_by_account
    }
    listings_df = create_df(
        spark,
        "account_id bigint, run_no int",
        [(account, 1) for account in pages_by_account],
    )
    page_source = UrlPageSource(base_urls, connections=2, backoff_seconds=0)
    output_dir = str(tmp_path / "landed")

    report_df = scan_pages(listings_df, page_source, output_dir).drop(
        "run_no", "fetch_id"
    )

    assert to_sorted_rows(report_df) == [
        (1, 1, 5, "read", 2),
        (1, 2, 5, "read", 1),
        (1, 3, 5, "broken", None),
        (1, 4, 5, "missing", None),
        (1, 5, 5, "broken", None),
        (3, 1, None, "unplanned", None),
        (4, 1, None, "unplanned", None),
    ]
    landed_df = (
        spark.read.parquet(output_dir)
        .orderBy("fetch_id")
        .select("account_id", "page_no")
    )
    assert list(map(tuple, landed_df.collect())) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 5),
        (2, 1),
        (3, 1),
    ]


def test_pages_exceeding_fast_parser_limits_are_parsed_losslessly(spark):
    huge_int = int("1" * 40)
    long_text = "x" * 21_000_000
    negative_zero_body = make_page_body(
        ticket(
            "zero", [make_custom_field("a", "MINUS"), {"id": huge_int}], titulo="MINUS"
        )
    )
    nested_body = make_page_body(ticket("deep", titulo=False, extra="NEST"))
    items_df = parse_page_bodies(
        spark,
        make_page_body(
            ticket(huge_int), ticket(huge_int + 1, titulo="😀"), [huge_int, "é"]
        ),
        negative_zero_body.replace('"MINUS"', "-0"),
        nested_body.replace('"NEST"', "[" * 1_200 + "]" * 1_200),
        make_page_body(ticket("long", titulo=long_text)),
    )
    tickets_df = helpdesk.filter_valid_tickets(items_df).selectExpr(
        "idchamado", "left(titulo, 5)", "length(titulo)"
    )
    assert to_sorted_rows(tickets_df) == [
        (str(huge_int), None, None),
        (str(huge_int + 1), "😀", 1),
        ("deep", "false", 5),
        ("long", "xxxxx", len(long_text)),
        ("zero", "-0", 2),
    ]
    small_page_items_df = items_df.filter("fetch_id < 2")
    assert to_sorted_rows(helpdesk.extract_custom_fields(small_page_items_df)) == [
        ("a", "zero", "Setor", "-0")
    ]
    rejects_df = helpdesk.extract_rejects(small_page_items_df).select("raw_text")
    assert to_sorted_rows(rejects_df) == [
        (f'[{huge_int},"é"]',),
        (f'{{"id":{huge_int}}}',),
    ]


def test_typical_page_uses_fast_path_without_changing_spark_conf(spark):
    original_conf = spark.conf.getAll
    pages_df = create_df(
        spark, "body string", [(make_page_body(ticket(10**17, deadline="2022-01-01")),)]
    )
    [item] = parse_json_pages(pages_df, "data", "total_itens").first()["items"]
    assert item.fast is not None and item.exact is None
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("total", [50 * 2**31, 10**40])
def test_scan_raises_on_page_count_overflow(spark, tmp_path, total):
    pages_df = create_df(
        spark,
        SCHEMAS["ticket_pages"].toDDL(),
        [(1, 1, 1, 1, make_page_body(total=total))],
    )
    with pytest.raises(Exception, match="more pages than can be numbered"):
        scan_pages(pages_df, RecordedPageSource(pages_df), str(tmp_path / "landed"))
