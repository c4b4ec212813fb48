"""Parse landed helpdesk pages into tickets, custom fields and rejected records.

`parse_page_items` parses and validates each page once. All other outputs derive from its rows, so
a malformed page, ticket or field is rejected without affecting the rest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.functions.coercion import strict_flag, strict_integer, strict_time
from wardhouse.functions.evaluation import pushdown_barrier
from wardhouse.functions.text import concat_matching_names
from wardhouse.operators.merge import keep_first
from wardhouse.operators.nested import (
    missing_keys,
    as_record,
    child_items,
    parse_json_pages,
    raw_text,
)
from wardhouse.operators.sizing import repartition_if_small
from wardhouse.sources import Landing, Sources
from wardhouse.sources.schemas import (
    CUSTOM_FIELD_KEYS,
    CUSTOM_FIELDS_KEY,
    PAGE_ITEMS_KEY,
    PAGE_TOTAL_KEY,
    TICKET_KEYS,
)
from wardhouse.warehouse.tables import CUSTOM_FIELDS, TICKETS

# Strict casts for the ticket columns that reports need as integers, timestamps and booleans.
COERCIONS = {
    "protocolo": strict_integer,
    "prioridade": strict_integer,
    "tempotrabalho": strict_integer,
    "tempoabertura": strict_integer,
    "avaliadoatendimento": strict_integer,
    "data_criacao": strict_time,
    "deadline": strict_time,
    "dataprimeiraresposta": strict_time,
    "dataencerramento": strict_time,
    "avaliadoproblemaresolvido": strict_flag,
    "sla_inicializacao_cumprido": strict_flag,
    "sla_deadline_cumprido": strict_flag,
}

PAGE_KEY = ["fetch_id", "run_no", "page_no"]


def _build_reject(
    reason: str, payload: Column, missing: Column | None = None
) -> Column:
    return struct(
        lit(reason).alias("reason"),
        lit(missing).cast("string").alias("absent_keys"),
        payload.alias("raw_text"),
    )


def _validate_item(
    item: Column, record: Column, required_keys: Iterable[str], id_key: str
) -> Column:
    """Return a reject struct for an invalid ticket or custom field, or null if it is valid."""
    missing = missing_keys(record, required_keys)
    missing_keys_reject = _build_reject(
        "missing_keys", raw_text(item), array_join(missing, ",")
    )
    null_id_reject = _build_reject("null_id", raw_text(item))
    return when(size(missing) > 0, missing_keys_reject).when(
        record[id_key].isNull(), null_id_reject
    )


def _parse_custom_field(element: Column, record: Column) -> Column:
    reject = _validate_item(element, record, CUSTOM_FIELD_KEYS, "id")
    return struct(
        *(record[key].alias(key) for key in CUSTOM_FIELD_KEYS), reject.alias("reject")
    )


def parse_page_items(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per item, plus one per malformed page. Supports streaming input.

    Each row has the page key, `item_pos`, the ticket's values as strings, its custom `fields`, and
    `reject`, which is null for a valid ticket.
    """
    is_malformed = col("items").isNull()
    bad_page_reject = _build_reject("bad_page", col("body"))
    item, record = col("item"), col("record")
    fields = zip_with("elements", transform("elements", as_record), _parse_custom_field)
    pages = repartition_if_small(pages, "fetch_id")
    return (
        parse_json_pages(pages, PAGE_ITEMS_KEY, PAGE_TOTAL_KEY, CUSTOM_FIELDS_KEY)
        .select(*PAGE_KEY, "items", when(is_malformed, bad_page_reject).alias("reject"))
        .select(
            *PAGE_KEY, "reject", posexplode_outer("items").alias("item_pos", "item")
        )
        .filter(col("item_pos").isNotNull() | col("reject").isNotNull())
        .withColumn("record", pushdown_barrier(as_record(item)))
        .withColumn("elements", child_items(item, CUSTOM_FIELDS_KEY))
        .select(
            *PAGE_KEY,
            "item_pos",
            *(f"record.{key}" for key in TICKET_KEYS),
            fields.alias("fields"),
            coalesce(
                "reject", _validate_item(item, record, TICKET_KEYS, "idchamado")
            ).alias("reject"),
        )
    )


def filter_valid_tickets(items: DataFrame) -> DataFrame:
    """Return all valid ticket rows, including duplicates."""
    return items.filter(col("reject").isNull())


def extract_tickets(items: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid tickets, keeping the first occurrence of each.

    Selects the ticket id and `columns`, or all ticket columns if none are given. Duplicates occur
    when the paginated results shift between requests.
    """
    order_by = ["fetch_id", "item_pos"]
    output_columns = ["idchamado", *columns] if columns else TICKET_KEYS
    return keep_first(
        filter_valid_tickets(items).select(*output_columns, *order_by),
        ["idchamado"],
        order_by,
    ).drop(*order_by)


def extract_custom_fields(items: DataFrame) -> DataFrame:
    """Return the first value per ticket and custom field. Duplicate tickets may add new fields."""
    order_by = ["fetch_id", "item_pos", "field_pos"]
    fields = (
        filter_valid_tickets(items)
        .select("*", posexplode("fields").alias("field_pos", "field"))
        .filter(col("field.reject").isNull())
        .select("idchamado", *(f"field.{key}" for key in CUSTOM_FIELD_KEYS), *order_by)
    )
    return keep_first(fields, CUSTOM_FIELDS.keys, order_by).drop(*order_by)


def extract_rejects(items: DataFrame) -> DataFrame:
    """Return one row per malformed page, rejected ticket, and rejected field of a valid ticket."""
    is_rejected = col("reject").isNotNull()
    rejects = when(is_rejected, array("reject")).otherwise(col("fields.reject"))
    return (
        items.select("*", posexplode(rejects).alias("position", "verdict"))
        .filter(col("verdict").isNotNull())
        .select(
            *PAGE_KEY,
            "item_pos",
            when(~is_rejected, col("position")).alias("field_pos"),
            "verdict.*",
        )
    )


def get_current_tickets(sources: Sources, *columns: str) -> DataFrame:
    """Parse the landed ticket pages and deduplicate the tickets with `extract_tickets`."""
    return extract_tickets(parse_page_items(sources.table("ticket_pages")), *columns)


def typed(name: str) -> Column:
    """Cast a ticket's string column to its target type, returning null for invalid values."""
    return COERCIONS[name](col(name))


def helpdesk_tickets(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return the tickets for one run, without writing to the warehouse."""
    return TICKETS.conform(get_current_tickets(Sources(spark, landing, run)))


def ticket_custom_fields(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return the ticket custom fields for one run, without writing to the warehouse."""
    pages = Sources(spark, landing, run).table("ticket_pages")
    return CUSTOM_FIELDS.conform(extract_custom_fields(parse_page_items(pages)))


def typed_tickets(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return tickets with columns cast to integers, timestamps and booleans.

    A failed cast yields null and its column is listed in `bad_columns`, so a malformed value
    neither fails the job nor drops the ticket. Empty strings are treated as missing, not invalid.
    """
    cast_failures = {
        name: (col(name) != "") & typed(name).isNull() for name in COERCIONS
    }
    return get_current_tickets(Sources(spark, landing, run), *COERCIONS).select(
        "idchamado",
        *(typed(name).alias(name) for name in COERCIONS),
        concat_matching_names(cast_failures).alias("bad_columns"),
    )
