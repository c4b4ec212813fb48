"""Slow fallback JSON parser with no string or number size limits, for the rare pages needing it."""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

ELEMENT_FIELDS = {"record": pa.map_(pa.string(), pa.string()), "raw": pa.string()}
ITEM_TYPE = pa.struct(
    ELEMENT_FIELDS | {"children": pa.list_(pa.struct(ELEMENT_FIELDS))}
)
PAGE_TYPE = pa.struct({"items": pa.list_(ITEM_TYPE), "total": pa.string()})

# Pickle this module by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RawJson(str):
    """JSON text preserved verbatim, such as a numeric literal."""


def parse_page_exact(
    body: Column, items_key: str, total_key: str, children_key: str | None
) -> Column:
    """Parse `body` as `PAGE_TYPE`, with null fields unless it is an object with an items array.

    `total` is a JSON integer as a string. For duplicate keys the last wins, as in most parsers.
    """

    def parse_page(text: str | None) -> dict:
        page = _parse_json(text)
        items = _get_array(page, items_key)
        if items is None:
            return {}
        total = page.get(total_key)
        is_integer = isinstance(total, RawJson) and total.lstrip("-").isdigit()
        return {
            "items": list(map(to_item, items)),
            "total": total if is_integer else None,
        }

    def to_item(item: object) -> dict:
        children = _get_array(item, children_key) or []
        return _to_element(item) | {"children": list(map(_to_element, children))}

    @arrow_udf(from_arrow_type(PAGE_TYPE))
    def reread_exactly(bodies: pa.Array) -> pa.Array:
        return pa.array(map(parse_page, bodies.to_pylist()), PAGE_TYPE)

    return reread_exactly(body)


def _parse_json(text: str | None) -> object:
    def reject_constant(name: str):
        raise ValueError(f"{name} is not JSON")

    try:
        hooks = {
            "parse_int": RawJson,
            "parse_float": RawJson,
            "parse_constant": reject_constant,
        }
        return text and json.loads(text, **hooks)
    except (ValueError, RecursionError):
        return None


def _get_array(value: object, key: str | None) -> list | None:
    field = value.get(key) if isinstance(value, dict) else None
    return field if isinstance(field, list) else None


def _to_element(value: object) -> dict:
    def utf8(text: str) -> bytes:
        return text.encode(errors="replace")

    def to_text(field: object) -> bytes | None:
        return (
            None
            if field is None
            else utf8(field if isinstance(field, str) else _serialize_json(field))
        )

    record = (
        [(utf8(k), to_text(v)) for k, v in value.items()]
        if isinstance(value, dict)
        else None
    )
    return {"record": record, "raw": utf8(_serialize_json(value))}


def _serialize_json(value: object) -> str:
    """Serialize a value to JSON, keeping numbers verbatim. Handles nesting without recursion."""
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict | list):
            opening, closing = "{}" if isinstance(value, dict) else "[]"
            entries = (
                value.items()
                if isinstance(value, dict)
                else ((None, item) for item in value)
            )
            parts: list = [RawJson(opening)]
            for index, (key, entry) in enumerate(entries):
                key_prefix = (
                    "" if key is None else json.dumps(key, ensure_ascii=False) + ":"
                )
                parts += [RawJson("," * bool(index) + key_prefix), entry]
            stack += reversed([*parts, RawJson(closing)])
        else:
            is_verbatim = isinstance(value, RawJson)
            chunks.append(
                value if is_verbatim else json.dumps(value, ensure_ascii=False)
            )
    return "".join(chunks)
