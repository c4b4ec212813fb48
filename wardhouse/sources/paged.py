"""Paginated JSON API ingestion: plan from page 1, fetch the rest in parallel, land all responses.

A listing is the result set of one helpdesk account in one extraction run. Response bodies are
landed raw, even if malformed, so the API is queried once and downstream jobs see the same pages.
"""

import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from wardhouse.operators.expansion import repeat_rows
from wardhouse.operators.nested import parse_json_pages
from wardhouse.operators.paging import page_count
from wardhouse.scratch import materialize
from wardhouse.sources.schemas import PAGE_ITEMS_KEY, PAGE_SIZE, PAGE_TOTAL_KEY, SCHEMAS

LISTING_KEY = ["account_id", "run_no"]
PAGE_KEY = [*LISTING_KEY, "page_no"]
RESPONSE_SCHEMA = SCHEMAS["ticket_pages"]

MAX_PAGE_NO = 2**31 - 1
PAGES_PER_BATCH = 32


class PageSource(Protocol):
    """Interface for fetching pages."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each requested (`account_id`, `run_no`, `page_no`) as `ticket_pages` rows.

        A request may get several responses, or none if the page does not exist.
        """


@dataclass(frozen=True)
class RecordedPageSource:
    """Serves requests from previously landed responses, to replay or audit a scan."""

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        return self.responses.join(requests, PAGE_KEY, "left_semi")


@dataclass(frozen=True)
class UrlPageSource:
    """Fetches pages on the executors, appending the page number to the account's base URL.

    At most `connections` requests run concurrently. A page that exhausts its retries is landed with
    a null body, and one that is not found is omitted. URLs may contain an access token, so they are
    kept out of query plans and logs.
    """

    addresses: Mapping[int, str] = field(repr=False)
    connections: int = 8
    attempts: int = 3
    timeout_seconds: float = 60.0
    backoff_seconds: float = 1.0

    def fetch(self, requests: DataFrame) -> DataFrame:
        # Fetch ids sort by run, account and page number, and are stable across task retries.
        account_index = (
            array_position(lit(sorted(self.addresses)), col("account_id")) - 1
        )
        listing_index = (
            col("run_no").cast("bigint") * len(self.addresses) + account_index
        )
        fetch_id = listing_index * (MAX_PAGE_NO + 1) + col("page_no")
        return (
            requests.select(fetch_id.alias("fetch_id"), *PAGE_KEY)
            .repartition(self.connections, "fetch_id")
            .mapInArrow(self._download, RESPONSE_SCHEMA)
        )

    def _download(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, PAGES_PER_BATCH):
                requests = batch.slice(offset, PAGES_PER_BATCH)
                exists, bodies = zip(*map(self._get, requests.to_pylist()))
                responses = requests.append_column(
                    "body", pa.array(bodies, pa.string())
                )
                yield responses.filter(pa.array(exists))

    def _get(self, request: dict) -> tuple[bool, str | None]:
        """Fetch a page with retries. Return whether it exists, and its body if it could be read."""
        url = (
            f"{self.addresses[request['account_id']].rstrip('/')}/{request['page_no']}"
        )
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            try:
                with urllib.request.urlopen(
                    url, timeout=self.timeout_seconds
                ) as response:
                    return True, response.read().decode("utf-8-sig")
            except (OSError, HTTPException, UnicodeDecodeError) as error:
                if _is_not_found(error):
                    return False, None
        return True, None


def _is_not_found(error: Exception) -> bool:
    if isinstance(error, urllib.error.HTTPError):
        return error.code == HTTPStatus.NOT_FOUND
    return isinstance(error, urllib.error.URLError) and isinstance(
        error.reason, FileNotFoundError
    )


def scan_pages(
    listings: DataFrame,
    page_source: PageSource,
    folder: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch all pages of the listings into the new `folder`, and return one row per planned page.

    A page's `outcome` is `read`, `broken` if no response was valid, or `missing` if there was none.
    A listing whose first page does not report a total gets a single `unplanned` row. A total of
    more than `MAX_PAGE_NO` pages raises an error.
    """
    spark = listings.sparkSession

    def land_pages(requests: DataFrame, mode: str) -> DataFrame:
        page_source.fetch(requests).select(*RESPONSE_SCHEMA.names).write.parquet(
            folder, mode
        )
        return spark.read.schema(RESPONSE_SCHEMA).parquet(folder)

    first_pages = listings.select(
        col("account_id").cast("bigint"),
        col("run_no").cast("int"),
        lit(1).alias("page_no"),
    )
    first_pages = materialize(first_pages, "first-pages")
    first_responses = first_pages.join(
        _summarize_responses(land_pages(first_pages, "errorifexists")), PAGE_KEY, "left"
    )
    planned = materialize(_plan_pages(first_responses, page_size), "planned-pages")
    responses = land_pages(
        planned.filter(col("page_no") > 1).select(*PAGE_KEY), "append"
    )

    is_planned = col("page_count").isNotNull()
    response = when(is_planned, col("response"))
    outcome = (
        when(~is_planned, "unplanned")
        .when(response.isNotNull(), "read")
        .when(col("responses") > 0, "broken")
        .otherwise("missing")
    )
    return planned.join(_summarize_responses(responses), PAGE_KEY, "left").select(
        *PAGE_KEY,
        "page_count",
        outcome.alias("outcome"),
        response["fetch_id"].alias("fetch_id"),
        response["item_count"].alias("item_count"),
    )


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each page's count of `responses` and its first valid one as the struct `response`."""
    item_count = array_size("items").alias("item_count")
    valid_response = when(
        col("items").isNotNull(), struct("fetch_id", item_count, "total")
    )
    return (
        parse_json_pages(responses, PAGE_ITEMS_KEY, PAGE_TOTAL_KEY)
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("responses"), F.min(valid_response).alias("response"))
    )


def _plan_pages(first_pages: DataFrame, page_size: int) -> DataFrame:
    """Return one row per page to fetch, or only page 1 with a null `page_count` if it's unknown."""
    total = col("response.total")
    error_message = format_string(
        "account %d announces more pages than can be numbered", "account_id"
    )
    num_pages = when(total > MAX_PAGE_NO * page_size, raise_error(error_message)).when(
        total >= 0, page_count(total, page_size)
    )
    listings = first_pages.select(*LISTING_KEY, num_pages.alias("page_count"))
    pages = repeat_rows(listings, coalesce("page_count", lit(1)), "page_no")
    return pages.withColumn("page_no", col("page_no").cast("int"))
