"""Select one event per key, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wardhouse.operators.joins import join_parent
from wardhouse.operators.sizing import is_broadcastable
from wardhouse.scratch import materialize


def first_event(events: DataFrame, key: str, time: str, alias: str) -> DataFrame:
    """Return the earliest event time for each key, in a column named `alias`."""
    return events.groupBy(key).agg(F.min(time).alias(alias))


def join_requests(events: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Join each event to the unique request for its key. Duplicate events may be dropped.

    Unless the requests can be broadcast, events are deduplicated first, since a heavily redelivered
    event would otherwise skew one task. Pass only the required event columns.
    """
    if not is_broadcastable(requests):
        events = materialize(events.distinct(), "events")
    return join_parent(events, requests, [key], spread_by=events.columns)


def first_event_after(
    events: DataFrame,
    requests: DataFrame,
    key: str,
    time: str,
    after: str,
    **orderings: Sequence[str],
) -> DataFrame:
    """For each request with later events, return the first such event under each ordering.

    Each keyword names an output struct column and lists the event columns to sort by, which become
    its fields. An ordering that starts with `time` makes this a forward as-of join.
    """
    agg_exprs = (
        F.min(struct(*columns)).alias(name) for name, columns in orderings.items()
    )
    required_cols = dict.fromkeys([key, time, *chain.from_iterable(orderings.values())])
    joined_df = join_requests(
        events.select(*required_cols), requests.select(key, after), key
    )
    return joined_df.filter(col(time) > col(after)).groupBy(key).agg(*agg_exprs)
