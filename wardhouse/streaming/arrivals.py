"""Exactly-once loading of a stream into a warehouse table.

Structured Streaming discovers new files, transforms their rows, and appends them to a staging inbox
with its exactly-once file sink. All rows received since the table was last published form one
numbered arrival, applied in a single merge regardless of the number of micro-batches. The arrival
number is committed with the rows, so after any interruption the next call merges only pending rows.

Parsing, filtering and lookups belong in the stream. Joins with large tables belong in the merge,
where they run once per arrival and their hot keys can be detected and salted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardhouse.files import Folder
from wardhouse.warehouse.loads import PreparedLoad
from wardhouse.warehouse.store import Watermark, Table

STREAM_JOB = "stream"


def next_arrival_number(table: Table) -> int:
    """Return the number of the next arrival to merge into the table."""
    return table.version().marks.get(STREAM_JOB, 0) + 1


def _inbox_path(table: Table) -> str:
    return f"{table.location}/stream/inbox"


def run_incremental_load(
    stream: DataFrame, table: Table, merge: Callable[[DataFrame], PreparedLoad]
) -> None:
    """Drain the stream into the table's inbox, call `merge` on the new rows and publish the result.

    After an interruption, `merge` may be retried with the same rows plus newer ones, so its writes
    to any other table must be safe to retry. Only one call may run per table at a time.
    """
    arrival_number = next_arrival_number(table)
    inbox = _inbox_path(table)
    tagged_stream = stream.withColumn("arrival", lit(arrival_number))
    query = (
        tagged_stream.writeStream.format("parquet")
        .partitionBy("arrival")
        .option("checkpointLocation", f"{table.location}/stream/checkpoint")
        .trigger(availableNow=True)
        .start(inbox)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if f"arrival={arrival_number}" in Folder(table.spark, inbox).names():
        inbox_df = table.spark.read.schema(tagged_stream.schema).parquet(inbox)
        pending_df = inbox_df.filter(col("arrival") == arrival_number).drop("arrival")
        merge(pending_df).publish(
            Watermark(STREAM_JOB, arrival_number)
        ).discard_extract()


def list_merged_arrivals(table: Table) -> list[str]:
    """List the inbox partitions already merged into the table, which a retention job may delete."""
    merged = {f"arrival={number}" for number in range(1, next_arrival_number(table))}
    inbox = _inbox_path(table)
    return [
        f"{inbox}/{name}"
        for name in Folder(table.spark, inbox).names()
        if name in merged
    ]
