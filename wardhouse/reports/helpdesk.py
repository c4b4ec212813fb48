"""Helpdesk reports: SLA metrics, daily backlog and pivoted ticket custom fields."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.helpdesk import (
    get_current_tickets,
    extract_custom_fields,
    extract_tickets,
    parse_page_items,
    typed,
)
from wardhouse.functions.times import elapsed_minutes, month_start
from wardhouse.operators.backlog import daily_backlog
from wardhouse.operators.quantiles import quantile, ranked_values
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.scratch import materialize
from wardhouse.sources import Landing, Sources

FIELD_LABELS = ("Unidade", "Setor", "Equipamento", "Ramal")

# Maps each averaged metric in the SLA report to its source ticket column.
MEAN_METRICS = {
    "start_met_rate": "sla_inicializacao_cumprido",
    "deadline_met_rate": "sla_deadline_cumprido",
    "mean_rating": "avaliadoatendimento",
}


def ticket_sla_report(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Return ticket counts, SLA rates, median response time and rating per department and month."""
    time_cols = ["data_criacao", "dataprimeiraresposta", "dataencerramento"]
    created_at, first_response_at, closed_at = map(typed, time_cols)
    group_cols = ["departamento", "month_start"]
    tickets = get_current_tickets(
        Sources(spark, landing, run), "departamento", *time_cols, *MEAN_METRICS.values()
    ).withColumns(
        {name: typed(column).cast("double") for name, column in MEAN_METRICS.items()}
    )

    def compute_mean(name: str) -> Column:
        return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)

    return (
        ranked_values(
            tickets.withColumn("month_start", month_start(created_at)),
            group_cols,
            elapsed_minutes(created_at, first_response_at),
            count("*").alias("tickets"),
            count(closed_at).alias("closed"),
            *(F.sum(name).alias(f"{name}_sum") for name in MEAN_METRICS),
            *(count(name).alias(f"{name}_count") for name in MEAN_METRICS),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("closed").alias("closed"),
            compute_mean("start_met_rate"),
            compute_mean("deadline_met_rate"),
            quantile(0.5).alias("median_response_minutes"),
            compute_mean("mean_rating"),
        )
    )


def ticket_backlog_daily(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Count tickets opened, closed and still open for each department and day in the period.

    The period defaults to the first through last date on which any ticket was opened or closed.
    """
    time_cols = ["data_criacao", "dataencerramento"]
    tickets = get_current_tickets(
        Sources(spark, landing, run), "departamento", *time_cols
    )
    dated_tickets = tickets.withColumns(
        {name: typed(name).cast("date") for name in time_cols}
    )
    created, closed = map(col, time_cols)
    dated_tickets = materialize(
        dated_tickets.filter(created.isNotNull()), "dated-tickets"
    )
    min_date, max_date = dated_tickets.agg(
        F.min(created), F.max(greatest(created, closed))
    ).first()
    period = (start or min_date or date.max, end or max_date or date.max)
    return daily_backlog(dated_tickets, ["departamento"], created, closed, *period)


def ticket_custom_field_pivot(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    labels: Sequence[str] = FIELD_LABELS,
) -> DataFrame:
    """Pivot each ticket's custom fields into one column per label, and count the remaining fields.

    If several fields have the same label, the one with the smallest id is used.
    """
    items = parse_page_items(Sources(spark, landing, run).table("ticket_pages"))
    required_cols = [
        "fetch_id",
        "item_pos",
        "idchamado",
        "categoria",
        "fields",
        "reject",
    ]
    items = materialize_if_large(items.select(*required_cols), "helpdesk-items")
    label = col("label")
    pivot_cols = [name.lower() for name in labels]
    pivot_aggs = (min_by("value", when(label == name, col("id"))) for name in labels)
    pivoted_fields = (
        extract_custom_fields(items)
        .groupBy("idchamado")
        .agg(
            *(agg.alias(column) for agg, column in zip(pivot_aggs, pivot_cols)),
            count_if(label.isNull() | ~label.isin(*labels)).alias("other_fields"),
        )
    )
    return (
        extract_tickets(items, "categoria")
        .join(pivoted_fields, "idchamado", "left")
        .withColumn("other_fields", zeroifnull("other_fields"))
    )
