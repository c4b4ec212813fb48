"""Checks for ledger drift and suspected duplicate payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    struct,
    unix_date,
    when,
)

from wardhouse.defaults import CURRENT_RUN, PREVIOUS_RUN
from wardhouse.extracts.ledger import payment_ledger, payments_with_entry
from wardhouse.operators.joins import join_parent
from wardhouse.operators.merge import detect_drift, upsert_columns
from wardhouse.operators.ordered import count_before, min_before, with_window_measures
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.sources import Landing, Sources
from wardhouse.warehouse.store import Table
from wardhouse.warehouse.tables import LEDGER

BILL_KEY = ["cd_empresa", "cd_fornecedor", "nr_realizado"]


def warehouse_ledger_drift(
    spark: SparkSession,
    landing: Landing,
    run: int = CURRENT_RUN,
    warehouse: str | None = None,
    previous_run: int = PREVIOUS_RUN,
) -> DataFrame:
    """Return stored ledger rows that were changed (`stale`) or deleted (`gone`) at the source.

    The load updates two columns and never deletes, so settlements and deletions are not propagated.
    Without a `warehouse`, check the simulated result of loading `previous_run` and then `run`.
    """
    current_df = payment_ledger(spark, landing, run)
    if warehouse is None:
        current_df = materialize_if_large(current_df, "ledger")
        previous_df = payment_ledger(spark, landing, previous_run)
        stored_df = upsert_columns(previous_df, current_df, LEDGER.keys, LEDGER.update)
    else:
        stored_df = Table(spark, warehouse, LEDGER).read()
    return detect_drift(stored_df, current_df, LEDGER.keys).selectExpr(
        *LEDGER.keys,
        "drift",
        "stale_columns",
        "old.nr_realizado",
        "old.dt_realizacao AS stored_settled",
        "new.dt_realizacao AS current_settled",
    )


def _duplicate_candidate_days(payments: DataFrame, within_days: int) -> DataFrame:
    """Return each bill's dates with multiple entries within `within_days`, and their `nearby_days`.

    Payments are pre-aggregated by day, so the window is bounded however often a bill is paid.
    """
    date_window = (
        Window.partitionBy(*BILL_KEY)
        .orderBy(unix_date("dt_lancamento"))
        .rangeBetween(-within_days, within_days)
    )
    return (
        payments.groupBy(*BILL_KEY, "dt_lancamento")
        .agg(
            F.min("cd_lancamento").alias("lowest"),
            F.max("cd_lancamento").alias("highest"),
        )
        .select(
            *BILL_KEY,
            "dt_lancamento",
            collect_list("dt_lancamento").over(date_window).alias("nearby_days"),
            (
                F.min("lowest").over(date_window) != F.max("highest").over(date_window)
            ).alias("is_contested"),
        )
        .filter("is_contested")
        .drop("is_contested")
    )


def duplicate_payments(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN, within_days: int = 3
) -> DataFrame:
    """Return payments that appear to duplicate an earlier payment under another ledger entry.

    Payments match if they share a bill (company, supplier and amount) and are at most `within_days`
    apart. Matches are counted without a self-join, which would be quadratic for a standard fee.
    Within the window around each date, a bill's payments are ordered by id: a payment's duplicate
    count (`twins`) is the number of preceding payments minus those from its own entry.
    """
    payments = (
        payments_with_entry(Sources(spark, landing, run))
        .select("cd_pagamento", "cd_lancamento", "dt_lancamento", *BILL_KEY)
        .dropna()
        .filter(col("nr_realizado") != 0)
    )
    payments = materialize_if_large(payments, "payments")
    candidate_days = _duplicate_candidate_days(payments, within_days)
    candidates = join_parent(
        payments,
        candidate_days,
        [*BILL_KEY, "dt_lancamento"],
        spread_by=["cd_pagamento"],
    )
    candidates = candidates.withColumn("centre", explode("nearby_days")).drop(
        "nearby_days"
    )

    partition_cols = [*BILL_KEY, "centre"]
    order_cols = ["cd_pagamento"]
    first_payment = min_before(struct("cd_pagamento", "cd_lancamento"))
    is_duplicate_of_first = col("head.cd_lancamento") != col("cd_lancamento")
    first_of_other_entry = min_before(when(is_duplicate_of_first, col("cd_pagamento")))
    candidates = with_window_measures(
        candidates,
        partition_cols,
        order_cols,
        before=count_before(),
        head=first_payment,
    )
    candidates = with_window_measures(
        candidates,
        partition_cols,
        order_cols,
        first_of_other_entry=first_of_other_entry,
    )
    candidates = with_window_measures(
        candidates,
        [*partition_cols, "cd_lancamento"],
        order_cols,
        own_before=count_before(),
    )

    first_match_id = when(is_duplicate_of_first, col("head.cd_pagamento"))
    return (
        candidates.filter(col("centre") == col("dt_lancamento"))
        .select(
            "cd_pagamento",
            "cd_lancamento",
            "cd_fornecedor",
            "dt_lancamento",
            "nr_realizado",
            (col("before") - col("own_before")).alias("twins"),
            coalesce(first_match_id, "first_of_other_entry").alias("first_twin"),
        )
        .filter(col("twins") > 0)
    )
