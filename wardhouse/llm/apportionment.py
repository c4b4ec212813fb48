"""Sainte-Laguë apportionment over any number of parties, without enumerating every seat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from wardhouse.operators.ordered import (
    count_before,
    group_size,
    group_sum,
    with_window_measures,
)


def apportion(parties: DataFrame) -> DataFrame:
    """Allocate each house's seats among its parties, returning `house`, `party` and `seats`.

    The input has one row per `house` and `party`, with the party's `votes` and the house's
    `house_seats`. A party's quotient for its n-th seat is votes / (2n - 1). Seats go to the highest
    quotients, with ties broken by ascending `party`. A party without votes gets no seat.

    Rounded shares of a slightly smaller and a slightly larger house give lower and upper bounds.
    Only the candidate seats between them, at most three per party on average, are ranked.
    """
    with_totals = with_window_measures(
        parties,
        ["house"],
        ["party"],
        all_votes=group_sum(col("votes")),
        rivals=group_size(),
    )

    def rounded_share(house_seats: Column) -> Column:
        share = coalesce(try_divide("votes", "all_votes"), lit(0))
        return floor(share * greatest(house_seats, lit(0)) + 0.5)

    with_bounds = with_totals.withColumns(
        {
            "sure": rounded_share(col("house_seats") - col("rivals")),
            "most": rounded_share(col("house_seats") + col("rivals")),
        }
    )
    # Each party's first row represents its guaranteed seats and sorts after every candidate seat.
    is_candidate = col("seat") > col("sure")
    quotient = when(is_candidate, col("votes") / (2 * col("seat") - 1)).otherwise(-1)
    candidates = with_bounds.withColumn("seat", explode(sequence("sure", "most")))
    ranked = with_window_measures(
        candidates.withColumn("weakness", -quotient),
        ["house"],
        ["weakness", "party", "seat"],
        stronger=count_before(),
        all_sure=group_sum(when(~is_candidate, col("sure"))),
    )
    is_awarded = is_candidate & (col("all_sure") + col("stronger") < col("house_seats"))
    return ranked.groupBy("house", "party").agg(
        (F.min("sure") + count_if(is_awarded)).alias("seats")
    )
