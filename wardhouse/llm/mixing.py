"""Weighted source mixing in fixed-size token blocks. Tokens are words in this module.

1. Allocate the token budget by weight. Each source's target is capped at its epoch limit, and the
   excess is redistributed among the other sources.
2. Apportion the budget's blocks to sources using the Sainte-Laguë method.
3. Hash-partition each source into shards of bounded size, and apportion its blocks to them by the
   same method. Each shard then has an integer quota and can be sampled independently.
4. Concatenate each shard's documents in a seeded order and cycle through them until the quota or
   epoch limit is reached. No document repeats before all in its shard have been used, and at most
   one document per shard is truncated.

Sources are never collected or iterated over on the driver, and no source has to fit in one task.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardhouse.llm.apportionment import apportion
from wardhouse.llm.corpus import stored, word_count
from wardhouse.operators.joins import join_parent
from wardhouse.operators.ordered import (
    count_before,
    group_sum,
    with_window_measures,
    sum_before,
)
from wardhouse.scratch import release

WORD_END_PATTERN = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters. `budget` is a multiple of corpus size, `max_epochs` of source size."""

    budget: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 128
    shard_tokens: int = 2**20
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_tokens, self.shard_tokens) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and limits must be at least 1"
            )


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    return get(array(*map(lit, weights)), (col("source_no") % len(weights)).cast("int"))


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0
) -> Column:
    """Look up each source's weight by name, falling back to `default`."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def mix_sources(
    documents: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many tokens to sample from each document to match the source weights.

    `weight` is an expression over `source` and `source_no`; null or negative values count as zero.
    Adds the document's `size`, its source's `source_size` and `target`, and the number of tokens
    `taken` across all epochs. Also adds its `shard` within the source, its `offset` in the shard,
    the `shard_size`, and the shard's block `quota`. The result depends on the seed and the input
    rows, not on their partitioning.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows and rows without an id all count, and empty input yields empty output. If the
    epoch limit makes the budget unreachable, every source with a positive weight is capped at its
    limit. Other columns pass through unless their names collide with an output column.
    """
    # Wrap the source in a struct to make the join key null-safe.
    rows = documents.select(
        struct("*").alias("row"),
        struct("source").alias("origin"),
        word_count("text").alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )
    sizes = stored(rows.drop("row"), "mix-sizes")
    source_quotas = _compute_source_quotas(sizes, weight, config)
    shard_quotas = _compute_shard_quotas(_with_shards(sizes, source_quotas))
    release(sizes)

    shard_key = ["source_no", "shard"]
    sharded = join_parent(
        _with_shards(rows, source_quotas), shard_quotas, shard_key, spread_by=["draw"]
    )
    shard_window = Window.partitionBy(*shard_key).orderBy("draw", "size")
    offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    token_quota = least(
        col("quota") * config.block_tokens, col("shard_size") * config.max_epochs
    )
    epoch_size = greatest("shard_size", lit(1))
    full_epoch_tokens = call_function("div", token_quota, epoch_size) * col("size")
    partial_epoch_tokens = least(
        greatest(token_quota % epoch_size - offset, lit(0)), "size"
    )

    added_columns = [
        "size",
        "source_size",
        "target",
        "taken",
        "shard",
        "offset",
        "shard_size",
        "quota",
    ]
    passthrough_columns = [
        col("row")[c].alias(c)
        for c in documents.columns
        if c.lower() not in added_columns
    ]
    allocated = sharded.withColumns(
        {"offset": offset, "taken": full_epoch_tokens + partial_epoch_tokens}
    )
    return allocated.select(*passthrough_columns, *added_columns)


def build_mixed_corpus(mix: DataFrame) -> DataFrame:
    """Expand the output of `mix_sources` to one row per sampled document and zero-based `epoch`.

    If a shard's last block ends inside a document, that row is truncated to the sampled words.
    """
    truncated_text = array_join(
        F.slice(split("text", WORD_END_PATTERN), 1, col("n_used")), ""
    )
    is_truncated = col("n_used") < col("size")
    return _explode_epochs(mix).withColumn(
        "text", when(is_truncated, truncated_text).otherwise(col("text"))
    )


def build_packing_plan(mix: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build a sequence packing plan with one row per document chunk in each selected block.

    Returns `source`, `shard`, `block`, the chunk's `position` in the block, `doc_id`, and its word
    offsets `start` and `end` (exclusive). Only a block that hits the epoch limit can be incomplete.
    """
    block_size = lit(config.block_tokens)
    doc_start = expr("epoch * shard_size + offset")
    first_block, last_block = (
        call_function("div", pos, block_size)
        for pos in (doc_start, doc_start + col("n_used") - 1)
    )
    block_offset = col("block") * block_size - doc_start
    chunks = _explode_epochs(mix).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    return chunks.select(
        "source",
        "shard",
        "block",
        greatest(-block_offset, lit(0)).alias("position"),
        "doc_id",
        greatest(block_offset, lit(0)).alias("start"),
        least(block_offset + block_size, "n_used").alias("end"),
    )


def _explode_epochs(mix: DataFrame) -> DataFrame:
    """Explode each sampled document into one row per `epoch`, with its token count in `n_used`."""
    epochs = sequence(lit(0), ceil(col("taken") / col("size")) - 1)
    exploded = mix.filter("taken > 0").withColumn("epoch", explode(epochs))
    return exploded.withColumn("n_used", expr("int(least(size, taken - epoch * size))"))


def _compute_source_quotas(
    sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Return `source_no`, `source_size`, `target`, `blocks` and `shards` for each `origin`."""
    totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        # Count empty documents as one token to bound a shard's row count as well as its tokens.
        ceil(F.sum(greatest("size", lit(1))) / config.shard_tokens).alias("shards"),
    )
    sources = stored(totals, "mix-sources").select(
        "*",
        "origin.source",
        isnull("origin.source").alias("unnamed"),
        lit(0).alias("house"),
    )
    numbered = with_window_measures(
        sources, ["house"], ["unnamed", "source"], source_no=count_before()
    )
    weighted = numbered.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    targets = stored(_with_targets(weighted, config), "mix-targets")

    budget = targets.agg(F.sum("target")).first()[0] or 0
    apportionment_input = targets.select(
        "house",
        col("source_no").alias("party"),
        col("target").alias("votes"),
        lit(round(budget / config.block_tokens)).alias("house_seats"),
    )
    block_quotas = (
        apportion(apportionment_input).drop("house").toDF("source_no", "blocks")
    )
    return stored(
        targets.drop("house").join(block_quotas, "source_no"), "mix-source-quotas"
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight up to each source's limit, using non-iterative water-filling.

    Sources saturate in order of their limit-to-weight ratio. A source is saturated if its weighted
    share of the budget left by the preceding sources reaches its limit.
    """
    limit = col("source_size") * config.max_epochs
    weight = col("weight")
    capacity = when(weight > 0, limit).otherwise(0)
    with_running_totals = with_window_measures(
        sources.withColumn("room", try_divide(limit, weight)),
        ["house"],
        ["room", "source_no"],
        corpus_size=group_sum(col("source_size")),
        all_weight=group_sum(weight),
        weight_before=sum_before(weight),
        limits_before=sum_before(capacity),
    )
    budget = col("corpus_size") * config.budget
    remaining_weight = col("all_weight") - col("weight_before")
    is_saturated = (
        budget - col("limits_before")
    ) * weight >= capacity * remaining_weight
    with_saturation = with_window_measures(
        with_running_totals.withColumn("full", is_saturated),
        ["house"],
        ["source_no"],
        given=group_sum(when(col("full"), capacity).otherwise(0)),
        open_weight=group_sum(when(~col("full"), weight)),
    )
    share = (budget - col("given")) * weight / col("open_weight")
    target = when(col("full"), capacity).otherwise(share).alias("target")
    return with_saturation.select(
        "house", "origin", "source_no", "source_size", "shards", target
    )


def _with_shards(df: DataFrame, source_quotas: DataFrame) -> DataFrame:
    with_source = join_parent(df, source_quotas, ["origin"], spread_by=["draw"])
    return with_source.withColumn("shard", pmod("draw", "shards"))


def _compute_shard_quotas(df: DataFrame) -> DataFrame:
    """Return the `shard_size` and block `quota` for each `source_no` and `shard`."""
    totals = df.groupBy("source_no", "shard", "blocks").agg(
        F.sum("size").alias("shard_size")
    )
    shards = stored(totals, "mix-shards")
    quotas = apportion(shards.toDF("house", "party", "house_seats", "votes"))
    with_quotas = shards.join(
        quotas.toDF("source_no", "shard", "quota"), ["source_no", "shard"]
    )
    return stored(with_quotas.drop("blocks"), "mix-shard-quotas")
