"""Connected components and PageRank, implemented as joins and aggregations over an edge table.

Intermediate results are checkpointed to scratch storage, so executor loss costs at most one step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from wardhouse.operators.joins import join_parent
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.scratch import materialize, release

ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in edges `a`, `b` with its `component`'s representative node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). At each step, nodes are rehashed
    and each merges into the lowest-hash node among itself and its neighbours. The graph shrinks by
    a constant factor per step in expectation, so even long chains converge in few steps. Fully
    contracted components drop out.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    active_edges = _normalize_edges(symmetric_edges)
    mappings: list[DataFrame] = []
    while not active_edges.isEmpty():
        leader = least(
            _node_priority("a", len(mappings)),
            F.min(_node_priority("b", len(mappings))),
        )
        mapping = materialize(
            active_edges.groupBy("a").agg(leader["node"].alias("leader")), "merges"
        )
        mappings.append(mapping)
        contracted = active_edges
        for end, other in (("a", "b"), ("b", "a")):
            contracted = join_parent(
                contracted, mapping.toDF(end, "leader"), [end], spread_by=[other]
            )
            contracted = contracted.select(col("leader").alias(end), other)
        active_edges, previous_edges = _normalize_edges(contracted), active_edges
        release(previous_edges)

    components = (mappings.pop() if mappings else active_edges).toDF(
        "node", "component"
    )
    for mapping in reversed(mappings):
        labels = materialize_if_large(components, "components").toDF(
            "leader", "component"
        )
        components = join_parent(
            mapping, labels, ["leader"], "left", spread_by=["a"]
        ).select(
            col("a").alias("node"), coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("a") != col("b")).distinct(), "links")


def _node_priority(node_col: str, step: int) -> Column:
    return struct(
        xxhash64(lit(step), node_col).alias("hash"), col(node_col).alias("node")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct edges `source`, `target`, `weight`.

    Returns each `node` with its `weight_out`, `weight_in` and `score`. Scores start uniform and sum
    to 1. A dangling node (no outgoing edges) distributes its score uniformly over all nodes.
    """
    edges = materialize(edges, "edges")
    endpoints = "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
    nodes = materialize(
        edges.selectExpr(endpoints)
        .groupBy("node")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
        ),
        "nodes",
    )
    num_nodes, num_dangling = nodes.agg(
        count("*"), count_if(col("weight_out") == 0)
    ).first()
    if num_nodes == 0:
        return nodes.withColumn("score", lit(0.0))

    transitions = materialize(
        _transition_probabilities(edges, nodes, num_nodes), "flows"
    )
    uniform_score = when(isnull("target.node"), num_dangling).otherwise(1) / num_nodes
    incoming_score = F.sum(col("score") * col("share"))
    next_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    scores = transitions.groupBy("target").agg(uniform_score.alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(scores.toDF("source", "score"), "source")
        scores = contributions.groupBy("target").agg(next_score)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores, "scores")
    return nodes.join(scores.select("target.node", "score"), "node")


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, num_nodes: int
) -> DataFrame:
    """Return the transition probability (`share`) from `source` to `target`, both as struct(node).

    A virtual node with a null ID represents all dangling nodes: it receives a copy of their
    incoming scores and redistributes the total uniformly. Each iteration then needs only one join
    and one aggregation, with no global sum.
    """
    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    edge_probs = edges.join(nodes.withColumnRenamed("node", "source"), "source").select(
        "source", "target", (col("weight") / col("weight_out")).alias("share")
    )
    virtual_edges = nodes.select(virtual_node, "node", lit(1 / num_nodes)).toDF(
        *edge_probs.columns
    )
    dangling_share = when(col("weight_out") == 0, col("share")).otherwise(0.0)
    targets = stack(lit(2), "target", "share", virtual_node, dangling_share).alias(
        "target", "share"
    )
    return (
        edge_probs.unionByName(virtual_edges)
        .join(nodes.withColumnRenamed("node", "target"), "target")
        .select("source", targets)
        .groupBy(
            *(struct(col(end).alias("node")).alias(end) for end in ("source", "target"))
        )
        .agg(F.sum("share").alias("share"))
    )
