"""Connected components of who chatted with whom.

Nodes are user ids; every message with both a customer and an agent links
the two. Components are found by min-label propagation with pointer jumping:
each round every node takes the smallest label among itself and its
neighbours, then jumps to its label's label, which roughly halves the
remaining distance. Each round is two joins and a grouped minimum;
the labels are checkpointed to the shared checkpoint folder every round, so
lineage stays short and a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import shared_dir


def interaction_edges(raw: DataFrame) -> DataFrame:
    """Distinct undirected customer-agent edges, both directions, as (src, dst)."""
    pairs = (
        raw.where(F.col("customerId").isNotNull() & F.col("agentId").isNotNull())
        .select(F.col("customerId").alias("a"), F.col("agentId").alias("b"))
        .distinct()
    )
    return (
        pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` where label is the smallest node id of the node's component.

    ``edges`` holds every link in both directions. Labels only ever decrease,
    so the rounds end when none changes. Every round is checkpointed (reliably,
    to the shared folder) before its convergence check, so each round is
    computed once and its lineage cut.
    """
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label")
    ).checkpoint()
    while True:
        neighbour_min = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("candidate"))
        )
        spread = labels.join(neighbour_min, "node").select(
            "node", F.least("label", "candidate").alias("label")
        )
        targets = spread.select(F.col("node").alias("target"), F.col("label").alias("target_label"))
        jumped = (
            spread.join(targets, spread["label"] == targets["target"])
            .select("node", F.least("label", "target_label").alias("label"))
            .checkpoint()
        )
        previous = labels.withColumnRenamed("label", "previous_label")
        changed = (
            jumped.join(previous, "node").where(F.col("label") != F.col("previous_label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels


def interaction_components(raw: DataFrame) -> DataFrame:
    """Per user id: its component (smallest id in it) and the component's size."""
    labels = connected_components(interaction_edges(raw))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )
