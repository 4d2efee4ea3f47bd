"""Connected components of an undirected graph held as a DataFrame of edges.

Labels start as the node itself and shrink to the smallest node of the
component by two moves per round: every node takes the smallest label among
itself and its neighbours, then jumps to the label of its label (pointer
jumping, which halves long chains). Each round is a join and a map-side
combined aggregation; the relaxed labels are checkpointed every round so
lineage stays one round deep, and the loop stops when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.sources.paths import shared_scratch_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough). Nodes are compared with Spark's ordering of their type
    (strings: by code point). Isolated nodes are their own component.
    """
    spark = nodes.sparkSession
    shared_scratch_root(spark)  # checkpoints go to the shared checkpoint folder
    both = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "a"), on="a").select(
            F.col("b").alias("node"), "label"
        )
        # Materialized before the self-join below, which then reads a fresh plan.
        relaxed = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        parent = relaxed.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = relaxed.join(parent, on="label", how="left").select(
            "node", F.least(F.col("label"), F.coalesce("jump", "label")).alias("label")
        )
        # One step from this round's checkpoint, so caching is enough here.
        updated = jumped.persist()
        changed = (
            updated.join(labels.withColumnRenamed("label", "old"), on="node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels.unpersist()
        labels = updated
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
