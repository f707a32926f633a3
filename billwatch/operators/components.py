"""Connected components of a graph held as an edge DataFrame.

Links come from shared keys (a card number, a name and birth date).  Linking
every pair of nodes that share a key would square the size of a large key's
group, so each key instead links its nodes to the key's smallest node: a
star per key, one edge per (key, node).

Components are found by min-label propagation over the undirected edges:
each node takes the smallest label among itself and its neighbours, then
jumps to its label's label, until no label changes.  Every round is a join and a map-side combined aggregate; the
labels are checkpointed to the session's reliable checkpoint folder each
round, so the plan stays one round deep and a lost executor recomputes only
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwatch.session import shared_dir


def star_edges(memberships: DataFrame, key: str, node: str = "node") -> DataFrame:
    """Edges (src, dst) from each node of a key to the key's smallest node."""
    hubs = memberships.groupBy(key).agg(F.min(node).alias("_hub"))
    return (
        memberships.join(hubs, key)
        .filter(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def _shortcut(labels: DataFrame) -> DataFrame:
    """Each node takes its label's label when smaller: a pointer jump.

    A label is always a node of the same component, so jumping keeps the
    components and halves the label paths along a chain each round.
    """
    hop = labels.select(F.col("node").alias("_via"), F.col("label").alias("_next"))
    return labels.join(hop, labels["label"] == hop["_via"], "left").select(
        "node", F.least(F.col("label"), F.coalesce(F.col("_next"), F.col("label"))).alias("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node.

    Rounds go on until no label changes, which a finite graph reaches.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint()
    labels = (
        both.groupBy(F.col("src").alias("node"))
        .agg(F.least(F.col("src"), F.min("dst")).alias("label"))
        .checkpoint()
    )
    while True:
        offers = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), F.col("label")
        )
        offered = (
            labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        )
        new = _shortcut(offered).checkpoint()
        changed = (
            new.join(labels.withColumnRenamed("label", "_old"), "node")
            .filter(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
