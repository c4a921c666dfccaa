"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least

from tickyard.operators.joins import join_lookup
from tickyard.workspace import materialize, materialize_with


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with the smallest node reachable from it, as ``component``.

    ``edges`` is a materialized DataFrame of ``node`` and ``neighbour`` that lists each edge in both directions.
    Label propagation runs until no label changes. In each iteration a node takes the minimum of its own label,
    its neighbours' labels and the label of the node its own label points to (pointer jumping, which shortens
    long chains). The edges of a high-degree node are distributed across many tasks.
    """
    labels = materialize(
        edges.groupBy("node").agg(least("node", F.min("neighbour")).alias("component"))
    )
    while True:
        all_edges = edges.select("node", "neighbour").union(
            labels.select("node", "component")
        )
        candidates = join_lookup(
            all_edges, labels.toDF("neighbour", "offer"), ["neighbour"]
        ).select("node", "offer")
        updated_labels, metrics = materialize_with(
            labels.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("component").alias("before"), F.min("offer").alias("component")),
            n_changed=count_if(col("component") != col("before")),
        )
        labels = updated_labels.select("node", "component")
        if not metrics["n_changed"]:
            return labels
