"""Label each connected component of fingerprints with its minimum document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from changewake.operators.graph import connected_components
from changewake.operators.skew import salted_join
from changewake.session import materialize


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``(node, first_id)`` rows: the component's minimum ``first_id``."""
    connected_nodes = materialize(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = salted_join(connected_nodes, min_ids, ["component"], ["node"]).select(
        "node", "component_id"
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
