"""Connected components of a graph whose nodes are values of any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.joins import skew_aware_join
from gridpulse.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes get no output row. Large-star and small-star steps alternate (Kiveris et al. 2014), so even a long chain
    converges in few iterations. Neighbours are only aggregated or joined with salting, never collected per node.
    """
    edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        edges = materialize(edges.distinct())
        reversed_edges = edges.selectExpr("other AS node", "node AS other")
        neighbour_stats = _aggregate_neighbours(edges.union(reversed_edges))
        if neighbour_stats.filter("smallest < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "root")
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        joined = skew_aware_join(
            reversed_edges, neighbour_stats, "node", size="degree", spread_by="other"
        )
        edges = materialize(
            joined.selectExpr("other AS node", "least(node, smallest) AS other")
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of those neighbours.
        joined = skew_aware_join(
            edges,
            _aggregate_neighbours(edges),
            "node",
            size="degree",
            spread_by="other",
        )
        edges = joined.selectExpr(
            "if(other = smallest, node, other) AS node", "smallest AS other"
        )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(
            F.min("other").alias("smallest"), F.count("*").alias("degree")
        )
    )
