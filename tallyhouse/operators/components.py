"""Connected components using alternating small-star and large-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, and the number of iterations is logarithmic in the length of the longest chain,
whereas label propagation would need one iteration per hop.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier, named_columns
from tallyhouse.operators.lookup import lookup
from tallyhouse.runtime import create_rolling_store


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*named_columns(smallest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    return lookup(edges, _find_min_neighbours(edges), ["high"]).selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        *named_columns(edges="count(*)", is_high="bool_or(is_high)")
    )
    return degrees.filter("is_high AND edges > 1").isEmpty()


def find_connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each ``node`` of an edge list with its ``root``, the smallest node in its component.

    Root nodes are omitted. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints_sql = f"{identifier(src)}, {identifier(dst)}"
    oriented_edges = df.selectExpr(
        f"greatest({endpoints_sql}) AS high", f"least({endpoints_sql}) AS low"
    )
    checkpoint = create_rolling_store(df.sparkSession)
    edges = checkpoint(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(edges))
        edges = checkpoint(_large_star(edges).distinct())
    return edges.selectExpr("high AS node", "low AS root")
