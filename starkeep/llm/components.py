"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Edges are directed from ``high`` to ``low``, and their count never grows. To handle skew,
high-degree nodes are only aggregated, or joined on the side that adaptive query execution splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starkeep.llm.execution import store
from starkeep.operators.grouping import aggregate_by_key


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["high"], F.min("low").alias("least"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        edges.join(_min_neighbours(edges), "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("leaf").alias("leaf"), count("*").alias("degree")
    )
    return degrees.where("leaf AND degree > 1").isEmpty()


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``component``, the smallest id connected to it.

    The smallest id itself has no output row. Nulls, self-loops and duplicate edges are ignored.
    """
    valid_edges = edge_list.toDF("a", "b").where("a <> b")
    edges = store(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(small_star(large_star(edges)))
    return edges.toDF("id", "component")
