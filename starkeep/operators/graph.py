"""Hierarchy traversal and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from starkeep.operators.grouping import aggregate_by_key
from starkeep.sources.scratch import materialize


def find_ancestors(nodes: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Return the transitive closure as ``node``, ``ancestor`` and ``distance``.

    Each node is its own ancestor at distance 0. Traversal stops at a null or unknown parent, or
    at a cycle. Each iteration extends the longest paths by all known paths (path doubling).
    """
    node_ids = nodes.select(col(node_column).alias("ancestor"))
    edges = nodes.selectExpr(
        f"`{node_column}` AS node", f"`{parent_column}` AS ancestor", "1 AS distance"
    )
    paths = edges.where("node <> ancestor").join(node_ids, "ancestor", "left_semi")

    max_distance = 1
    while not (frontier := paths.where(col("distance") == max_distance)).isEmpty():
        extensions = paths.selectExpr(
            "node AS via", "ancestor", f"distance + {max_distance} AS distance"
        )
        extended_paths = (
            frontier.selectExpr("node", "ancestor AS via")
            .join(extensions, "via")
            .drop("via")
        )
        paths = materialize(
            paths.unionByName(extended_paths.where("node <> ancestor"))
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
    return node_ids.selectExpr(
        "ancestor AS node", "ancestor", "0 AS distance"
    ).unionByName(paths)


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest seeded hash."""
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    candidates_sql = ", ".join(
        f"struct(xxhash64({name}, {seed}) AS rank, {name} AS id)"
        for name in ("node", "neighbour")
    )
    return aggregate_by_key(
        symmetric_edges, ["node"], expr(f"min(least({candidates_sql})).id AS leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .where("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with an opaque ``component`` id.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration merges
    nodes into a neighbour, shrinking the graph by a constant fraction regardless of topology. The
    edge count never grows, and high-degree nodes are only ever aggregated or joined.
    """
    edges = materialize(edges.toDF("a", "b"))
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        contractions.append(_select_representatives(edges, seed=len(contractions)))
        edges = materialize(_contract_edges(edges, contractions[-1]))

    # A component's id is its final representative, the one with no remaining edges.
    labels = contractions.pop().toDF("node", "component")
    for representatives in reversed(contractions):
        labels = representatives.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels
