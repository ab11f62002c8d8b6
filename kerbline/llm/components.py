"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kerbline.llm.execution import checkpoint_and_coalesce
from kerbline.llm.groups import Groups


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id``, the smallest reachable node, for each node that can reach a smaller one.

    ``raw_edges`` has two id columns, in either direction and possibly with duplicates. A node's parent is its smallest
    neighbour. Each iteration redirects a node's parent edge to its grandparent, and every other edge to the parents
    of its endpoints. This halves every path and converges when the graph is a set of stars. Parents are computed by
    partial aggregation and attached with a salted join, so no task ever holds all the neighbours of a node.
    """
    edges = _normalize_edges(raw_edges)
    while True:
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, low) AS (node, neighbour)"
        )
        nodes, (num_unconverged, *size_stats) = checkpoint_and_coalesce(
            adjacency.groupBy("node").agg(
                F.min("neighbour").alias("parent"), count("*").alias("size")
            ),
            "count_if(parent < node AND size > 1)",
            "zeroifnull(sum(size))",
            "zeroifnull(max(size))",
        )
        if not num_unconverged:
            return edges.select(
                col("high").alias("node"), col("low").alias("component_id")
            )

        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents = Groups(
                nodes.toDF(endpoint, f"{endpoint}_parent", "size"),
                [endpoint],
                *size_stats,
            )
            edges = parents.attach(edges, spread_by=other_endpoint).drop("size")
        edges = _normalize_edges(
            edges.selectExpr("if(low = high_parent, high, high_parent)", "low_parent")
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.toDF("one", "other").filter("one != other")
    directed = without_self_loops.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    return checkpoint_and_coalesce(directed.distinct())[0]
