"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from tapedeck.llm.execution import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum id in its ``component``.

    The minimum-id nodes themselves are omitted. The iteration count is logarithmic in component size, and the edge
    count never grows. Both sides of every join are materialized so Spark can split partitions skewed by hub nodes.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    steps = cycle((_large_star, _small_star))
    while True:
        edges = materialize(edges.filter("high != low").distinct()).rows
        endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, other)")
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("other").alias("least"), count("*").alias("degree")
            ),
            unsettled=expr("count_if(least < node AND degree > 1)"),
        )
        if not nodes.metrics["unsettled"]:
            return edges.selectExpr("high AS node", "low AS component")
        edges = next(steps)(edges, nodes.rows)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return edges.join(nodes, expr("low = node")).selectExpr("high", "least AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    return edges.join(nodes, expr("high = node")).selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )
