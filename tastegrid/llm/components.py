"""Distributed and task-local connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from tastegrid.llm.frames import stored
from tastegrid.operators.skew import salted_join, with_key_aggregates

EDGE_SCHEMA = "node bigint, other bigint"


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Reduce edges (``node``, ``other``) to one edge from each node to the smallest node in its component.

    The smallest node itself has no output row. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which converge in few iterations even on long chains and never increase the edge count.
    """
    oriented_df = input_edges_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges_df = stored(oriented_df.where("node > other").distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)))
    return edges_df


def with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with one row per ``node``. An isolated node is its own component."""
    return (
        nodes_df.join(components_df, "node", "left")
        .withColumn("component", coalesce("other", "node"))
        .drop("other")
    )


def spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce the edges (``nodes[left]``, ``nodes[right]``) to at most one per node, preserving connectivity."""
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = nodes != nodes[root]
    return {"node": nodes[is_non_root], "other": nodes[root[is_non_root]]}


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its smallest neighbour, if that is smaller still."""
    parents_df = edges_df.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("parent")
    )
    with_parent_df = salted_join(edges_df, parents_df, ["other"], ["node"], "left")
    return with_parent_df.select("node", coalesce("parent", "other").alias("other"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    with_parent_df = with_key_aggregates(
        edges_df, ["node"], ["other"], parent=(F.min, "other")
    )
    return with_parent_df.selectExpr(
        "if(other = parent, node, other) AS node", "parent AS other"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, other, 0) AS (id, downward)")
    return (
        endpoints_df.groupBy("id")
        .agg(expr("sum(downward) > 0 AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )
