"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step computes a
per-node minimum with partial aggregation, then runs a join that splits high-degree nodes across
tasks, so a node's full adjacency list is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_insights.operators.joins import join_lookup
from order_insights.sources.storage import (
    materialize,
    delete_materialized,
    releases_scratch,
)


@releases_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    The two columns of ``links`` are the endpoints of undirected edges. Self-loops, duplicate edges
    and edges with a null endpoint do not affect the result.
    """
    endpoints = links.columns
    edges = links.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        delete_materialized(previous_edges)
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_lookup(edges, min_neighbors, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, min_neighbors, "high", "inner")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1)).count() == 0
