"""Distributed connected components for graphs of any size.

Alternating large-star and small-star steps turn each component into a star around its smallest
node (Kiveris et al., "Connected components in MapReduce and beyond", 2014). The edge count never
grows, and no step collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull

from entrymill.llm.staging import StageFn, StagedTable, join_staged


def connected_components(edges: DataFrame, stage: StageFn) -> StagedTable:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    In `edges`, `node` must be the larger endpoint and `root` the smaller.
    """
    current_edges = stage(edges.select("node", "root").distinct())
    while True:
        min_neighbours = stage(_min_neighbours(current_edges.rows))
        relinked_edges = stage(_large_star(current_edges.rows, min_neighbours)).rows
        if (
            min_neighbours.count == current_edges.count
            and relinked_edges.filter("moved").isEmpty()
        ):
            return current_edges
        current_edges = stage(
            _small_star(relinked_edges, stage(_min_neighbours(relinked_edges)))
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, min_neighbours: StagedTable) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbour; `moved` flags changes."""
    min_by_root = StagedTable(
        min_neighbours.rows.withColumnRenamed("node", "root"), min_neighbours.count
    )
    return join_staged(edges, min_by_root, ["root"], "left", spread_by="node").select(
        "node",
        coalesce("least", "root").alias("root"),
        isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, min_neighbours: StagedTable) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    non_min_edges = join_staged(
        edges, min_neighbours, ["node"], spread_by="root"
    ).filter("root > least")
    return (
        non_min_edges.select("root", "least")
        .unionAll(min_neighbours.rows)
        .toDF("node", "root")
        .distinct()
    )
