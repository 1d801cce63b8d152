"""Traverse the citation graph in `entry_refs` from a set of starting entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, lit

from entrymill.schemas import KEY
from entrymill.session import cached, write_with_metrics, get_parallelism
from entrymill.storage import OwnedFolder

MAX_BROADCAST_KEYS = 1_000_000

# After PLAIN_LEVELS levels, each level covers twice as many hops as the previous one (path
# doubling), as long as the shortcut links this requires stay within MAX_SHORTCUTS. This keeps the
# number of jobs low for long citation chains.
PLAIN_LEVELS = 12
MAX_SHORTCUTS = 20_000_000


def with_cited(entries: DataFrame, start: DataFrame, scratch: OwnedFolder) -> DataFrame:
    """Return the starting entries and all they cite transitively, with the minimum `depth` in hops.

    Only rows of `entries` are returned or traversed. The breadth-first search runs until no new
    entries are reached. Each level is written to `scratch`, which must outlive the result.
    """
    citations = entries.select(
        KEY, explode("entry_refs").alias("cited"), lit(1).alias("steps")
    )
    # Partition and sort the links once, so that each level's join shuffles only the frontier.
    partitioned = citations.dropna().repartition(
        get_parallelism(entries.sparkSession), KEY
    )
    with cached(partitioned.sortWithinPartitions(KEY)) as links:
        visited = _traverse_links(
            links, start.select(KEY, lit(0).alias("depth")), scratch
        )
    return entries.join(visited.groupBy(KEY).agg(F.min("depth").alias("depth")), KEY)


def _traverse_links(
    links: DataFrame, current_level: DataFrame, scratch: OwnedFolder
) -> DataFrame:
    """Return all reachable keys, with one row and `depth` for each `level` that visited the key.

    `links` holds every pair of keys at most `reach` hops apart. All depths up to `frontier_depth`
    are final, and the next level expands from the keys at exactly that depth.
    """
    levels_dir = scratch / "levels"
    schema = current_level.withColumn("level", lit(0)).schema
    level_sizes = []
    frontier_depth = 0
    reach = 1
    can_double = True
    while True:
        n_at_frontier = count_if(col("depth") == frontier_depth).alias("open")
        metrics = write_with_metrics(
            current_level, f"{levels_dir}/level={len(level_sizes)}", n_at_frontier
        )
        level_sizes.append(metrics["rows"])
        visited = scratch.spark.read.schema(schema).parquet(levels_dir.pattern)
        if metrics["open"] == 0:
            return visited
        if can_double and len(level_sizes) >= PLAIN_LEVELS:
            can_double = _count_doubled_links(links, reach) <= MAX_SHORTCUTS
            if can_double:
                links = scratch.stage(_double_reach(links, reach), f"links-{reach}")
                reach = 2 * reach
        current_level = (
            links.join(_get_frontier(visited, level_sizes, frontier_depth), KEY, "semi")
            .groupBy(col("cited").alias(KEY))
            .agg((F.min("steps") + frontier_depth).alias("depth"))
        )
        frontier_depth += reach


def _get_frontier(
    visited: DataFrame, level_sizes: list[int], frontier_depth: int
) -> DataFrame:
    """Return the last level's keys at `frontier_depth` that no earlier level visited."""
    is_last_level = col("level") == len(level_sizes) - 1
    candidates = visited.filter(
        is_last_level & (col("depth") == frontier_depth)
    ).select(KEY)
    earlier_levels = visited.filter(~is_last_level)
    if level_sizes[-1] <= MAX_BROADCAST_KEYS < sum(level_sizes[:-1]):
        # Broadcast so that the long tail of small levels scans earlier keys without shuffling them.
        earlier_levels = earlier_levels.join(broadcast(candidates), KEY, "semi")
    return candidates.join(earlier_levels, KEY, "anti")


def _double_reach(links: DataFrame, reach: int) -> DataFrame:
    """Double the reach of the links by extending each maximum-length link with a second link."""
    longest_links = links.filter(col("steps") == reach).select(
        KEY, col("cited").alias("via")
    )
    next_links = links.select(col(KEY).alias("via"), "cited", col("steps") + reach)
    shortcuts = longest_links.join(next_links, "via").drop("via")
    return (
        links.unionAll(shortcuts)
        .groupBy(KEY, "cited")
        .agg(F.min("steps").alias("steps"))
    )


def _count_doubled_links(links: DataFrame, reach: int) -> int:
    """Count the rows `_double_reach` would process, using node degrees instead of the join."""
    incoming = links.filter(col("steps") == reach).select(
        "cited", lit(True).alias("arrives")
    )
    endpoints = incoming.unionAll(links.select(KEY, lit(False)))
    n_rows = (count_if("arrives") + 1) * count_if(~col("arrives"))
    return (
        endpoints.groupBy("cited").agg(n_rows.alias("n")).agg(F.sum("n")).first()[0]
        or 0
    )
