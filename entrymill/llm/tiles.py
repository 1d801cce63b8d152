"""Pairwise comparison within arbitrarily large groups, partitioned into tiles of bounded size.

Each member row has a group ID (`circle`), a `node` ID, the number of slots it occupies in a block
(`places`), and its group's `pivot` and `n_blocks`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from entrymill.llm.batches import split_batches
from entrymill.llm.staging import StageFn, join_staged

# A tile compares two blocks of a group. An assignment maps a node to one side of a tile.
_TILE_KEY = ("circle", "low", "high")
ASSIGNMENT_COLUMNS = (*_TILE_KEY, "node", "side")
_TILES_PER_BATCH = 256


def assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per block, replicating the pivot to each. Every member is its own `side`."""
    n_blocks = col("n_blocks")
    blocks = when(col("node") == col("pivot"), sequence(lit(0), n_blocks - 1))
    assignments = members.withColumn(
        "low", explode(blocks.otherwise(array(_block_id(n_blocks))))
    )
    return assignments.selectExpr(
        "circle", "low", "low AS high", "node", "node AS side"
    )


def seats_across_blocks(
    members: DataFrame, links: DataFrame, block_size: int, stage: StageFn
) -> DataFrame:
    """Assign tiles pairing each block of members not yet linked to the pivot with all other blocks."""
    is_unlinked = coalesce("root", "node") != col("pivot")
    flagged = stage(
        members.join(links, ["circle", "node"], "left").withColumn("open", is_unlinked)
    ).rows

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("places")).otherwise(0)) / block_size)

    block_counts = flagged.groupBy("circle").agg(
        count_blocks(col("open")).alias("n_open"),
        count_blocks(~col("open")).alias("n_settled"),
    )
    n_unlinked = col("n_open")
    n_linked = col("n_settled")
    own_block = when(col("open"), _block_id(n_unlinked)).otherwise(
        n_unlinked + _block_id(n_linked)
    )
    n_paired_blocks = when(col("open"), n_unlinked + n_linked).otherwise(n_unlinked)
    unresolved = join_staged(
        flagged,
        stage(block_counts.filter(n_unlinked > 0)),
        ["circle"],
        spread_by="node",
    )
    return _assign_to_block_pairs(unresolved, own_block, n_paired_blocks)


def assign_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each pair of members in a group is on different sides exactly once."""
    return _assign_to_block_pairs(members, _block_id(col("n_blocks")), col("n_blocks"))


def map_tiles(
    assignments: DataFrame,
    payload_col: str,
    prepare: Callable[[pa.RecordBatch], Iterable],
    compare: Callable[[np.ndarray, Sequence], np.ndarray],
    output_cols: Sequence[str],
) -> DataFrame:
    """Call `compare` on each tile's assignments, sorted by node, and their `prepare` outputs.

    Most tiles are very small, so preparation and the integer output rows are batched across tiles.
    """

    def iter_prepared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, payload_col):
            yield from zip(
                zip(*batch.select(ASSIGNMENT_COLUMNS).to_pydict().values()),
                prepare(batch),
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            zip(*rows)
            for _, rows in groupby(
                iter_prepared_rows(batches), lambda row: row[0][: len(_TILE_KEY)]
            )
        )
        results = (
            compare(np.array(tile_assignments, np.int64), items)
            for tile_assignments, items in tiles
        )
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(list(np.concatenate(chunk).T), output_cols)

    sorted_df = assignments.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{name} BIGINT" for name in output_cols)
    )


def _assign_to_block_pairs(
    members: DataFrame, own_block: Column, n_blocks: Column
) -> DataFrame:
    """Assign each member to the tiles pairing its block with its group's first `n_blocks` blocks."""
    assignments = members.withColumn("own", own_block)
    assignments = assignments.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    )
    side = when(col("own") == col("other"), col("node")).otherwise(col("own"))
    low = least("own", "other")
    high = greatest("own", "other")
    return assignments.select(
        "circle", low.alias("low"), high.alias("high"), "node", side.alias("side")
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)
