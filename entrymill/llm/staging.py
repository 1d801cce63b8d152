"""Materialized intermediate tables with known row counts, and size-aware join strategies."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, floor, lit, log2

from entrymill.llm.key_filter import bloom_filter_size, sift
from entrymill.operators.skew import skew_aware_join
from entrymill.session import write_with_metrics, overridden
from entrymill.storage import checkpoint_dataframe, scratch_folder

BROADCAST_SETTING = "spark.entrymill.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_WHILE_STAGING = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers process much smaller chunks, so larger batches only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class StagedTable:
    """A DataFrame and its row count, persisted to shared storage to survive executor loss."""

    rows: DataFrame
    count: int

    @property
    def broadcast_bytes(self) -> int:
        """The session's broadcast threshold in bytes."""
        return int(
            self.rows.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def fits_broadcast(self, row_bytes: int) -> bool:
        """Return whether the table can be broadcast, assuming at most `row_bytes` per row."""
        return self.count * row_bytes <= self.broadcast_bytes


StageFn = Callable[[DataFrame], StagedTable]


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function that materializes a DataFrame as a table. Tables are deleted on exit."""
    table_ids = itertools.count()
    with scratch_folder(spark) as folder:

        def stage(df: DataFrame) -> StagedTable:
            table_path = folder / f"table-{next(table_ids)}"
            with overridden(spark, _WHILE_STAGING):
                count = write_with_metrics(df, table_path.uri)["rows"]
            return StagedTable(
                spark.read.schema(df.schema).parquet(table_path.pattern), count
            )

        yield stage


def checkpoint_result(df: DataFrame) -> StagedTable:
    """Checkpoint a DataFrame that must outlive its staging area."""
    checkpointed = checkpoint_dataframe(df)
    return StagedTable(checkpointed, checkpointed.count())


def join_staged(
    df: DataFrame,
    table: StagedTable,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    row_bytes: int = 32,
    rereadable: bool = False,
) -> DataFrame:
    """Join `df` to a staged table with at most `row_bytes` per row.

    `how` is inner, left, semi or anti. A small table is broadcast and a large one is shuffled. If
    the join key may be skewed, set `spread_by` to a column that distinguishes rows with the same
    key; it is used to salt the hot keys.

    If a Bloom filter of a large table's keys can be broadcast, the rows it rules out skip the
    shuffle. Left and anti joins must read `df` twice to do this, so they use the filter only when
    `rereadable` is set, meaning that `df` is cheaper to reread than to shuffle.
    """
    if table.fits_broadcast(row_bytes):
        return df.join(broadcast(table.rows), list(on), how)

    def shuffle_join(left_df: DataFrame) -> DataFrame:
        if spread_by is None:
            return left_df.join(table.rows, list(on), how)
        return skew_aware_join(left_df, table.rows, on, spread_by, how)

    keeps_unmatched = how in ("left", "anti")
    n_words = bloom_filter_size(table.count, table.broadcast_bytes)
    if n_words is None or (keeps_unmatched and not rereadable):
        return shuffle_join(df)
    candidates, unmatched = sift(df, table.rows, on, n_words)
    joined = shuffle_join(candidates)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def join_sparse(
    df: DataFrame, lookup: StagedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to a lookup table of any width that matches few of its rows.

    `how` is inner or left. If the lookup keys, or a Bloom filter of them, can be broadcast,
    unmatched rows skip the shuffle.
    """
    if not lookup.fits_broadcast(row_bytes=64):
        return join_staged(df, lookup, [key], how, row_bytes=64, rereadable=True)
    keys = broadcast(lookup.rows.select(key))
    matched = df.join(keys, key, "semi").join(lookup.rows, key)
    if how == "inner":
        return matched
    return matched.unionByName(df.join(keys, key, "anti"), allowMissingColumns=True)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`, without a global sort.

    Counts are grouped into at most 512 logarithmic buckets with a growth factor of 2^(1/8). Each
    bucket is included or excluded as a whole.
    """
    bucket = floor(log2("count") * 8)
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = itertools.accumulate(size for _, size in histogram)
    top_buckets = [
        value for (value, _), total in zip(histogram, running_totals) if total <= limit
    ]
    return counts.filter(bucket >= top_buckets[-1] if top_buckets else lit(False))
