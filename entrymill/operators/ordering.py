"""Exact ranks and running totals without sorting a whole dataset or group in a single task.

Rows are range-partitioned into consecutive blocks. A prefix sum over the block totals gives each
block its starting offset, which is added to the result of a window function within the block.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StructField
from pyspark.sql.window import WindowSpec

from entrymill.functions.columns import array_literal, column
from entrymill.functions.nested import is_nested
from entrymill.session import cached, get_parallelism

RANGE = "_range"

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 65_536

_SAMPLED_KEYS_PER_RANGE = 100
_MAX_SAMPLED_KEYS = 1_000_000
_SAMPLE_SEED = 17

# A few direct comparisons support codegen; more cursors need a binary search, which does not.
_MAX_COMPARED_CURSORS = 16


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive key ranges, where range `i` covers `(cursors[i - 1], cursors[i]]`.

    Unlike the bounds of `repartitionByRange`, the cursors are fixed, so range assignment is
    deterministic across jobs and task retries and the rows need not be materialized.
    """

    key: StructField
    cursors: Sequence[Any]

    @cached_property
    def index(self) -> Column:
        """The 0-based index of a row's range, i.e. the number of cursors less than its key."""
        key, zero = column(self.key.name), lit(0)
        if len(self.cursors) <= _MAX_COMPARED_CURSORS and not is_nested(
            self.key.dataType
        ):
            return sum(
                (when(key > cursor, 1).otherwise(0) for cursor in self.cursors), zero
            )

        cursors = array_literal(self.cursors, self.key.dataType)
        strides = [1 << bit for bit in reversed(range(len(self.cursors).bit_length()))]

        def search_step(position: Column, stride: Column) -> Column:
            candidate = position + stride
            return when(key > try_element_at(cursors, candidate), candidate).otherwise(
                position
            )

        return coalesce(
            aggregate(array_literal(strides, IntegerType()), zero, search_step), zero
        )

    @cached_property
    def window(self) -> WindowSpec:
        """A window partitioned by range and ordered by key, for the output of `distribute`."""
        return Window.partitionBy(RANGE).orderBy(column(self.key.name))

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add the `RANGE` column and repartition to one partition per range."""
        return df.withColumn(RANGE, self.index).repartitionById(
            len(self.cursors) + 1, RANGE
        )


class KeyOrder:
    """Computes ranges, ranks and order statistics of a unique, non-null key from that column alone.

    The key must be a string, an integer, or a struct of those. The data collected to the driver is
    bounded by the number of ranges, regardless of the row count. See also `key_order`.
    """

    def __init__(self, keys: DataFrame, key: str, total: int):
        self._keys = keys
        self.key = keys.schema[key]
        self.total = total

    def range_count(self, n_rows: int) -> int:
        """Return the number of ranges needed to use all cores and fit each range in one task."""
        n_tasks = get_parallelism(self._keys.sparkSession)
        return min(max(n_tasks, math.ceil(n_rows / ROWS_PER_RANGE)), MAX_RANGES)

    def ranges(self, n_ranges: int | None = None) -> KeyRanges:
        """Return up to `n_ranges` non-empty ranges of similar size, based on a key sample."""
        n_ranges = min(n_ranges or self.range_count(self.total), MAX_RANGES)
        if n_ranges == 1 or self.total == 0:
            return KeyRanges(self.key, [])
        sample_size = min(
            n_ranges * _SAMPLED_KEYS_PER_RANGE, _MAX_SAMPLED_KEYS, self.total
        )
        sample_df = self._keys.select(column(self.key.name)).sample(
            sample_size / self.total, _SAMPLE_SEED
        )
        keys = sorted({row[0] for row in sample_df.collect()})
        ends = sorted({len(keys) * i // n_ranges for i in range(n_ranges)} - {0})
        return KeyRanges(self.key, [keys[end - 1] for end in ends])

    def with_rank(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's 1-based rank in key order."""
        ranges = self.ranges()
        return _with_global_rank(
            df, name, ranges, self._totals_before(ranges, count("*"))
        )

    def with_total_before(self, df: DataFrame, name: str, weight_col: str) -> DataFrame:
        """Add the exclusive prefix sum of `weight_col`: its sum over all rows with a lower key."""
        ranges = self.ranges()
        local_sum = F.sum(weight_col).over(
            ranges.window.rowsBetween(Window.unboundedPreceding, -1)
        )
        range_offset = _lookup_by_range(self._totals_before(ranges, F.sum(weight_col)))
        prefix_sum = range_offset + coalesce(local_sum, lit(0))
        return ranges.distribute(df).withColumn(name, prefix_sum).drop(RANGE)

    def keys_at(self, ranks: Sequence[int]) -> list[Any]:
        """Return the keys at the given ascending ranks, sorting only the ranges containing them."""
        if not ranks:
            return []
        ranges = self.ranges()
        offsets = self._totals_before(ranges, count("*"))
        range_ids = {bisect_left(offsets, rank) - 1 for rank in ranks}
        candidates_df = self._keys.withColumn(RANGE, ranges.index).filter(
            _build_in_predicate(RANGE, sorted(range_ids))
        )
        matched_df = _with_global_rank(candidates_df, "_rank", ranges, offsets).filter(
            _build_in_predicate("_rank", ranks)
        )
        return sorted(row[self.key.name] for row in matched_df.collect())

    def _totals_before(self, ranges: KeyRanges, agg_expr: Column) -> list[int]:
        if not ranges.cursors:
            return [0]
        range_totals = dict(
            self._keys.groupBy(ranges.index.alias(RANGE)).agg(agg_expr).collect()
        )
        return list(
            accumulate(
                (range_totals.get(i) or 0 for i in range(len(ranges.cursors))),
                initial=0,
            )
        )


@contextmanager
def key_order(df: DataFrame, key: str, *weight_cols: str) -> Iterator[KeyOrder]:
    """Yield a `KeyOrder` for `df`, caching the keys so that the source is scanned only once."""
    with cached(df.select(column(key), *weight_cols)) as keys:
        yield KeyOrder(keys, key, keys.count())


def _with_global_rank(
    df: DataFrame, name: str, ranges: KeyRanges, offsets: list[int]
) -> DataFrame:
    rank = _lookup_by_range(offsets) + row_number().over(ranges.window)
    return ranges.distribute(df).withColumn(name, rank).drop(RANGE)


def _lookup_by_range(values: Sequence[int]) -> Column:
    return get(array_literal(values, LongType()), col(RANGE))


def _build_in_predicate(name: str, values: Sequence[int]) -> str:
    return f"{name} IN ({', '.join(map(str, values))})"


def with_group_rank(df: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Add each row's 1-based `rank` by key within its group, and the group size as `group_total`.

    Rows are range-partitioned by (group, key), so a very large group spans many ranges.
    """
    keyed_df = df.withColumn(
        "_place", struct(xxhash64(*group_cols).alias("group"), key)
    )
    ranges = KeyOrder(keyed_df, "_place", df.count()).ranges()
    is_split = xxhash64(*group_cols).isin(
        sorted({group_hash for group_hash, _ in ranges.cursors})
    )
    ranked_df = with_running_totals(
        keyed_df, group_cols, column(key), lit(1), ranges.index, is_split
    )
    return ranked_df.drop("_place").withColumnRenamed("running_total", "rank")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    weight: Column,
    block: Column,
    may_be_split: Column | None = None,
) -> DataFrame:
    """Add each row's `running_total` of `weight` within its group, and the `group_total`.

    `block` distributes a large group across tasks. It must be non-decreasing in `order_by` order,
    and neither it nor the group columns may be null. If given, `may_be_split` must be true for at
    least every group with multiple blocks; other groups skip the per-block aggregation.
    """
    df = df.withColumns({"_block": block, "_weight": weight})
    partition_cols = [*group_cols, "_block"]
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    offsets_df = (
        (df if may_be_split is None else df.filter(may_be_split))
        .groupBy(partition_cols)
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            *partition_cols,
            (F.sum("_sum").over(group_window) - col("_sum")).alias("_offset"),
            F.sum("_sum").over(_whole(group_window)).alias("_total"),
        )
    )
    block_window = Window.partitionBy(partition_cols).orderBy("_order")
    local_sum = F.sum("_weight").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        "running_total": coalesce("_offset", lit(0)) + local_sum,
        "group_total": coalesce("_total", F.sum("_weight").over(_whole(block_window))),
    }
    joined_df = df.withColumn("_order", order_by).join(
        offsets_df, partition_cols, "left"
    )
    return joined_df.withColumns(totals).drop(
        "_block", "_weight", "_order", "_offset", "_total"
    )


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
