"""Sample- and sketch-based estimates for sizing an export of a very large collection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from entrymill.functions.columns import column
from entrymill.functions.nested import is_nested, iter_leaves
from entrymill.operators.counts import AVAILABLE_COLUMN, count_by_scope
from entrymill.operators.ordering import KeyOrder
from entrymill.operators.paging import get_block_index
from entrymill.schemas import KEY
from entrymill.storage import checkpoint_dataframe

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_PRECISION = 15


def sample_entries(entries: DataFrame, fraction: float, key: str = KEY) -> DataFrame:
    """Sample entries deterministically by key hash, independent of row order and partitioning."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    return entries.filter(
        shiftrightunsigned(xxhash64(column(key)), 11) < fraction * 2**53
    )


def estimate_by_scope(matches: DataFrame, user: str, fraction: float) -> DataFrame:
    """Estimate the match count (`estimated_available`) in each of a user's scopes from a sample."""
    counts = count_by_scope(sample_entries(matches, fraction), user)
    estimate = F.round(col(AVAILABLE_COLUMN) / fraction).cast("bigint")
    return counts.select("scope", estimate.alias("estimated_available"))


def estimate_range_cursors(
    matches: DataFrame,
    n_ranges: int,
    key: str = KEY,
    tolerance: float = 0.01,
    failure_probability: float = 1e-8,
) -> DataFrame:
    """Estimate the `n_ranges - 1` keys that split the matches into ranges of nearly equal size.

    The cursors are sample quantiles. The sample is sized with the Dvoretzky-Kiefer-Wolfowitz
    inequality, so that `failure_probability` bounds the chance that any cursor is off by more than
    a `tolerance` fraction of the rows. The result is empty if there are no matches.
    """
    sample_size = math.log(2 / failure_probability) / (2 * tolerance**2)
    fraction = min(1.0, sample_size / max(1, matches.count()))
    keys = matches.select(column(key))
    sample = checkpoint_dataframe(sample_entries(keys, fraction, key).hint("rebalance"))
    key_order = KeyOrder(sample, key, sample.count())

    def count_splits_up_to(rank: Column) -> Column:
        return least(
            get_block_index(rank * n_ranges, max(1, key_order.total)), lit(n_ranges - 1)
        )

    first_split = count_splits_up_to(col("rank") - 1) + 1
    last_split = count_splits_up_to(col("rank"))
    return (
        key_order.with_rank(sample, "rank")
        .filter(first_split <= last_split)
        .select(
            explode(sequence(first_split, last_split).cast("array<int>")).alias(
                "split_no"
            ),
            column(key).alias("page_after_value"),
        )
    )


def estimate_size_percentiles(
    df: DataFrame, size: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of the non-null sizes, with their exact count and maximum."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = df.select(size.cast("bigint").alias("size")).agg(
        percentile_approx("size", fractions, PERCENTILE_ACCURACY).alias("sizes"),
        count("size").alias("n_docs"),
        F.max("size").alias("max_bytes"),
    )
    size_by_percentile = map_from_arrays(lit(list(percentiles)), "sizes")
    return summary.select(
        explode(size_by_percentile).alias("pct", "size_bytes"), "n_docs", "max_bytes"
    )


def estimate_field_cardinality(entries: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each scalar leaf field."""
    profiles = []
    for leaf in iter_leaves(entries.schema):
        if is_nested(leaf.data_type):
            continue
        # Hash each value first, since the HLL sketch supports few types and ignores empty strings.
        hashed = when(isnotnull(leaf.sql), xxhash64(leaf.sql))
        n_values = count(leaf.sql)
        approx_distinct = hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_PRECISION))
        profiles.append(
            struct(
                lit(leaf.name).alias("column_name"),
                n_values.alias("n_values"),
                least(approx_distinct, n_values).alias("approx_distinct"),
            )
        )
    return entries.agg(array(profiles).alias("profiles")).select(inline("profiles"))
