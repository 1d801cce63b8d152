"""Keyset pagination and entry limits.

Entries are ordered by a unique, non-null key. A cursor is the last key of a page; the next page
starts strictly after it. The cursor is null when there are no more entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lead,
    least,
    lit,
    nth_value,
    row_number,
    when,
)

from entrymill.errors import InvalidRequest
from entrymill.functions.columns import column
from entrymill.operators.ordering import RANGE, KeyRanges, key_order, with_group_rank
from entrymill.schemas import KEY
from entrymill.session import get_parallelism

CURSOR = "page_after_value"
NEXT_CURSOR = "pagination_next_page_after_value"

# The rank of the 1000th key of a sample varies by about 3%, so the margin nearly always suffices.
_BOUND_SAMPLE = 1000
_BOUND_MARGIN = 1.15

# Larger pages are selected and numbered across multiple tasks, with the same result.
MAX_PAGE_IN_ONE_TASK = 100_000


def get_page_after(
    entries: DataFrame, cursor: Any, page_size: int, key: str = KEY
) -> DataFrame:
    """Return the page after `cursor` (None for the first), with `row_no` and the next cursor."""
    return get_pages_after(entries, [cursor], page_size, key).drop(CURSOR)


def get_pages_after(
    entries: DataFrame, cursors: Iterable[Any], page_size: int, key: str = KEY
) -> DataFrame:
    """Like `get_page_after`, for multiple cursors. The `CURSOR` column identifies each page."""
    _require_positive(page_size=page_size)
    cursors = list(dict.fromkeys(cursors))
    if page_size > MAX_PAGE_IN_ONE_TASK:
        page_dfs = (
            _get_distributed_page(entries, cursor, page_size, key) for cursor in cursors
        )
        return reduce(DataFrame.unionAll, page_dfs)

    def get_candidates(cursor: Any) -> DataFrame:
        """Return one page plus a lookahead row that indicates whether there is a next page."""
        # Each task emits its own top N rows, so coalesce to one task per core rather than per file.
        remaining_df = between(entries, cursor, None, key).coalesce(
            get_parallelism(entries.sparkSession)
        )
        top_df = remaining_df.orderBy(column(key)).limit(page_size + 1)
        return top_df.withColumn(CURSOR, lit(cursor))

    page_window = Window.partitionBy(CURSOR).orderBy(column(key))
    unbounded_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_key = nth_value(column(key), page_size).over(unbounded_window)
    pagination_cols = {
        "row_no": row_number().over(page_window),
        NEXT_CURSOR: when(count("*").over(unbounded_window) > page_size, last_key),
    }
    pages_df = reduce(DataFrame.unionAll, map(get_candidates, cursors))
    return pages_df.withColumns(pagination_cols).filter(col("row_no") <= page_size)


def _get_distributed_page(
    entries: DataFrame, cursor: Any, page_size: int, key: str
) -> DataFrame:
    """Select one page as a key range, without moving the whole page into a single task."""
    page_df, n_remaining = limit_and_count(
        between(entries, cursor, None, key), page_size, key
    )
    with key_order(page_df, key) as order:
        last_key = order.keys_at([page_size])[0] if n_remaining > page_size else None
        ranked_df = order.with_rank(page_df.withColumn(CURSOR, lit(cursor)), "row_no")
    next_cursor = lit(last_key).cast(order.key.dataType)
    return ranked_df.withColumns(
        {"row_no": col("row_no").cast("int"), NEXT_CURSOR: next_cursor}
    )


def between(
    entries: DataFrame, lower_bound: Any, upper_bound: Any, key: str = KEY
) -> DataFrame:
    """Filter to entries with `lower_bound < key <= upper_bound`. None means unbounded."""
    if lower_bound is not None:
        entries = entries.filter(column(key) > lower_bound)
    return (
        entries if upper_bound is None else entries.filter(column(key) <= upper_bound)
    )


def cap_entries(entries: DataFrame, max_entries: int, key: str = KEY) -> DataFrame:
    """Keep the first `max_entries` entries in key order. Scales to arbitrarily large limits."""
    return limit_and_count(entries, max_entries, key)[0]


def limit_and_count(
    entries: DataFrame, max_entries: int, key: str = KEY
) -> tuple[DataFrame, int]:
    """Return the first `max_entries` entries in key order, and the total entry count.

    The cutoff key is computed from the key column alone: sampling estimates an upper bound just
    above it, and only the keys up to that bound are re-read and ranked. The entries themselves are
    then only filtered, never sorted or shuffled.
    """
    _require_positive(max_entries=max_entries)
    total = entries.count()
    target_rank = max_entries * _BOUND_MARGIN
    if total <= max_entries:
        return entries, total
    while True:
        upper_bound = (
            _estimate_key_at_rank(entries, key, target_rank)
            if target_rank < total
            else None
        )
        with key_order(between(entries, None, upper_bound, key), key) as order:
            if upper_bound is None or order.total >= max_entries:
                return (
                    between(entries, None, order.keys_at([max_entries])[0], key),
                    total,
                )
        target_rank *= 2


def _estimate_key_at_rank(entries: DataFrame, key: str, rank: float) -> Any:
    """Return a key at approximately `rank`, or None if the sample is too small."""
    n_sampled = min(math.ceil(rank), _BOUND_SAMPLE)
    sample_df = entries.select(column(key)).sample(min(n_sampled / rank, 1.0), seed=0)
    # Each task emits its own top N keys, so coalesce to one task per core rather than per file.
    top_rows = (
        sample_df.coalesce(get_parallelism(entries.sparkSession))
        .orderBy(column(key))
        .take(n_sampled)
    )
    return top_rows[-1][0] if len(top_rows) == n_sampled else None


def assign_pages(entries: DataFrame, page_size: int, key: str = KEY) -> DataFrame:
    """Add each entry's `entry_rank`, `page` and `row_no` within that page, all 1-based."""
    _require_positive(page_size=page_size)
    with key_order(entries, key) as order:
        return _with_page_numbers(order.with_rank(entries, "entry_rank"), page_size)


def count_pages(n_entries: int, page_size: int) -> int:
    """Return the number of pages needed for `n_entries` entries."""
    return -(-n_entries // page_size)


@dataclass(frozen=True)
class PageSpan:
    """Consecutive pages in key ranges aligned to page boundaries, for writing one file per page.

    The ranges are computed from the keys alone, so the entries themselves are shuffled only once.
    `last_key` is the cursor after the span, and `n_available` also counts the entries beyond it.
    """

    entries: DataFrame
    ranges: KeyRanges
    page_size: int
    pages_per_range: int
    first_page: int
    last_key: Any
    n_available: int

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        page_size: int,
        max_entries: int | None = None,
        first_page: int = 1,
        key: str = KEY,
    ) -> PageSpan:
        """Build a span of all entries, or the first `max_entries`, numbered from `first_page`."""
        _require_positive(page_size=page_size)
        with key_order(entries, key) as order:
            n_rows = min(order.total, max_entries or order.total)
            n_pages = count_pages(n_rows, page_size)
            pages_per_range = max(1, math.ceil(n_pages / order.range_count(n_rows)))
            range_size = pages_per_range * page_size
            end_keys = (
                order.keys_at([*range(range_size, n_rows, range_size), n_rows])
                if n_rows
                else [None]
            )
        span_df = between(entries, None, end_keys[-1], key)
        ranges = KeyRanges(order.key, end_keys[:-1])
        return cls(
            span_df,
            ranges,
            page_size,
            pages_per_range,
            first_page,
            end_keys[-1],
            order.total,
        )

    def rows(self) -> DataFrame:
        """Return the entries in key order, with `page` and the `start_page`/`end_page` flags."""
        window = self.ranges.window
        position = col("_position")
        page_offset = col(RANGE).cast("bigint") * self.pages_per_range
        is_page_full = position % self.page_size == self.page_size - 1
        indexed_df = self.ranges.distribute(self.entries).withColumns(
            {
                "_position": row_number().over(window) - 1,
                "_is_last": lead(RANGE).over(window).isNull(),
            }
        )
        page = self.first_page + page_offset + get_block_index(position, self.page_size)
        return (
            indexed_df.withColumn("page", page)
            .sortWithinPartitions("page", position)
            .select(
                *map(column, self.entries.columns),
                "page",
                (position % self.page_size == 0).alias("start_page"),
                (is_page_full | col("_is_last")).alias("end_page"),
            )
        )


def page_stats(entries: DataFrame, page_size: int, key: str = KEY) -> DataFrame:
    """Return one row per page with its entry count, first key, total available and next cursor."""
    _require_positive(page_size=page_size)
    with key_order(entries, key) as order:
        ranked_df = order.with_rank(entries.select(column(key)), "entry_rank")
    total = lit(order.total).cast("bigint")
    return _aggregate_page_stats(
        ranked_df.withColumn("total", total), [], page_size, key
    )


def compute_page_stats_per_group(
    entries: DataFrame, group_col: str, page_size: int, key: str = KEY
) -> DataFrame:
    """Compute `page_stats` for each non-null value of `group_col`. Handles skewed group sizes."""
    _require_positive(page_size=page_size)
    keys_df = entries.select(group_col, key).filter(col(group_col).isNotNull())
    ranked_df = with_group_rank(keys_df, [group_col], key).withColumnsRenamed(
        {"rank": "entry_rank", "group_total": "total"}
    )
    return _aggregate_page_stats(ranked_df, [group_col], page_size, key)


def paginate_by_bytes(
    entries: DataFrame, size: str, page_bytes: int, key: str = KEY
) -> DataFrame:
    """Add `byte_offset` and `page` for pages of about `page_bytes`, based on the `size` column.

    An entry is assigned to the page it starts on, so a very large entry leaves page number gaps.
    """
    _require_positive(page_bytes=page_bytes)
    with key_order(entries, key, size) as order:
        offset_df = order.with_total_before(entries, "byte_offset", size)
    return offset_df.withColumn(
        "page", get_block_index(col("byte_offset"), page_bytes) + 1
    )


def get_block_index(position: Column, block_size: int) -> Column:
    """Return the 0-based block index of a 0-based position. Exact for all 64-bit integers."""
    return call_function("div", position, lit(block_size))


def _with_page_numbers(ranked_df: DataFrame, page_size: int) -> DataFrame:
    position = col("entry_rank") - 1
    return ranked_df.withColumns(
        {
            "page": get_block_index(position, page_size) + 1,
            "row_no": (position % page_size + 1).cast("int"),
        }
    )


def _aggregate_page_stats(
    ranked_df: DataFrame, group_cols: list[str], page_size: int, key: str
) -> DataFrame:
    position = col("entry_rank") - 1
    total = col("total")
    is_first = position % page_size == 0
    is_last = position % page_size == page_size - 1
    # All page statistics can be derived from the first and last rows, so aggregate only those.
    return (
        _with_page_numbers(ranked_df.filter(is_first | is_last), page_size)
        .groupBy(*group_cols, "page")
        .agg(
            least(F.max(total - position), lit(page_size)).alias(
                "num_entries_exported"
            ),
            F.min(column(key)).alias(f"first_{key}"),
            F.max(total).alias("num_entries_available"),
            F.max(when(is_last & (position + 1 < total), column(key))).alias(
                NEXT_CURSOR
            ),
        )
    )


def _require_positive(**params: int) -> None:
    for name, value in params.items():
        if value < 1:
            raise InvalidRequest(f"{name} must be at least 1, not {value}")
