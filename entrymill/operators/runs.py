"""Per-run export metrics and status, aggregated from the page log.

The log follows `schemas.PAGE_RESULT_SCHEMA`. Rows with the same `request_id` and `page` are
duplicates and count once; lost pages have no row. `compute_run_progress` and
`compute_request_status` also accept streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from entrymill.functions.columns import first_matching_label
from entrymill.functions.times import iso_to_epoch_micros, utc_to_epoch_micros
from entrymill.operators.counts import (
    AVAILABLE_COLUMN,
    EXPORTED_COLUMN,
    REACHED_LIMIT_COLUMN,
)
from entrymill.operators.paging import NEXT_CURSOR, get_block_index
from entrymill.request import DEFAULT_MAX_ENTRIES

PAGES_PER_BLOCK = 4096

_START = "search_start_time"
_END = "search_end_time"


def summarize_runs(
    page_log: DataFrame, max_entries: int = DEFAULT_MAX_ENTRIES
) -> DataFrame:
    """Return each run's totals and timings, with the available count from its first logged page."""
    n_exported = col(EXPORTED_COLUMN)
    duration = iso_to_epoch_micros(col(_END)) - iso_to_epoch_micros(col(_START))
    return (
        page_log.select(
            "request_id", "page", EXPORTED_COLUMN, AVAILABLE_COLUMN, _START, _END
        )
        .distinct()
        .groupBy("request_id")
        .agg(
            count("*").alias("n_pages"),
            F.sum(EXPORTED_COLUMN).alias(EXPORTED_COLUMN),
            min_by(AVAILABLE_COLUMN, "page").alias(AVAILABLE_COLUMN),
            min_by(_START, "page").alias(_START),
            max_by(_END, "page").alias(_END),
            F.max(duration).alias("slowest_page_micros"),
        )
        .select(
            "request_id",
            "n_pages",
            EXPORTED_COLUMN,
            AVAILABLE_COLUMN,
            ((n_exported >= max_entries) & (col(AVAILABLE_COLUMN) > n_exported)).alias(
                REACHED_LIMIT_COLUMN
            ),
            _START,
            _END,
            duration.alias("elapsed_micros"),
            "slowest_page_micros",
        )
    )


def resume_points(
    page_log: DataFrame, max_entries: int = DEFAULT_MAX_ENTRIES
) -> DataFrame:
    """Return the page, cursor and remaining limit needed to resume each incomplete run.

    Only the contiguous pages from page 1 up to the first gap count. They are pre-aggregated in
    blocks of `PAGES_PER_BLOCK`, so a very long run is distributed across many tasks.
    """
    block = col("block")
    contiguous_pages = col("unbroken")
    page_offset = block * PAGES_PER_BLOCK
    logged_pages = collect_set(
        when(col("page") >= 1, struct("page", EXPORTED_COLUMN, NEXT_CURSOR))
    )
    blocks_df = (
        page_log.groupBy(
            "request_id",
            get_block_index(col("page") - 1, PAGES_PER_BLOCK).alias("block"),
        )
        .agg(sort_array(logged_pages).alias("logged"))
        .withColumn(
            "unbroken",
            F.filter("logged", lambda record, i: record.page == page_offset + i + 1),
        )
        .select(
            "request_id",
            block,
            size(contiguous_pages).alias("n_pages"),
            aggregate(
                contiguous_pages[EXPORTED_COLUMN],
                lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            ).alias("n"),
            try_element_at(contiguous_pages, lit(-1)).alias("last"),
        )
    )
    cumulative_pages = F.sum("n_pages").over(
        Window.partitionBy("request_id").orderBy(block)
    )
    is_contiguous = col("no_gap")
    last_record = col("last")
    n_exported = col(EXPORTED_COLUMN)
    return (
        blocks_df.withColumn("no_gap", cumulative_pages - col("n_pages") == page_offset)
        .groupBy("request_id")
        .agg(
            F.sum(when(is_contiguous, col("n")).otherwise(0)).alias(EXPORTED_COLUMN),
            F.max(when(is_contiguous, last_record)).alias("last"),
        )
        .filter(
            last_record.isNull()
            | (last_record[NEXT_CURSOR].isNotNull() & (n_exported < max_entries))
        )
        .select(
            "request_id",
            (coalesce(last_record.page, lit(0)) + 1).alias("next_page"),
            last_record[NEXT_CURSOR].alias("page_after_value"),
            n_exported,
            (max_entries - n_exported).alias("remaining_limit"),
        )
    )


def compute_run_progress(
    page_log: DataFrame, max_entries: int = DEFAULT_MAX_ENTRIES
) -> DataFrame:
    """Return each run's page and entry counts and its `state`: `gap`, `finished` or `running`."""
    page = col("page")
    state_rules = [
        ("gap", count_if(page >= 1) < F.max(page)),
        (
            "finished",
            max_by("is_final", page) | (F.sum(EXPORTED_COLUMN) >= max_entries),
        ),
    ]
    return (
        page_log.select(
            "request_id",
            page,
            EXPORTED_COLUMN,
            AVAILABLE_COLUMN,
            col(NEXT_CURSOR).isNull().alias("is_final"),
        )
        .dropDuplicates(["request_id", "page"])
        .groupBy("request_id")
        .agg(
            count("*").alias("n_pages"),
            F.max(page).alias("last_page"),
            F.sum(EXPORTED_COLUMN).alias(EXPORTED_COLUMN),
            min_by(AVAILABLE_COLUMN, page).alias(AVAILABLE_COLUMN),
            first_matching_label(state_rules, "running").alias("state"),
        )
    )


def compute_request_status(
    requests: DataFrame, page_log: DataFrame, max_entries: int = DEFAULT_MAX_ENTRIES
) -> DataFrame:
    """Report whether each request has started, its wait time, and whether it exceeds the limit.

    A request has started once its first page is logged. The inputs are unioned and aggregated by
    `request_id` instead of joined. In streaming, this keeps one small state row per request and
    tolerates out-of-order or duplicate events from either input without a watermark.
    """
    first_pages_df = page_log.filter(col("page") == 1).select(
        "request_id",
        AVAILABLE_COLUMN,
        iso_to_epoch_micros(col(_START)).alias("start_micros"),
        "page",
    )
    return (
        requests.select("request_id", "submitted_at")
        .unionByName(first_pages_df, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            F.max("submitted_at").alias("submitted_at"),
            F.max("page").isNotNull().alias("started"),
            (F.max("start_micros") - utc_to_epoch_micros(F.max("submitted_at"))).alias(
                "wait_micros"
            ),
            F.max(AVAILABLE_COLUMN).alias(AVAILABLE_COLUMN),
            (F.max(AVAILABLE_COLUMN) > max_entries).alias("over_limit"),
        )
        .filter(col("submitted_at").isNotNull())
    )
