"""Pagination, cursor and limit queries over entries ordered by `entry_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from entrymill.operators import paging
from entrymill.operators.scopes import filter_by_scope
from entrymill.queries.common import (
    FLAT_ENTRIES_SQL,
    USER_ID,
    VISIBLE_SQL,
    flatten_to_leaf_names,
    table,
)
from entrymill.request import DEFAULT_PAGE_SIZE


def page_after(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the page of public entries after each of three cursors, with its next cursor."""
    matches = filter_by_scope(table(spark, sf_dir), "public", USER_ID).select(
        "entry_id", "entry_type"
    )
    pages = paging.get_pages_after(matches, ["", "M", "y"], DEFAULT_PAGE_SIZE)
    next_cursor = col(paging.NEXT_CURSOR).alias("next_page_after_value")
    return pages.select(paging.CURSOR, "entry_id", "row_no", "entry_type", next_cursor)


PAGE_AFTER_SQL = """
    WITH following AS (
        SELECT page_after_value, entry_id, entry_type,
               row_number() OVER (PARTITION BY page_after_value ORDER BY entry_id)::INT AS row_no
        FROM (SELECT *, unnest(['', 'M', 'y']) AS page_after_value FROM entries WHERE published)
        WHERE entry_id > page_after_value
    )
    SELECT page_after_value, entry_id, row_no, entry_type,
           CASE WHEN count(*) OVER page > 1000
                THEN max(entry_id) FILTER (row_no = 1000) OVER page END AS next_page_after_value
    FROM following WINDOW page AS (PARTITION BY page_after_value) QUALIFY row_no <= 1000
"""


def assign_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each entry a global rank, a page number and a row number within that page."""
    return paging.assign_pages(
        table(spark, sf_dir).select("entry_id"), DEFAULT_PAGE_SIZE
    )


ASSIGN_PAGES_SQL = """
    SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS entry_rank,
           (entry_rank - 1) // 1000 + 1 AS page, ((entry_rank - 1) % 1000 + 1)::INT AS row_no
    FROM entries
"""


def cap_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exactly the first 75% of entries, a limit far too large for a top-k query."""
    entries = table(spark, sf_dir)
    total = entries.count()
    capped_df = paging.cap_entries(entries, max(1, total - total // 4))
    return flatten_to_leaf_names(capped_df).select(
        "entry_id", "upload_id", "entry_type", "formula"
    )


CAP_ENTRIES_SQL = f"""
    SELECT entry_id, upload_id, entry_type, formula FROM {FLAT_ENTRIES_SQL}
    QUALIFY row_number() OVER (ORDER BY entry_id) <= ceil(count(*) OVER () * 0.75)
"""


def page_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, overall total and next cursor for each page of 100 visible entries."""
    matches = filter_by_scope(table(spark, sf_dir), "visible", USER_ID)
    return paging.page_stats(matches, page_size=100).drop("first_entry_id")


PAGE_STATS_SQL = f"""
    SELECT page, count(*) AS num_entries_exported, total AS num_entries_available,
           CASE WHEN page * 100 < total THEN max(entry_id) END AS pagination_next_page_after_value
    FROM (
        SELECT entry_id, (row_number() OVER (ORDER BY entry_id) - 1) // 100 + 1 AS page,
               count(*) OVER () AS total
        FROM entries WHERE {VISIBLE_SQL}
    )
    GROUP BY page, total
"""


def page_each_upload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute page statistics separately for each project, with a page size of 100."""
    return paging.compute_page_stats_per_group(
        table(spark, sf_dir), "upload_id", page_size=100
    )


PAGE_EACH_UPLOAD_SQL = """
    SELECT upload_id, page, count(*) AS num_entries_exported, min(entry_id) AS first_entry_id,
           total AS num_entries_available,
           CASE WHEN page * 100 < total THEN max(entry_id) END AS pagination_next_page_after_value
    FROM (
        SELECT upload_id, entry_id, count(*) OVER (PARTITION BY upload_id) AS total,
               (row_number() OVER (PARTITION BY upload_id ORDER BY entry_id) - 1) // 100 + 1 AS page
        FROM entries
    )
    GROUP BY upload_id, page, total
"""


def page_by_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign raw documents to ordered pages of approximately 256 KiB."""
    n_bytes = coalesce(octet_length("doc"), lit(0)).cast("bigint").alias("n_bytes")
    sizes = table(spark, sf_dir, "raw_entries").select("entry_id", n_bytes)
    return paging.paginate_by_bytes(sizes, "n_bytes", page_bytes=256 * 1024)


PAGE_BY_BYTES_SQL = """
    SELECT entry_id, n_bytes,
           (sum(n_bytes) OVER (ORDER BY entry_id) - n_bytes)::BIGINT AS byte_offset,
           byte_offset // 262144 + 1 AS page
    FROM (SELECT entry_id, coalesce(strlen(doc), 0) AS n_bytes FROM raw_entries)
"""
