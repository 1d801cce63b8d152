"""Approximate queries for estimating the size of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from entrymill.operators import estimates
from entrymill.operators.criteria import match_entries
from entrymill.operators.scopes import filter_by_scope
from entrymill.plans import sizing
from entrymill.queries.common import USER_ID, table


def estimate_available(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of ELNSample entries in each of the user's scopes from a 10% sample."""
    matches = match_entries(table(spark, sf_dir), {"entry_type": "ELNSample"})
    return estimates.estimate_by_scope(matches, USER_ID, fraction=0.1)


def approx_page_cursors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate cursors that split public entries into 16 balanced ranges for parallel export."""
    matches = filter_by_scope(table(spark, sf_dir), "public", USER_ID)
    return estimates.estimate_range_cursors(matches, n_ranges=16)


def approx_entry_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate raw document size percentiles to help choose a page size that fits in memory."""
    documents = table(spark, sf_dir, "raw_entries")
    return estimates.estimate_size_percentiles(
        documents, octet_length("doc"), [50, 90, 95, 99]
    )


def approx_field_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of each scalar field."""
    return estimates.estimate_field_cardinality(table(spark, sf_dir))


def estimate_export_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the export size of all public entries per format, with and without compression."""
    return sizing.estimate_export_bytes(
        filter_by_scope(table(spark, sf_dir), "public", USER_ID)
    )
