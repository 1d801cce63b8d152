"""Helpers for preparing document tables for operators and filtering them by operator results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    xxhash64,
)

from entrymill.functions.columns import column
from entrymill.llm.staging import StagedTable, join_staged, checkpoint_result

ROW_KEY = "row_key"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def row_key() -> Column:
    """Build a composite key of `doc_id` and text hash to distinguish null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty("text")).alias("content"),
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `row_key` and a non-null `text`."""
    return docs.select(
        col("doc_id").cast("bigint"),
        row_key().alias(ROW_KEY),
        text_or_empty("text").alias("text"),
    )


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check if the CRC-32 of the id string modulo `n_folds` equals `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def filter_documents(
    docs: DataFrame, decisions: DataFrame, keep_condition: Column
) -> DataFrame:
    """Keep the documents whose row in `decisions` meets `keep_condition`, preserving all columns.

    `decisions` is an operator's output for `docs` and must include `row_key`. If only some
    duplicates of a row meet the condition, exactly one is kept.
    """
    join_key = f"key_{uuid.uuid4().hex}"
    keep_flags = decisions.groupBy(col(ROW_KEY).alias(join_key)).agg(
        bool_and(keep_condition).alias("all_stay"),
        bool_or(keep_condition).alias("one_stays"),
    )
    rejected = checkpoint_result(keep_flags.filter(~col("all_stay")))
    keyed_docs = docs.withColumn(join_key, row_key())

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        staged_keys = StagedTable(keys.select(join_key), rejected.count)
        return join_staged(
            keyed_docs, staged_keys, [join_key], how, row_bytes=64, rereadable=True
        )

    kept_docs = filter_by_keys(rejected.rows, "anti")
    duplicate_keys = rejected.rows.filter("one_stays")
    if not duplicate_keys.isEmpty():
        kept_docs = kept_docs.unionAll(
            filter_by_keys(duplicate_keys, "semi").dropDuplicates([join_key])
        )
    return kept_docs.select(*map(column, docs.columns))
