"""Operators on the batch files written by paginated runs.

JSON batches are rows of `request_id`, `page` and `content`. A batch is readable if its content is
exactly one JSON array.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from entrymill.functions import documents
from entrymill.functions.columns import (
    first_matching_label,
    array_length,
    with_computed_column,
)
from entrymill.functions.json_text import (
    as_text,
    elements_to_json_lines,
    parse_array,
    value_at,
)
from entrymill.functions.nested import common_type, conform_to_schema
from entrymill.operators.counts import EXPORTED_COLUMN
from entrymill.operators.raw import merged_kind
from entrymill.operators.skew import skew_aware_join
from entrymill.schemas import KEY
from entrymill.storage import checkpoint_dataframe

BATCH_KEY = ["request_id", "page"]


def concat_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union the batches under their merged schema, keeping duplicates."""
    if not batches:
        raise ValueError("There are no batches to append")
    schema = reduce(common_type, (batch.schema for batch in batches))
    return reduce(
        DataFrame.unionAll, (conform_to_schema(batch, schema) for batch in batches)
    )


def split_batches(files: DataFrame, with_text: bool = False) -> DataFrame:
    """Explode batches into one row per element, with a 1-based `element_no` and variant `document`.

    A file without elements yields one row with a null `element_no`. `readable` distinguishes an
    empty array from a malformed file, and only a malformed file keeps its `content`. `with_text`
    adds `doc`, the element serialized as one line of JSON.
    """
    elements = col("elements")
    content = col("content")
    array_columns = {"document": elements}
    if with_text:
        array_columns["doc"] = elements_to_json_lines(content, elements)
    return (
        with_computed_column(files, "elements", parse_array(content))
        .withColumns(array_columns)
        .select(
            *BATCH_KEY,
            elements.isNotNull().alias("readable"),
            when(elements.isNull(), content).alias("content"),
            arrays_zip(*array_columns).alias("parts"),
        )
        .select("*", posexplode_outer("parts").alias("position", "part"))
        .select(
            *BATCH_KEY,
            (col("position") + 1).alias("element_no"),
            "part.*",
            "readable",
            "content",
        )
    )


def count_elements(files: DataFrame) -> DataFrame:
    """Add `file_entries`: the length of each file's array, or null if the file is unreadable."""
    n_elements = array_length(parse_array(col("content")))
    return with_computed_column(files, "file_entries", n_elements.cast("bigint"))


def reconcile_batches(files: DataFrame, page_log: DataFrame) -> DataFrame:
    """Reconcile each page's file with its log record, for runs that have at least one file.

    `status` is `missing_file`, `unreadable`, `not_logged`, `count_differs` or `ok`.
    """
    file_counts = count_elements(files).select(
        *BATCH_KEY, "file_entries", lit(True).alias("stored")
    )
    log_counts = page_log.groupBy(BATCH_KEY).agg(
        F.max(EXPORTED_COLUMN).alias("logged_entries")
    )
    run_ids = files.select("request_id").distinct()
    logged_pages = skew_aware_join(
        log_counts,
        run_ids,
        ["request_id"],
        spread_by="page",
        how="semi",
        keys_like=page_log,
    )
    n_logged = col("logged_entries")
    n_stored = col("file_entries")
    error_conditions = [
        ("missing_file", col("stored").isNull()),
        ("unreadable", n_stored.isNull()),
        ("not_logged", n_logged.isNull()),
        ("count_differs", n_logged != n_stored),
    ]
    return logged_pages.join(file_counts, BATCH_KEY, "full").select(
        *BATCH_KEY,
        n_logged,
        n_stored,
        first_matching_label(error_conditions, "ok").alias("status"),
    )


def find_duplicate_entries(files: DataFrame) -> DataFrame:
    """Find entries that a run fetched more than once and would duplicate in its merged output.

    This happens when the collection changes between two pages. `copies_differ` is true if the
    entry itself changed, ignoring key order and whitespace.
    """
    document = col("document")
    entry_hashes = split_batches(files).select(
        *BATCH_KEY,
        as_text(value_at(document, [KEY])).alias(KEY),
        xxhash64(to_json(document)).alias("digest"),
    )
    return (
        entry_hashes.groupBy("request_id", KEY)
        .agg(
            count(KEY).alias("n_copies"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            (F.min("digest") != F.max("digest")).alias("copies_differ"),
        )
        .filter(col("n_copies") > 1)
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Find each run's columns that vary in type or are missing from its first readable page.

    A merge that inferred its schema from the first page would drop or fail on these columns.
    """
    # Append a sentinel row with a null column name per file to find each run's first readable page.
    column_types = col("found")
    per_page = (
        with_computed_column(
            files, "found", documents.infer_column_types(col("content"))
        )
        .filter(column_types.isNotNull())
        .select(*BATCH_KEY, inline(array_append(column_types, lit(None))))
    )
    per_run = checkpoint_dataframe(
        per_page.groupBy("request_id", "column_name", "kinds")
        .agg(F.min("page").alias("first_page"), count("*").alias("n_pages"))
        .groupBy("request_id", "column_name")
        .agg(
            F.min("first_page").alias("first_page"),
            F.sum("n_pages").alias("n_pages"),
            sort_array(array_distinct(flatten(collect_set("kinds")))).alias("kinds"),
        )
    )
    is_sentinel = col("column_name").isNull()
    first_pages = per_run.filter(is_sentinel).select(
        "request_id", col("first_page").alias("start")
    )
    return (
        skew_aware_join(
            per_run.filter(~is_sentinel),
            first_pages,
            ["request_id"],
            spread_by="column_name",
        )
        .withColumn("is_late", col("first_page") > col("start"))
        .filter(col("is_late") | (size("kinds") > 1))
        .withColumn("merged_kind", merged_kind(col("kinds")))
        .drop("start")
    )
