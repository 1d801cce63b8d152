"""Write flattened documents as one Parquet file per page, each with its own inferred schema.

A Spark write supports only one schema, so each task writes its page files directly with Arrow.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from entrymill.operators.paging import PageSpan
from entrymill.schemas import KEY
from entrymill.session import force_evaluation
from entrymill.storage import Location, scratch_folder
from entrymill.task_files import TaskFileSystem, finished_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_raw_pages(span: PageSpan, folder: Location) -> None:
    """Write each page of `flatten_documents` rows as `<page>.parquet` in a new folder.

    Within a page, columns mixing ints and floats become doubles; other mixed types become strings.
    """
    task_fs = TaskFileSystem.of(folder.spark)
    folder_uri = folder.create().uri

    def write_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs = task_fs.folder(folder_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for page, page_rows in groupby(rows, itemgetter("page")):
            records = [json.loads(row["row"]) | {KEY: row[KEY]} for row in page_rows]
            column_names = [KEY, *sorted(set().union(*records) - {KEY})]
            columns = {
                name: _infer_arrow_array([record.get(name) for record in records])
                for name in column_names
            }
            with finished_file(target_fs, f"{page}.parquet", temp_dir_name) as out:
                pq.write_table(pa.table(columns), out, compression="snappy")
            yield pa.record_batch({"page": [page]})

    with scratch_folder(folder.spark, inside=folder) as temp_dir:
        temp_dir_name = temp_dir.name
        force_evaluation(
            span.rows().select("page", KEY, "row").mapInArrow(write_pages, "page long")
        )


def _infer_arrow_array(values: list) -> pa.Array:
    value_types = set(map(type, values)) - {type(None)}
    if value_types == {int, float}:
        return pa.array([None if value is None else float(value) for value in values])
    with suppress(pa.ArrowException, OverflowError, RecursionError):
        if _have_uniform_type(values):
            return pa.array(values)
    to_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    return pa.array(
        [
            value if value is None or type(value) is str else to_json(value)
            for value in values
        ]
    )


def _have_uniform_type(values: list) -> bool:
    """Return whether the values, including nested ones, fit one Parquet type without coercion."""
    non_null = [value for value in values if value is not None]
    value_types = set(map(type, non_null))
    if value_types == {list}:
        return _have_uniform_type([element for value in non_null for element in value])
    if value_types == {dict}:
        keys = set().union(*non_null)
        return bool(keys) and all(
            _have_uniform_type([value.get(key) for value in non_null]) for key in keys
        )
    return len(value_types) <= 1 or value_types == {int, float}
