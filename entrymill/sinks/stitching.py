"""Write JSON arrays in parallel, producing a single plain or zipped file per array.

In `write_segments`, each task encodes its own segment of each array and, for zip output, deflates
it. `stitch_files` then only concatenates those bytes, so no single task has to parse, sort,
compress or hold a very large array in memory.
"""

from __future__ import annotations

import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from entrymill.formats import (
    EMPTY_JSON_ARRAY,
    JSON_ARRAY_PREFIX,
    JSON_SEPARATOR,
    JSON_ARRAY_SUFFIX,
)
from entrymill.manifest import JSON_DATA_FILE, MANIFEST_FILE
from entrymill.session import get_parallelism
from entrymill.sinks.zipping import create_deflater, write_archive
from entrymill.sources.stitched import SEGMENT_SCHEMA, SegmentedFiles
from entrymill.storage import (
    Location,
    OwnedFolder,
    checkpoint_dataframe,
    scratch_folder,
)
from entrymill.task_files import TaskFileSystem, finished_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_CHUNK_BYTES = 8 * 1024 * 1024
_BYTES_PER_TASK = 128 * 1024 * 1024

_SEGMENT_SCHEMA = pa.schema(
    [
        ("request_id", pa.int64()),
        ("page", pa.int64()),
        ("n_items", pa.int64()),
        ("missing", pa.list_(pa.int64())),
        ("spool", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("text_bytes", pa.int64()),
        ("crc", pa.int64()),
    ]
)


def write_segments(chunks_df: DataFrame, scratch_dir: OwnedFolder) -> DataFrame:
    """Write each partition's array segments to `scratch_dir`; return one metadata row per segment.

    `chunks_df` has the columns `request_id`, `zipped`, `page`, `n_items` and `text`. It must be
    range-partitioned and sorted by (run, page), so a run has at most one segment per partition.
    Pages with null text are listed in the segment's `missing` column.
    """
    task_fs = TaskFileSystem.of(chunks_df.sparkSession)
    scratch_uri = scratch_dir.uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        yield _write_spool_file(rows, task_fs.folder(scratch_uri))

    encoded_df = chunks_df.select(
        "request_id", "zipped", "page", "n_items", col("text").cast("binary")
    )
    segments_df = encoded_df.mapInArrow(
        write_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    return scratch_dir.stage(segments_df, "segments")


def group_segments(segments_df: DataFrame) -> DataFrame:
    """Aggregate to one row per run with `n_items`, sorted `segments` and the `first_missing` page."""
    segment = struct("page", "n_items", "spool", "start", "end", "text_bytes", "crc")
    return segments_df.groupBy("request_id").agg(
        F.sum("n_items").alias("n_items"),
        sort_array(collect_list(when(col("n_items") > 0, segment))).alias("segments"),
        F.min(array_min("missing")).alias("first_missing"),
    )


def stitch_files(
    runs_df: DataFrame, scratch_dir: Location, output_dir: Location
) -> SegmentedFiles:
    """Concatenate each run's `segments` into `output_dir/<name>`, publishing only complete files.

    Without a `manifest`, the output is just the JSON array. With one, it is a bundle of `data.json`
    and the manifest: a zip archive if the run is `zipped`, otherwise a folder. If `segments` is
    null, the bundle contains only the manifest.
    """
    spark = runs_df.sparkSession
    scratch_uri = scratch_dir.uri
    output_uri = output_dir.uri
    task_fs = TaskFileSystem.of(spark)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            task_fs.folder(scratch_uri),
            task_fs.folder(output_uri),
            temp_dir_name,
        )
        for batch in batches:
            index_rows = [
                row for run in batch.to_pylist() for row in _write_run(run, *locations)
            ]
            yield pa.RecordBatch.from_pylist(index_rows, SEGMENT_SCHEMA)

    # The rows are tiny but each represents a whole file, so Spark must not coalesce partitions.
    n_tasks = max(get_parallelism(spark), scratch_dir.total_size() // _BYTES_PER_TASK)
    projected_df = runs_df.select(
        "request_id", "name", "zipped", "segments", "manifest"
    )
    partitioned_df = projected_df.repartition(n_tasks, xxhash64("request_id"))
    with scratch_folder(spark, inside=output_dir) as temp_dir:
        temp_dir_name = temp_dir.name
        index_df = checkpoint_dataframe(
            partitioned_df.mapInArrow(
                write_partition, from_arrow_schema(SEGMENT_SCHEMA)
            )
        )
    return SegmentedFiles(output_dir, index_df, n_tasks)


def _write_run(
    run: dict, spool_fs: fs.FileSystem, target_fs: fs.FileSystem, temp_dir_name: str
) -> list[dict]:
    """Write one run's files; return an index row for the run and one per segment with its offsets."""
    name = run["name"]
    zipped = run["zipped"]
    manifest = run["manifest"]
    is_folder = manifest is not None and not zipped
    data_file = f"{name}/{JSON_DATA_FILE}" if is_folder else name
    index_rows = [{"request_id": run["request_id"], "file": name, "zipped": zipped}]

    def copy_part(part: dict) -> None:
        start = out.tell()
        _copy_segment(part, spool_fs, out)
        if "spool" in part:
            index_rows.append(
                part
                | index_rows[0]
                | {"file": data_file, "start": start, "end": out.tell()}
            )

    parts = (
        []
        if run["segments"] is None
        else _add_array_delimiters(run["segments"], zipped)
    )
    if zipped:
        with finished_file(target_fs, name, temp_dir_name) as out:
            write_archive(
                out, {JSON_DATA_FILE: parts} if parts else {}, manifest, copy_part
            )
    elif parts:
        with finished_file(target_fs, data_file, temp_dir_name) as out:
            for part in parts:
                copy_part(part)
    if is_folder:
        with finished_file(target_fs, f"{name}/{MANIFEST_FILE}", temp_dir_name) as out:
            out.write(manifest.encode())
    return index_rows


def _write_spool_file(rows: Iterable[tuple], spool_fs: fs.FileSystem) -> pa.RecordBatch:
    """Write a task's segments to one spool file whose name is unique to the task attempt."""
    name = f"spool-{uuid.uuid4().hex}"
    with spool_fs.open_output_stream(name, buffer_size=_COPY_CHUNK_BYTES) as spool:
        segments = [
            {
                "request_id": request_id,
                "spool": name,
                **_write_segment(run_rows, spool, zipped),
            }
            for (request_id, zipped), run_rows in groupby(rows, itemgetter(0, 1))
        ]
    return pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)


def _write_segment(rows: Iterable[tuple], spool: pa.NativeFile, deflate: bool) -> dict:
    segment = {
        "start": spool.tell(),
        "n_items": 0,
        "missing": [],
        "text_bytes": 0,
        "crc": 0,
    }
    compressor = create_deflater() if deflate else None
    for _, _, page, n_items, text in rows:
        segment.setdefault("page", page)
        if text is None:
            segment["missing"].append(page)
        elif n_items > 0:
            data = JSON_SEPARATOR.encode() + text if segment["n_items"] else text
            spool.write(compressor.compress(data) if compressor else data)
            segment["n_items"] += n_items
            segment["text_bytes"] += len(data)
            segment["crc"] = zlib.crc32(data, segment["crc"])
    if compressor:
        spool.write(compressor.flush(zlib.Z_SYNC_FLUSH))
    return segment | {"end": spool.tell()}


def _add_array_delimiters(segments: list[dict], deflate: bool) -> list[dict]:
    """Interleave segments with brackets and commas, and add each one's `items_before` offset."""
    parts, n_items = [], 0
    for segment in segments:
        parts.append(
            _build_literal_segment(
                JSON_SEPARATOR if parts else JSON_ARRAY_PREFIX, deflate
            )
        )
        parts.append(segment | {"items_before": n_items})
        n_items += segment["n_items"]
    suffix = JSON_ARRAY_SUFFIX if parts else EMPTY_JSON_ARRAY
    return [*parts, _build_literal_segment(suffix + "\n", deflate, zlib.Z_FINISH)]


def _build_literal_segment(
    text: str, deflate: bool, flush_mode: int = zlib.Z_SYNC_FLUSH
) -> dict:
    """Build an in-memory segment for a short string, with its bytes inlined under `stored`."""
    data = payload = text.encode()
    if deflate:
        compressor = create_deflater()
        payload = compressor.compress(data) + compressor.flush(flush_mode)
    sizes = {"start": 0, "end": len(payload), "text_bytes": len(data)}
    return {"stored": payload, "crc": zlib.crc32(data), **sizes}


def _copy_segment(part: dict, spool_fs: fs.FileSystem, out: pa.NativeFile) -> None:
    if "stored" in part:
        out.write(part["stored"])
        return
    with spool_fs.open_input_file(part["spool"]) as spool:
        for offset in range(part["start"], part["end"], _COPY_CHUNK_BYTES):
            out.write(
                spool.read_at(min(_COPY_CHUNK_BYTES, part["end"] - offset), offset)
            )
