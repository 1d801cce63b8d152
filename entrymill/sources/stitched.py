"""Read files written by `sinks.stitching`, parallelizing by segment rather than by file."""

from __future__ import annotations

import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entrymill.formats import JSON_SEPARATOR
from entrymill.manifest import MANIFEST_FILE
from entrymill.storage import Location
from entrymill.task_files import TaskFileSystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One row per segment. Each run also has one row with no byte range, whose `file` is the run name.
SEGMENT_SCHEMA = pa.schema(
    [
        ("request_id", pa.int64()),
        ("file", pa.string()),
        ("zipped", pa.bool_()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("items_before", pa.int64()),
        ("crc", pa.int64()),
    ]
)

_READ_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class SegmentedFiles:
    """A folder of merged runs, with the byte range that each writer task contributed to each run."""

    folder: Location
    placements: DataFrame
    n_tasks: int

    def elements(self) -> DataFrame:
        """Return each array element's `request_id`, 1-based `element_no` and JSON string `doc`."""
        return self._read(
            isnotnull("start"), _read_numbered_elements, "element_no BIGINT, doc STRING"
        )

    def bundles(self) -> DataFrame:
        """Return each bundle's `request_id`, `name`, `members`, raw `manifest` and `n_elements`."""
        counts_df = self._read(isnotnull("start"), _count_elements, "n BIGINT")
        totals_df = counts_df.groupBy("request_id").agg(F.sum("n").alias("n_elements"))
        metadata_ddl = "name STRING, members ARRAY<STRING>, manifest STRING"
        metadata_df = self._read(isnull("start"), _read_bundle_metadata, metadata_ddl)
        return metadata_df.join(totals_df, "request_id", "left").fillna(
            {"n_elements": 0}
        )

    def _read(
        self,
        predicate: Column,
        read_fn: Callable[..., Iterable[list]],
        columns_ddl: str,
    ) -> DataFrame:
        task_fs = TaskFileSystem.of(self.folder.spark)
        uri = self.folder.uri
        schema = StructType.fromDDL(f"request_id BIGINT, {columns_ddl}")
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder_fs = task_fs.folder(uri)
            for placement in (row for batch in batches for row in batch.to_pylist()):
                for columns in read_fn(folder_fs, placement):
                    request_ids = pa.repeat(placement["request_id"], len(columns[0]))
                    yield pa.record_batch([request_ids, *columns], schema=arrow_schema)

        partitioned_df = self.placements.where(predicate).repartition(
            self.n_tasks, "request_id", "start"
        )
        return partitioned_df.mapInArrow(read_partition, schema)


def _read_numbered_elements(folder_fs: fs.FileSystem, place: dict) -> Iterator[list]:
    offset = place["items_before"]
    for elements in _read_segment_elements(folder_fs, place):
        yield [
            pa.array(range(offset + 1, offset + len(elements) + 1)),
            elements.cast(pa.string()),
        ]
        offset += len(elements)


def _count_elements(folder_fs: fs.FileSystem, place: dict) -> Iterator[list]:
    yield [[sum(map(len, _read_segment_elements(folder_fs, place)))]]


def _read_bundle_metadata(folder_fs: fs.FileSystem, place: dict) -> Iterator[list]:
    name = place["file"]
    if place["zipped"]:
        with folder_fs.open_input_file(name) as file, zipfile.ZipFile(file) as archive:
            members, manifest = archive.namelist(), archive.read(MANIFEST_FILE)
    else:
        members = sorted(
            info.base_name for info in folder_fs.get_file_info(fs.FileSelector(name))
        )
        with folder_fs.open_input_file(f"{name}/{MANIFEST_FILE}") as file:
            manifest = file.read()
    yield [[name], [members], [manifest.decode()]]


def _read_segment_elements(folder_fs: fs.FileSystem, place: dict) -> Iterator[pa.Array]:
    """Yield a segment's elements in batches. Raises `OSError` on a checksum mismatch."""
    separator = JSON_SEPARATOR.encode()
    remainder = b""
    crc = 0
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    with folder_fs.open_input_file(place["file"]) as file:
        for offset in range(place["start"], place["end"], _READ_CHUNK_BYTES):
            raw_chunk = file.read_at(
                min(_READ_CHUNK_BYTES, place["end"] - offset), offset
            )
            chunk = decompressor.decompress(raw_chunk) if place["zipped"] else raw_chunk
            crc = zlib.crc32(chunk, crc)
            complete_elements, _, remainder = (remainder + chunk).rpartition(separator)
            if complete_elements:
                yield pc.split_pattern(
                    pa.array([complete_elements]), separator
                ).flatten()
    if crc != place["crc"]:
        raise OSError(f"{place['file']} has changed since it was written")
    yield pa.array([remainder])
