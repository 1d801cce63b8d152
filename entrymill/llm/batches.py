"""Running NumPy code over the rows of a task in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_SIZE = 2**19
TALLY_SIZE = 2**22


def split_batches(
    batches: Iterable[pa.RecordBatch], name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about `PIECE_SIZE` bytes or list elements of one column.

    That bounds the memory of intermediate arrays and keeps them in the cache. No row is split.
    """
    for batch in batches:
        values = batch[name]
        measure = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes = measure(values).fill_null(0).to_numpy()
        starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // PIECE_SIZE)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_arrow_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[Any]],
    added: str,
    consumed: Sequence[str] = ("text",),
) -> DataFrame:
    """Exchange the `consumed` columns for the `added` ones, which `compute` makes from each piece.

    `added` is a DDL schema. The first consumed column decides the size of the pieces.
    """
    carried = [field for field in rows.schema if field.name not in consumed]
    names = [field.name for field in carried]
    new_schema = StructType.fromDDL(added)
    new_fields = to_arrow_schema(new_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in split_batches(batches, consumed[0]):
            made = [
                pa.array(x, field.type) for x, field in zip(compute(piece), new_fields)
            ]
            yield pa.record_batch(
                piece.select(names).columns + made, names + new_fields.names
            )

    return rows.mapInArrow(run, StructType(carried + new_schema.fields))


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_start = np.ones(len(ordered), bool)
    is_start[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def iter_partial_counts(
    arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values and their partial counts, each of which covers about `TALLY_SIZE` values that pass."""
    held, size = [], 0
    for values in arrays:
        held.append(values)
        size += len(values)
        if size >= TALLY_SIZE:
            yield from _flush_counts(held)
            size = 0
    if size:
        yield from _flush_counts(held)


def _flush_counts(held: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Empty a list of arrays into counts, with a single large copy alive."""
    ordered = np.concatenate(held)
    held.clear()
    ordered.sort()
    for start in range(0, len(ordered), PIECE_SIZE):
        part = ordered[start : start + PIECE_SIZE]
        starts = find_run_starts(part)
        yield part[starts], np.diff(starts, append=len(part))


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each of some consecutive lists begins, and where the last one ends."""
    return np.cumsum([0, *sizes], dtype=np.int64)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Consecutive lists of values as a column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
