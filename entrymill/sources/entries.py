"""Source configuration and reader for the entry collection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrymill.errors import InvalidRequest
from entrymill.functions.json_text import STRICT_SYNTAX_OPTIONS
from entrymill.functions.nested import iter_leaves
from entrymill.storage import PathLike

SOURCE_FORMATS = ("parquet", "json", "jsonl", "table")


@dataclass(frozen=True)
class EntrySource:
    """A source of entries: Parquet files, JSON array files, JSON Lines files or a catalog table.

    JSON sources require a `schema`, because inferring one would scan the entire collection.
    """

    location: PathLike
    format: str = "parquet"
    schema: StructType | str | None = None

    def __post_init__(self) -> None:
        if self.format not in SOURCE_FORMATS:
            raise InvalidRequest(
                f"format must be one of {SOURCE_FORMATS}, not {self.format!r}"
            )
        if self.format in ("json", "jsonl") and self.schema is None:
            raise InvalidRequest("A JSON source needs a schema")


Source = DataFrame | EntrySource | PathLike


def scan_entries(
    spark: SparkSession,
    source: Source,
    prune_schema: Callable[[StructType], StructType] | None = None,
) -> DataFrame:
    """Read entries from a source. A plain path is read as Parquet; a DataFrame is returned as is.

    `prune_schema` returns the required subset of the schema, which is used to read file sources.
    Spark prunes unused columns automatically, but not unused fields inside array elements.
    """
    if isinstance(source, DataFrame):
        return source
    if not isinstance(source, EntrySource):
        source = EntrySource(source)
    entries_df = _read(spark, source)
    if prune_schema is None or source.format == "table":
        return entries_df
    pruned_schema = prune_schema(entries_df.schema)
    prunes_array_fields = not set(iter_leaves(pruned_schema)) <= set(
        iter_leaves(entries_df.schema)
    )
    return (
        _read(spark, replace(source, schema=pruned_schema))
        if prunes_array_fields
        else entries_df
    )


def _read(spark: SparkSession, source: EntrySource) -> DataFrame:
    location = str(source.location)
    if source.format == "table":
        return spark.table(location)
    reader = spark.read if source.schema is None else spark.read.schema(source.schema)
    if source.format == "parquet":
        return reader.parquet(location)
    strict_reader = reader.options(mode="FAILFAST", **STRICT_SYNTAX_OPTIONS)
    return strict_reader.json(location, multiLine=source.format == "json")
