"""Read Parquet page files with inconsistent schemas.

Spark's `mergeSchema` fails when a column's type differs between files, so tasks first read the
footers, and files are grouped by the types of the conflicting columns. Each group is one scan.
When types were inferred per page, nearly every file forms its own group. In that case, tasks read
the files directly and emit the values unchanged, with one column per variant (a distinct pair of
column name and type). Both plans use the same Spark expression for type conversions.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import NullType, StringType, StructField, StructType

from entrymill.functions.columns import array_literal, column
from entrymill.functions.nested import common_type, conform_value
from entrymill.session import (
    cached,
    collect_at_most,
    limit_listing_parallelism,
    overridden,
    get_parallelism,
)
from entrymill.sources.listing import find_empty_files, list_files, extract_page_number
from entrymill.storage import PathLike, escape_wildcards
from entrymill.task_files import TaskFileSystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These thresholds only affect the choice of execution plan, not the result.
MAX_SCANS = 16
_HANDFUL = 4

_FILE, _ROW = "_origin_file", "_origin_row"
_KEEP_NULL_TYPE = "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled"


def read_parquet_batches(
    spark: SparkSession,
    paths: Sequence[PathLike],
    in_order: bool = False,
    page_column: str | None = None,
    max_variants: int = 100_000,
) -> DataFrame:
    """Read Parquet files and folders into one DataFrame with a schema compatible with every file.

    Columns that are untyped in every file become strings. `in_order` sorts rows by page and
    preserves their order within each file. The page comes from `page_column` if given, otherwise
    from the file path. Raises `TooManyRows` if there are more than `max_variants` distinct pairs
    of column name and type.
    """
    if not paths:
        raise ValueError("There are no batch files to read")
    listing_df = list_files(spark, paths)
    n_files = listing_df.count()
    if (empty_files_df := find_empty_files(listing_df, n_files)) is not None:
        raise ValueError(
            f"This batch file has no content: {empty_files_df.first().path}"
        )

    use_driver = n_files <= _HANDFUL
    variants, groups = (
        _collect_schemas_on_driver(listing_df)
        if use_driver
        else _collect_schemas_distributed(listing_df, max_variants)
    )
    schema = _resolve_common_schema(variants)
    if groups is not None:
        df = reduce(
            DataFrame.unionAll,
            (_scan_file_group(spark, *group, schema) for group in groups),
        )
    else:
        df = _read_with_variant_columns(listing_df, variants, schema)
        in_order = in_order and page_column is not None
    if in_order:
        page = (
            extract_page_number(col(_FILE))
            if page_column is None
            else column(page_column)
        )
        df = df.orderBy(page, _FILE, _ROW)
    return df.drop(_FILE, _ROW)


# The fields of a read schema and the paths of the files that can be read with it.
_FileGroup = tuple[list[StructField], list[str]]


def _collect_schemas_on_driver(
    listing_df: DataFrame,
) -> tuple[list[StructField], list[_FileGroup]]:
    """Return all column variants and one group per file. A few footers do not justify a job."""
    spark = listing_df.sparkSession
    paths = [escape_wildcards(unquote(uri)) for uri in sorted(listing_df.inputFiles())]
    if not paths:
        raise ValueError("There are no batch files to read")
    # By default, Spark reads untyped, all-null columns as integers.
    with overridden(spark, {_KEEP_NULL_TYPE: "true"}):
        groups = [(spark.read.parquet(path).schema.fields, [path]) for path in paths]
    field_positions = [
        (field.json(), pos) for fields, _ in groups for pos, field in enumerate(fields)
    ]
    return _parse_and_sort_fields(field_positions), groups


def _collect_schemas_distributed(
    listing_df: DataFrame, max_variants: int
) -> tuple[list[StructField], list[_FileGroup] | None]:
    """Return all column variants and the file groups. Groups are None if over `MAX_SCANS`."""
    spark = listing_df.sparkSession
    task_fs = TaskFileSystem.of(spark)

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file in _open_parquet_files(batches, task_fs):
            yield pa.record_batch(
                {"path": [path], "fields": [_get_spark_field_jsons(file)]}
            )

    paths_df = listing_df.select("path").coalesce(get_parallelism(spark))
    with cached(
        paths_df.mapInArrow(read_footers, "path string, fields array<string>")
    ) as footers_df:
        positions_df = footers_df.select(posexplode("fields")).groupBy("col").min("pos")
        variants = _parse_and_sort_fields(
            collect_at_most(positions_df, max_variants, "columns")
        )
        type_counts = Counter(field.name for field in variants)
        consistent_fields = [
            field for field in variants if type_counts[field.name] == 1
        ]
        conflicting_fields = {
            field.json(): field for field in variants if type_counts[field.name] > 1
        }

        group_key = sort_array(
            array_intersect(
                "fields", array_literal(list(conflicting_fields), StringType())
            )
        )
        if footers_df.select(group_key).distinct().count() > MAX_SCANS:
            return variants, None
        # Collect the paths to the driver because each scan needs an explicit file list.
        groups = footers_df.groupBy(group_key).agg(collect_list("path")).collect()
    return variants, [
        (
            consistent_fields + [conflicting_fields[key] for key in field_jsons],
            list(map(escape_wildcards, paths)),
        )
        for field_jsons, paths in groups
    ]


def _parse_and_sort_fields(
    field_positions: Iterable[tuple[str, int]],
) -> list[StructField]:
    """Parse and deduplicate JSON fields, sorted by earliest position in any file, then by name."""
    fields = [
        (pos, StructField.fromJson(json.loads(field_json)))
        for field_json, pos in sorted(field_positions)
    ]
    fields.sort(key=lambda pair: (pair[0], pair[1].name))
    return list(dict.fromkeys(field for _, field in fields))


def _resolve_common_schema(variants: list[StructField]) -> StructType:
    merged_schema = common_type(StructType(variants), StructType())
    fallback_fields = [
        StructField(f.name, StringType())
        for f in merged_schema
        if f.dataType == NullType()
    ]
    return common_type(merged_schema, StructType(fallback_fields))


def _cast_to_schema(
    df: DataFrame, stored: dict[str, StructField], schema: StructType
) -> DataFrame:
    """Cast and coalesce variant columns into `schema`, keeping the source file and row index."""
    target_types = {field.name: field.dataType for field in schema}
    candidates_by_name = {name: [] for name in target_types}
    for source_name, field in stored.items():
        candidates_by_name[field.name].append(
            conform_value(column(source_name), field.dataType, target_types[field.name])
        )
    merged_columns = (
        coalesce(*candidates, lit(None).cast(target_types[name])).alias(name)
        for name, candidates in candidates_by_name.items()
    )
    return df.select(*merged_columns, _FILE, _ROW)


def _scan_file_group(
    spark: SparkSession, fields: list[StructField], paths: list[str], schema: StructType
) -> DataFrame:
    typed_fields = {
        field.name: field for field in fields if field.dataType != NullType()
    }
    with limit_listing_parallelism(spark):
        df = spark.read.schema(StructType(list(typed_fields.values()))).parquet(*paths)
    metadata = df.metadataColumn("_metadata")
    origin_columns = {_FILE: metadata["file_path"], _ROW: metadata["row_index"]}
    return _cast_to_schema(df.withColumns(origin_columns), typed_fields, schema)


def _read_with_variant_columns(
    listing_df: DataFrame, variants: list[StructField], schema: StructType
) -> DataFrame:
    """Read all rows in the files' page order, sorting only the paths rather than the rows."""
    typed_fields = [field for field in variants if field.dataType != NullType()]
    variant_columns = {
        f"slot_{index}": field for index, field in enumerate(typed_fields)
    }
    variant_jsons = [field.json() for field in typed_fields]
    read_schema = StructType(
        [StructField(name, field.dataType) for name, field in variant_columns.items()]
    )
    arrow_schema = to_arrow_schema(read_schema.add(_FILE, "string").add(_ROW, "long"))
    task_fs = TaskFileSystem.of(listing_df.sparkSession)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file in _open_parquet_files(batches, task_fs):
            field_jsons = _get_spark_field_jsons(file)
            n_read = 0
            for batch in file.iter_batches():
                arrays_by_field, null_array = dict(
                    zip(field_jsons, batch.columns)
                ), pa.nulls(len(batch))
                origin_columns = [
                    pa.repeat(path, len(batch)),
                    pa.array(range(n_read, n_read + len(batch))),
                ]
                n_read += len(batch)
                columns = [
                    arrays_by_field.get(key, null_array) for key in variant_jsons
                ] + origin_columns
                yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    sort_keys = extract_page_number(col("path")), "path"
    paths_df = listing_df.select("path").repartitionByRange(
        listing_df.rdd.getNumPartitions(), *sort_keys
    )
    df = paths_df.sortWithinPartitions(*sort_keys).mapInArrow(read_files, read_schema)
    return _cast_to_schema(df, variant_columns, schema)


def _open_parquet_files(
    batches: Iterable[pa.RecordBatch], task_fs: TaskFileSystem
) -> Iterator[tuple[str, pq.ParquetFile]]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with task_fs.open(path) as source:
                yield path, pq.ParquetFile(source, coerce_int96_timestamp_unit="us")


def _get_spark_field_jsons(file: pq.ParquetFile) -> list[str]:
    """Return each column's Spark field as JSON, using Spark's footer metadata if present."""
    if schema_json := (file.metadata.metadata or {}).get(
        b"org.apache.spark.sql.parquet.row.metadata"
    ):
        schema = StructType.fromJson(json.loads(schema_json))
    else:
        schema = from_arrow_schema(file.schema_arrow, prefer_timestamp_ntz=True)
    return [field.json() for field in schema.toNullable()]
