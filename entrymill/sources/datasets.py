"""Read files written by `sinks.datasets` into typed DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from entrymill.formats import CSV_DIALECT, JSON_INDENT
from entrymill.functions.columns import column, let
from entrymill.functions.nested import is_nested
from entrymill.session import limit_listing_parallelism
from entrymill.storage import Location

_CSV_READ_OPTIONS = CSV_DIALECT | {
    "multiLine": "true",
    # Spark reads "" as null unless nullValue is overridden, so use a sentinel no writer emits.
    "nullValue": "null-5d0c8a7e-never-written",
    # The default is NUL, which the reader would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
}


def read_dataset(folder: Location, file_type: str, schema: StructType) -> DataFrame:
    """Read a folder of data files using the schema they were written with."""
    if file_type == "csv":
        return read_csv(folder, schema)
    if file_type == "json":
        return read_json_arrays(folder, schema)
    with limit_listing_parallelism(folder.spark):
        return folder.spark.read.schema(schema).parquet(folder.pattern)


def read_with_inferred_schema(location: Location, file_type: str) -> DataFrame:
    """Read Parquet, CSV or JSON array files from any writer, inferring their schema."""
    options = {
        "csv": _CSV_READ_OPTIONS | {"inferSchema": "true"},
        "json": {"multiLine": "true"},
    }
    return location.spark.read.load(
        location.pattern, file_type, **options.get(file_type, {})
    )


def read_csv(folder: Location, schema: StructType) -> DataFrame:
    """Read CSV files with the given schema, parsing JSON-encoded arrays and structs.

    The read fails if a header or cell value does not match the schema.
    """
    nested_types = {
        field.name: field.dataType for field in schema if is_nested(field.dataType)
    }
    csv_fields = [
        StructField(f.name, StringType()) if f.name in nested_types else f
        for f in schema
    ]
    reader = folder.spark.read.options(
        **_CSV_READ_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(folder.pattern, StructType(csv_fields)).withColumns(
        {
            name: _parse_json_strict(column(name), dtype)
            for name, dtype in nested_types.items()
        }
    )


def read_csv_header(folder: Location) -> list[str]:
    """Return the column names from the first CSV file's header, exactly as written."""
    first_file = folder / folder.list_names()[0]
    raw_df = folder.spark.read.options(**_CSV_READ_OPTIONS).csv(
        first_file.pattern, header=False
    )
    return list(raw_df.first())


def read_csv_cells(folder: Location, n_columns: int) -> DataFrame:
    """Read each CSV row into a `cells` array of strings.

    Reading by position supports column names that differ only in case, regardless of the session's
    case sensitivity.
    """
    positional_schema = ", ".join(
        f"cell_{position} STRING" for position in range(n_columns)
    )
    df = folder.spark.read.options(**_CSV_READ_OPTIONS).csv(
        folder.pattern, positional_schema
    )
    return df.select(array("*").alias("cells"))


def read_json_arrays(folder: Location, schema: StructType) -> DataFrame:
    """Read JSON array files with the given schema, failing on documents that do not match it.

    Partition columns are read from the folder names, such as `page=3/`.
    """
    elements_df = read_json_elements(folder)
    partition_columns = set(elements_df.columns) - {"doc"}
    partition_fields = [field for field in schema if field.name in partition_columns]
    doc_schema = StructType(
        [field for field in schema if field.name not in partition_columns]
    )
    entry = from_json("doc", doc_schema, {"mode": "FAILFAST"})
    return elements_df.select(
        inline(array(entry)),
        *(column(f.name).cast(f.dataType) for f in partition_fields),
    )


def read_json_elements(folder: Location) -> DataFrame:
    """Read JSON array files with one element per line into a `doc` string column.

    Unlike Spark's JSON reader, this can split a large array across tasks.
    """
    line = col("value")
    with limit_listing_parallelism(folder.spark):
        lines_df = folder.spark.read.text(folder.pattern).filter(
            line.startswith(JSON_INDENT)
        )
    return lines_df.withColumn("doc", btrim(line, lit(f"{JSON_INDENT},"))).drop("value")


def _parse_json_strict(cell: Column, data_type: DataType) -> Column:
    # Wrap the value in an array so trailing text fails and an object is not coerced to an array.
    wrapped = concat(lit("["), cell, lit(",null]"))
    parse_error = raise_error(concat(lit("This cell is not one JSON value: "), cell))
    return let(
        from_json(wrapped, ArrayType(data_type), {"mode": "FAILFAST"}),
        lambda parsed: when(array_size(parsed) != 2, parse_error).otherwise(
            get(parsed, 0)
        ),
    )
