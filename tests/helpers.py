"""Helpers for building small test inputs and for reading output files without Spark."""

import csv
import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entrymill import ExportRequest, OutputSettings, SearchSettings


def make_arrow_table(schema, rows):
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def values(df, column="entry_id"):
    return sorted(row[column] for row in df.collect())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_request(query="{}", file_type="parquet", zip_output=False, **search_kwargs):
    settings = SearchSettings(query, **search_kwargs)
    return ExportRequest("lab", "u3", settings, OutputSettings(file_type, zip_output))


def local(location):
    return Path(str(location).removeprefix("file:"))


def list_data_files(directory):
    files = (path for path in local(directory).rglob("*") if path.is_file())
    return sorted(path for path in files if not path.name.startswith((".", "_")))


def read_file(path):
    """Read the rows of a Parquet, CSV or JSON array file using readers independent of Spark."""
    if path.suffix == ".parquet":
        return pq.ParquetFile(path).read().to_pylist()
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(path, "rt", encoding="utf-8", newline="") as file:
        return (
            list(csv.DictReader(file)) if ".csv" in path.suffixes else json.load(file)
        )


def read_files(directory):
    return [row for path in list_data_files(directory) for row in read_file(path)]
