"""Reader for published bundles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrymill import schemas
from entrymill.errors import EntrymillError
from entrymill.functions.columns import column
from entrymill.manifest import DATA_PREFIX, MANIFEST_FILE, Manifest
from entrymill.request import ExportRequest
from entrymill.sources.datasets import read_with_inferred_schema, read_dataset
from entrymill.storage import Location, PathLike


class Bundle:
    """A published bundle folder. All properties are derived from its files."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.location = Location(spark, path)

    def __repr__(self) -> str:
        return f"Bundle({self.location.uri!r})"

    @property
    def name(self) -> str:
        """The name under which the bundle was published."""
        return self.location.name

    @cached_property
    def manifest(self) -> Manifest:
        """The manifest parsed from `metadata.json`."""
        return Manifest.from_json((self.location / MANIFEST_FILE).read_text())

    @property
    def request(self) -> ExportRequest:
        """The export request recorded in the manifest, revalidated on access."""
        return ExportRequest.from_dict(self.manifest.user_input)

    @property
    def has_data(self) -> bool:
        """Whether the bundle contains data. Bundles from failed runs do not."""
        return self._data_name is not None

    @property
    def data(self) -> Location:
        """The location of the data folder or single data file."""
        if self._data_name is None:
            raise EntrymillError(f"There is no data in {self.location}")
        return self.location / self._data_name

    @property
    def file_type(self) -> str | None:
        """The data format from the manifest, falling back to the data file or folder name."""
        name = self.manifest.data_file or self._data_name
        return name and name.removeprefix(DATA_PREFIX)

    @cached_property
    def _data_name(self) -> str | None:
        names = self.location.list_names()
        return next((name for name in names if name.startswith(DATA_PREFIX)), None)

    def read_manifest(self) -> DataFrame:
        """Read the manifest's counts, times, request and error as a single-row DataFrame."""
        path = (self.location / MANIFEST_FILE).pattern
        reader = self.location.spark.read.options(multiLine=True, mode="FAILFAST")
        return reader.json(path, schemas.MANIFEST_SCHEMA).select("data.*")

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read exported rows with their original types: flat for Parquet and CSV, nested for JSON.

        Pass top-level `columns` to avoid parsing the rest. If the manifest has no schema because
        another tool wrote the bundle, the schema is inferred from the data.
        """
        data, file_type = self.data, self.file_type
        if self.manifest.data_schema is None:
            df = read_with_inferred_schema(data, file_type)
        else:
            schema = StructType.fromDDL(self.manifest.data_schema)
            if columns and file_type == "json":
                schema = StructType([schema[name] for name in columns])
            df = read_dataset(data, file_type, schema)
        return df.select([column(name) for name in columns]) if columns else df
