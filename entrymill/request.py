"""Export request models and deployment limits.

Every class validates its values on construction, so invalid requests fail before any data is read.
The query is the exception: it can only be validated against the collection's schema at run time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, asdict, dataclass, fields
from typing import Any

from pyspark.sql import SparkSession

from entrymill.errors import InvalidRequest

SCOPES = ("public", "visible", "shared", "user", "staging")
FILE_TYPES = ("parquet", "csv", "json")

# Format of the intermediate page files for each output format; CSV cannot store typed arrays.
BATCH_FILE_TYPES = {"parquet": "parquet", "csv": "parquet", "json": "json"}

DEFAULT_SCOPE = "visible"
DEFAULT_PAGE_SIZE = 1000
DEFAULT_FILE_TYPE = "parquet"
DEFAULT_ZIP_OUTPUT = True
DEFAULT_MAX_ENTRIES = 100_000

MAX_ENTRIES_SETTING = "spark.entrymill.maxEntries"


@dataclass(frozen=True)
class SearchSettings:
    """The entry filter and field selection for an export.

    `query` is either a user-entered query string or a criteria object; see `operators.criteria`.
    """

    query: str | Mapping[str, Any]
    owner: str = DEFAULT_SCOPE
    page_size: int = DEFAULT_PAGE_SIZE
    required_include: Sequence[str] = ()
    required_exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        _require(
            self.owner in SCOPES, f"owner must be one of {SCOPES}, not {self.owner!r}"
        )
        _require(
            _is_positive_int(self.page_size),
            "page_size must be a whole number of at least 1",
        )
        _require(
            _is_query(self.query), "query must be text or an object of JSON values"
        )
        for name in ("required_include", "required_exclude"):
            patterns = getattr(self, name)
            _require(
                _is_string_list(patterns), f"{name} must be a list of text patterns"
            )
            object.__setattr__(self, name, tuple(patterns))


@dataclass(frozen=True)
class OutputSettings:
    """The format of the data files and whether to compress them for download."""

    output_file_type: str = DEFAULT_FILE_TYPE
    zip_output: bool = DEFAULT_ZIP_OUTPUT

    def __post_init__(self) -> None:
        _require(
            self.output_file_type in FILE_TYPES,
            f"output_file_type must be one of {FILE_TYPES}, not {self.output_file_type!r}",
        )
        _require(isinstance(self.zip_output, bool), "zip_output must be true or false")


@dataclass(frozen=True)
class ExportRequest:
    """A user's request to export entries into the project folder named `upload_id`."""

    upload_id: str
    user_id: str
    search_settings: SearchSettings
    output_settings: OutputSettings

    def __post_init__(self) -> None:
        _require(
            _is_folder_name(self.upload_id),
            "upload_id must be the name of a project folder",
        )
        _require(isinstance(self.user_id, str), "user_id must be text")
        _require(
            isinstance(self.search_settings, SearchSettings),
            "search_settings is required",
        )
        _require(
            isinstance(self.output_settings, OutputSettings),
            "output_settings is required",
        )

    @classmethod
    def from_dict(cls, values: Any) -> ExportRequest:
        """Build a request from parsed JSON, treating nulls as unset and rejecting unknown keys."""
        provided = _get_provided_fields(cls, values)
        return cls(
            provided["upload_id"],
            provided["user_id"],
            SearchSettings(
                **_get_provided_fields(SearchSettings, provided["search_settings"])
            ),
            OutputSettings(
                **_get_provided_fields(OutputSettings, provided["output_settings"])
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> ExportRequest:
        """Parse a request from a JSON string."""
        try:
            return cls.from_dict(json.loads(text))
        except json.JSONDecodeError as error:
            raise InvalidRequest(f"The request is not JSON: {error}") from error

    def to_dict(self) -> dict[str, Any]:
        """Return the request, including defaults, as a dict of plain JSON values."""
        return json.loads(json.dumps(asdict(self)))


@dataclass(frozen=True)
class DeploymentSettings:
    """Limits set by the service operator, which a request cannot override.

    `max_entries` is the maximum number of entries per export, or None for no limit. `num_files`
    range-partitions the output by key into that many files. Otherwise `gather` controls whether
    entries are rebalanced into well-sized files or written directly from the scan, one file per
    task. By default they are rebalanced only when there is a limit, which bounds the shuffle size.
    """

    max_entries: int | None = DEFAULT_MAX_ENTRIES
    num_files: int | None = None
    gather: bool | None = None

    def __post_init__(self) -> None:
        for name, value in (
            ("max_entries", self.max_entries),
            ("num_files", self.num_files),
        ):
            _require(
                value is None or _is_positive_int(value),
                f"{name} must be at least 1 or None",
            )

    @property
    def gathers_files(self) -> bool:
        """Whether entries are rebalanced into well-sized files."""
        return self.max_entries is not None if self.gather is None else self.gather

    @classmethod
    def from_session(cls, spark: SparkSession) -> DeploymentSettings:
        """Read the entry limit from `spark.entrymill.maxEntries`: a number, or `none`."""
        limit = spark.conf.get(MAX_ENTRIES_SETTING, str(DEFAULT_MAX_ENTRIES))
        if limit.lower() == "none":
            return cls(max_entries=None)
        _require(
            limit.isdecimal(),
            f"{MAX_ENTRIES_SETTING} must be a positive number or 'none'",
        )
        return cls(max_entries=int(limit))


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidRequest(message)


def _is_positive_int(value: Any) -> bool:
    return type(value) is int and value >= 1


def _is_string_list(value: Any) -> bool:
    return isinstance(value, list | tuple) and all(
        isinstance(item, str) for item in value
    )


def _is_folder_name(value: Any) -> bool:
    return isinstance(value, str) and value not in ("", ".", "..") and "/" not in value


def _is_query(value: Any) -> bool:
    try:
        json.dumps(value, allow_nan=False)
    except (TypeError, ValueError):
        return False
    return isinstance(value, str | Mapping)


def _get_provided_fields(model: type, values: Any) -> dict[str, Any]:
    _require(isinstance(values, Mapping), f"{model.__name__} must be a JSON object")
    unknown_keys = sorted(values.keys() - {field.name for field in fields(model)})
    _require(not unknown_keys, f"Unknown settings: {', '.join(unknown_keys)}")
    provided = {name: value for name, value in values.items() if value is not None}
    for field in fields(model):
        _require(
            field.name in provided or field.default is not MISSING,
            f"{field.name} is required",
        )
    return provided


NO_LIMIT = DeploymentSettings(max_entries=None)
