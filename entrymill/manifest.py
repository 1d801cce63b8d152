"""Export bundle layout and the manifest that records a bundle's provenance.

A bundle is a folder containing the data files in `data.<type>/` and a `metadata.json` manifest.
The manifest is written last, so a bundle without one is incomplete.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, fields
from enum import StrEnum
from typing import Any

BUNDLE_PREFIX = "export_entries_"
ERROR_BUNDLE = f"{BUNDLE_PREFIX}error"
MANIFEST_FILE = "metadata.json"
DATA_PREFIX = "data."
JSON_DATA_FILE = f"{DATA_PREFIX}json"

MANIFEST_NOTE = "How this bundle was made: the request, what it matched and how much of that it holds."


def bundle_name(start_time: str) -> str:
    """Return the bundle name for a run, given its ISO 8601 start time."""
    return BUNDLE_PREFIX + start_time.replace(":", "-")


class Kind(StrEnum):
    """How a bundle's data relates to its request."""

    SEARCH = "search"  # the first matches, up to the entry limit
    RAW_SEARCH = "raw_search"  # like SEARCH, over documents with no declared schema
    PART = "part"  # one partition of the matches, by slice, value or time range
    WITH_CITED = "with_cited"  # the matches and the entries they cite
    REFRESHED = "refreshed"  # an earlier bundle with changes applied
    SNAPSHOT = (
        "snapshot"  # the matches after applying changes received up to a cutoff time
    )
    DATASET = "dataset"  # rows not associated with a request


def _documented_field(default: Any, json_type: str, description: str) -> Any:
    types = [json_type, "null"] if default is None else json_type
    return field(default=default, metadata={"type": types, "description": description})


@dataclass(frozen=True)
class Manifest:
    """The `data` section of `metadata.json`."""

    num_entries_exported: int = _documented_field(
        0, "integer", "Entries in the data files."
    )
    num_entries_available: int = _documented_field(
        0, "integer", "Matches before the entry limit."
    )
    reached_max_entries_limit: bool = _documented_field(
        False, "boolean", "Whether matches were cut off."
    )
    search_start_time: str = _documented_field(
        "", "string", "When the run began, in UTC."
    )
    search_end_time: str = _documented_field(
        "", "string", "When the last entry was written, in UTC."
    )
    user_input: dict | None = _documented_field(
        None, "object", "The request, with defaults filled in."
    )
    error_info: str | None = _documented_field(
        None, "string", "Why the run failed, if it did."
    )
    kind: str = _documented_field(
        Kind.SEARCH, "string", f"What the data is: {', '.join(Kind)}."
    )
    max_entries: int | None = _documented_field(
        None, "integer", "The entry limit in force, if any."
    )
    data_file: str | None = _documented_field(
        None, "string", "Where the data lies in the bundle."
    )
    data_schema: str | None = _documented_field(
        None, "string", "The data's columns, as Spark SQL DDL."
    )
    details: dict | None = _documented_field(
        None, "object", "Facts particular to the kind of export."
    )

    @classmethod
    def json_schema(cls) -> dict[str, Any]:
        """Return the JSON Schema of the manifest's `data` section."""
        properties = {f.name: dict(f.metadata) for f in fields(cls)}
        return {"title": cls.__name__, "type": "object", "properties": properties}

    def to_json(self) -> str:
        """Serialize the manifest to the contents of `metadata.json`."""
        content = {
            "note": MANIFEST_NOTE,
            "data": asdict(self),
            "schema": self.json_schema(),
        }
        return json.dumps(content, indent=2) + "\n"

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        """Parse the contents of `metadata.json`, ignoring unknown keys."""
        data = json.loads(text)["data"]
        return cls(**{f.name: data[f.name] for f in fields(cls) if f.name in data})
