"""Search a collection of nested entries with Spark and publish the result as a dataset."""

from entrymill.errors import (
    DestinationNotFound,
    EntrymillError,
    ExportFailed,
    InvalidQuery,
    InvalidRequest,
)
from entrymill.plans.export import export_entries
from entrymill.plans.search import search_entries
from entrymill.request import (
    NO_LIMIT,
    DeploymentSettings,
    ExportRequest,
    OutputSettings,
    SearchSettings,
)
from entrymill.sources.bundles import Bundle
from entrymill.sources.entries import EntrySource

__all__ = [
    "NO_LIMIT",
    "Bundle",
    "DeploymentSettings",
    "DestinationNotFound",
    "EntrySource",
    "EntrymillError",
    "ExportFailed",
    "ExportRequest",
    "InvalidQuery",
    "InvalidRequest",
    "OutputSettings",
    "SearchSettings",
    "export_entries",
    "search_entries",
]
