"""Exceptions raised by the library."""

from __future__ import annotations


class EntrymillError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InvalidRequest(EntrymillError, ValueError):
    """A request or deployment setting is missing or out of range."""


class InvalidQuery(InvalidRequest):
    """A query is not a JSON object, references an unknown path or has a value of the wrong type."""


class ColumnNameCollision(EntrymillError, ValueError):
    """Two fields map to the same column name when flattened."""


class DestinationNotFound(EntrymillError, FileNotFoundError):
    """The destination directory for a bundle does not exist."""


class TooManyRows(EntrymillError):
    """A job's metadata table, such as its column or bundle list, is too large for planning."""


class ExportFailed(EntrymillError):
    """An export failed. `bundle` is the directory containing its error manifest."""

    def __init__(self, bundle: str):
        super().__init__(f"The export failed; its error manifest is in {bundle}")
        self.bundle = bundle
