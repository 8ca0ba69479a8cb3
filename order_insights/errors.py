"""Exceptions raised by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataError(ValueError):
    """Base class for errors caused by invalid input."""


class EmptyFileError(DataError):
    """A CSV input is empty and has no header row."""


class MalformedFileError(DataError):
    """A CSV input has invalid quoting or records that do not match its header."""


class GrainError(DataError):
    """A unique key has duplicate values, or a join changed the row count."""


class LeakageError(DataError):
    """A feature list includes a column that is not available at payment approval."""


class ConvergenceError(RuntimeError):
    """A solver reached its iteration limit before converging to the requested tolerance."""


class ValidationError(DataError):
    """A table violates its validation rules. ``failures`` holds all failures, not just the first."""

    def __init__(self, table: str, failures: DataFrame, count: int) -> None:
        super().__init__(f"{table} has {count} validation failure(s)")
        self.failures = failures
        self.count = count
