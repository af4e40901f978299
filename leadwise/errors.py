"""Exceptions that jobs raise for invalid input or inconsistent results."""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame


class InputError(Exception):
    """Raised when a job cannot start because its input is invalid."""


class MissingInput(InputError):
    """Raised when a required table, folder or saved model is missing."""


class MissingColumnsError(InputError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.table = table
        self.columns = list(columns)
        super().__init__(f"{table} lacks required columns: {', '.join(self.columns)}")


class CheckFailed(Exception):
    """Raised when a job's output fails one of its consistency checks."""


# Errors from reading or writing a single table that leave the session and other tables usable.
TABLE_ERRORS = (InputError, PySparkException, Py4JJavaError)


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise `MissingColumnsError` listing any of `columns` that are missing from `df`."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(table, missing_columns)
