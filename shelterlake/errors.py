"""Exceptions that abort a job before it modifies any data."""

from collections.abc import Sequence


class DataError(ValueError):
    """Raised when the input violates a constraint that the job depends on."""


class MissingColumnsError(DataError):
    """Raised when a file or table is missing required columns, all listed in ``missing``."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks the columns {', '.join(missing)}")
        self.missing = list(missing)
