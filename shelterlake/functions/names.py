"""Snapshot file naming, and UTC time helpers for file names and landing partitions."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshots are named animals_snapshot_YYYYMMDD_HHMMSS.csv; the timestamp part is not validated.
NAME_PREFIX = "animals_snapshot_"
NAME_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
NAME_SUFFIX = ".csv"

_SECONDS_PER_DAY = 86_400


def format_snapshot_name(taken_at: datetime) -> str:
    """Return the snapshot file name for the given timestamp, converted to UTC."""
    return f"{NAME_PREFIX}{taken_at.astimezone(timezone.utc):{NAME_TIMESTAMP_FORMAT}}{NAME_SUFFIX}"


def is_snapshot_name(name: str | Column) -> bool | Column:
    """Check whether a string or column matches the snapshot name pattern (case-sensitive)."""
    return name.startswith(NAME_PREFIX) & name.endswith(NAME_SUFFIX)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
