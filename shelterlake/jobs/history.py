"""Maintain the history that warehouse loads overwrite, with one row per pet and snapshot date."""

from pyspark.sql import DataFrame

from shelterlake.operators.cleaning import listings
from shelterlake.operators.merge import filter_matching_keys
from shelterlake.reports.history import last_listing_per_day
from shelterlake.schemas import CLEAN_TYPES, Table
from shelterlake.sources.scratch import materialize
from shelterlake.sources.store import TableStore

HISTORY = Table(
    "pet_daily_history",
    {**CLEAN_TYPES, "snapshot_file": "string", "row_id": "bigint"},
    key=("pet_id", "snapshot_date"),
    partition_by="snapshot_date",
)


def update_history(raw_rows: DataFrame, store: TableStore) -> None:
    """Merge raw rows into the history table.

    Existing rows retain their source file and position and are deduplicated together with incoming
    rows, so the merge is idempotent and order-independent. Only existing rows for the incoming
    dates are merged; a new date is simply appended.
    """
    rows = listings(raw_rows).select(*HISTORY.columns)
    with store.change() as draft:
        if HISTORY in draft:
            incoming_dates = materialize(rows.select("snapshot_date").distinct())
            rows = rows.unionByName(
                filter_matching_keys(draft[HISTORY], incoming_dates, ["snapshot_date"])
            )
            draft.exclude(HISTORY, incoming_dates)
        draft.append(HISTORY, last_listing_per_day(rows))
