"""Merge curated facts using alternatives to the loader's last-write-wins strategy.

These jobs validate rows individually, skip those that the fact table cannot store, and neither
read nor update the ledger. Each job is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.functions.keys import is_uuid
from shelterlake.functions.parsing import overflows_int32
from shelterlake.operators.constraints import conform_types
from shelterlake.operators.merge import (
    keep_first,
    keep_last,
    get_upserted_rows,
    filter_matching_keys,
)
from shelterlake.schemas import ANIMALS
from shelterlake.sources.store import TableStore

STATUS_COLUMNS = ("status", "adopted_date", "snapshot_date", "snapshot_file")

_ROW_ORDER = ("batch_id", "row_id")


def upsert_columns(
    facts: DataFrame, warehouse: TableStore, columns: Sequence[str] = STATUS_COLUMNS
) -> None:
    """Update only ``columns`` for existing pets, and insert new pets with other columns null."""
    updates = filter_valid_facts(facts.select("pet_id", *columns, *_ROW_ORDER))
    with warehouse.change() as draft:
        draft.upsert(
            ANIMALS, get_upserted_rows(draft.animals, updates, ANIMALS.key, _ROW_ORDER)
        )


def insert_new_pets(facts: DataFrame, warehouse: TableStore) -> int:
    """Insert the first row for each pet not in the warehouse. Existing rows are not rewritten."""
    with warehouse.change() as draft:
        return draft.insert_new(
            ANIMALS, keep_first(filter_valid_facts(facts), ANIMALS.key, _ROW_ORDER)
        )


def merge_newest_snapshot(facts: DataFrame, warehouse: TableStore) -> None:
    """Keep each pet's latest row by snapshot date, so late files cannot overwrite newer data.

    Ties go to the last incoming row, because existing rows have a null ``batch_id`` and sort first.
    """
    incoming_rows = filter_valid_facts(facts)
    with warehouse.change() as draft:
        existing_rows = filter_matching_keys(draft.animals, incoming_rows, ANIMALS.key)
        candidates = existing_rows.unionByName(incoming_rows, allowMissingColumns=True)
        latest_rows = keep_last(candidates, ANIMALS.key, ["snapshot_date", *_ROW_ORDER])
        draft.upsert(ANIMALS, latest_rows.filter("batch_id IS NOT NULL"))


def filter_valid_facts(facts: DataFrame) -> DataFrame:
    """Drop rows with a non-UUID pet id or an age outside int32, then cast to warehouse types."""
    valid_rows = facts.filter(is_uuid(F.col("pet_id")))
    if "age" in facts.columns:
        valid_rows = valid_rows.filter(~overflows_int32(F.col("age")))
    return conform_types(valid_rows, ANIMALS)
