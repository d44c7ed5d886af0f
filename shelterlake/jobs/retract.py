"""Roll back a single incorrectly loaded snapshot without resetting the warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.errors import DataError
from shelterlake.functions.text import strip_text
from shelterlake.jobs.backfill import write_cleaned
from shelterlake.operators.cleaning import (
    filter_valid_pet_rows,
    parse_and_flag,
    repair_adoptions,
)
from shelterlake.operators.stored_rows import with_row_positions
from shelterlake.schemas import ANIMALS, LEDGER, QUARANTINE, REFUSED_SNAPSHOTS
from shelterlake.session import create_local_dataframe
from shelterlake.sources.files import EPOCH, HadoopFileSystem
from shelterlake.sources.raw import find_malformed_files, read_snapshots
from shelterlake.sources.scratch import materialize, scratch_scope
from shelterlake.sources.store import TableStore

RETRACTED = "retracted"

log = logging.getLogger(__name__)


def retract_snapshot(warehouse: TableStore, raw_folder: str, file_name: str) -> bool:
    """Roll back a file's changes to the animals table; return whether the file had been loaded.

    Each pet whose row came from the file is restored from the latest other load that contains it,
    or else deleted. Only files still in the raw folder can restore a pet, and the job fails if one
    of them has become malformed. The file is removed from the ledger so a corrected copy can load.
    The watcher waits for that copy, but a backfill would reload the incorrect file.
    """
    spark, draft = warehouse.spark, warehouse.begin()
    loaded_files = {
        row.snapshot_file for row in draft.ledger.select("snapshot_file").collect()
    }
    if file_name not in loaded_files:
        return False
    raw_entries = {
        entry.name: entry for entry in HadoopFileSystem(spark).entries(raw_folder)
    }
    if missing_files := loaded_files - raw_entries.keys() - {file_name}:
        log.warning(
            "%d loaded files are not in %s and restore no pet",
            len(missing_files),
            raw_folder,
        )

    with scratch_scope(spark):
        other_snapshots = read_snapshots(
            spark,
            [raw_entries[name] for name in loaded_files - missing_files - {file_name}],
        )
        affected_pets_df = materialize(
            draft.animals.filter(F.col("snapshot_file") == file_name).select("pet_id")
        )
        raw_df = materialize(
            _filter_affected_or_invalid_rows(other_snapshots.rows, affected_pets_df)
        )
        if malformed_files := find_malformed_files(other_snapshots.files, raw_df):
            raise DataError(
                f"Cannot restore pets from {', '.join(sorted(malformed_files))}"
            )
        valid_df = filter_valid_pet_rows(
            repair_adoptions(parse_and_flag(raw_df))
        ).filter("NOT bad_age")
        history_df = valid_df.join(
            draft.ledger.select("snapshot_file", "loaded_at"), "snapshot_file"
        )

        arrived_at = (
            raw_entries[file_name].modified_at if file_name in raw_entries else EPOCH
        )
        retracted_df = create_local_dataframe(
            spark, [(file_name, arrived_at, RETRACTED)], REFUSED_SNAPSHOTS.ddl
        )
        for table in (ANIMALS, QUARANTINE):
            draft.exclude(table, retracted_df.select("snapshot_file"))
        write_cleaned(
            draft,
            with_row_positions(materialize(history_df)),
            ["loaded_at", "snapshot_file"],
        )
        draft.upsert(REFUSED_SNAPSHOTS, retracted_df)
        draft.exclude(LEDGER, retracted_df.select("snapshot_file"))
    draft.publish()
    return True


def _filter_affected_or_invalid_rows(
    raw_df: DataFrame, pets_df: DataFrame
) -> DataFrame:
    """Return raw rows that match the given pets or have too many fields, in a single pass."""
    pet_ids_df = pets_df.selectExpr("pet_id AS wanted")
    joined_df = raw_df.join(
        pet_ids_df, F.lower(strip_text(F.col("pet_id"))) == F.col("wanted"), "left"
    )
    return joined_df.filter("too_long OR wanted IS NOT NULL").drop("wanted")
