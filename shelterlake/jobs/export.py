"""Export the warehouse as a raw snapshot, for sharing or for seeding another warehouse."""

from datetime import timedelta

from pyspark.sql import functions as F

from shelterlake.operators.dimensions import with_labels
from shelterlake.sources.files import EPOCH
from shelterlake.sources.raw import write_snapshot
from shelterlake.sources.tables import Tables


def export_snapshot(warehouse: Tables, raw_folder: str) -> str:
    """Write all animals with their dimension labels as one CSV snapshot and return its path.

    The file name includes the last load timestamp, which identifies the exported warehouse state.
    """
    epoch_seconds = warehouse.ledger.agg(F.max(F.unix_seconds("loaded_at"))).first()[0]
    last_loaded_at = EPOCH + timedelta(seconds=epoch_seconds or 0)
    return write_snapshot(with_labels(warehouse.star), raw_folder, last_loaded_at)
