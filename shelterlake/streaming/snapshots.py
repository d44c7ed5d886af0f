"""Watch the raw folder and load each snapshot as it arrives."""

import uuid
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelterlake.functions.names import is_snapshot_name
from shelterlake.jobs.backfill import stage_snapshots
from shelterlake.jobs.load import ORDER_BY_ARRIVAL
from shelterlake.operators.merge import exclude_matching_keys
from shelterlake.schemas import REFUSED_SNAPSHOTS, WATCHER
from shelterlake.session import create_local_dataframe
from shelterlake.sources.csv_files import UNREADABLE
from shelterlake.sources.files import EPOCH, FileEntry, HadoopFileSystem, literal_path
from shelterlake.sources.raw import read_unloaded_snapshots
from shelterlake.sources.scratch import scratch_scope
from shelterlake.sources.store import TableStore
from shelterlake.streaming.runner import start

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def watch_raw_folder(
    raw_folder: str, warehouse: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Load new snapshots in modification time order, regardless of the age of their data.

    The stream only discovers file names. Each snapshot is then read using its own header, and the
    ledger makes batch replays idempotent. Snapshots must appear atomically: write them under a
    name that starts with an underscore, then rename them.

    Rejected files are recorded in the warehouse's ``refused_snapshots`` table and do not stop the
    query. Unreadable files are retried at every startup. Other rejected files are retried once
    modified, at the next startup or file arrival. After a warehouse reset, the watcher creates a
    new checkpoint under ``checkpoint`` and therefore reloads everything.
    """
    spark = warehouse.spark
    folder = HadoopFileSystem(spark).entry(raw_folder).path
    unreadable_df = warehouse.current()[REFUSED_SNAPSHOTS].filter(
        F.col("outcome") == UNREADABLE
    )
    _load_pending_snapshots(
        folder, warehouse, {row.snapshot_file for row in unreadable_df.collect()}
    )

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _load_pending_snapshots(
            folder, warehouse, {row.name for row in batch_df.distinct().collect()}
        )

    files_df = spark.readStream.load(
        literal_path(folder),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
    )
    snapshot_name = F.substring_index(F.substr("path", F.lit(len(folder) + 2)), "/", 1)
    sink = files_df.select(snapshot_name.alias("name")).writeStream.foreachBatch(
        load_batch
    )
    return start(spark, sink, f"{checkpoint}/{_get_checkpoint_name(warehouse)}", every)


def _load_pending_snapshots(
    folder: str, warehouse: TableStore, incoming_names: Collection[str]
) -> None:
    """Load incoming snapshots, rejected snapshots that have since changed, and empty files.

    Spark's scan skips empty files, so no outcome would otherwise be recorded for them.
    """
    spark = warehouse.spark
    tables = warehouse.current()
    rejected_df = tables[REFUSED_SNAPSHOTS].filter(F.col("outcome") != UNREADABLE)
    mtimes_df = rejected_df.select("snapshot_file", F.unix_micros("arrived_at"))
    rejected_mtimes = {
        name: EPOCH + timedelta(microseconds=micros)
        for name, micros in mtimes_df.collect()
    }

    def is_pending(entry: FileEntry) -> bool:
        if entry.name in rejected_mtimes:
            return entry.modified_at != rejected_mtimes[entry.name]
        return entry.name in incoming_names or _is_empty_snapshot(entry)

    pending_entries = list(filter(is_pending, HadoopFileSystem(spark).entries(folder)))
    if not pending_entries:
        return
    with scratch_scope(spark):
        raw = read_unloaded_snapshots(pending_entries, tables.ledger)
        staged = stage_snapshots(raw, warehouse, ORDER_BY_ARRIVAL)
        not_retried_df = exclude_matching_keys(
            tables[REFUSED_SNAPSHOTS], raw.files, REFUSED_SNAPSHOTS.key
        )
        newly_rejected_df = staged.report.refused.select(*not_retried_df.columns)
        staged.draft.replace(REFUSED_SNAPSHOTS, not_retried_df.union(newly_rejected_df))
        staged.commit()


def _is_empty_snapshot(entry: FileEntry) -> bool:
    return is_snapshot_name(entry.name) and not entry.is_folder and not entry.size


def _get_checkpoint_name(warehouse: TableStore) -> str:
    if WATCHER not in warehouse.current():
        with warehouse.change() as draft:
            draft.replace(
                WATCHER,
                create_local_dataframe(draft.spark, [(uuid.uuid4().hex,)], WATCHER.ddl),
            )
    return warehouse.current()[WATCHER].first().checkpoint
