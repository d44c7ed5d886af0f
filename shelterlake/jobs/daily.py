"""Daily refresh: load the latest raw snapshot into the warehouse via the curated layer."""

from shelterlake.jobs.load import LoadReport, load_curated, filter_by_outcome
from shelterlake.operators.admission import LOADABLE, classify_files
from shelterlake.operators.cleaning import parse_and_flag, repair_adoptions
from shelterlake.operators.dimensions import normalize_snapshot
from shelterlake.sources.curated import read_curated, write_curated
from shelterlake.sources.raw import resolve_snapshot, read_unloaded_snapshots
from shelterlake.sources.scratch import materialize, temporary_table
from shelterlake.sources.store import TableStore


def refresh_daily(
    raw_folder: str, curated_folder: str, warehouse: TableStore
) -> LoadReport:
    """Transform and load the snapshot whose name sorts last, with no fallback to other files.

    The file is validated before anything is written, so an invalid or already loaded file leaves
    both the curated folder and the warehouse unchanged.
    """
    spark = warehouse.spark
    ledger = warehouse.current().ledger
    raw = read_unloaded_snapshots([resolve_snapshot(spark, raw_folder)], ledger)
    with temporary_table(repair_adoptions(parse_and_flag(raw.rows))) as rows:
        outcome = materialize(classify_files(raw.files, rows, ledger))
        if filter_by_outcome(outcome, LOADABLE) is None:
            return LoadReport(outcome)
        write_curated(normalize_snapshot(rows), curated_folder)
    return load_curated(read_curated(spark, curated_folder), warehouse)
