"""Load any number of raw snapshots directly into the warehouse in a single pass.

This is equivalent to loading the files sequentially, but the text is parsed once, only each pet's
last row is shuffled in full, and the fact table is rewritten once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.jobs.load import (
    ORDER_BY_NAME,
    LoadReport,
    StagedLoad,
    filter_by_outcome,
)
from shelterlake.jobs.maintenance import reset_warehouse
from shelterlake.operators.admission import LOADABLE, classify_files
from shelterlake.operators.cleaning import (
    parse_and_flag,
    repair_adoptions,
    row_rejection_reason,
)
from shelterlake.operators.dimensions import (
    dim_breeds,
    dim_pet_types,
    dim_shelters,
    with_surrogate_keys,
)
from shelterlake.operators.filters import filter_unloaded
from shelterlake.operators.stored_rows import keep_last_stored, with_row_positions
from shelterlake.schemas import (
    ANIMALS,
    BREEDS,
    FIELDS,
    PET_TYPES,
    QUARANTINE,
    SHELTERS,
    Table,
)
from shelterlake.session import map_concurrently
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.raw import RawSnapshots, read_unloaded_snapshots
from shelterlake.sources.scratch import materialize, temporary_table
from shelterlake.sources.store import Draft, TableStore
from shelterlake.sources.uploads import to_raw_snapshots


def backfill(
    raw_folder: str, warehouse: TableStore, quarantine: bool = False
) -> LoadReport:
    """Load every snapshot in the folder that is not yet in the ledger, in file name order.

    Rejected files are reported but not recorded, so a corrected copy loads on the next run.
    """
    entries = HadoopFileSystem(warehouse.spark).entries(raw_folder)
    raw = read_unloaded_snapshots(entries, warehouse.current().ledger)
    return stage_snapshots(raw, warehouse, quarantine=quarantine).commit()


def load_snapshots(
    paths: Sequence[str], warehouse: TableStore, quarantine: bool = False
) -> LoadReport:
    """Like ``backfill``, but load the given plain or compressed files regardless of name."""
    entries = list(map(HadoopFileSystem(warehouse.spark).entry, paths))
    raw = read_unloaded_snapshots(entries, warehouse.current().ledger, any_name=True)
    return stage_snapshots(raw, warehouse, quarantine=quarantine).commit()


def rebuild(
    raw_folder: str, warehouse: TableStore, quarantine: bool = False
) -> LoadReport:
    """Reset the warehouse and reload it from the raw folder, which must exist."""
    folder = HadoopFileSystem(warehouse.spark).entry(raw_folder)
    reset_warehouse(warehouse)
    return backfill(folder.path, warehouse, quarantine)


def load_uploads(uploads: DataFrame, warehouse: TableStore) -> LoadReport:
    """Load whole, unparsed CSV files in file name order, rejecting malformed ones."""
    return stage_snapshots(to_raw_snapshots(uploads), warehouse).commit()


def stage_snapshots(
    raw: RawSnapshots,
    warehouse: TableStore,
    order_by: Sequence[str] = ORDER_BY_NAME,
    quarantine: bool = False,
) -> StagedLoad:
    """Clean and validate the snapshots, then stage the changes from the loadable ones.

    An invalid pet id or age rejects the whole file. With ``quarantine``, only that row is rejected
    and written to a quarantine table that is committed together with the load.
    """
    draft = warehouse.begin()
    cleaned_rows = _clean_and_flag_rows(
        filter_unloaded(raw.rows, draft.ledger), quarantine
    )
    with temporary_table(cleaned_rows, compact=True) as rows:
        outcomes = materialize(
            classify_files(raw.files, rows, draft.ledger, raw.any_name)
        )
        accepted_files = filter_by_outcome(outcomes, LOADABLE)
        if accepted_files is None:
            return StagedLoad(draft, LoadReport(outcomes))
        loadable_rows = with_row_positions(rows).join(
            accepted_files.select(*order_by), "snapshot_file"
        )
        row_counts = write_cleaned(draft, loadable_rows, order_by, quarantine)
    return StagedLoad(draft, LoadReport(outcomes, row_counts), accepted_files, order_by)


def _clean_and_flag_rows(raw_rows: DataFrame, quarantine: bool) -> DataFrame:
    """Clean rows and flag errors. With ``quarantine``, record errors in ``set_aside`` instead."""
    if not quarantine:
        return repair_adoptions(parse_and_flag(raw_rows))
    rows = repair_adoptions(
        parse_and_flag(raw_rows.withColumn("set_aside", F.struct(*FIELDS)))
    )
    quarantine_record = F.col("set_aside").withField("reason", row_rejection_reason())
    return rows.withColumns(
        {
            "set_aside": F.when(row_rejection_reason().isNotNull(), quarantine_record),
            "bad_id": F.lit(False),
            "bad_age": F.lit(False),
        }
    )


def write_cleaned(
    draft: Draft, rows: DataFrame, order_by: Sequence[str], quarantine: bool = False
) -> dict[str, int]:
    """Upsert each pet's last row by ``order_by`` and ``row_id``, and insert new dimension rows.

    ``rows`` must come from ``with_row_positions`` on a stored table, and pet ids must be UUIDs.
    """
    changes = {}
    if quarantine:
        quarantined_rows = rows.filter("set_aside IS NOT NULL")
        changes[QUARANTINE] = quarantined_rows.select(
            "row_id", "snapshot_file", "set_aside.*"
        )
        rows = rows.filter("set_aside.reason IS NULL")
    id_bytes = F.unhex(F.replace("pet_id", F.lit("-"), F.lit("")))
    latest_rows = keep_last_stored(rows, id_bytes, [*order_by, "row_id"])
    changes[ANIMALS] = with_surrogate_keys(
        latest_rows.withColumn("pet_id", F.lower("pet_id"))
    )
    changes[PET_TYPES] = dim_pet_types(rows)
    changes[BREEDS] = dim_breeds(rows)
    changes[SHELTERS] = dim_shelters(rows)

    # A surrogate key always maps to the same labels, so dimension tables are insert-only.
    def write_table(table: Table) -> tuple[str, int]:
        merge = draft.upsert if table is ANIMALS else draft.insert_new
        return table.name, merge(table, changes[table])

    return dict(map_concurrently(draft.spark, write_table, changes))
