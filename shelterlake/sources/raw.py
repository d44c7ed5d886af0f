"""Select, read and write CSV snapshots in the raw folder."""

import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.errors import DataError
from shelterlake.functions.names import is_snapshot_name, format_snapshot_name
from shelterlake.operators.admission import LONG_RECORDS, NO_HEADER
from shelterlake.operators.constraints import missing_columns, require_columns
from shelterlake.operators.filters import filter_unloaded
from shelterlake.schemas import FIELDS, RAW_FILES
from shelterlake.session import create_local_dataframe, map_concurrently
from shelterlake.sources.csv_files import CsvTable, csv_writer, inspect_csv, scan_csv
from shelterlake.sources.files import FileEntry, HadoopFileSystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawSnapshots:
    """Snapshots from any source, as a ``RAW_FILES`` listing and ``RAW_ROWS`` records.

    If ``any_name`` is set, every listed file is treated as a snapshot regardless of its name.
    When read from disk, ``files`` also has a ``problem`` column and ``rows`` a ``too_long`` column.
    """

    files: DataFrame
    rows: DataFrame
    any_name: bool = False


def resolve_snapshot(
    spark: SparkSession, raw_folder: str | None, path: str | None = None
) -> FileEntry:
    """Return the snapshot at ``path`` if given, otherwise the last by name in the raw folder."""
    fs = HadoopFileSystem(spark)
    if path is not None:
        return fs.entry(path)
    if raw_folder is None:
        raise ValueError("Name a snapshot or a raw folder")
    snapshots = [
        entry for entry in fs.entries(raw_folder) if is_snapshot_name(entry.name)
    ]
    if not snapshots:
        raise FileNotFoundError(f"{raw_folder} holds no snapshot")
    return snapshots[-1]


def read_snapshot(
    spark: SparkSession, entry: FileEntry, strict: bool = False
) -> DataFrame:
    """Read one snapshot. If it is invalid, raise an error naming its problem or all missing fields.

    Records with too few fields are padded with nulls, and those with too many are flagged
    ``too_long``. With ``strict``, either case raises an error.
    """
    table = inspect_csv(HadoopFileSystem(spark), entry)
    table.require_sound()
    require_columns(table.header, FIELDS, entry.path)
    scan = scan_csv(spark, [table])
    scan.tables[0].require_sound()
    if strict and (
        ragged_row := scan.records.filter(F.size("cells") != len(table.header)).first()
    ):
        raise DataError(f"{entry.path} has a record of {len(ragged_row.cells)} fields")
    return scan.columns(FIELDS)


def read_snapshots(
    spark: SparkSession,
    entries: Sequence[FileEntry],
    only: Collection[str] | None = None,
    partial: bool = False,
) -> RawSnapshots:
    """List the snapshots with their headers and problems, and read those with all 14 fields.

    With ``partial``, also read the others, filling missing fields with nulls. If ``only`` is
    given, snapshots with other names are listed but never opened.
    """
    if len({entry.name for entry in entries}) < len(entries):
        raise DataError("Snapshots are known by their base names, which must differ")
    fs = HadoopFileSystem(spark)

    def inspect_entry(entry: FileEntry) -> CsvTable:
        return (
            inspect_csv(fs, entry)
            if only is None or entry.name in only
            else CsvTable(entry)
        )

    tables = map_concurrently(spark, inspect_entry, entries)
    scan = scan_csv(
        spark, [t for t in tables if partial or not missing_columns(t.header, FIELDS)]
    )
    listing = {
        table.entry: (
            table.entry.name,
            table.entry.modified_at,
            table.header,
            table.problem,
        )
        for table in (*tables, *scan.tables)
    }
    files_df = create_local_dataframe(
        spark, listing.values(), f"{RAW_FILES.ddl}, problem string"
    )
    return RawSnapshots(files_df, scan.columns(FIELDS))


def read_unloaded_snapshots(
    entries: Sequence[FileEntry], ledger_df: DataFrame, any_name: bool = False
) -> RawSnapshots:
    """Read candidate snapshots for a load, without opening already loaded or misnamed files."""
    spark = ledger_df.sparkSession
    names = [
        (entry.name,) for entry in entries if any_name or is_snapshot_name(entry.name)
    ]
    unloaded = filter_unloaded(
        create_local_dataframe(spark, names, "snapshot_file string"), ledger_df
    ).collect()
    snapshots = read_snapshots(spark, entries, only={name for (name,) in unloaded})
    return replace(snapshots, any_name=any_name)


def find_malformed_files(files_df: DataFrame, rows_df: DataFrame) -> dict[str, str]:
    """Log and return the rejection reason for each malformed file from ``read_snapshots``."""
    too_long_df = (
        rows_df.filter("too_long")
        .select("snapshot_file", F.lit(LONG_RECORDS))
        .distinct()
    )
    reason_col = F.coalesce("problem", F.when(F.isnull("header_names"), NO_HEADER))
    malformed = dict(
        files_df.select("snapshot_file", reason_col)
        .union(too_long_df)
        .dropna()
        .collect()
    )
    for name, reason in sorted(malformed.items()):
        log.warning("%s is left out: %s", name, reason)
    return malformed


def write_snapshot(df: DataFrame, raw_folder: str, taken_at: datetime) -> str:
    """Write the 14 fields as a snapshot named after ``taken_at`` and return its path.

    Part files are written in parallel to a hidden staging folder, which is then renamed, so
    readers of the raw folder never see a partial snapshot.
    """
    fs = HadoopFileSystem(df.sparkSession)
    path = f"{raw_folder}/{format_snapshot_name(taken_at)}"
    if fs.exists(path):
        raise FileExistsError(path)
    staging_path = f"{raw_folder}/_writing-{uuid.uuid4().hex}"
    csv_writer(df.select(*FIELDS)).save(staging_path)
    fs.rename(staging_path, path)
    return path
