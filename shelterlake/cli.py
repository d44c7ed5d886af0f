"""Command-line interface: ``python -m shelterlake <command>``.

The exit status is 0 on success and 1 if a job failed on invalid input or rejected part of it.
"""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelterlake.errors import DataError
from shelterlake.jobs import (
    backfill,
    corrections,
    daily,
    database,
    export,
    land,
    load,
    maintenance,
    transform,
)
from shelterlake.jobs.history import HISTORY, update_history
from shelterlake.jobs.publish import publish_views, register_tables, register_views
from shelterlake.jobs.retract import retract_snapshot
from shelterlake.jobs.validate import validate_curated
from shelterlake.operators.dimensions import StarSchema
from shelterlake.operators.filters import filter_unloaded
from shelterlake.reports.catalog import REPORTS, ReportInput
from shelterlake.schemas import REFUSED_SNAPSHOTS
from shelterlake.session import get_spark
from shelterlake.sources import curated
from shelterlake.sources.database import Database
from shelterlake.sources.files import FileEntry, HadoopFileSystem
from shelterlake.sources.raw import RawSnapshots, find_malformed_files, read_snapshots
from shelterlake.sources.store import TableStore
from shelterlake.sources.tables import Tables
from shelterlake.sources.uploads import read_upload_folder
from shelterlake.streaming.snapshots import watch_raw_folder

# Read database credentials from the environment to keep them out of shell history.
CREDENTIAL_VARIABLES = {
    "user": "SHELTERLAKE_DB_USER",
    "password": "SHELTERLAKE_DB_PASSWORD",
}
MAX_DISPLAY_ROWS = 100

_CORRECTION_STRATEGIES = {
    "status": corrections.upsert_columns,
    "new-pets": corrections.insert_new_pets,
    "newest": corrections.merge_newest_snapshot,
}
_ARGUMENTS = {
    "raw": {"help": "folder of CSV snapshots"},
    "curated": {"help": "folder of curated tables"},
    "warehouse": {"help": "warehouse folder"},
    "source": {"help": "warehouse folder, or JDBC URL of a database"},
    "target": {"help": "warehouse folder, or JDBC URL of a database"},
    "history": {"help": "folder of the daily history"},
    "snapshot": {"help": "path of one snapshot"},
    "snapshots": {"nargs": "+", "help": "paths of snapshots"},
    "landing": {"help": "landing folder"},
    "uploads": {"help": "folder of small CSV files"},
    "buckets": {"type": int, "help": "number of buckets"},
    "file": {"help": "name of a snapshot, as the ledger has it"},
    "--schema": {
        "default": "shelterlake",
        "help": "catalog schema for a folder's views",
    },
    "query": {"help": "SQL over the warehouse tables and views"},
    "name": {"choices": REPORTS, "metavar": "name", "help": "one of %(choices)s"},
    "policy": {
        "choices": _CORRECTION_STRATEGIES,
        "help": "what to take over from the curated rows",
    },
    "--raw": {"help": "folder of CSV snapshots"},
    "--warehouse": {"help": "warehouse folder, or JDBC URL of a database"},
    "--history": {"help": "folder of the daily history"},
    "--output": {
        "help": "new Parquet folder for all rows; otherwise the first ones are shown"
    },
    "--day": {"type": date.fromisoformat, "help": "ingest day; today by default"},
    "--snapshot": {
        "help": "take this one snapshot instead of looking in the raw folder"
    },
    "--on-fraction": {
        "choices": ["error", "null"],
        "default": "error",
        "help": "for age 3.5",
    },
    "--missing-as": {"help": "text that stands for missing text"},
    "--flat": {
        "action": "store_true",
        "help": "tables are <name>.parquet and <name>.csv",
    },
    "--batches": {
        "action": "store_true",
        "help": "the folder holds one curated folder per batch",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set bad rows aside instead of whole files",
    },
    "--rebuild": {"action": "store_true", "help": "reset the warehouse first"},
    "--every": {"help": "keep running and look this often, such as '5 minutes'"},
    "--latest": {
        "choices": ["date", "load"],
        "default": "date",
        "help": "what v_latest_* means",
    },
    "--allow-orphans": {
        "action": "store_true",
        "help": "declare no foreign keys in new tables",
    },
}
_CURATED_OPTIONS = ("--flat", "--batches")
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelterlake").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or get_spark(), args)
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except (DataError, FileNotFoundError, FileExistsError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelterlake", description="Animal shelter snapshot ETL."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("land", "snapshot", "landing", "--day")
def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a snapshot into the landing partition for its ingest date."""
    land.land_snapshot(spark, args.snapshot, args.landing, args.day)


@_register_command(
    "transform", "raw", "curated", "--snapshot", "--on-fraction", "--missing-as"
)
def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform the latest snapshot into curated tables."""
    transform.transform_snapshot(
        spark, args.curated, args.raw, args.snapshot, args.on_fraction, args.missing_as
    )


@_register_command("transform-each", "curated", "snapshots")
def _transform_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform each given snapshot into a separate curated batch."""
    report = transform.transform_snapshots(
        spark, args.snapshots, args.curated, with_csv=True
    )
    _show_or_write(report)
    if rejected_count := report.filter("n_animals IS NULL").count():
        raise DataError(f"{rejected_count} refused; everything else is transformed")


@_register_command("validate", "curated", *_CURATED_OPTIONS)
def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that each curated folder has all four tables and their required columns."""
    folders = {args.curated: args.curated}
    if args.batches:
        folders = curated.batch_folders(spark, args.curated)
    report = validate_curated(spark, folders, layout=_get_layout(args))
    _show_or_write(report)
    if failed_count := report.filter("NOT passed").count():
        raise DataError(f"{failed_count} tables are absent or lack columns")


@_register_command("load", "curated", "target", *_CURATED_OPTIONS)
def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load curated tables, skipping those whose source file is already loaded."""
    batches = _read_curated(spark, args)
    if _is_jdbc_url(args.target):
        _raise_if_load_rejected(
            database.load_into_database(batches, _open_database(spark, args.target))
        )
    else:
        _raise_if_load_rejected(
            load.load_curated(batches, TableStore(spark, args.target))
        )


@_register_command("refresh", "raw", "curated", "warehouse")
def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform and load the latest snapshot."""
    warehouse = TableStore(spark, args.warehouse)
    _raise_if_load_rejected(daily.refresh_daily(args.raw, args.curated, warehouse))


@_register_command("backfill", "raw", "warehouse", "--quarantine", "--rebuild")
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every snapshot that is not loaded yet."""
    job = backfill.rebuild if args.rebuild else backfill.backfill
    _raise_if_load_rejected(
        job(args.raw, TableStore(spark, args.warehouse), args.quarantine)
    )


@_register_command("load-each", "warehouse", "snapshots", "--quarantine")
def _load_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the given snapshots, plain or compressed, regardless of file name."""
    warehouse = TableStore(spark, args.warehouse)
    _raise_if_load_rejected(
        backfill.load_snapshots(args.snapshots, warehouse, args.quarantine)
    )


@_register_command("archive", "uploads", "landing")
def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive each uploaded file by arrival date, preserving all columns."""
    outcomes = land.archive_uploads(
        read_upload_folder(spark, args.uploads), args.landing
    )
    rejected_files = outcomes.filter(outcomes.outcome != land.ARCHIVED)
    if rejected_count := rejected_files.count():
        _show_or_write(rejected_files)
        raise DataError(f"{rejected_count} refused; everything else is archived")


@_register_command("provision", "curated", "target", *_CURATED_OPTIONS)
def _provision(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reset a database to empty tables with keys and views, then load it batch by batch."""
    if not _is_jdbc_url(args.target):
        raise argparse.ArgumentError(None, "target must be a JDBC URL")
    outcomes = database.provision_database(
        _read_curated(spark, args), _open_database(spark, args.target)
    )
    _show_or_write(outcomes)
    _raise_if_load_rejected(load.LoadReport(outcomes))


@_register_command("uploads", "uploads", "warehouse")
def _load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of many small CSV files with differing headers."""
    files = read_upload_folder(spark, args.uploads)
    _raise_if_load_rejected(
        backfill.load_uploads(files, TableStore(spark, args.warehouse))
    )


@_register_command("watch", "raw", "warehouse", "--every")
def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load snapshots in arrival order."""
    warehouse = TableStore(spark, args.warehouse)
    checkpoint_path = f"{warehouse.root}/_watch"
    watch_raw_folder(
        args.raw, warehouse, checkpoint_path, args.every
    ).awaitTermination()
    tables = warehouse.current()
    raw_names = {e.name for e in HadoopFileSystem(spark).entries(args.raw)}
    rejected_files = filter_unloaded(tables[REFUSED_SNAPSHOTS], tables.ledger).select(
        "snapshot_file", "outcome"
    )
    _raise_if_files_rejected(
        {name: reason for name, reason in rejected_files.collect() if name in raw_names}
    )


@_register_command("retract", "raw", "warehouse", "file")
def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a loaded snapshot, restoring its pets from the other loaded files."""
    if not retract_snapshot(TableStore(spark, args.warehouse), args.raw, args.file):
        raise DataError(f"The ledger lacks {args.file}; nothing has changed")


@_register_command("correct", "policy", "curated", "warehouse", *_CURATED_OPTIONS)
def _apply_corrections(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge curated animals, bypassing the ledger: statuses only, new pets only, or newest wins."""
    _CORRECTION_STRATEGIES[args.policy](
        _read_curated(spark, args).animals, TableStore(spark, args.warehouse)
    )


@_register_command("history", "raw", "history", "--snapshot")
def _update_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge snapshots into the history table, which has one row per pet and date."""
    fs = HadoopFileSystem(spark)
    entries = [fs.entry(args.snapshot)] if args.snapshot else fs.entries(args.raw)
    raw, malformed_files = _read_valid_snapshots(spark, entries)
    update_history(raw.rows, TableStore(spark, args.history))
    _raise_if_files_rejected(malformed_files)


@_register_command("publish", "source", "--schema", "--latest")
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create persistent reporting views in the catalog or database that reflect later loads."""
    tables = _open_tables(spark, args.source)
    if isinstance(tables, Database):
        tables.create_views(args.latest)
    elif spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        raise argparse.ArgumentError(
            None, "without a metastore, views would end with this command"
        )
    else:
        publish_views(TableStore(spark, args.source), args.schema, args.latest)


@_register_command("sql", "source", "query", "--latest", "--output")
def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on the warehouse's tables and views."""
    tables = _open_tables(spark, args.source)
    register_tables(tables)
    register_views(tables, args.latest)
    _show_or_write(spark.sql(args.query), args.output)


@_register_command("report", "name", "--warehouse", "--raw", "--history", "--output")
def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the warehouse, the raw folder or the history table."""

    def require_option(option: str) -> str:
        if getattr(args, option) is None:
            raise argparse.ArgumentError(None, f"{args.name} needs --{option}")
        return getattr(args, option)

    def read_input(kind: ReportInput):
        if kind == "warehouse":
            return _open_tables(spark, require_option("warehouse"))
        if kind == "history":
            return _open_tables(spark, require_option("history"))[HISTORY]
        snapshots, file_errors = _read_valid_snapshots(
            spark, HadoopFileSystem(spark).entries(require_option("raw"))
        )
        malformed_files.update(file_errors)
        return snapshots if kind == "raw" else snapshots.rows

    report, malformed_files = REPORTS[args.name], {}
    _show_or_write(report.build(*map(read_input, report.inputs)), args.output)
    _raise_if_files_rejected(malformed_files)


@_register_command("export", "source", "raw")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the warehouse as a CSV snapshot."""
    print(export.export_snapshot(_open_tables(spark, args.source), args.raw))


@_register_command("copy", "source", "target", "--allow-orphans")
def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a warehouse, including its ledger, from a database to a folder or vice versa."""
    if _is_jdbc_url(args.source) == _is_jdbc_url(args.target):
        raise argparse.ArgumentError(
            None, "one of source and target must be a JDBC URL"
        )
    if _is_jdbc_url(args.target):
        source = _open_tables(spark, args.source)
        target = _open_database(spark, args.target)
        database.copy_into_database(source, target, foreign_keys=not args.allow_orphans)
    else:
        database.copy_from_database(
            _open_database(spark, args.source), TableStore(spark, args.target)
        )


@_register_command("compact", "warehouse")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the dimension tables."""
    maintenance.compact_dimensions(TableStore(spark, args.warehouse))


@_register_command("bucket", "warehouse", "buckets")
def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bucket the animals table by pet id to avoid shuffling it during large loads."""
    maintenance.bucket_animals(TableStore(spark, args.warehouse), args.buckets)


@_register_command("unused", "warehouse")
def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the warehouse no longer references."""
    for path in maintenance.list_unreferenced_folders(
        TableStore(spark, args.warehouse)
    ):
        print(path)


@_register_command("reset", "target")
def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Empty the warehouse and its ledger."""
    if _is_jdbc_url(args.target):
        database.reset_database(_open_database(spark, args.target))
    else:
        maintenance.reset_warehouse(TableStore(spark, args.target))


def _read_valid_snapshots(
    spark: SparkSession, entries: Sequence[FileEntry]
) -> tuple[RawSnapshots, dict]:
    """Read all files regardless of name or header, dropping the rows of malformed files."""
    raw = read_snapshots(spark, entries, partial=True)
    malformed_files = find_malformed_files(raw.files, raw.rows)
    valid_rows = raw.rows.filter(
        ~raw.rows.snapshot_file.isin(list(malformed_files))
    ).drop("too_long")
    return replace(raw, rows=valid_rows), malformed_files


def _raise_if_files_rejected(reasons_by_file: dict[str, str]) -> None:
    if reasons_by_file:
        details = ", ".join(
            f"{name} ({reason})" for name, reason in sorted(reasons_by_file.items())
        )
        raise DataError(f"Everything is done but for {details}")


def _get_layout(args: argparse.Namespace) -> str:
    return curated.FLAT_LAYOUT if args.flat else curated.LAYOUT


def _read_curated(spark: SparkSession, args: argparse.Namespace) -> StarSchema:
    if args.batches:
        return curated.read_curated_batches(spark, args.curated)
    return curated.read_curated(spark, args.curated, _get_layout(args))


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def _open_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ.get(env_var) for key, env_var in CREDENTIAL_VARIABLES.items()
    }
    return Database(
        spark, url, {key: value for key, value in credentials.items() if value}
    )


def _open_tables(spark: SparkSession, location: str) -> Tables:
    if _is_jdbc_url(location):
        return _open_database(spark, location)
    tables = TableStore(spark, location).current()
    if not tables.locations:
        raise FileNotFoundError(f"{location} holds no tables")
    return tables


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path is None:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    elif HadoopFileSystem(df.sparkSession).exists(output_path):
        raise FileExistsError(output_path)
    else:
        df.write.parquet(output_path)


def _raise_if_load_rejected(report: load.LoadReport) -> None:
    if rejected_count := report.refused.count():
        _show_or_write(report.refused)
        raise DataError(f"{rejected_count} refused; everything else is loaded")
