"""Validate that curated folders contain their four CSV tables with the required columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelterlake.errors import DataError
from shelterlake.operators.constraints import missing_columns
from shelterlake.schemas import STAR_TABLES
from shelterlake.session import create_local_dataframe
from shelterlake.sources.csv_files import inspect_csv, scan_csv
from shelterlake.sources.curated import LAYOUT, table_path
from shelterlake.sources.files import HadoopFileSystem

_REPORT_SCHEMA = (
    "batch_id string, table_name string, present boolean, missing_columns string, "
    "row_count bigint, passed boolean, batch_passed boolean"
)


def validate_curated(
    spark: SparkSession,
    folders: Mapping[str, str],
    fail: bool = False,
    layout: str = LAYOUT,
) -> DataFrame:
    """Report existence, missing columns and row count, with one row per batch and table.

    ``folders`` maps batch ids to curated folders. Every table is checked even if others fail;
    with ``fail``, a single ``DataError`` then lists all failed batches. Headers are read
    sequentially, and the records of all tables are counted in a single scan. A table that
    cannot be read in full has a null row count and fails validation.
    """
    fs = HadoopFileSystem(spark)
    paths = {
        (batch_id, table): table_path(folder, table, "csv", layout)
        for batch_id, folder in folders.items()
        for table in STAR_TABLES
    }
    existing_keys = [key for key, path in paths.items() if fs.exists(path)]
    scan = scan_csv(
        spark, [inspect_csv(fs, fs.entry(paths[key])) for key in existing_keys]
    )
    row_counts = dict(scan.records.groupBy("source").count().collect())

    results = dict.fromkeys(paths, (False, None, None, False))
    for source_id, ((batch_id, table), csv_table) in enumerate(
        zip(existing_keys, scan.tables, strict=True)
    ):
        missing = ",".join(missing_columns(csv_table.header, table.columns))
        row_count = None if csv_table.problem else row_counts.get(source_id, 0)
        results[batch_id, table] = (
            True,
            missing,
            row_count,
            not (missing or csv_table.problem),
        )

    failed_batches = {
        batch_id for (batch_id, _), (*_, passed) in results.items() if not passed
    }
    if fail and failed_batches:
        raise DataError(
            f"Curated batches lack tables or columns: {', '.join(sorted(failed_batches))}"
        )
    report_rows = [
        (batch_id, table.name, *result, batch_id not in failed_batches)
        for (batch_id, table), result in results.items()
    ]
    return create_local_dataframe(spark, report_rows, _REPORT_SCHEMA)
