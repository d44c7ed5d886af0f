"""Plans that run warehouse write jobs against a scratch copy of a data directory's warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.jobs import corrections, maintenance
from shelterlake.jobs.backfill import load_uploads, stage_snapshots
from shelterlake.jobs.export import export_snapshot
from shelterlake.jobs.land import ARCHIVED, archive_uploads, read_archive
from shelterlake.jobs.load import load_curated, filter_by_outcome
from shelterlake.operators.admission import LOADABLE
from shelterlake.operators.constraints import row_counts
from shelterlake.operators.dimensions import with_labels
from shelterlake.operators.joins import union_all
from shelterlake.plans.checks import raw_file_outcomes
from shelterlake.plans.inputs import (
    read_pending_batches,
    read_pending_facts,
    read_raw_snapshots,
    create_scratch_warehouse,
    uploads,
)
from shelterlake.schemas import LEDGER, WAREHOUSE_TABLES
from shelterlake.session import create_local_dataframe
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.parquet import scan_parquet
from shelterlake.sources.raw import RawSnapshots, read_snapshot
from shelterlake.sources.scratch import new_scratch_path
from shelterlake.sources.store import TableStore
from shelterlake.sources.tables import Tables, open_folder


def load_curated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending curated batches and return the animals with dimension labels."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_curated(read_pending_batches(spark, data_dir), warehouse)
    return with_labels(warehouse.current().star)


def load_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV files and return the animals with dimension labels."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_uploads(uploads(spark, data_dir), warehouse)
    return with_labels(warehouse.current().star)


def archive_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the uploads and read back all fields of the successfully archived files."""
    archive_path = new_scratch_path(spark, "archive")
    filter_by_outcome(archive_uploads(uploads(spark, data_dir), archive_path), ARCHIVED)
    return read_archive(spark, archive_path)


def backfill_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill that quarantines invalid rows and return the animals with dimension labels."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_snapshots(
        read_raw_snapshots(spark, data_dir), warehouse, quarantine=True
    ).commit()
    return with_labels(warehouse.current().star)


def resume_stopped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill that is interrupted before committing its last file, then rerun it.

    Returns the final ledger, with the run that recorded each file and its remaining animal count.
    """
    raw = read_raw_snapshots(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    before = warehouse.current()
    loadable = raw_file_outcomes(spark, data_dir).filter(F.col("outcome") == LOADABLE)
    is_last_file = F.col("snapshot_file").eqNullSafe(
        loadable.agg(F.max("snapshot_file")).first()[0]
    )

    def filter_snapshots(condition: Column) -> RawSnapshots:
        return RawSnapshots(raw.files.filter(condition), raw.rows.filter(condition))

    stage_snapshots(filter_snapshots(~is_last_file), warehouse).commit()
    stage_snapshots(filter_snapshots(is_last_file), warehouse)

    restarted = TableStore(spark, warehouse.root)
    after_first_run = restarted.current()
    stage_snapshots(raw, restarted).commit()
    return _tag_ledger_with_run(
        {"before": before, "first": after_first_run, "second": restarted.current()}
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count before and after a reset, and its resulting file schema."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before = warehouse.current()
    maintenance.reset_warehouse(warehouse)
    after = warehouse.current()

    def count_rows(tables: Tables, count_column: str) -> DataFrame:
        counts = row_counts({table.name: tables[table] for table in WAREHOUSE_TABLES})
        return counts.withColumnRenamed("n_rows", count_column)

    def describe_schema(table_name: str) -> tuple[str, str]:
        table_df = scan_parquet(spark, f"{warehouse.root}/{table_name}").drop(
            "write", "day"
        )
        return table_name, ",".join(map(":".join, sorted(table_df.dtypes)))

    schemas = map(describe_schema, after.locations)
    return (
        count_rows(before, "rows_before")
        .join(count_rows(after, "rows_after"), "table_name")
        .join(
            create_local_dataframe(
                spark, schemas, "table_name string, column_list string"
            ),
            "table_name",
        )
    )


def export_warehouse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as a CSV snapshot and read it back as string columns."""
    path = export_snapshot(
        open_folder(spark, data_dir), new_scratch_path(spark, "export")
    )
    return read_snapshot(spark, HadoopFileSystem(spark).entry(path)).drop(
        "row_id", "too_long"
    )


def compact_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dimension tables and return the animals table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    maintenance.compact_dimensions(warehouse)
    return warehouse.current().animals


def refresh_type_trend_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batches and return the change in animal counts per date and type."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    maintenance.refresh_type_trend(warehouse)
    load_curated(read_pending_batches(spark, data_dir), warehouse)
    return maintenance.refresh_type_trend(warehouse)


def upsert_status_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the status columns of the curated rows and return the animals table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    corrections.upsert_columns(read_pending_facts(spark, data_dir), warehouse)
    return warehouse.current().animals


def insert_new_pets_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the curated pets missing from the warehouse and return the animals table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    corrections.insert_new_pets(read_pending_facts(spark, data_dir), warehouse)
    return warehouse.current().animals


def merge_newest_snapshot_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge curated rows by snapshot date instead of load order and return the animals table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    corrections.merge_newest_snapshot(read_pending_facts(spark, data_dir), warehouse)
    return warehouse.current().animals


def _tag_ledger_with_run(states_by_run: dict[str, Tables]) -> DataFrame:
    """Tag each entry in the final ledger with the first run it appeared in and its animal count.

    Entries are matched on all ledger columns, including the load timestamp.
    """
    *_, final_state = states_by_run.values()
    entries = union_all(
        tables.ledger.withColumns({"position": F.lit(position), "run": F.lit(run)})
        for position, (run, tables) in enumerate(states_by_run.items())
    )
    first_runs = entries.groupBy(*LEDGER.columns).agg(
        F.min_by("run", "position").alias("loaded_in")
    )
    animal_counts = final_state.animals.groupBy("snapshot_file").count()
    return (
        final_state.ledger.join(first_runs, LEDGER.columns)
        .join(animal_counts, "snapshot_file", "left")
        .selectExpr(
            "snapshot_file",
            "snapshot_date",
            "loaded_in",
            "zeroifnull(count) AS n_animals",
        )
    )
