"""Data quality checks and audits for raw files, curated batches and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.operators import constraints
from shelterlake.operators.admission import classify_batches, classify_files
from shelterlake.operators.cleaning import parse_and_flag
from shelterlake.operators.joins import union_all
from shelterlake.plans.inputs import (
    read_pending_batches,
    read_pending_facts,
    read_raw_snapshots,
)
from shelterlake.reports import audits
from shelterlake.schemas import ANIMALS, STAR_TABLES
from shelterlake.sources.tables import open_folder


def raw_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw file as loadable, already loaded or rejected, with the reason."""
    raw = read_raw_snapshots(spark, data_dir)
    ledger = open_folder(spark, data_dir).ledger
    return classify_files(raw.files, parse_and_flag(raw.rows), ledger).drop(
        "arrived_at"
    )


def curated_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each curated batch would be loaded, skipped or rejected, with the reason."""
    warehouse = open_folder(spark, data_dir)
    return classify_batches(
        read_pending_batches(spark, data_dir), warehouse.star, warehouse.ledger
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate pet IDs within each batch, and whether the duplicates conflict."""
    facts_df = read_pending_facts(spark, data_dir).withColumn(
        "pet_id", F.lower("pet_id")
    )
    return constraints.check_primary_key(facts_df, ANIMALS, "row_id", by=["batch_id"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each batch's required columns."""
    batches = read_pending_batches(spark, data_dir)
    return union_all(
        constraints.check_not_null(batches[table], table, by=["batch_id"]).selectExpr(
            "batch_id", f"'curated_{table.name}' AS table_name", "* EXCEPT (batch_id)"
        )
        for table in STAR_TABLES
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in each batch that would have no matching dimension row after loading."""
    warehouse_tables = open_folder(spark, data_dir).star
    return constraints.check_foreign_keys(
        read_pending_batches(spark, data_dir), warehouse_tables
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated values that are invalid for their UUID or 32-bit integer columns."""
    facts_df = read_pending_facts(spark, data_dir)
    invalid_df = constraints.check_column_types(
        facts_df, ANIMALS, keep=["row_id", "batch_id"]
    )
    return invalid_df.select("row_id", "column_name", "batch_id", "bad_value")


def implausible_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored animal records that violate the adoption rules or have invalid dates or ages."""
    return audits.implausible_animals(open_folder(spark, data_dir))


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each declared constraint on the five warehouse tables."""
    return audits.constraint_violations(open_folder(spark, data_dir))


def delisted_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored animals that were never adopted and are no longer listed by their shelter."""
    return audits.delisted_animals(open_folder(spark, data_dir))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw directory, the load ledger and the animals table per file."""
    return audits.reconcile(
        read_raw_snapshots(spark, data_dir), open_folder(spark, data_dir)
    )


def latest_definitions_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows from the latest snapshot date with those from the latest load, by shelter name."""
    return audits.compare_latest_definitions(open_folder(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pets that an older snapshot would overwrite if files were loaded in arrival order."""
    return audits.stale_overwrites(
        read_raw_snapshots(spark, data_dir), open_folder(spark, data_dir)
    )


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates and surviving pet records for each file in a backfill."""
    return audits.backfill_changes(
        read_raw_snapshots(spark, data_dir), open_folder(spark, data_dir)
    )
