"""Plans that run individual job steps to inspect their effect on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.jobs.backfill import stage_snapshots
from shelterlake.jobs.corrections import filter_valid_facts
from shelterlake.jobs.load import load_curated
from shelterlake.operators import cleaning, constraints, dimensions, merge
from shelterlake.operators.admission import classify_files
from shelterlake.operators.filters import (
    filter_without_pushdown,
    latest_file,
    filter_unloaded,
)
from shelterlake.plans.inputs import (
    read_pending_batches,
    read_pending_facts,
    raw_rows,
    read_raw_snapshots,
    create_scratch_warehouse,
    uploads,
)
from shelterlake.schemas import ANIMALS, QUARANTINE, STAR_TABLES
from shelterlake.sources.tables import open_folder
from shelterlake.sources.uploads import to_raw_snapshots

_LOAD_ORDER = ("batch_id", "row_id")


def unloaded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each file that is not yet recorded in the ledger."""
    counts_by_file = (
        raw_rows(spark, data_dir)
        .groupBy("snapshot_file")
        .agg(F.count("*").alias("n_rows"))
    )
    return filter_unloaded(counts_by_file, open_folder(spark, data_dir).ledger)


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each uploaded file as loadable, already loaded or rejected, with the reason."""
    raw = to_raw_snapshots(uploads(spark, data_dir))
    ledger = open_folder(spark, data_dir).ledger
    outcomes = classify_files(
        raw.files, cleaning.parse_and_flag(raw.rows), ledger, raw.any_name
    )
    return outcomes.drop("arrived_at")


def repair_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and repaired status of raw rows where it conflicts with an adoption date."""
    parsed = cleaning.parse_fields(raw_rows(spark, data_dir))
    affected = filter_without_pushdown(parsed, cleaning.needs_status_repair())
    repaired = cleaning.repair_status(
        affected.withColumn("old_status", F.col("status"))
    )
    return repaired.select(
        "row_id", "snapshot_file", "adopted_date", "old_status", "status"
    )


def fill_adopted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed date for each adopted raw row without a valid adoption date."""
    parsed = cleaning.parse_fields(raw_rows(spark, data_dir))
    filled = cleaning.fill_adopted_date(
        filter_without_pushdown(parsed, cleaning.needs_date_fill())
    )
    return filled.select("row_id", "snapshot_file", "adopted_date")


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows for a warehouse that stores missing strings as ``nan``."""
    return cleaning.clean_snapshot(raw_rows(spark, data_dir), missing_as="nan")


def normalize_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per raw row, with labels replaced by stable dimension keys."""
    return dimensions.normalize_snapshot(
        cleaning.clean_snapshot(raw_rows(spark, data_dir))
    ).animals


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined by a backfill, with their raw values and rejection reason."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_snapshots(
        read_raw_snapshots(spark, data_dir), warehouse, quarantine=True
    ).commit()
    return warehouse.current()[QUARANTINE]


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per curated batch and table."""
    batches = read_pending_batches(spark, data_dir)
    return constraints.row_counts(
        {table.name: batches[table] for table in STAR_TABLES}, by=["batch_id"]
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid curated fact rows, cast to the warehouse column types."""
    return filter_valid_facts(read_pending_facts(spark, data_dir))


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid rows by batch and pet, keeping the last row as a load would."""
    return merge.keep_last(
        conform_types(spark, data_dir), ["batch_id", "pet_id"], ["row_id"]
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals after upserting all valid curated rows, regardless of batch outcome."""
    animals = open_folder(spark, data_dir).animals
    return merge.upsert(
        animals, conform_types(spark, data_dir), ANIMALS.key, _LOAD_ORDER
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals after inserting each new pet ID with all other columns null."""
    animals = open_folder(spark, data_dir).animals
    pet_ids = conform_types(spark, data_dir).select("pet_id", *_LOAD_ORDER)
    return merge.insert_if_absent(animals, pet_ids, ANIMALS.key, _LOAD_ORDER)


def record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batches and return the ledger with the latest load flagged."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_curated(read_pending_batches(spark, data_dir), warehouse)
    ledger = warehouse.current().ledger
    is_latest = F.col("snapshot_file") == latest_file(ledger)
    return ledger.select("snapshot_file", "snapshot_date", is_latest.alias("is_latest"))
