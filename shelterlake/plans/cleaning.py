"""Queries that parse, clean and normalize the raw data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelterlake.operators import dimensions
from shelterlake.operators.cleaning import clean_snapshot
from shelterlake.operators.date_formats import parse_dates_with_inferred_formats
from shelterlake.plans.inputs import raw_rows, uploads
from shelterlake.reports import raw_quality
from shelterlake.schemas import DATE_FIELDS
from shelterlake.sources.tables import open_folder
from shelterlake.sources.uploads import validate_upload_structure, parse_uploads


def read_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV files, mapping columns to the 14 fields by header name."""
    return parse_uploads(uploads(spark, data_dir))


def check_csv_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded CSV file for header drift and records with the wrong field count."""
    return validate_upload_structure(uploads(spark, data_dir))


def clean_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the data quality rules to every raw row."""
    return clean_snapshot(raw_rows(spark, data_dir))


def parse_dates_by_guessed_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates, inferring each column's format from its first value in each file."""
    return parse_dates_with_inferred_formats(
        raw_rows(spark, data_dir).select("snapshot_file", "row_id", *DATE_FIELDS)
    )


def repair_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per file changed by the adoption status and adoption date repairs."""
    return raw_quality.repairs_by_file(raw_rows(spark, data_dir))


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, padded and distinct value counts and maximum length per file and field."""
    return raw_quality.field_profiles(raw_rows(spark, data_dir))


def unparsable_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparsable ages and dates that cleaning silently coerces to null."""
    return raw_quality.lost_values(raw_rows(spark, data_dir))


def cleaned_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw labels changed by trimming, title-casing or null marker replacement."""
    return raw_quality.label_changes(raw_rows(spark, data_dir))


def dim_pet_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pet type dimension from all snapshots, with deterministic surrogate keys."""
    return dimensions.dim_pet_types(clean_snapshot_rows(spark, data_dir))


def dim_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the breed dimension from all snapshots, with deterministic surrogate keys."""
    return dimensions.dim_breeds(clean_snapshot_rows(spark, data_dir))


def dim_shelters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shelter dimension from all snapshots, with deterministic surrogate keys."""
    return dimensions.dim_shelters(clean_snapshot_rows(spark, data_dir))


def lookup_warehouse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing warehouse dimension IDs for each raw row by natural key."""
    warehouse_tables = open_folder(spark, data_dir).star
    enriched_df = dimensions.lookup_ids(
        clean_snapshot_rows(spark, data_dir), warehouse_tables
    )
    return enriched_df.select("row_id", "type_id", "breed_id", "shelter_id")
