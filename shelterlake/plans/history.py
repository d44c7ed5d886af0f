"""Pet and shelter history queries over the raw snapshots in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelterlake.jobs.history import HISTORY, update_history
from shelterlake.operators.cleaning import listings
from shelterlake.plans.inputs import raw_rows
from shelterlake.reports import estimates, history, linking
from shelterlake.sources.scratch import new_scratch_path
from shelterlake.sources.store import TableStore


def pet_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table with one row per pet and snapshot date."""
    store = TableStore(spark, new_scratch_path(spark, "history"))
    update_history(raw_rows(spark, data_dir), store)
    return store.current()[HISTORY].drop("row_id")


def diff_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pets added, removed or changed between the last two snapshot dates."""
    return history.latest_changes(listings(raw_rows(spark, data_dir)))


def pet_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each pet's status and shelter."""
    return history.status_periods(history.daily_history(raw_rows(spark, data_dir)))


def shelter_census_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed pets by status for each shelter and snapshot date."""
    return history.shelter_census(history.daily_history(raw_rows(spark, data_dir)))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive listings of the same pet."""
    return history.status_transitions(history.daily_history(raw_rows(spark, data_dir)))


def returned_pets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pets that were returned after adoption."""
    return history.returned_pets(history.daily_history(raw_rows(spark, data_dir)))


def shelter_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pet transfers between each pair of shelters."""
    return history.shelter_transfers(history.daily_history(raw_rows(spark, data_dir)))


def shelter_transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the shelter transfer graph."""
    return linking.transfer_networks(history.daily_history(raw_rows(spark, data_dir)))


def animals_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pets by last known type and status as of each month end."""
    return history.month_end_counts(listings(raw_rows(spark, data_dir)))


def link_reregistered_pets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all pet IDs registered for the same animal to a canonical animal ID."""
    return linking.reregistered_pets(raw_rows(spark, data_dir))


def approx_distinct_pets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct pet count per state, by month and overall."""
    return estimates.distinct_pets(raw_rows(spark, data_dir))


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pets common to each pair of raw files."""
    return estimates.snapshot_overlap(raw_rows(spark, data_dir))
