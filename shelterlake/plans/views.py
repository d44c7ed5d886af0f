"""Reporting views over the warehouse in a data directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.jobs.load import load_curated
from shelterlake.jobs.publish import (
    publish_views,
    register_views,
    count_view_rows,
    compute_view_totals,
)
from shelterlake.plans.inputs import read_pending_batches, create_scratch_warehouse
from shelterlake.reports import views
from shelterlake.sources.parquet import scan_parquet
from shelterlake.sources.scratch import new_scratch_path
from shelterlake.sources.tables import open_folder


def v_latest_animals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count animals per type on the latest snapshot date."""
    return views.latest_animals_by_type(open_folder(spark, data_dir))


def v_latest_animals_by_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count animals per breed name on the latest snapshot date."""
    return views.latest_animals_by_breed(open_folder(spark, data_dir))


def v_latest_animals_by_shelter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count animals per shelter name on the latest snapshot date."""
    return views.latest_animals_by_shelter(open_folder(spark, data_dir))


def v_latest_adoptions_by_shelter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adopted animals per shelter name on the latest snapshot date."""
    return views.latest_adoptions_by_shelter(open_folder(spark, data_dir))


def v_animals_by_type_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count animals per snapshot date and type."""
    return views.animals_by_type_by_day(open_folder(spark, data_dir))


def v_adoptions_by_shelter_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adopted animals per snapshot date and shelter name."""
    return views.adoptions_by_shelter_by_day(open_folder(spark, data_dir))


def v_latest_animals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals on the latest snapshot date."""
    return views.latest_animals_by_date(open_folder(spark, data_dir))


def v_latest_available_animals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals on the latest snapshot date whose status is available."""
    return views.latest_available_animals_by_date(open_folder(spark, data_dir))


def v_latest_adopted_animals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals on the latest snapshot date that have an adoption date."""
    return views.latest_adopted_animals_by_date(open_folder(spark, data_dir))


def v_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entry for the most recently loaded file."""
    return views.latest_snapshot(open_folder(spark, data_dir))


def v_latest_animals_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals from the most recently loaded file."""
    return views.latest_animals_by_load(open_folder(spark, data_dir))


def v_latest_available_animals_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals from the latest load that are available and have no adoption date."""
    return views.latest_available_animals_by_load(open_folder(spark, data_dir))


def v_latest_adopted_animals_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals from the latest load that have an adoption date or adopted status."""
    return views.latest_adopted_animals_by_load(open_folder(spark, data_dir))


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all views under their SQL names and return the row count of each."""
    register_views(open_folder(spark, data_dir))
    return count_view_rows(spark)


def serve_lasting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish persistent views once and query them from new sessions.

    Returns the view totals before and after loading the pending batches.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    schema = f"preview_{uuid.uuid4().hex}"

    def materialize_totals(stage: str) -> DataFrame:
        totals = compute_view_totals(spark.newSession(), schema).select(
            F.lit(stage).alias("stage"), "*"
        )
        totals.write.parquet(path := new_scratch_path(spark, stage))
        return scan_parquet(spark, path)

    publish_views(warehouse, schema)
    try:
        before = materialize_totals("before")
        load_curated(read_pending_batches(spark, data_dir), warehouse)
        return before.union(materialize_totals("after"))
    finally:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
