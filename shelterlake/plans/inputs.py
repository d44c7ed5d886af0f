"""Helpers that read a data directory into job and report inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelterlake.jobs.maintenance import copy_warehouse
from shelterlake.operators.dimensions import StarSchema
from shelterlake.schemas import ANIMALS, RAW_FILES, RAW_ROWS, UPLOADS
from shelterlake.sources.curated import read_curated, table_path
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.parquet import scan_parquet
from shelterlake.sources.raw import RawSnapshots
from shelterlake.sources.scratch import new_scratch_path
from shelterlake.sources.store import TableStore
from shelterlake.sources.tables import open_folder

CURATED_LAYOUT = "curated_{table}.{format}"
BUCKET_BYTES = 128 * 2**20
SMALL_BUCKET_BYTES = 4 * 2**20


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all raw files."""
    return open_folder(spark, data_dir)[RAW_ROWS]


def read_raw_snapshots(spark: SparkSession, data_dir: str) -> RawSnapshots:
    """Read the raw file listing and the records in those files."""
    tables = open_folder(spark, data_dir)
    return RawSnapshots(tables[RAW_FILES], tables[RAW_ROWS])


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full, unparsed files uploaded by individual shelters."""
    return open_folder(spark, data_dir)[UPLOADS]


def read_pending_batches(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the curated batches that are pending load."""
    return read_curated(spark, data_dir, CURATED_LAYOUT)


def read_pending_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the animal fact rows from the pending batches."""
    path = table_path(data_dir, ANIMALS, "parquet", CURATED_LAYOUT)
    return scan_parquet(spark, path, [*ANIMALS.columns, "batch_id", "row_id"])


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a bucketed scratch copy of the warehouse that a job can safely modify.

    An upsert runs one task per bucket, so use at least one bucket per core unless that would
    make the buckets too small.
    """
    source = open_folder(spark, data_dir)
    size_bytes = sum(
        map(HadoopFileSystem(spark).total_size, source.locations[ANIMALS.name])
    )
    min_buckets = min(
        2 + size_bytes // SMALL_BUCKET_BYTES, spark.sparkContext.defaultParallelism
    )
    num_buckets = max(2 + size_bytes // BUCKET_BYTES, min_buckets)
    return copy_warehouse(source, new_scratch_path(spark, "warehouse"), num_buckets)
