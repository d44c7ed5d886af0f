"""Read and write Parquet bucketed by a table's key, so joins on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog, so the folders are registered as an
external table for the duration of the write or join.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.schemas import Table
from shelterlake.sources.files import HadoopFileSystem

# Spark interprets a table's location as a glob pattern unless this option is disabled.
_GLOB_OPTION = "__globPaths__"


def write_bucketed(
    df: DataFrame, table: Table, output_path: str, buckets: int, in_place: bool
) -> None:
    """Write one file per ``day`` partition and bucket.

    ``in_place`` means ``df`` already has this bucketing, which is preserved. Otherwise a shuffle
    is needed anyway, so each bucket is split by day across tasks to use any idle cores.
    """
    spark = df.sparkSession
    if in_place:
        df = df.repartition(buckets, *table.key)
    else:
        tasks_per_bucket = max(spark.sparkContext.defaultParallelism // buckets, 1)
        partition_id = F.pmod(F.hash(*table.key), buckets) * tasks_per_bucket + F.pmod(
            F.hash("day"), tasks_per_bucket
        )
        df = df.repartitionById(buckets * tasks_per_bucket, partition_id)
    writer = df.write.bucketBy(buckets, *table.key)
    writer = writer.option(
        "path", HadoopFileSystem(spark).qualified(output_path)
    ).option(_GLOB_OPTION, False)
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", partitionBy="day")


@contextmanager
def read_bucketed(
    spark: SparkSession, table: Table, folders: Sequence[str], buckets: int
) -> Iterator[DataFrame]:
    """Yield one scan of day partitions from ``write_bucketed``, valid only within the context."""
    paths = {
        f"path{i}": path
        for i, path in enumerate(map(HadoopFileSystem(spark).qualified, folders))
    }
    partition_specs = (
        f"PARTITION (folder = '{key}') LOCATION {{{key}}}" for key in paths
    )
    with _temporary_table_name(spark) as table_name:
        create_table_sql = f"""
            CREATE TABLE {table_name} ({table.ddl}) USING parquet OPTIONS ('{_GLOB_OPTION}' = false)
            PARTITIONED BY (folder string)
            CLUSTERED BY ({", ".join(table.key)}) INTO {buckets} BUCKETS LOCATION {{path0}}"""
        spark.sql(create_table_sql, **paths)
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}", **paths)
        yield spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelterlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
