"""Read and write individual Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelterlake.operators.constraints import require_columns
from shelterlake.sources.files import HadoopFileSystem, literal_path

_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def scan_parquet(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table, raising if the path or any required column is missing."""
    df = spark.read.parquet(literal_path(HadoopFileSystem(spark).entry(path).path))
    require_columns(df.columns, required_columns, path)
    return df


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", compact: bool = False
) -> DataFrame:
    """Write a table and read it back. Counting the result reads only the file footers.

    ``compact`` uses zstd for better compression than Spark's default, which benefits large
    text-heavy tables.
    """
    df.write.mode(mode).options(**(_ZSTD_OPTIONS if compact else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
