"""Read and write curated folders: the four tables a transform run produces for the loader.

A curated folder contains ``format=parquet/table=<name>`` and ``format=csv/table=<name>``. A batch
root contains one such folder per run, named ``batch_id=<id>``. Since every level is a partition,
one Spark job can read or write a table for any number of batches.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.operators.constraints import require_columns
from shelterlake.operators.dimensions import StarSchema
from shelterlake.schemas import ANIMALS, STAR_TABLES, Table
from shelterlake.session import map_concurrently
from shelterlake.sources.csv_files import csv_writer
from shelterlake.sources.files import HadoopFileSystem, literal_path
from shelterlake.sources.parquet import scan_parquet, write_parquet

LAYOUT = "format={format}/table={table}"
# Layout used by external tools that write one file per table.
FLAT_LAYOUT = "{table}.{format}"

_BATCH_PREFIX = "batch_id="
# Characters that Spark percent-encodes in partition folder names.
_RESERVED_CHARS_REGEX = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def table_path(
    folder: str, table: Table, file_format: str, layout: str = LAYOUT
) -> str:
    """Return the path of a table in the given format within a curated folder."""
    return f"{folder}/{layout.format(table=table.name, format=file_format)}"


def batch_folder(root: str, batch_id: str) -> str:
    """Return the curated folder for a batch under a batch root."""
    return f"{root}/{_BATCH_PREFIX}{_RESERVED_CHARS_REGEX.sub(lambda m: f'%{ord(m[0]):02X}', batch_id)}"


def batch_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the curated folders under a batch root, keyed by batch id."""
    return {
        unquote(entry.name.removeprefix(_BATCH_PREFIX)): entry.path
        for entry in HadoopFileSystem(spark).entries(root)
        if entry.name.startswith(_BATCH_PREFIX)
    }


def write_curated(
    star: StarSchema, folder: str, with_csv: bool = True
) -> dict[str, int]:
    """Write the four tables, overwriting the previous run, and return their row counts.

    The CSV copy is derived from the written Parquet, so each table is computed once.
    """

    def write_table(table: Table) -> tuple[str, int]:
        written_df = write_parquet(
            star[table], table_path(folder, table, "parquet"), "overwrite"
        )
        if with_csv:
            writer = csv_writer(written_df.drop("row_id")).mode("overwrite")
            writer.save(table_path(folder, table, "csv"))
        return table.name, written_df.count()

    return dict(map_concurrently(star.animals.sparkSession, write_table, STAR_TABLES))


def write_curated_batches(
    batches: StarSchema, root: str, formats: Sequence[str] = ("parquet",)
) -> None:
    """Write each ``batch_id`` to its own curated folder, leaving other batches untouched.

    Facts are already clustered by batch from their source files and are written without a shuffle.
    Dimensions are rebalanced; otherwise every task would write a small file for every batch. A
    table is omitted from any batch in which it has no rows.
    """

    def write_table(output: tuple[Table, str]) -> None:
        table, file_format = output
        df = (
            batches[table]
            if table is ANIMALS
            else batches[table].hint("rebalance", "batch_id")
        )
        df = df.withColumns({"format": F.lit(file_format), "table": F.lit(table.name)})
        writer = csv_writer(df.drop("row_id")) if file_format == "csv" else df.write
        writer.partitionBy("batch_id", "format", "table").save(
            root, file_format, "overwrite", partitionOverwriteMode="dynamic"
        )

    outputs = [(table, file_format) for table in STAR_TABLES for file_format in formats]
    map_concurrently(batches.animals.sparkSession, write_table, outputs)


def read_curated(spark: SparkSession, folder: str, layout: str = LAYOUT) -> StarSchema:
    """Read the four Parquet tables in a folder, raising if a table or column is missing.

    A missing ``batch_id`` defaults to 1. Facts without a ``row_id`` get one based on storage order.
    """

    def read_table(table: Table) -> DataFrame:
        df = scan_parquet(
            spark, table_path(folder, table, "parquet", layout), table.columns
        )
        if table is ANIMALS and "row_id" not in df.columns:
            df = df.withColumn(
                "row_id", F.struct("_metadata.file_path", "_metadata.row_index")
            )
        return df if "batch_id" in df.columns else df.withColumn("batch_id", F.lit(1))

    return StarSchema(*map_concurrently(spark, read_table, STAR_TABLES))


def read_curated_batches(spark: SparkSession, root: str) -> StarSchema:
    """Read the Parquet tables of every batch under a root, raising if a table is missing."""
    folders = batch_folders(spark, root).values()
    if not folders:
        raise FileNotFoundError(f"{root} holds no curated batch")
    fs = HadoopFileSystem(spark)

    def read_table(table: Table) -> DataFrame:
        paths = [
            fs.entry(table_path(folder, table, "parquet")).path for folder in folders
        ]
        df = spark.read.option("basePath", root).parquet(*map(literal_path, paths))
        require_columns(df.columns, table.columns, f"{table.name} under {root}")
        return df.drop("format", "table")

    return StarSchema(*map_concurrently(spark, read_table, STAR_TABLES))
