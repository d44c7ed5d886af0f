"""Transform raw snapshots into curated type, breed, shelter and animal tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.errors import DataError
from shelterlake.operators.cleaning import (
    parse_and_flag,
    repair_adoptions,
    repair_count_aggregates,
)
from shelterlake.operators.constraints import missing_header_columns, row_counts
from shelterlake.operators.dimensions import StarSchema, normalize_snapshot
from shelterlake.schemas import ANIMALS, BREEDS, DIMENSIONS, FIELDS, PET_TYPES, SHELTERS
from shelterlake.session import map_concurrently
from shelterlake.sources.curated import (
    batch_folder,
    write_curated,
    write_curated_batches,
)
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.raw import (
    find_malformed_files,
    resolve_snapshot,
    read_snapshot,
    read_snapshots,
)
from shelterlake.sources.scratch import materialize, temporary_table

OnFraction = Literal["error", "null"]

_COUNT_COLUMNS = {
    "n_animals": ANIMALS,
    "n_types": PET_TYPES,
    "n_breeds": BREEDS,
    "n_shelters": SHELTERS,
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """The transformed file's name, with row counts per repair and per output table."""

    snapshot_file: str
    status_repairs: int
    date_fills: int
    rows: dict[str, int]


def transform_snapshot(
    spark: SparkSession,
    curated_folder: str,
    raw_folder: str | None = None,
    snapshot: str | None = None,
    on_fraction: OnFraction = "error",
    missing_as: str | None = None,
) -> TransformReport:
    """Transform ``snapshot``, or the raw folder's last one by name, into Parquet and CSV tables.

    Nothing is written if a column is missing, if a record has more fields than the header, or if
    an age is fractional or overflows 64 bits, unless ``on_fraction`` converts such ages to null.
    """
    entry = resolve_snapshot(spark, raw_folder, snapshot)
    raw_df = read_snapshot(spark, entry)
    with temporary_table(parse_and_flag(raw_df, missing_as)) as parsed_df:
        metrics = parsed_df.agg(
            *repair_count_aggregates(),
            F.count_if("too_long").alias("long_records"),
            F.count_if("lost_age").alias("lost_ages"),
        ).first()
        if metrics.long_records:
            raise DataError(
                f"{entry.name} has {metrics.long_records} records with too many fields"
            )
        if metrics.lost_ages and on_fraction != "null":
            raise DataError(
                f"{entry.name} has {metrics.lost_ages} fractional or oversized ages"
            )
        rows_written = write_curated(
            normalize_snapshot(repair_adoptions(parsed_df)), curated_folder
        )
    report = TransformReport(
        entry.name, metrics.status_repairs, metrics.date_fills, rows_written
    )
    log.info("%s", report)
    return report


def transform_snapshots(
    spark: SparkSession,
    snapshot_paths: Sequence[str],
    batch_root: str,
    with_csv: bool = False,
) -> DataFrame:
    """Transform each snapshot into a curated batch named after its file.

    All snapshots share one scan and one write per table; fractional ages become null. Returns
    one row per file with its ``missing_columns`` and row counts per table. A file that is missing
    columns, is unreadable or has a record with too many fields produces no output and has
    null counts.
    """
    fs = HadoopFileSystem(spark)
    raw = read_snapshots(spark, [fs.entry(path) for path in snapshot_paths])
    files_df = raw.files.select(
        "snapshot_file",
        missing_header_columns(F.col("header_names"), FIELDS).alias("missing_columns"),
    )
    with temporary_table(repair_adoptions(parse_and_flag(raw.rows))) as cleaned_df:
        is_valid = ~F.col("snapshot_file").isin(
            list(find_malformed_files(raw.files, cleaned_df))
        )
        batched_df = cleaned_df.filter(is_valid).withColumn(
            "batch_id", F.col("snapshot_file")
        )
        star = normalize_snapshot(batched_df, by=["batch_id"])
        dimensions = map_concurrently(
            spark, lambda table: materialize(star[table]), DIMENSIONS
        )
        batches = StarSchema(*dimensions, star.animals)
        write_curated_batches(
            batches, batch_root, ("parquet", "csv") if with_csv else ("parquet",)
        )
        tables = {column: batches[table] for column, table in _COUNT_COLUMNS.items()}
        report_df = materialize(
            _with_row_counts(files_df, row_counts(tables, by=["batch_id"]), is_valid)
        )
        for empty_batch in report_df.filter("n_animals = 0").collect():
            folder = batch_folder(batch_root, empty_batch.snapshot_file)
            write_curated(normalize_snapshot(cleaned_df.limit(0)), folder, with_csv)
    return report_df


def _with_row_counts(
    files_df: DataFrame, counts_df: DataFrame, is_valid: Column
) -> DataFrame:
    was_written = is_valid & (F.col("missing_columns") == "")
    file_counts_df = counts_df.groupBy(F.col("batch_id").alias("snapshot_file")).agg(
        *(
            F.expr(f"sum(n_rows) FILTER (WHERE table_name = '{name}') AS {name}")
            for name in _COUNT_COLUMNS
        )
    )
    return files_df.join(file_counts_df, "snapshot_file", "left").withColumns(
        {name: F.when(was_written, F.zeroifnull(name)) for name in _COUNT_COLUMNS}
    )
