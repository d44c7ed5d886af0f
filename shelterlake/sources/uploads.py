"""Parse many small CSV files, each stored in a single row and with its own header.

Spark's CSV reader needs one scan per distinct header and cannot count a record's fields. This
module parses the text with column expressions instead, in a single stage without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.functions.csv_text import first_record, split_fields, split_records
from shelterlake.operators.cleaning import nullify_missing_markers
from shelterlake.operators.constraints import missing_header_columns
from shelterlake.schemas import FIELDS, UPLOADS
from shelterlake.session import create_local_dataframe
from shelterlake.sources.files import HadoopFileSystem, literal_path
from shelterlake.sources.raw import RawSnapshots


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``UPLOADS`` row per file, including the empty files that Spark's scan skips."""
    empty_file_rows = [
        (entry.name, entry.modified_at, "")
        for entry in HadoopFileSystem(spark).entries(folder)
        if not entry.is_folder and not entry.size
    ]
    files_df = (
        spark.read.format("binaryFile").load(literal_path(folder)).filter("length > 0")
    )
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS snapshot_file",
        "modificationTime AS arrived_at",
        "make_valid_utf8(CAST(content AS string)) AS csv_text",
    ).union(create_local_dataframe(spark, empty_file_rows, UPLOADS.ddl))


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse uploads into ``snapshot_file``, ``record_no`` and the 14 required fields.

    Files missing a required column are skipped. Fields are matched by header name, using the first
    of any duplicates. Missing-value markers and fields absent from short records become null;
    values are not trimmed or cast.
    """
    rows_df = nullify_missing_markers(_parse_rows(uploads_df))
    return rows_df.selectExpr("snapshot_file", "row_id AS record_no", *FIELDS)


def to_raw_snapshots(uploads_df: DataFrame) -> RawSnapshots:
    """Convert uploads to ``RawSnapshots`` for loading. Rows also carry a ``too_long`` flag."""
    files_df = uploads_df.select(
        "snapshot_file", "arrived_at", _parse_header().alias("header_names")
    )
    return RawSnapshots(files_df, _parse_rows(uploads_df), any_name=True)


def validate_upload_structure(uploads_df: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns and its total, short and long record counts.

    A file is ``accepted`` if it has every required column and no record has more fields than the
    header.
    """
    records = split_records(F.col("csv_text"))
    field_counts_df = uploads_df.select(
        "snapshot_file",
        _parse_header().alias("header"),
        F.transform(records, lambda record: F.size(split_fields(record))).alias(
            "widths"
        ),
    )
    extra_columns = F.filter("header", lambda name: ~name.isin(*FIELDS))
    report_df = field_counts_df.select(
        "snapshot_file",
        missing_header_columns(F.col("header"), FIELDS).alias("missing_columns"),
        F.concat_ws(",", extra_columns).alias("extra_columns"),
        F.expr("bigint(greatest(size(widths) - 1, 0)) AS n_records"),
        F.expr("bigint(size(filter(widths, width -> width < widths[0]))) AS n_short"),
        F.expr("bigint(size(filter(widths, width -> width > widths[0]))) AS n_long"),
    )
    return report_df.withColumn(
        "accepted", F.expr("missing_columns = '' AND n_long = 0")
    )


def _parse_rows(uploads_df: DataFrame) -> DataFrame:
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in FIELDS
    )
    files_df = uploads_df.withColumn("header", _parse_header()).selectExpr(
        "snapshot_file",
        "csv_text",
        "size(header) AS width",
        f"array({positions_sql}) AS positions",
    )
    records = F.when(F.array_min("positions") >= 0, split_records(F.col("csv_text")))
    records_df = files_df.select("*", F.posexplode(records).alias("number", "record"))
    cells_df = records_df.filter("number > 0").withColumn(
        "cells", split_fields(F.col("record"))
    )
    return cells_df.selectExpr(
        "bigint(number) AS row_id",
        "snapshot_file",
        *(
            f"get(cells, positions[{index}]) AS {name}"
            for index, name in enumerate(FIELDS)
        ),
        "size(cells) > width AS too_long",
    )


def _parse_header() -> Column:
    """Return the column names from the first record, or null if there are no records."""
    header_record = first_record(F.col("csv_text"))
    return F.when(header_record != "", split_fields(header_record))
