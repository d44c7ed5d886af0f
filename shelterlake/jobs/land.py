"""Land raw CSV files partitioned by ingest date, preserving all columns despite schema drift.

Missing-value markers become empty fields; all other text is kept as written. A whole file is
rejected if it is unreadable, has no header, or has a record with more fields than its header.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shelterlake.errors import DataError
from shelterlake.functions.csv_text import (
    first_record,
    join_fields,
    split_fields,
    split_records,
)
from shelterlake.functions.names import utc_date
from shelterlake.functions.text import null_if_missing
from shelterlake.operators.admission import LONG_RECORDS, NO_HEADER
from shelterlake.schemas import FIELDS
from shelterlake.session import create_local_dataframe, map_concurrently
from shelterlake.sources.csv_files import CsvScan, inspect_csv, scan_csv
from shelterlake.sources.files import (
    FileEntry,
    HadoopFileSystem,
    literal_path,
    row_index_in_task,
)
from shelterlake.sources.scratch import materialize, scratch_scope, temporary_table
from shelterlake.sources.small_files import create_partitions

ARCHIVED = "archived"
READ_TASKS_PER_CORE = 4


def land_snapshot(
    spark: SparkSession, source: str, target: str, ingest_date: date | None = None
) -> None:
    """Copy a CSV file to the partition ``dt=<ingest_date>``, which defaults to today in UTC.

    Overwrites only that partition. Raises ``DataError`` if the file is rejected.
    """
    rejections = land_snapshots(
        spark, [(source, ingest_date or datetime.now(timezone.utc).date())], target
    )
    if rejections:
        raise DataError(f"{source} is refused: {rejections[source]}")


def land_snapshots(
    spark: SparkSession, snapshots: Sequence[tuple[str, date]], target: str
) -> dict[str, str]:
    """Land ``(source, ingest_date)`` pairs as if sequentially; return rejection reasons by source.

    A missing source fails the whole batch. Only the last valid file for each date is written,
    since it would overwrite the others.
    """
    fs = HadoopFileSystem(spark)
    with scratch_scope(spark):
        scan = _scan(spark, [fs.entry(source) for source, _ in snapshots])
        derived_columns = {
            "width": F.size("cells"),
            "line": _format_csv_record(F.col("cells")),
        }
        records_df = materialize(
            scan.records.withColumns(derived_columns).drop("cells"), compact=True
        )
        max_field_counts = dict(
            records_df.groupBy("source").agg(F.max("width")).collect()
        )
        rejections, latest_by_date = {}, {}
        for source_id, ((source, ingest_date), table) in enumerate(
            zip(snapshots, scan.tables, strict=True)
        ):
            if table.problem or not table.header:
                rejections[source] = table.problem or NO_HEADER
            elif max_field_counts.get(source_id, 0) > len(table.header):
                rejections[source] = LONG_RECORDS
            else:
                latest_by_date[ingest_date] = source_id, ingest_date, table.header

        headers_df = create_local_dataframe(
            spark, latest_by_date.values(), "source int, dt date, header array<string>"
        )
        headers_df = headers_df.withColumn("header", join_fields(F.col("header")))
        dated_df = records_df.drop("width").join(headers_df, "source")
        lines_df = dated_df.unionByName(headers_df, allowMissingColumns=True)
        # Each date's header-only row sorts first. It and each task's first row start a part file.
        header_line = F.when(F.isnull("line") | (F.col("number") == 0), F.col("header"))
        sorted_df = lines_df.orderBy("dt", "row_id").withColumn(
            "number", row_index_in_task()
        )
        _partition_overwrite_writer(
            sorted_df.select("dt", F.concat_ws("\n", header_line, "line")), "dt"
        ).text(target)
    return rejections


def read_landed(
    spark: SparkSession,
    target: str,
    columns: Sequence[str] = FIELDS,
    ingest_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read ``dt`` and ``columns`` (as strings, null where missing), for all dates by default."""
    fs = HadoopFileSystem(spark)
    patterns = ["dt=*"] if ingest_dates is None else [f"dt={dt}" for dt in ingest_dates]
    scan = _scan(
        spark, [entry for pattern in patterns for entry in fs.matches(target, pattern)]
    )
    return scan.columns(columns).select(
        F.expr("date(substr(snapshot_file, 4)) AS dt"), *columns
    )


def archive_uploads(uploads_df: DataFrame, target: str) -> DataFrame:
    """Write each upload to ``dt=<arrival date>/snapshot_file=<name>``, overwriting only that path.

    Returns each file's ``outcome``: ``archived`` or the rejection reason.
    """
    parsed_df = uploads_df.select(
        utc_date(F.col("arrived_at")).alias("dt"),
        "snapshot_file",
        F.transform(split_records(F.col("csv_text")), split_fields).alias("records"),
    )
    outcome = (
        F.when(F.size("records") == 0, NO_HEADER)
        .when(
            F.expr("exists(records, cells -> size(cells) > size(records[0]))"),
            LONG_RECORDS,
        )
        .otherwise(ARCHIVED)
    )
    lines = F.transform(
        "records",
        lambda cells, i: F.when(i == 0, join_fields(cells)).otherwise(
            _format_csv_record(cells)
        ),
    )
    classified_df = parsed_df.withColumns(
        {"outcome": outcome, "text": F.array_join(lines, "\n")}
    )
    with temporary_table(classified_df.drop("records")) as files_df:
        valid_df = files_df.filter(F.col("outcome") == ARCHIVED).drop("outcome")
        num_partitions = uploads_df.sparkSession.sparkContext.defaultParallelism
        remaining_df = create_partitions(valid_df, target, ["dt", "snapshot_file"])
        _partition_overwrite_writer(
            remaining_df.repartition(num_partitions, "snapshot_file"),
            "dt",
            "snapshot_file",
        ).text(target)
        return materialize(files_df.drop("text"))


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per archived file, record and column. Filters on ``dt`` prune partitions."""
    schema = "value string, dt date, snapshot_file string"
    files_df = create_local_dataframe(spark, [], schema)
    if HadoopFileSystem(spark).last_match(target, "dt=*"):
        files_df = spark.read.schema(schema).text(literal_path(target), wholetext=True)
        # Spark costs each file at 4 MB or more, so it would launch a task per few dozen files.
        files_df = files_df.coalesce(
            READ_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    text = F.col("value")
    records_df = files_df.withColumn("header", split_fields(first_record(text))).select(
        "dt",
        "snapshot_file",
        "header",
        F.posexplode(split_records(text)).alias("number", "record"),
    )
    return (
        records_df.filter("number > 0")
        .withColumn("cells", split_fields(F.col("record")))
        .select("*", F.posexplode("header").alias("place", "column_name"))
        .selectExpr(
            "dt",
            "nvl(snapshot_file, '') AS snapshot_file",
            "bigint(number) AS record_no",
            "place + 1 AS column_no",
            "column_name",
            "nullif(get(cells, place), '') AS field_value",
        )
    )


def _scan(spark: SparkSession, entries: Sequence[FileEntry]) -> CsvScan:
    fs = HadoopFileSystem(spark)
    return scan_csv(
        spark, map_concurrently(spark, lambda entry: inspect_csv(fs, entry), entries)
    )


def _format_csv_record(cells: Column) -> Column:
    return join_fields(F.transform(cells, null_if_missing))


def _partition_overwrite_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite and never splits a task's file."""
    writer = df.write.partitionBy(*partition_columns).mode("overwrite")
    return writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
