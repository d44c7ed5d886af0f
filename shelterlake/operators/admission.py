"""Pre-load validation of raw files and curated batches, with rejection reasons.

All inputs are validated together by aggregation, so the cost does not depend on how the rows are
distributed across files.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.functions.keys import is_uuid
from shelterlake.functions.names import is_snapshot_name
from shelterlake.functions.parsing import overflows_int32
from shelterlake.operators.constraints import (
    check_foreign_keys,
    missing_header_columns,
    single_distinct_value,
)
from shelterlake.operators.dimensions import StarSchema
from shelterlake.operators.joins import union_all
from shelterlake.schemas import DIMENSIONS, FIELDS

LOADABLE = "loadable"
LOADED = "loaded"
SKIPPED = "skipped"
IGNORED = "ignored"
LONG_RECORDS = "long_records"
NO_HEADER = "no_header"


def filter_rejected(outcomes_df: DataFrame) -> DataFrame:
    """Return the files or batches that failed validation, excluding skipped and ignored ones."""
    return outcomes_df.filter(
        ~F.col("outcome").isin(LOADABLE, LOADED, SKIPPED, IGNORED)
    )


def classify_files(
    files_df: DataFrame,
    flagged_df: DataFrame,
    ledger_df: DataFrame,
    allow_any_name: bool = False,
) -> DataFrame:
    """Return each file's first matching outcome, row count and single snapshot date.

    ``ignored``: the name does not match the snapshot pattern, unless ``allow_any_name`` is set.
    ``skipped``: the name is already in the ledger, regardless of the file's current contents.
    ``unreadable``, ``unclosed_quote``: the read error in the optional ``problem`` column.
    ``missing_columns``: the header is missing one of the 14 fields.
    ``long_records``: a record has more fields than the header, per the optional ``too_long`` flag.
    ``bad_age``, ``bad_date``, ``bad_id``: an age that cannot be stored, not exactly one
    snapshot date, or a pet id that is not a UUID. ``loadable``: all checks passed.

    ``flagged_df`` is the output of ``parse_and_flag`` for these files.
    """
    too_long = "too_long" if "too_long" in flagged_df.columns else F.lit(False)
    read_error = F.col("problem") if "problem" in files_df.columns else F.lit(None)
    file_stats_df = flagged_df.groupBy("snapshot_file").agg(
        F.count("*").alias("n_rows"),
        single_distinct_value("snapshot_date"),
        F.bool_or(too_long).alias("too_long"),
        F.bool_or("bad_age").alias("bad_age"),
        F.bool_or("bad_id").alias("bad_id"),
    )
    outcome = (
        F.when(~(is_snapshot_name(F.col("snapshot_file")) | allow_any_name), IGNORED)
        .when(F.col("in_ledger"), SKIPPED)
        .when(read_error.isNotNull(), read_error)
        .when(
            missing_header_columns(F.col("header_names"), FIELDS) != "",
            "missing_columns",
        )
        .when(F.col("too_long"), LONG_RECORDS)
        .when(F.col("bad_age"), "bad_age")
        .when(F.col("snapshot_date").isNull(), "bad_date")
        .when(F.col("bad_id"), "bad_id")
        .otherwise(LOADABLE)
    )
    return _flag_already_loaded(
        files_df.join(file_stats_df, "snapshot_file", "left"), ledger_df
    ).select(
        "snapshot_file",
        outcome.alias("outcome"),
        F.zeroifnull("n_rows").alias("n_rows"),
        "snapshot_date",
        "arrived_at",
    )


def classify_batches(
    batches: StarSchema, warehouse: StarSchema, ledger_df: DataFrame
) -> DataFrame:
    """Return the first matching outcome for each curated batch, evaluated in ``batch_id`` order.

    ``bad_file``, ``bad_date``: the facts do not have exactly one file name or snapshot date.
    ``skipped``: the file is already in the ledger, or an earlier batch loads it.
    ``bad_value``: a pet id is not a UUID or an age overflows int32.
    ``null_label``: a dimension row has a null label.
    ``orphan``: a foreign key has no match in the batch or the warehouse.
    ``loaded``: all checks passed.
    """
    has_invalid_value = ~is_uuid(F.col("pet_id")) | overflows_int32(F.col("age"))
    fact_stats_df = batches.animals.groupBy(
        "batch_id", "snapshot_file", "snapshot_date"
    ).agg(F.count("*").alias("n_rows"), F.bool_or(has_invalid_value).alias("bad_value"))
    label_checks_df = union_all(
        batches[table].selectExpr(
            "batch_id", f"{table.not_null[0]} IS NULL AS null_label"
        )
        for table in DIMENSIONS
    )
    orphans_df = check_foreign_keys(batches, warehouse).selectExpr(
        "batch_id", "true AS orphan"
    )
    checks_df = union_all(
        [fact_stats_df, label_checks_df, orphans_df], fill_missing=True
    )
    batch_summary_df = checks_df.groupBy("batch_id").agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        single_distinct_value("snapshot_file"),
        single_distinct_value("snapshot_date"),
        F.when(F.bool_or("bad_value"), "bad_value")
        .when(F.bool_or("null_label"), "null_label")
        .when(F.bool_or("orphan"), "orphan")
        .alias("defect"),
    )
    valid_batch_id = F.expr(
        "CASE WHEN snapshot_date IS NOT NULL AND defect IS NULL THEN batch_id END"
    )
    first_valid_batch_id = F.min(valid_batch_id).over(
        Window.partitionBy("snapshot_file")
    )
    outcome = (
        F.when(F.col("snapshot_file").isNull(), "bad_file")
        .when(F.col("snapshot_date").isNull(), "bad_date")
        .when(F.col("in_ledger") | (F.col("batch_id") > first_valid_batch_id), SKIPPED)
        .otherwise(F.coalesce("defect", F.lit(LOADED)))
    )
    return _flag_already_loaded(batch_summary_df, ledger_df).select(
        "batch_id", outcome.alias("outcome"), "n_rows", "snapshot_file", "snapshot_date"
    )


def _flag_already_loaded(df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    loaded_files_df = ledger_df.selectExpr("snapshot_file", "true AS in_ledger")
    return df.join(loaded_files_df, "snapshot_file", "left")
