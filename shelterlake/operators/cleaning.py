"""Data quality rules for raw snapshot rows. None of them requires a shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.functions.keys import is_uuid
from shelterlake.functions.parsing import (
    overflows_int32,
    is_number,
    parse_date,
    parse_int,
)
from shelterlake.functions.text import (
    is_missing,
    null_if_missing,
    stringify,
    strip_text,
    title_case,
)
from shelterlake.operators.filters import filter_without_pushdown
from shelterlake.schemas import CLEAN_TYPES, DATE_FIELDS, FIELDS

ADOPTED = "Adopted"
UNKNOWN = "Unknown"

_PASSTHROUGH_COLUMNS = ("name", "gender", "size")
_LABEL_COLUMNS = ("type", "breed", "shelter_name")


def clean_snapshot(raw: DataFrame, missing_as: str | None = None) -> DataFrame:
    """Parse the 14 text fields and repair adoptions, preserving all rows and other columns.

    A missing type, breed or shelter name becomes ``Unknown`` so that the animal still appears
    in reports. If set, ``missing_as`` instead fills missing values in all trimmed text fields,
    for warehouses that already use a placeholder such as ``nan``.
    """
    return repair_adoptions(parse_fields(raw, missing_as))


def parse_fields(raw: DataFrame, missing_as: str | None = None) -> DataFrame:
    """Nullify missing-value markers, trim, title-case status and type, and parse dates and age."""
    trim_exprs, convert_exprs = _build_parsing_projections(missing_as)
    return raw.withColumns(trim_exprs).withColumns(convert_exprs)


def nullify_missing_markers(raw: DataFrame) -> DataFrame:
    """Replace missing-value markers in the 14 fields with null, leaving other values unchanged."""
    return raw.withColumns(_nullify_missing_markers())


def repair_adoptions(parsed_df: DataFrame) -> DataFrame:
    """Reconcile status and adoption date."""
    return fill_adopted_date(repair_status(parsed_df))


def needs_status_repair() -> Column:
    """Match parsed rows that have an adoption date but a null or non-adopted status."""
    return F.expr(f"adopted_date IS NOT NULL AND NOT status <=> '{ADOPTED}'")


def needs_date_fill() -> Column:
    """Match parsed rows that are marked as adopted but have no valid adoption date."""
    return F.expr(f"adopted_date IS NULL AND status <=> '{ADOPTED}'")


def repair_status(parsed_df: DataFrame) -> DataFrame:
    """Set the status to ``Adopted`` for every row with an adoption date."""
    return parsed_df.withColumn(
        "status", F.when(needs_status_repair(), ADOPTED).otherwise(F.col("status"))
    )


def fill_adopted_date(parsed_df: DataFrame) -> DataFrame:
    """Fill missing adoption dates of adopted animals with the snapshot date."""
    filled_date = F.when(needs_date_fill(), F.col("snapshot_date")).otherwise(
        F.col("adopted_date")
    )
    return parsed_df.withColumn("adopted_date", filled_date)


def repair_count_aggregates() -> list[Column]:
    """Return aggregates that count all parsed rows and the rows affected by each repair."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(needs_status_repair()).alias("status_repairs"),
        F.count_if(needs_date_fill()).alias("date_fills"),
    ]


def parse_and_flag(raw: DataFrame, missing_as: str | None = None) -> DataFrame:
    """Parse the fields and add three non-null flags for values that cannot be stored.

    ``lost_age``: the age is numeric, but parsed to null as it is fractional or overflows int64.
    ``bad_age``: ``lost_age`` is set, or the age overflows the warehouse's int32 column.
    Non-numeric text such as ``two`` is not flagged.
    ``bad_id``: the pet id is missing or not a UUID.
    """
    parsed_df = parse_fields(raw.withColumn("age_text", F.col("age")), missing_as)
    return parsed_df.withColumns(_build_validation_flags()).drop("age_text")


def row_rejection_reason() -> Column:
    """Return the rejection reason for a flagged row, or null if the row is valid."""
    return F.expr("CASE WHEN bad_id THEN 'bad_id' WHEN bad_age THEN 'bad_age' END")


def filter_valid_pet_rows(parsed_df: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows with a UUID pet id and non-null ``required_columns``, and lowercase the id."""
    is_valid = is_uuid(F.col("pet_id"))
    for name in required_columns:
        is_valid &= F.col(name).isNotNull()
    return filter_without_pushdown(parsed_df, is_valid).withColumn(
        "pet_id", F.lower("pet_id")
    )


def listings(raw: DataFrame) -> DataFrame:
    """Return cleaned rows with a valid pet id and snapshot date."""
    return filter_valid_pet_rows(clean_snapshot(raw), "snapshot_date")


# Cached because building these expressions takes hundreds of calls into the JVM.
@cache
def _build_parsing_projections(
    missing_as: str | None,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build two projections: one trims the fields to convert, the next produces all 14 fields.

    Trimming everything in the first projection would generate a method too large for the JVM to
    JIT-compile, which makes cleaning three times slower.
    """
    converters = {"age": parse_int, "status": title_case, "type": title_case}
    converters |= dict.fromkeys(DATE_FIELDS, parse_date)
    clean_exprs = {name: _clean_field(name, missing_as) for name in FIELDS}
    convert_exprs = {name: convert(F.col(name)) for name, convert in converters.items()}
    return {name: clean_exprs[name] for name in converters}, clean_exprs | convert_exprs


@cache
def _nullify_missing_markers() -> dict[str, Column]:
    return {name: null_if_missing(F.col(name)) for name in FIELDS}


def _clean_field(name: str, missing_as: str | None) -> Column:
    text = F.col(name)
    if name in _PASSTHROUGH_COLUMNS:
        return null_if_missing(text)
    if CLEAN_TYPES[name] != "string":
        return strip_text(text)
    trimmed = F.when(~is_missing(text), strip_text(text))
    if missing_as is not None:
        return stringify(trimmed, missing_as)
    return stringify(trimmed, UNKNOWN) if name in _LABEL_COLUMNS else trimmed


@cache
def _build_validation_flags() -> dict[str, Column]:
    lost_age = F.col("age").isNull() & is_number(strip_text(F.col("age_text")))
    return {
        "lost_age": lost_age,
        "bad_age": lost_age | overflows_int32(F.col("age")),
        "bad_id": ~is_uuid(F.col("pet_id")),
    }
