"""Data quality reports on raw files and the effects of cleaning, for detecting snapshot drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.functions.parsing import parse_date, parse_int
from shelterlake.functions.text import (
    WHITESPACE,
    is_missing,
    null_if_missing,
    strip_text,
)
from shelterlake.operators.cleaning import parse_fields, repair_count_aggregates
from shelterlake.schemas import DATE_FIELDS, FIELDS, SHELTER_COLUMNS

_LABEL_FIELDS = ("status", "type", "breed", *SHELTER_COLUMNS)


def repairs_by_file(raw_rows: DataFrame) -> DataFrame:
    """Count the total rows and the rows changed by each adoption repair, per file."""
    return (
        parse_fields(raw_rows).groupBy("snapshot_file").agg(*repair_count_aggregates())
    )


def field_profiles(raw_rows: DataFrame) -> DataFrame:
    """Profile each field per file: missing, padded and distinct counts, and maximum length.

    Pre-aggregating by value means each value is evaluated once, and gives exact distinct counts
    without any single task holding all of a file's values.
    """
    unpivoted_df = raw_rows.unpivot("snapshot_file", list(FIELDS), "field_name", "text")
    value_counts_df = unpivoted_df.groupBy("snapshot_file", "field_name", "text").agg(
        F.count("*").alias("n")
    )
    text, count = F.col("text"), F.col("n")
    return (
        value_counts_df.withColumn("text", null_if_missing(text))
        .groupBy("snapshot_file", "field_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(text.isNull(), count).otherwise(0)).alias("n_missing"),
            F.sum(
                F.when(text != strip_text(text, WHITESPACE), count).otherwise(0)
            ).alias("n_padded"),
            F.count(text).alias("n_distinct"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def lost_values(raw_rows: DataFrame) -> DataFrame:
    """Report unparseable ages and dates that become null, excluding missing-value markers."""
    parsers = {"age": parse_int, **dict.fromkeys(DATE_FIELDS, parse_date)}
    trimmed_df = raw_rows.withColumns(
        {f"bare_{name}": strip_text(F.col(name)) for name in parsers}
    )

    def get_unparseable_value(name: str) -> Column:
        raw_value = F.col(name)
        parse_failed = parsers[name](F.col(f"bare_{name}")).isNull()
        return F.when(~is_missing(raw_value) & parse_failed, raw_value).alias(name)

    unparseable_df = trimmed_df.select(
        "snapshot_file", *map(get_unparseable_value, parsers)
    )
    return (
        unparseable_df.unpivot("snapshot_file", None, "field_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("field_name", "raw_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("snapshot_file").alias("n_files"),
            F.min("snapshot_file").alias("first_file"),
        )
    )


def label_changes(raw_rows: DataFrame) -> DataFrame:
    """Count status, type, breed and shelter values changed by cleaning, by raw value and label."""
    parsed_df = parse_fields(raw_rows.withColumn("raw", F.struct(*_LABEL_FIELDS)))
    stack_args = ", ".join(f"'{name}', raw.{name}, {name}" for name in _LABEL_FIELDS)
    return (
        parsed_df.selectExpr(
            f"stack({len(_LABEL_FIELDS)}, {stack_args}) AS (field_name, raw_value, label)"
        )
        .filter("NOT raw_value <=> label")
        .groupBy("field_name", "raw_value", "label")
        .agg(F.count("*").alias("n_rows"))
    )
