"""Row filters, including filters for the latest snapshot date and the latest loaded file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without evaluating them twice.

    Spark pushes a regular filter below a projection by inlining the projection's expressions.
    Exploding a conditional one-element array keeps the same rows and is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def latest_date(animals_df: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery, or null if there is none.

    Unlike a join to the maximum, a comparison with this value is pushed down to the Parquet
    scan, which then skips files and row groups with earlier dates.
    """
    return animals_df.agg(F.max("snapshot_date")).scalar()


def filter_latest_date(animals_df: DataFrame) -> DataFrame:
    """Return the rows with the latest snapshot date, regardless of source file."""
    return animals_df.filter(F.col("snapshot_date") == latest_date(animals_df))


def get_latest_load(ledger_df: DataFrame) -> DataFrame:
    """Return the most recent ledger entry, breaking ties by file name in descending order."""
    return ledger_df.orderBy(F.desc("loaded_at"), F.desc("snapshot_file")).limit(1)


def latest_file(ledger_df: DataFrame) -> Column:
    """Return the most recently loaded file name as a scalar subquery, or null if there is none."""
    return get_latest_load(ledger_df).select("snapshot_file").scalar()


def filter_latest_load(animals_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the rows from the most recently loaded file, regardless of snapshot date."""
    return animals_df.filter(F.col("snapshot_file") == latest_file(ledger_df))


def has_status(status: str) -> Column:
    """Match the full, untrimmed status case-insensitively. A null status yields null."""
    return F.col("status").ilike(status)


def filter_unloaded(df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the rows whose ``snapshot_file`` is not in the ledger."""
    return df.join(ledger_df.select("snapshot_file"), "snapshot_file", "left_anti")
