"""Key-based ranking, deduplication and merge operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in a new ``place`` column.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed group
    shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls sort lowest."""
    return top_n_per_group(df, keys, [F.desc(name) for name in order], 1).drop("place")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order`` values. Nulls sort lowest."""
    return top_n_per_group(df, keys, order, 1).drop("place")


def filter_matching_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``.

    If ``other_df`` is materialized and small enough to broadcast, ``df`` is scanned but not
    shuffled.
    """
    return df.join(other_df.select(*keys), list(keys), "left_semi").select(*df.columns)


def exclude_matching_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``, which must have unique keys.

    Spark would push an anti join below any aggregate that produces ``df`` and so probe with
    every input row. An outer join is not pushed down.
    """
    existing_keys_df = other_df.select(*keys, F.lit(True).alias("_known"))
    return (
        df.join(existing_keys_df, list(keys), "left")
        .filter("_known IS NULL")
        .select(*df.columns)
    )


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Insert new keys and update existing keys with the batch's values, including nulls.

    Columns missing from the batch keep their values, or are null for new keys. The batch is
    deduplicated by key, keeping the last row by ``order``. No rows are deleted. If the batch is
    small enough to broadcast, the target is scanned but not shuffled.
    """
    unchanged_df = target.join(batch.select(*keys), list(keys), "left_anti")
    return get_upserted_rows(target, batch, keys, order).unionByName(unchanged_df)


def get_upserted_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that ``upsert`` inserts or updates, joining only the matching target rows."""
    target_only_cols = [name for name in target.columns if name not in batch.columns]
    upserted_df = keep_last(batch, keys, order)
    if target_only_cols:
        upserted_df = upserted_df.join(
            filter_matching_keys(target.select(*keys, *target_only_cols), batch, keys),
            list(keys),
            "left",
        )
    return upserted_df.select(*target.columns)


def insert_if_absent(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Insert the first row by ``order`` for each new key, leaving existing rows unchanged."""
    new_rows_df = exclude_matching_keys(keep_first(batch, keys, order), target, keys)
    return target.unionByName(new_rows_df, allowMissingColumns=True).select(
        *target.columns
    )
