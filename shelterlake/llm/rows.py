"""Helpers for computing results on compact row keys and applying them to the full rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlake.operators.joins import join_salted
from shelterlake.sources.scratch import materialize

ROW_KEY = ["id_hash", "content_hash"]

_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def row_key(row_id: Column | str, *content: Column | str) -> list[Column]:
    """Build a key of two non-null hashes that distinguishes rows even with null or duplicate ids.

    The hashes depend only on column values, so they are deterministic across task retries.
    """
    return [
        F.xxhash64(row_id).alias(ROW_KEY[0]),
        F.xxhash64(*content).alias(ROW_KEY[1]),
    ]


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files when a job finishes."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for name, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so that it survives executor loss."""
    with frugally(df.sparkSession):
        return materialize(df)


def materialize_with_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``serial`` id to each row and materialize the result to keep the ids stable."""
    return settle(df.withColumn("serial", F.monotonically_increasing_id()))


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    how: str,
    salt_cols: Sequence[str] = ("serial",),
) -> DataFrame:
    """Join ``df`` to a materialized table of its groups, salting those with a large size ``n``."""
    return join_salted(df, groups, join_key, how, groups, salt_cols)


def filter_by_keep_flag(
    df: DataFrame, key_cols: list[Column], keep_flags: DataFrame
) -> DataFrame:
    """Filter ``df`` using ``keep_flags``, which holds a row key and a ``kept`` flag for each row.

    At most one row is kept per key. The join uses a materialized table of only the keys that have
    rows to drop: Spark broadcasts it if it is small, and otherwise shuffles ``df`` once.
    """
    key_stats = keep_flags.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_keys = settle(key_stats.filter("NOT kept OR n > 1").drop("n"))
    keyed_df = df.select(F.struct("*").alias("row"), *key_cols)
    retained_df = keyed_df.join(affected_keys, ROW_KEY, "left_anti").select("row")

    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*ROW_KEY).orderBy(F.to_json("row"))
        )
        duplicates_df = keyed_df.join(duplicate_keys, ROW_KEY, "left_semi").withColumn(
            "place", row_number
        )
        retained_df = retained_df.union(duplicates_df.filter("place = 1").select("row"))
    return retained_df.select("row.*")
