"""Join and union helpers that handle data skew."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with at most this many rows are not worth salting.
SMALL_GROUP = 1000


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition_sql = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases), F.expr(condition_sql), how
    )
    return joined_df.drop(*right_aliases.values())


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str,
    key_counts_df: DataFrame,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Perform an inner, left or semi join, salting hot keys to balance ``left_df`` across tasks.

    ``key_counts_df`` holds the row count ``n`` per key. Rows with a hot key are assigned to salt
    buckets by hashing ``salt_cols``, and their matches in ``right_df`` are replicated to each
    bucket. For any data, there are fewer hot keys than shuffle partitions, and at most twice as
    many buckets as shuffle partitions.
    """
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = F.greatest(
        key_counts_df.agg(F.sum("n")).scalar() / num_partitions, F.lit(SMALL_GROUP)
    )
    bucket_counts_df = key_counts_df.select(
        F.xxhash64(key), F.ceil(F.col("n") / rows_per_partition).alias("shares")
    )
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, min_buckets in bucket_counts_df.filter("shares > 1").collect():
        hashes_by_bucket_count[1 << (min_buckets - 1).bit_length()].append(key_hash)
    if not hashes_by_bucket_count:
        return left_df.join(right_df, key, how)

    bucket_count_exprs = (
        F.when(F.xxhash64(key).isin(hashes), count)
        for count, hashes in hashes_by_bucket_count.items()
    )
    num_buckets = F.coalesce(*bucket_count_exprs, F.lit(1))
    salted_df = left_df.withColumn("_lane", F.pmod(F.hash(*salt_cols), num_buckets))
    replicated_df = right_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_lane"], how).drop("_lane")


def join_dimension(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    how: str,
    salt_cols: Sequence[str] = ("pet_id",),
) -> DataFrame:
    """Join facts to a dimension, salting hot keys if the dimension is too large to broadcast."""
    plan = dimension_df._jdf.queryExecution().optimizedPlan()
    if int(plan.stats().sizeInBytes()) <= plan.conf().autoBroadcastJoinThreshold():
        return facts_df.join(dimension_df, key, how)
    key_counts_df = facts_df.groupBy(key).agg(F.count("*").alias("n"))
    return join_salted(facts_df, dimension_df, key, how, key_counts_df, salt_cols)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window would process a whole group in one task, whereas ``groupBy`` partially aggregates
    before the shuffle. The null-safe join back reshuffles both sides, producing the plan shape
    that adaptive query execution needs to split a skewed group across tasks.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys)


def count_by_label(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    label_col: str,
    count_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count facts per dimension label and ``within`` columns, dropping unmatched ids.

    Facts are pre-aggregated by id, so only counts are shuffled and joined, regardless of
    dimension size or key skew.
    """
    counts_df = facts_df.groupBy(*within, key).count()
    labelled_df = counts_df.join(dimension_df.select(key, label_col), key)
    return labelled_df.groupBy(*within, label_col).agg(F.sum("count").alias(count_col))
