"""Approximate aggregations that scan once and shuffle only fixed-size, mergeable sketches.

Distinct pet counts use theta sketches, which retain the smallest hashes of a set. Their estimates
are therefore independent of row order, duplicates and partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.cleaning import (
    clean_snapshot,
    filter_valid_pet_rows,
    listings,
)
from shelterlake.operators.joins import join_dimension
from shelterlake.reports.stays import completed_stays
from shelterlake.sources.scratch import materialize
from shelterlake.sources.tables import Tables

# 2^14 sketch entries give a standard error of 0.8 percent in distinct counts.
SKETCH_PRECISION_BITS = 14
# Quantile estimates have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def distinct_pets(raw_rows: DataFrame) -> DataFrame:
    """Estimate distinct pets per state and month, with an ``all`` months rollup per state."""
    monthly_sketches = (
        listings(raw_rows)
        .groupBy("state", F.trunc("snapshot_date", "month").alias("month"))
        .agg(F.theta_sketch_agg("pet_id", SKETCH_PRECISION_BITS).alias("pets"))
    )
    periods = F.expr("explode(array(left(string(month), 7), 'all'))")
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("state", "period")
        .agg(
            F.theta_sketch_estimate(
                F.theta_union_agg("pets", SKETCH_PRECISION_BITS)
            ).alias("approx_pets")
        )
    )


def stay_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days to adoption per state and type."""
    stays = completed_stays(tables.animals).join(tables.pet_types, "type_id")
    quantiles = F.percentile_approx("stay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        join_dimension(stays, tables.shelters, "shelter_id", "inner")
        .groupBy("state", "type")
        .agg(F.count("*").alias("n_stays"), quantiles.alias("days"))
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def snapshot_overlap(raw_rows: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of pet IDs for each pair of files.

    Each file is aggregated into one sketch to avoid a pet-level self-join, so each output row
    costs one comparison of two sketches, regardless of the number of pets in the files.
    """
    sketches = materialize(
        filter_valid_pet_rows(clean_snapshot(raw_rows))
        .groupBy("snapshot_file")
        .agg(F.theta_sketch_agg("pet_id", SKETCH_PRECISION_BITS).alias("pets"))
    )
    file_names = sketches.agg(F.collect_list("snapshot_file")).scalar()
    file_pairs = (
        sketches.select(
            F.col("snapshot_file").alias("file_a"), file_names.alias("names")
        )
        .selectExpr("file_a", "explode(filter(names, name -> name > file_a)) AS file_b")
        .join(sketches.toDF("file_a", "a"), "file_a")
        .join(sketches.toDF("file_b", "b"), "file_b")
    )
    estimates = file_pairs.select(
        "file_a",
        "file_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_PRECISION_BITS)).alias(
            "approx_union"
        ),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("approx_shared"),
    )
    return estimates.withColumn(
        "approx_shared", F.least("approx_shared", "approx_union")
    )
