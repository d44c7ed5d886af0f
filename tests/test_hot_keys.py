"""Test joins on skewed keys with broadcast joins and adaptive query execution disabled."""

import pytest
from pyspark.sql import functions as F

from shelterlake.operators.dimensions import StarSchema, with_labels
from shelterlake.operators.joins import join_dimension
from shelterlake.reports.audits import delisted_animals
from shelterlake.reports.estimates import stay_quantiles
from shelterlake.sources.tables import open_folder
from tests.support import to_multiset, settings

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(spark, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 5000 END AS key"
    fact_df = spark.range(30_000).selectExpr("id AS pet_id", key_expr)
    dim_df = spark.range(4900).selectExpr("id AS key", "-id AS label")

    def get_max_hot_key_count(joined_df) -> int:
        keys_df = joined_df.select("key", F.spark_partition_id().alias("task"))
        return max(
            n
            for _, n in keys_df.groupBy("task")
            .agg(F.expr("count_if(key = 0)"))
            .collect()
        )

    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        unsalted_df = fact_df.join(dim_df, "key", how)
        salted_df = join_dimension(fact_df, dim_df, "key", how)
        assert to_multiset(salted_df) == to_multiset(unsalted_df)
        assert (
            get_max_hot_key_count(unsalted_df) == 10_000
            and get_max_hot_key_count(salted_df) < 4000
        )


def test_small_dimension_join_skips_counting_fact_rows(spark):
    fact_df = spark.range(1).selectExpr(
        "id AS pet_id", "bigint(raise_error('counted')) AS key"
    )
    joined_df = join_dimension(fact_df, spark.range(9).toDF("key"), "key", "left")
    assert joined_df.columns == ["key", "pet_id"]


@pytest.mark.parametrize("report", [with_labels, stay_quantiles, delisted_animals])
def test_salting_preserves_report_results(spark, sample_root, monkeypatch, report):
    warehouse = open_folder(spark, str(sample_root / "sf0.001"))
    (hot_key,) = warehouse.shelters.agg(F.min("shelter_id")).first()
    skewed_shelter_id = F.expr(
        f"IF(pmod(crc32(pet_id), 3) = 0, '{hot_key}', shelter_id)"
    )
    animals_df = warehouse.animals.withColumn("shelter_id", skewed_shelter_id)
    star = StarSchema(
        warehouse.pet_types, warehouse.breeds, warehouse.shelters, animals_df
    )
    expected = to_multiset(report(star))

    monkeypatch.setattr("shelterlake.operators.joins.SMALL_GROUP", 1)
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        salted_df = report(star)
        assert "_lane" in salted_df._jdf.queryExecution().toString()
        assert to_multiset(salted_df) == expected
