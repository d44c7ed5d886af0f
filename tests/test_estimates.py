"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelterlake.plans.analytics import approx_stay_quantiles
from shelterlake.plans.analytics_sql import SORTED_STAYS
from shelterlake.plans.history import approx_distinct_pets, approx_snapshot_overlap
from shelterlake.plans.history_sql import EXACT_DISTINCT_PETS, PETS_BY_FILE
from shelterlake.reports.estimates import distinct_pets, snapshot_overlap
from tests.support import to_multiset, record, run_sql


def test_distinct_pets(spark, data_dir):
    exact = {row[:2]: row[2] for row in run_sql(EXACT_DISTINCT_PETS, data_dir)[1]}
    estimated = {
        row[:2]: row[2] for row in approx_distinct_pets(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_snapshot_overlap(spark, data_dir):
    pets_by_file = {name: set(ids) for name, ids in run_sql(PETS_BY_FILE, data_dir)[1]}
    rows = approx_snapshot_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(pets_by_file), 2)
    )
    for a, b, union_size, intersection_size in rows:
        exact = len(pets_by_file[a] | pets_by_file[b]), len(
            pets_by_file[a] & pets_by_file[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    columns = {name: F.lit(text) for name, text in record(0).items()}
    columns["pet_id"] = F.expr("printf('aaaaaaaa-0000-4000-8000-%012d', id % 150000)")
    columns["snapshot_file"] = F.expr("IF(id < 100000, 'a', 'b')")
    df = spark.range(200_000).withColumns(columns)
    assert snapshot_overlap(df).first()[2:] == pytest.approx(
        (150_000, 50_000), abs=7_500
    )
    assert distinct_pets(df).first().approx_pets == pytest.approx(150_000, rel=0.05)
    for estimator in (snapshot_overlap, distinct_pets):
        assert to_multiset(estimator(df.union(df).repartition(5))) == to_multiset(
            estimator(df.coalesce(1))
        )


def test_stay_quantiles(spark, data_dir):
    groups = {row[:2]: row[2] for row in run_sql(SORTED_STAYS, data_dir)[1]}
    rows = approx_stay_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_stays for row in rows} == {
        key: len(v) for key, v in groups.items()
    }
    for row in rows:
        stays = groups[row[:2]]
        for quantile, days in zip((0.5, 0.9, 0.99), row[3:]):
            assert days in stays
            assert bisect_left(stays, days) / len(stays) <= quantile + 0.01
            assert bisect_right(stays, days) / len(stays) >= quantile - 0.01
