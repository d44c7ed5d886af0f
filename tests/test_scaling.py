"""Tests for the physical plan properties needed to handle large and skewed datasets."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelterlake.operators.cleaning import clean_snapshot, listings, parse_and_flag
from shelterlake.operators.dimensions import dim_shelters
from shelterlake.operators.joins import with_group_aggregates
from shelterlake.operators.merge import upsert, exclude_matching_keys
from shelterlake.plans import analytics, checks, cleaning, history, views
from shelterlake.plans.inputs import raw_rows, create_scratch_warehouse
from shelterlake.schemas import ANIMALS, FIELDS
from shelterlake.session import create_local_dataframe
from shelterlake.sources.buckets import write_bucketed
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.raw import read_snapshot
from shelterlake.sources.tables import open_folder
from tests.support import record, settings, uid, write_csv

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_snapshot_rows,
        cleaning.read_snapshot_csv,
        cleaning.check_csv_structure,
        checks.check_column_types,
        checks.implausible_animals,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, odd_dir, query):
    assert not re.search("Exchange|Python", get_physical_plan(query(spark, odd_dir)))


@pytest.mark.parametrize(
    "query", [history.pet_status_periods, analytics.longest_waiting_animals]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(query(spark, odd_dir))
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (views.v_latest_animals_by_type, "snapshot_date"),
        (views.v_latest_animals_by_load, "snapshot_file"),
    ],
)
def test_latest_snapshot_filter_is_pushed_down_to_scan(spark, odd_dir, query, column):
    assert f"EqualTo({column},ScalarSubquery" in get_physical_plan(
        query(spark, odd_dir)
    )


def test_unused_columns_are_pruned_before_cleaning(spark, odd_dir):
    assert "ReadSchema: struct<type:string>" in get_physical_plan(
        cleaning.dim_pet_types(spark, odd_dir)
    )


def test_csv_scan_parses_only_selected_columns(spark, raw):
    entry = HadoopFileSystem(spark).entry(write_csv(raw / "a.csv", [record(1)]))
    types_df = clean_snapshot(read_snapshot(spark, entry)).select("row_id", "type")
    assert set(re.findall(r"at#\d+\[(\d+)\]", get_physical_plan(types_df))) == {
        str(FIELDS.index("type"))
    }


def test_small_upsert_shuffles_only_matched_target_rows(spark, odd_dir):
    source_df = create_local_dataframe(
        spark, [(uid(20), "Gone", 1)], "pet_id string, status string, n int"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = get_physical_plan(
            upsert(open_folder(spark, odd_dir).animals, source_df, ["pet_id"], ["n"])
        )
    assert "FullOuter" not in plan
    nodes = re.findall("Exchange hashpartitioning|BroadcastHashJoin|FileScan", plan)
    assert {parent for parent, node in pairwise(nodes) if node == "FileScan"} == {
        "BroadcastHashJoin"
    }


@pytest.mark.parametrize(
    "query",
    [
        analytics.shelter_occupancy_by_day,
        analytics.weekly_arrivals_and_adoptions,
        analytics.top_breeds_per_shelter,
    ],
)
def test_animals_are_aggregated_by_shelter_id_before_joins(spark, odd_dir, query):
    assert re.search(
        r"HashAggregate\(keys=\[shelter_id.*partial_",
        get_physical_plan(query(spark, odd_dir)),
    )


def test_dimension_rows_are_deduplicated_before_join(spark, odd_dir):
    incoming_df = dim_shelters(clean_snapshot(raw_rows(spark, odd_dir)))
    plan = get_physical_plan(
        exclude_matching_keys(
            incoming_df, open_folder(spark, odd_dir).shelters, ["shelter_id"]
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "Join" in after_shuffle
    assert not re.search("Join|md5", before_shuffle)


@pytest.mark.parametrize("operator", [clean_snapshot, parse_and_flag, listings])
def test_cleaning_codegen_stays_under_jit_limit(spark, odd_dir, capsys, operator):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        operator(raw_rows(spark, odd_dir)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_csv_cleaning_codegen_stays_under_jit_limit(spark, raw, capsys):
    entry = HadoopFileSystem(spark).entry(write_csv(raw / "a.csv", [record(1)]))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parse_and_flag(read_snapshot(spark, entry)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_mid_sized_warehouse_gets_one_bucket_per_core(spark, odd_dir, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        HadoopFileSystem, "total_size", lambda fs, path: num_cores * 10 * 2**20
    )
    assert create_scratch_warehouse(spark, odd_dir).begin().buckets == {
        ANIMALS.name: max(num_cores, 2)
    }


def test_upsert_does_not_shuffle_bucketed_rows(spark, odd_dir, store, monkeypatch):
    animals_df = open_folder(spark, odd_dir).animals
    draft = store.begin()
    plans = []
    draft.buckets[ANIMALS.name] = 5
    draft.append(ANIMALS, animals_df.filter("age < 3"))
    draft.append(ANIMALS, animals_df.filter("age >= 3"))

    def write_bucketed_spy(df, table, folder, buckets, in_place):
        plans.append(
            in_place and get_physical_plan(df.repartition(buckets, *table.key))
        )
        write_bucketed(df, table, folder, buckets, in_place)

    monkeypatch.setattr("shelterlake.sources.store.write_bucketed", write_bucketed_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        draft.upsert(ANIMALS, animals_df.filter("gender = 'Male'"))
    _incoming_plan, retained_rows_plan = plans
    nodes = re.findall("Exchange|Bucketed: true", retained_rows_plan)
    assert nodes == ["Bucketed: true", "Exchange"]


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, skew_join_conf):
        result_df = with_group_aggregates(
            skewed_df, ["key"], F.count("*").alias("size")
        )
        assert sum(row.size == 30_000 for row in result_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(result_df)
