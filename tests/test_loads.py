"""Tests for the jobs that modify the warehouse and the views over the resulting tables."""

from datetime import date, datetime, timezone

import pytest

from shelterlake.jobs import corrections
from shelterlake.jobs.backfill import backfill, rebuild, stage_snapshots
from shelterlake.jobs.daily import refresh_daily
from shelterlake.jobs.export import export_snapshot
from shelterlake.jobs.history import HISTORY, update_history
from shelterlake.jobs.load import load_curated
from shelterlake.jobs.maintenance import (
    bucket_animals,
    compact_dimensions,
    copy_warehouse,
    reset_warehouse,
)
from shelterlake.jobs.publish import register_views
from shelterlake.jobs.retract import retract_snapshot
from shelterlake.jobs.transform import transform_snapshot
from shelterlake.plans.history_sql import PET_DAILY_HISTORY
from shelterlake.plans.inputs import (
    read_pending_batches,
    read_pending_facts,
    raw_rows,
    read_raw_snapshots,
    create_scratch_warehouse,
)
from shelterlake.reports import views
from shelterlake.schemas import QUARANTINE, WAREHOUSE_TABLES
from shelterlake.sources.curated import read_curated
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.raw import read_snapshots
from shelterlake.sources.store import TableStore
from shelterlake.sources.tables import open_folder
from tests.scenario import (
    EVENING,
    EXPECTED_FINAL_PETS,
    MORNING,
    OLDER,
    deliver,
    summarize_pets,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_as_dict,
    make_raw_df,
    record,
    settings,
    snapshot,
    read_stored_pets,
    write_csv,
)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> TableStore:
    """Return a warehouse with the three snapshots transformed and loaded one at a time."""
    base_dir = tmp_path_factory.mktemp("loaded")
    warehouse = TableStore(spark, f"{base_dir}/warehouse")
    for name in (MORNING, EVENING, OLDER):
        transform_snapshot(
            spark, f"{base_dir}/curated", snapshot=deliver(base_dir, name)
        )
        load_curated(read_curated(spark, f"{base_dir}/curated"), warehouse)
    return warehouse


def outcomes(report) -> dict:
    return collect_as_dict(report.outcomes, "snapshot_file", "outcome")


def test_last_load_wins_and_dimensions_are_deduplicated(loaded):
    assert summarize_pets(read_stored_pets(loaded)) == EXPECTED_FINAL_PETS
    assert [loaded.current()[table].count() for table in WAREHOUSE_TABLES] == [
        3,
        5,
        4,
        8,
        3,
    ]


@pytest.mark.parametrize(
    ("latest", "expected"),
    [("date", ["12346", "6", "1234"]), ("load", ["578", "7", "8"])],
)
def test_latest_views_filter_by_snapshot_date_or_load_order(
    spark, loaded, latest, expected
):
    register_views(loaded.current(), latest)
    pet_numbers_expr = "array_join(sort_array(collect_list(right(pet_id, 1))), '')"
    view_names = [
        "v_latest_animals",
        "v_latest_available_animals",
        "v_latest_adopted_animals",
    ]
    assert [
        spark.sql(f"SELECT {pet_numbers_expr} FROM {name}").first()[0]
        for name in view_names
    ] == expected


def test_counts_sort_descending_and_trends_sort_by_date_nulls_last(
    spark, loaded, odd_dir
):
    ranking = views.latest_animals_by_breed(loaded.current()).collect()
    assert ranking == [("Mixed", 2), ("Collie", 1), ("Manx", 1), ("Teddy", 1)]
    trend = views.animals_by_type_by_day(open_folder(spark, odd_dir)).collect()
    assert trend == sorted(
        trend, key=lambda row: (row.snapshot_date or date.max, row.type)
    )
    assert trend[-1].snapshot_date is None


def test_backfill_matches_incremental_loads_and_skips_invalid_files(raw, store, loaded):
    deliver(raw, MORNING), deliver(raw, EVENING)
    write_csv(raw / snapshot("bad"), [record(9), record(10, pet_id="abc")])
    write_csv(raw / "other.csv", [record(11)])
    report = backfill(str(raw), store)
    assert report.rows == {"animals": 6, "pet_types": 3, "breeds": 5, "shelters": 4}
    deliver(raw, OLDER)
    assert outcomes(backfill(str(raw), store)) == {
        MORNING: "skipped",
        EVENING: "skipped",
        OLDER: "loadable",
        snapshot("bad"): "bad_id",
        "other.csv": "ignored",
    }
    for table in WAREHOUSE_TABLES:
        actual_df, expected_df = (
            warehouse.current()[table].drop("loaded_at")
            for warehouse in (store, loaded)
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)


def test_uncommitted_load_is_not_visible_and_can_be_retried(spark, raw, store):
    noon = datetime(2025, 1, 10, 12, tzinfo=timezone.utc)

    def stage_file(name):
        entry = HadoopFileSystem(spark).entry(deliver(raw, name))
        return stage_snapshots(read_snapshots(spark, [entry]), store)

    stage_file(MORNING).commit(loaded_at=noon)
    assert stage_file(EVENING).draft.animals.count() == 6
    assert len(read_stored_pets(store)) == 5
    backfill(str(raw), TableStore(spark, store.root))
    assert len(read_stored_pets(store)) == 6
    load_times = collect_as_dict(store.current().ledger, "snapshot_file", "loaded_at")
    assert (
        noon.timestamp()
        == load_times[MORNING].timestamp()
        < load_times[EVENING].timestamp()
    )


def test_quarantined_row_keeps_raw_values_and_does_not_overwrite_valid_row(raw, store):
    rows = [
        record(1, name="Sound"),
        record(1, age=" 3.5"),
        record(2, pet_id="NA", age="0.5"),
    ]
    write_csv(raw / snapshot("1"), rows)
    backfill(str(raw), store, quarantine=True)
    first_version = store.current()
    assert [pet.name for pet in read_stored_pets(store).values()] == ["Sound"]
    assert collect_as_dict(first_version[QUARANTINE], "reason", "age") == {
        "bad_age": " 3.5",
        "bad_id": "0.5",
    }
    backfill(str(raw), store, quarantine=True)
    assert store.current().locations == first_version.locations


def test_daily_refresh_loads_only_latest_file_and_is_idempotent(raw, tmp_path, store):
    def refresh(curated_dir):
        return outcomes(refresh_daily(str(raw), str(tmp_path / curated_dir), store))

    deliver(raw, MORNING), deliver(raw, EVENING)
    assert refresh("curated") == {EVENING: "loaded"}
    assert summarize_pets(read_stored_pets(store)) == {
        1: EXPECTED_FINAL_PETS[1],
        6: EXPECTED_FINAL_PETS[6],
    }
    first_version = store.current()
    assert refresh("untouched") == {EVENING: "skipped"}
    write_csv(raw / snapshot("3"), [record(1, age="1e30")])
    assert refresh("untouched") == {snapshot("3"): "bad_age"}
    assert store.current().locations == first_version.locations
    assert not (tmp_path / "untouched").exists()


def test_missing_curated_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_curated(spark, str(tmp_path))


def test_load_curated_is_idempotent(spark, sample_root):
    sample_dir = str(sample_root / "sf0.01")
    warehouse = create_scratch_warehouse(spark, sample_dir)
    assert (
        load_curated(read_pending_batches(spark, sample_dir), warehouse).rows["animals"]
        > 0
    )
    first_version = warehouse.current()
    assert load_curated(read_pending_batches(spark, sample_dir), warehouse).rows == {}
    assert warehouse.current().locations == first_version.locations


@pytest.mark.parametrize("buckets", [None, 3])
def test_reloading_one_pet_rewrites_only_its_date_partition(
    raw, tmp_path, loaded, buckets
):
    warehouse = copy_warehouse(loaded.current(), str(tmp_path / "warehouse"), buckets)
    files_before = set(warehouse.current().animals.inputFiles())
    write_csv(raw / snapshot("9"), [record(7, snapshot_date="2025-01-20")])
    backfill(str(raw), warehouse)
    unchanged_files = files_before & set(warehouse.current().animals.inputFiles())
    assert (
        unchanged_files
        == {path for path in files_before if "day=2025-01-10" in path}
        != files_before
    )
    assert summarize_pets(read_stored_pets(warehouse)) == EXPECTED_FINAL_PETS | {
        7: (snapshot("9"), 3, "Available")
    }


def test_retraction_rolls_back_snapshot_changes_to_animals(raw, tmp_path, loaded):
    warehouse = copy_warehouse(loaded.current(), str(tmp_path / "warehouse"))
    deliver(raw, MORNING), deliver(raw, OLDER)
    assert not retract_snapshot(warehouse, str(raw), "unknown")
    assert retract_snapshot(warehouse, str(raw), EVENING)
    expected = {n: pet for n, pet in EXPECTED_FINAL_PETS.items() if n != 6} | {
        1: (MORNING, 3, "Available")
    }
    assert summarize_pets(read_stored_pets(warehouse)) == expected
    expected_ledger_df = loaded.current().ledger.filter(f"snapshot_file != '{EVENING}'")
    assert to_multiset(warehouse.current().ledger) == to_multiset(expected_ledger_df)
    deliver(raw, EVENING)
    backfill(str(raw), warehouse)
    assert summarize_pets(read_stored_pets(warehouse)) == EXPECTED_FINAL_PETS


def test_bucketed_warehouse_matches_unbucketed_after_loads(spark, odd_dir, tmp_path):
    unbucketed = copy_warehouse(open_folder(spark, odd_dir), str(tmp_path / "plain"))
    bucketed = copy_warehouse(unbucketed.current(), str(tmp_path / "vet's [1] 50%"))
    bucket_animals(bucketed, 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for warehouse in (unbucketed, bucketed):
            load_curated(read_pending_batches(spark, odd_dir), warehouse)
            stage_snapshots(read_raw_snapshots(spark, odd_dir), warehouse).commit()
            corrections.insert_new_pets(read_pending_facts(spark, odd_dir), warehouse)
    assert to_multiset(bucketed.current().animals) == to_multiset(
        unbucketed.current().animals
    )


@pytest.mark.parametrize(
    "job",
    [
        corrections.upsert_columns,
        corrections.insert_new_pets,
        corrections.merge_newest_snapshot,
    ],
)
def test_correction_jobs_are_idempotent(spark, odd_dir, job):
    warehouse = create_scratch_warehouse(spark, odd_dir)
    job(read_pending_facts(spark, odd_dir), warehouse)
    first_run_rows = to_multiset(warehouse.current().animals)
    job(read_pending_facts(spark, odd_dir), warehouse)
    assert to_multiset(warehouse.current().animals) == first_run_rows


def test_history_is_independent_of_merge_order(spark, odd_dir, store):
    raw_df = raw_rows(spark, odd_dir)
    for batch_df in (raw_df.filter("row_id > 150"), raw_df.filter("row_id < 300")):
        update_history(batch_df, store)
    assert_matches_sql(
        store.current()[HISTORY].drop("row_id"), PET_DAILY_HISTORY, odd_dir
    )


def test_history_appends_new_date_without_rewriting_earlier_dates(spark, store):
    update_history(make_raw_df(spark, [record(1)]), store)
    (original_location,) = store.current().locations[HISTORY.name]
    update_history(make_raw_df(spark, [record(1, snapshot_date="2025-01-11")]), store)
    assert original_location in store.current().locations[HISTORY.name]
    assert store.current()[HISTORY].count() == 2


def test_compaction_preserves_counts_and_deduplicates_dimensions(spark, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir)
    before = warehouse.current()
    compact_dimensions(warehouse)
    after = warehouse.current()
    assert to_multiset(views.current_counts(after)) == to_multiset(
        views.current_counts(before)
    )
    assert [after[table].count() for table in WAREHOUSE_TABLES[:3]] == [3, 8, 11]
    dropped_types_df = before.pet_types.subtract(after.pet_types)
    assert after.breeds.join(dropped_types_df, "type_id").isEmpty()


def test_export_round_trips_through_transform(spark, raw, tmp_path, loaded):
    export_snapshot(loaded.current(), str(raw))
    transform_snapshot(spark, str(tmp_path / "curated"), str(raw))
    facts_df = read_curated(spark, str(tmp_path / "curated")).animals
    stored_df = loaded.current().animals.drop("snapshot_file")
    assert to_multiset(facts_df.select(*stored_df.columns)) == to_multiset(stored_df)


def test_reset_clears_warehouse_and_allows_reloading_files(
    spark, raw, tmp_path, loaded
):
    warehouse = copy_warehouse(loaded.current(), str(tmp_path / "copy"))
    with pytest.raises(FileNotFoundError):
        rebuild(str(tmp_path / "mistyped"), warehouse)
    assert len(read_stored_pets(warehouse)) == 8
    register_views(warehouse.current())
    reset_warehouse(warehouse)
    assert not spark.catalog.tableExists("v_latest_animals")
    assert all(table in warehouse.current() for table in WAREHOUSE_TABLES)
    deliver(raw, OLDER)
    rebuild(str(raw), warehouse)
    assert set(read_stored_pets(warehouse)) == {5, 7, 8}
    assert len(read_stored_pets(loaded)) == 8
