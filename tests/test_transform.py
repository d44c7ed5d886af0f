"""Test the jobs upstream of the warehouse: generation, landing, transformation and validation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelterlake.errors import DataError, MissingColumnsError
from shelterlake.jobs.backfill import backfill
from shelterlake.jobs.land import land_snapshot, read_landed
from shelterlake.jobs.load import load_curated
from shelterlake.jobs.transform import transform_snapshot, transform_snapshots
from shelterlake.jobs.validate import validate_curated
from shelterlake.operators.cleaning import parse_and_flag, repair_count_aggregates
from shelterlake.schemas import FIELDS, STAR_TABLES
from shelterlake.sources.curated import (
    FLAT_LAYOUT,
    batch_folders,
    read_curated,
    read_curated_batches,
)
from tests.mock_snapshots import Population, generate_snapshot
from tests.scenario import EVENING, MORNING, deliver
from tests.support import (
    to_multiset,
    collect_as_dict,
    record,
    read_stored_pets,
    uid,
    write_csv,
    write_tables,
)


def test_generated_snapshots_are_deterministic_and_valid_with_expected_repair_rates(
    spark,
):
    today = date(2025, 6, 1)
    baseline = to_multiset(generate_snapshot(spark, 50, today))
    assert baseline == to_multiset(generate_snapshot(spark, 50, today))
    assert not baseline & to_multiset(generate_snapshot(spark, 50, today, seed=1))
    flagged_df = parse_and_flag(generate_snapshot(spark, 20_000, today))
    range_exprs = [
        "age",
        "datediff(snapshot_date, date_arrived)",
        "datediff(adopted_date, date_arrived)",
    ]
    stats = flagged_df.agg(
        *repair_count_aggregates(),
        F.expr("count(DISTINCT IF(bad_id OR bad_age, NULL, pet_id)) AS sound_pets"),
        F.array(
            *(F.expr(f"array(min({expr}), max({expr}))") for expr in range_exprs)
        ).alias("spans"),
        F.collect_set(F.struct("type", "breed")).alias("breeds"),
    ).first()
    assert stats.sound_pets == stats.n_rows == 20_000
    assert stats.spans == [[0, 15], [0, 180], [1, 90]]
    assert set(stats.breeds) == {
        (t, b) for t, names in Population().breeds.items() for b in names
    }
    assert stats.status_repairs / stats.n_rows == pytest.approx(0.3 * 2 / 3, abs=0.01)
    assert stats.date_fills / stats.n_rows == pytest.approx(0.7 / 3, abs=0.01)


def test_landing_overwrites_only_target_date_partition(spark, raw, tmp_path):
    landing_dir = str(tmp_path / "landing")
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)

    def land_and_read(day, *names):
        source = write_csv(
            raw / "source.csv", [record(1, name=name, age="07") for name in names]
        )
        land_snapshot(spark, source, landing_dir, day)
        return to_multiset(read_landed(spark, landing_dir).select("dt", "name", "age"))

    land_and_read(monday, "replaced")
    land_and_read(tuesday, " a,\nb ")
    assert land_and_read(monday, "NA") == to_multiset(
        [(monday, None, "07"), (tuesday, " a,\nb ", "07")]
    )
    assert land_and_read(tuesday) == to_multiset([(monday, None, "07")])
    with pytest.raises(FileNotFoundError):
        land_snapshot(spark, str(raw / "absent.csv"), landing_dir, monday)


def test_transform_reports_metrics_and_overwrites_previous_run(spark, raw, tmp_path):
    curated_dir = str(tmp_path / "curated")
    first_run = transform_snapshot(spark, curated_dir, snapshot=deliver(raw, MORNING))
    assert (first_run.status_repairs, first_run.date_fills) == (1, 2)
    assert first_run.rows == {"pet_types": 3, "breeds": 4, "shelters": 3, "animals": 5}
    deliver(raw, EVENING)
    second_run = transform_snapshot(spark, curated_dir, str(raw))
    assert (second_run.snapshot_file, second_run.rows["animals"]) == (EVENING, 3)
    report_df = validate_curated(spark, {"run": curated_dir}, fail=True)
    assert collect_as_dict(report_df, "table_name", "row_count") == second_run.rows


@pytest.mark.parametrize(
    ("header", "age", "error"),
    [(FIELDS[2:], "3", MissingColumnsError), (FIELDS, "3.5", DataError)],
)
def test_transform_rejects_invalid_input_before_writing(
    spark, raw, tmp_path, header, age, error
):
    source = write_csv(raw / "a.csv", [record(1, age=age)], header)
    with pytest.raises(error):
        transform_snapshot(spark, str(tmp_path / "curated"), snapshot=source)
    assert not (tmp_path / "curated").exists()


def test_transform_and_backfill_reject_files_with_too_many_fields(
    spark, raw, tmp_path, store
):
    malformed_path = raw / EVENING
    valid_path = deliver(raw, MORNING)
    unquoted_comma_row = ",".join(record(9, name="Pip, junior").values())
    malformed_path.write_text(
        "\n".join([",".join(FIELDS), ",".join(record(8).values()), unquoted_comma_row])
    )
    with pytest.raises(DataError, match="too many fields"):
        transform_snapshot(spark, str(tmp_path / "curated"), str(raw))
    report_df = transform_snapshots(
        spark, [str(malformed_path), valid_path], str(tmp_path / "batches")
    )
    assert collect_as_dict(report_df, "snapshot_file", "n_animals") == {
        EVENING: None,
        MORNING: 5,
    }
    assert list(batch_folders(spark, str(tmp_path / "batches"))) == [MORNING]
    rejected_df = backfill(str(raw), store).refused
    assert collect_as_dict(rejected_df, "snapshot_file", "outcome") == {
        EVENING: "long_records"
    }


def test_external_flat_layout_loads_in_stored_row_order(spark, raw, store):
    snapshot_metadata = {"snapshot_file": MORNING, "snapshot_date": date(2025, 1, 10)}
    fact_rows = [
        {"pet_id": uid(1).upper(), "name": name, **snapshot_metadata}
        for name in ("Zed", "Abe", "Last")
    ]
    folder = write_tables(raw, animals=fact_rows)
    load_curated(read_curated(spark, folder, FLAT_LAYOUT), store)
    assert [(pet.pet_id, pet.name) for pet in read_stored_pets(store).values()] == [
        (uid(1), "Last")
    ]


def test_transform_snapshots_writes_loadable_batches(spark, raw, tmp_path, store):
    batches_dir = str(tmp_path / "batches")
    special_char_name = "b 50%+[1].txt"
    paths = [
        write_csv(raw / "a.txt", [record(1, name="Early"), record(2)]),
        write_csv(
            raw / special_char_name, [record(1, name="Late"), record(1, name="Last")]
        ),
        write_csv(raw / "no rows=0.txt", []),
        write_csv(raw / "lacking.txt", [record(3)], FIELDS[:-2]),
    ]
    with pytest.raises(FileNotFoundError):
        transform_snapshots(spark, [*paths, str(raw / "absent")], batches_dir)
    assert to_multiset(
        transform_snapshots(spark, paths, batches_dir, with_csv=True)
    ) == to_multiset(
        [
            ("a.txt", "", 2, 1, 1, 1),
            (special_char_name, "", 2, 1, 1, 1),
            ("no rows=0.txt", "", 0, 0, 0, 0),
            ("lacking.txt", "state,snapshot_date", None, None, None, None),
        ]
    )
    report_df = validate_curated(spark, batch_folders(spark, batches_dir), fail=True)
    row_counts = collect_as_dict(
        report_df.filter("table_name = 'animals'"), "batch_id", "row_count"
    )
    assert row_counts == {"a.txt": 2, special_char_name: 2, "no rows=0.txt": 0}
    load_curated(read_curated_batches(spark, batches_dir), store)
    pet = read_stored_pets(store)[1]
    assert (pet.name, pet.snapshot_file) == ("Last", special_char_name)


def test_validation_continues_after_failures(spark, raw):
    pet_types, breeds, shelters, _ = STAR_TABLES
    write_csv(
        raw / "pet_types.csv", [{"type": "two\nlines"}], [*pet_types.columns, "extra"]
    )
    write_csv(raw / "breeds.csv", [{}, {}], ["Breed_ID", *breeds.columns[1:]], "\r\n")
    (raw / "shelters.csv").touch()
    report_df = validate_curated(spark, {"run": str(raw)}, layout=FLAT_LAYOUT)
    assert to_multiset(report_df.drop("batch_id")) == to_multiset(
        [
            ("pet_types", True, "", 1, True, False),
            ("breeds", True, "breed_id", 2, False, False),
            ("shelters", True, ",".join(shelters.columns), 0, False, False),
            ("animals", False, None, None, False, False),
        ]
    )
    with pytest.raises(DataError, match="run"):
        validate_curated(spark, {"run": str(raw)}, fail=True, layout=FLAT_LAYOUT)
