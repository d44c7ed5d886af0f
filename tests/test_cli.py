import os
from datetime import datetime, timezone

import pytest

from shelterlake.cli import main
from shelterlake.plans.inputs import read_raw_snapshots
from shelterlake.reports.catalog import REPORTS
from shelterlake.reports.history import daily_history
from shelterlake.sources.raw import write_snapshot
from shelterlake.sources.tables import open_folder
from tests.mock_snapshots import generate_snapshot
from tests.scenario import EVENING, MORNING, OLDER, deliver
from tests.support import collect_as_dict, record, snapshot, read_stored_pets, write_csv


def test_pipeline_runs_end_to_end_on_generated_snapshot(spark, tmp_path, capsys):
    raw, curated, warehouse = (
        str(tmp_path / name) for name in ("raw", "curated", "warehouse")
    )
    now = datetime.now(timezone.utc)
    write_snapshot(generate_snapshot(spark, 123, now.date()), raw, now)
    assert main(["validate", curated]) == 1
    assert main(["transform", raw, curated]) == 0
    assert main(["validate", curated]) == 0
    assert main(["load", curated, warehouse]) == 0
    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                warehouse,
                "SELECT sum(total_animals) FROM v_latest_animals_by_type",
            ]
        )
        == 0
    )
    assert "|123 " in capsys.readouterr().out


def test_missing_or_rejected_input_exits_nonzero(spark, raw, tmp_path, capsys):
    assert main(["transform", str(raw), str(tmp_path / "curated")]) == 1
    assert "holds no snapshot" in capsys.readouterr().err
    write_csv(raw / snapshot("1"), [record(1, age="2.5")])
    assert main(["backfill", str(raw), str(tmp_path / "warehouse")]) == 1
    assert "bad_age" in capsys.readouterr().out


def test_transforms_and_loads_specified_snapshots_as_batches(raw, tmp_path, store):
    batches_dir = str(tmp_path / "batches")
    assert (
        main(
            [
                "transform-each",
                batches_dir,
                deliver(raw, MORNING),
                deliver(raw, EVENING),
            ]
        )
        == 0
    )
    assert main(["validate", batches_dir, "--batches"]) == 0
    assert main(["load", batches_dir, store.root, "--batches"]) == 0
    assert set(read_stored_pets(store)) == {1, 2, 3, 4, 5, 6}


def test_watch_reports_and_retries_failures_and_reloads_after_reset(raw, store):
    watch_args = ["watch", str(raw), store.root]
    write_csv(raw / snapshot("1"), [record(1)])
    os.utime(write_csv(raw / snapshot("2"), [record(2, age="2.5")]), (1, 1))
    assert (main(watch_args), set(read_stored_pets(store))) == (1, {1})
    write_csv(raw / snapshot("2"), [record(2)])
    assert (main(watch_args), set(read_stored_pets(store))) == (0, {1, 2})
    assert (main(["reset", store.root]), set(read_stored_pets(store))) == (0, set())
    assert (main(watch_args), set(read_stored_pets(store))) == (0, {1, 2})
    (raw / snapshot("empty")).touch()
    assert main(watch_args) == 1


def test_history_report_does_not_overwrite_existing_output(spark, raw, tmp_path):
    history_dir = str(tmp_path / "history")
    output_dir = str(tmp_path / "output")
    deliver(raw, OLDER)
    assert main(["history", str(raw), history_dir]) == 0
    assert (
        main(["history", str(raw), history_dir, "--snapshot", deliver(raw, MORNING)])
        == 0
    )
    command = [
        "report",
        "status_transitions",
        "--history",
        history_dir,
        "--output",
        output_dir,
    ]
    assert [main(command), main(command)] == [0, 1]
    assert collect_as_dict(
        spark.read.parquet(output_dir), "from_status", "to_status"
    ) == {"Pending": "Available"}


def test_report_error_names_missing_input(spark, raw, capsys):
    with pytest.raises(SystemExit):
        main(["report", "reconcile", "--raw", str(raw)])
    assert "reconcile needs --warehouse" in capsys.readouterr().err


def test_all_reports_accept_their_declared_inputs(spark, empty_dir):
    raw = read_raw_snapshots(spark, empty_dir)
    inputs = {
        "warehouse": open_folder(spark, empty_dir),
        "raw": raw,
        "raw_rows": raw.rows,
        "history": daily_history(raw.rows),
    }
    for name, report in REPORTS.items():
        assert report.build(*map(inputs.get, report.inputs)).columns, name
