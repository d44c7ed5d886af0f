"""Tests for which rows a retraction reads and cleans. The dirty records are synthetic."""

from pathlib import Path

import pytest

from shelterlake.errors import DataError
from shelterlake.jobs.backfill import backfill
from shelterlake.jobs.retract import retract_snapshot
from shelterlake.operators.cleaning import parse_and_flag
from tests.support import record, snapshot, read_stored_pets, uid, write_csv


def test_retraction_validates_all_rows_but_cleans_only_affected_pets(
    raw, store, monkeypatch
):
    earlier_rows = [
        record(1, pet_id=f"\xa0{uid(1).upper()} ", name="Old"),
        *map(record, range(2, 30)),
    ]
    path = Path(write_csv(raw / snapshot("1"), earlier_rows))
    write_csv(raw / snapshot("2"), [record(1), record(30)])
    backfill(str(raw), store)

    path.write_text(path.read_text() + "x," * 14 + "x\n")
    with pytest.raises(DataError, match=path.name):
        retract_snapshot(store, str(raw), snapshot("2"))

    write_csv(path, earlier_rows)
    cleaned_row_counts = []

    def parse_and_flag_spy(df):
        cleaned_row_counts.append(df.count())
        return parse_and_flag(df)

    monkeypatch.setattr("shelterlake.jobs.retract.parse_and_flag", parse_and_flag_spy)
    assert retract_snapshot(store, str(raw), snapshot("2"))
    pets = read_stored_pets(store)
    assert (cleaned_row_counts, set(pets), pets[1].name) == (
        [1],
        set(range(1, 30)),
        "Old",
    )
