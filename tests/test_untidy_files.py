"""Test jobs on realistic, inconsistently formatted input files. The corrupt files are synthetic."""

import bz2
import gzip
from datetime import date

import pytest

from shelterlake.cli import main
from shelterlake.errors import DataError
from shelterlake.jobs.backfill import backfill, load_snapshots
from shelterlake.jobs.history import HISTORY
from shelterlake.jobs.land import land_snapshot, land_snapshots, read_landed
from shelterlake.jobs.transform import transform_snapshots
from shelterlake.schemas import FIELDS
from tests.brute_force import parse_csv
from tests.support import (
    to_multiset,
    collect_as_dict,
    record,
    settings,
    snapshot,
    read_stored_pets,
    uid,
    write_csv,
)

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_csv_bytes(*pet_numbers: int, ends=None, **overrides) -> bytes:
    lines = [
        ",".join(FIELDS),
        *(",".join(record(n, **overrides).values()) for n in pet_numbers),
    ]
    return "".join(map("".join, zip(lines, ends or ["\n"] * len(lines)))).encode()


def write_files(folder, contents: dict[str, bytes]) -> list[str]:
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return [str(folder / name) for name in contents]


def test_mixed_line_endings_do_not_drop_rows(spark, raw, tmp_path, store):
    mixed_endings_csv = make_csv_bytes(
        1, 2, 3, 4, ends=["\r\n", "\r\n", "\n", "\n", "\n"]
    )
    blank_line_csv = make_csv_bytes(5, 6, 7, 8, ends=["\n", "\n", "\n\r\n", "\r\n", ""])
    paths = write_files(
        raw, {snapshot("1"): mixed_endings_csv, snapshot("2"): blank_line_csv}
    )
    backfill(str(raw), store)
    assert set(read_stored_pets(store)) == set(range(1, 9))
    report_df = transform_snapshots(spark, paths, str(tmp_path / "batches"))
    assert [row.n_animals for row in report_df.collect()] == [4, 4]
    land_snapshots(
        spark, list(zip(paths, (MONDAY, TUESDAY))), str(tmp_path / "landing")
    )
    landed_df = read_landed(spark, str(tmp_path / "landing"), ["snapshot_date"])
    assert to_multiset(landed_df) == to_multiset(
        [(MONDAY, "2025-01-10"), (TUESDAY, "2025-01-10")] * 4
    )


def test_unreadable_files_do_not_block_valid_files(spark, raw, tmp_path, store):
    colon_file = snapshot("2025-01-11T10:00")
    unclosed_quote_file = snapshot("open")
    invalid_files = {
        colon_file: make_csv_bytes(2),
        unclosed_quote_file: make_csv_bytes(3) + b'"' + make_csv_bytes(4),
        "_late.csv": make_csv_bytes(5),
    }
    paths = write_files(raw, invalid_files | {snapshot("1"): make_csv_bytes(1)})
    rejected = collect_as_dict(
        backfill(str(raw), store).refused, "snapshot_file", "outcome"
    )
    assert rejected == {colon_file: "unreadable", unclosed_quote_file: "unclosed_quote"}
    assert set(read_stored_pets(store)) == {1}
    report_df = transform_snapshots(spark, paths, str(tmp_path / "batches"))
    assert collect_as_dict(report_df, "snapshot_file", "n_animals") == dict.fromkeys(
        invalid_files
    ) | {snapshot("1"): 1}


def test_compressed_files_load_atomically(raw, store):
    large_csv = make_csv_bytes(*range(100, 9000))
    gzipped = gzip.compress(large_csv)
    bzipped = bz2.compress(large_csv, 1)
    valid_files = {
        "a.csv": make_csv_bytes(1),
        "b.csv.gz": gzip.compress(make_csv_bytes(2, name='"two\nlines"')),
    }
    valid_files["c.csv.bz2"] = bz2.compress(make_csv_bytes(3))
    corrupt_files = {
        "cut.csv.gz": gzipped[:-500],
        "cut.csv.bz2": bzipped[:-500],
        "plain.csv.gz": large_csv,
    }
    corrupt_files["no trailer.csv.gz"] = gzipped[:-8]
    for name, content in {
        "flipped.csv.gz": gzipped,
        "flipped.csv.bz2": bzipped,
    }.items():
        corrupt_files[name] = (
            content[:-200] + bytes([content[-200] ^ 1]) + content[-199:]
        )

    report = load_snapshots(write_files(raw, valid_files | corrupt_files), store)
    assert collect_as_dict(report.refused, "snapshot_file", "outcome") == dict.fromkeys(
        corrupt_files, "unreadable"
    )
    source_files = {
        number: pet.snapshot_file for number, pet in read_stored_pets(store).items()
    }
    assert source_files == dict(enumerate(valid_files, 1))
    assert {row.snapshot_file for row in store.current().ledger.collect()} == set(
        valid_files
    )


def test_landing_preserves_all_columns_and_row_order(spark, raw, tmp_path):
    rows = [[str(n), "a\nb" if n % 7 else "", '"', "NA"] for n in range(300)]
    csv_text = 'id,"x,y",,id\r\n' + "".join(
        f'{n},"{text}","""",NA\n' for n, text, _, _ in rows
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        land_snapshot(
            spark,
            *write_files(raw, {"a.csv": csv_text.encode()}),
            str(tmp_path / "out"),
            MONDAY,
        )
    parts = [
        parse_csv(path.read_text()) for path in sorted(tmp_path.glob("out/*/part-*"))
    ]
    assert len(parts) > 1 and all(
        header == ["id", "x,y", "", "id"] for header, _ in parts
    )
    assert [row for _, records in parts for row in records] == [
        [*row[:3], ""] for row in rows
    ]


def test_landing_and_history_reject_files_with_too_many_fields(
    spark, raw, tmp_path, store, capsys
):
    (malformed_path,) = write_files(
        raw, {"shifted.csv": make_csv_bytes(1, name="Rex, Jr")}
    )
    with pytest.raises(DataError, match="long_records"):
        land_snapshot(spark, malformed_path, str(tmp_path / "landing"))
    assert read_landed(spark, str(tmp_path / "landing")).isEmpty()

    write_csv(raw / "lacking.csv", [record(2)], ("pet_id", "snapshot_date"))
    (raw / "empty.csv").touch()
    assert main(["history", str(raw), store.root]) == 1
    assert (
        "empty.csv (no_header), shifted.csv (long_records)" in capsys.readouterr().err
    )
    assert collect_as_dict(store.current()[HISTORY], "pet_id", "name") == {uid(2): None}
