"""Test CSV upload processing against Python's CSV reader and a sequential reference load."""

import os
from itertools import product

from shelterlake.functions.text import MISSING_MARKERS
from shelterlake.jobs.backfill import load_uploads
from shelterlake.jobs.land import archive_uploads, read_archive
from shelterlake.plans.cleaning import check_csv_structure, read_snapshot_csv
from shelterlake.plans.common_sql import STORED_ANIMALS
from shelterlake.plans.loads import archive_csv_uploads, load_csv_uploads
from shelterlake.plans.steps import upload_outcomes
from shelterlake.schemas import FIELDS
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.raw import read_snapshots
from shelterlake.sources.uploads import read_upload_folder
from tests.brute_force import map_cells_to_fields, validate_upload, parse_csv
from tests.odd_tables import BYTE_ORDER_MARK
from tests.support import (
    to_multiset,
    collect_as_dict,
    read_table,
    record,
    run_sql,
    read_stored_pets,
    write_csv,
)


def texts(data_dir: str) -> list[tuple[str, str]]:
    uploads = read_table(data_dir, "snapshot_uploads")
    return sorted((row["snapshot_file"], row["csv_text"]) for row in uploads)


def test_parsed_records_match_python_csv_reader(spark, data_dir):
    expected = []
    for name, text in texts(data_dir):
        header, records = parse_csv(text)
        for row_number, cells in enumerate(
            records if set(FIELDS) <= set(header) else [], start=1
        ):
            values = map_cells_to_fields(header, cells).values()
            expected.append(
                (
                    name,
                    row_number,
                    *(None if v in MISSING_MARKERS else v for v in values),
                )
            )
    assert to_multiset(read_snapshot_csv(spark, data_dir)) == to_multiset(expected)


def test_file_readers_handle_bom_blank_lines_and_line_endings_consistently(spark, raw):
    cells = list(record(1, adopted_date="2025-01-02", snapshot_date="last").values())
    variants = product(
        ["", BYTE_ORDER_MARK], [0, 2], ["\n", "\r\n"], ["\n", "\r\n"], ["", '"']
    )
    expected = []
    for index, (bom, blank_lines, header_eol, row_eol, quote) in enumerate(variants):
        header, row = (
            ",".join(quote + text + quote for text in line) for line in (FIELDS, cells)
        )
        text = (
            bom
            + header_eol * blank_lines
            + header
            + header_eol
            + (row + row_eol * 2) * 2
            + row
        )
        (raw / f"{index}.csv").write_text(text, encoding="utf-8", newline="")
        expected += [(f"{index}.csv", *cells, False)] * 3
    snapshots = read_snapshots(spark, HadoopFileSystem(spark).entries(str(raw)))
    assert to_multiset(snapshots.rows.drop("row_id")) == to_multiset(expected)


def test_structure_check_matches_python_csv_reader(spark, data_dir):
    expected = []
    for name, text in texts(data_dir):
        header, records = parse_csv(text)
        missing = ",".join(field for field in FIELDS if field not in header)
        extra = ",".join(field for field in header if field not in FIELDS)
        num_short = sum(len(cells) < len(header) for cells in records)
        num_long = sum(len(cells) > len(header) for cells in records)
        expected.append(
            (
                name,
                missing,
                extra,
                len(records),
                num_short,
                num_long,
                not (missing or num_long),
            )
        )
    assert to_multiset(check_csv_structure(spark, data_dir)) == to_multiset(expected)


def test_bulk_load_matches_sequential_load(spark, data_dir):
    pets = {row[0]: row for row in run_sql(f"FROM {STORED_ANIMALS}", data_dir)[1]}
    loaded_files = {
        row["snapshot_file"] for row in read_table(data_dir, "loaded_snapshots")
    }
    outcomes = {}
    for name, text in texts(data_dir):
        outcomes[name], rows = (
            ("skipped", []) if name in loaded_files else validate_upload(text)
        )
        for row in rows if outcomes[name] == "loadable" else []:
            row["pet_id"] = row["pet_id"].lower()
            pets[row["pet_id"]] = (*row.values(), name)
    assert (
        collect_as_dict(upload_outcomes(spark, data_dir), "snapshot_file", "outcome")
        == outcomes
    )
    assert to_multiset(load_csv_uploads(spark, data_dir)) == to_multiset(pets.values())


def test_upload_folder_loads_valid_files_and_rejects_invalid_files(spark, raw, store):
    write_csv(raw / "from Ayr+Bray.csv", [record(1, name="Zoë")], FIELDS[::-1], "\r\n")
    write_csv(raw / "partial.csv", [record(2)], FIELDS[1:])
    (raw / "stray.csv").write_text('a,b\n5" nail,"never closed\n')
    report = load_uploads(read_upload_folder(spark, str(raw)), store)
    assert set(collect_as_dict(report.refused, "snapshot_file", "outcome")) == {
        "partial.csv",
        "stray.csv",
    }
    assert [(p.name, p.snapshot_file) for p in read_stored_pets(store).values()] == [
        ("Zoë", "from Ayr+Bray.csv")
    ]


def test_archive_contains_all_fields_of_well_formed_uploads(spark, data_dir):
    expected = []
    for upload in read_table(data_dir, "snapshot_uploads"):
        header, records = parse_csv(upload["csv_text"])
        file_key = upload["arrived_at"].date(), upload["snapshot_file"]
        if all(len(cells) <= len(header) for cells in records):
            for (row_number, cells), (col_index, name) in product(
                enumerate(records, 1), enumerate(header)
            ):
                value = "".join(cells[col_index : col_index + 1])
                value = None if value in MISSING_MARKERS else value
                expected.append((*file_key, row_number, col_index + 1, name, value))
    assert to_multiset(archive_csv_uploads(spark, data_dir)) == to_multiset(expected)


def test_archive_overwrites_only_reuploaded_file_and_reports_rejections(
    spark, tmp_path
):
    def archive_batch(batch_name: str, contents: dict) -> dict:
        (tmp_path / batch_name).mkdir()
        for name, text in contents.items():
            (tmp_path / batch_name / name).write_text(text)
            os.utime(tmp_path / batch_name / name, (1, 1))
        uploads_df = read_upload_folder(spark, str(tmp_path / batch_name))
        return collect_as_dict(
            archive_uploads(uploads_df, f"{tmp_path}/archive"),
            "snapshot_file",
            "outcome",
        )

    outcomes = archive_batch(
        "first", {"a=1 %.csv": "x\nold", "b": "y\nNA", "empty": "", "long": "x\n1,2"}
    )
    assert (outcomes["b"], outcomes["empty"], outcomes["long"]) == (
        "archived",
        "no_header",
        "long_records",
    )
    archive_batch("second", {"a=1 %.csv": "x\nnew"})
    archive_df = read_archive(spark, str(tmp_path / "archive")).select(
        "snapshot_file", "field_value"
    )
    assert to_multiset(archive_df) == to_multiset([("a=1 %.csv", "new"), ("b", None)])
