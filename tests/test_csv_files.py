import random
from datetime import datetime, timezone

import pytest

from shelterlake.errors import DataError, MissingColumnsError
from shelterlake.schemas import FIELDS
from shelterlake.sources.csv_files import inspect_csv, scan_csv
from shelterlake.sources.csv_lines import read_numbered_lines
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.raw import (
    resolve_snapshot,
    read_snapshot,
    read_snapshots,
    write_snapshot,
)
from tests.brute_force import parse_csv
from tests.support import (
    to_multiset,
    collect_as_dict,
    make_raw_df,
    record,
    settings,
    snapshot,
    write_csv,
)

SNAPSHOT_TIMESTAMP = datetime(2025, 1, 10, 8, tzinfo=timezone.utc)


def generate_edge_case_records() -> list[dict]:
    """Generate records of random text that needs CSV quoting or resembles CSV syntax."""
    rng = random.Random(5)
    tokens = [*'a,"\\#é🐾 \t\n\r\x00', '""', "\r\n", "NA"]
    return [
        {
            name: "".join(rng.choices(tokens, k=rng.randint(0, 4))) or None
            for name in FIELDS
        }
        for _ in range(400)
    ]


def read_in_order(spark, path, strict=False) -> list[dict]:
    df = read_snapshot(spark, HadoopFileSystem(spark).entry(str(path)), strict)
    return [row.asDict() for row in df.orderBy("row_id").select(*FIELDS).collect()]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_preserves_special_characters(spark, raw, line_end):
    records = [record(1, adopted_date=None), *generate_edge_case_records()]
    path = write_csv(raw / "a.csv", records, line_end=line_end)
    assert read_in_order(spark, path) == records


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Shrink input splits and blocks so that many start inside a quoted field."""
    monkeypatch.setattr("shelterlake.sources.csv_lines.LINES_PER_BLOCK", 3)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        yield


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_across_split_boundaries(spark, raw, small_splits, line_end):
    multi_split_record = record(1, name="a,b\n\n" * 2000, adopted_date=None)
    records = [
        *generate_edge_case_records(),
        multi_split_record,
        record(2, adopted_date=None),
    ]
    path = write_csv(raw / "a.csv", records, ("two\nlines", *FIELDS[::-1]), line_end)
    assert read_in_order(spark, path) == records


def test_quotes_in_unquoted_fields_do_not_shift_record_boundaries(
    spark, raw, small_splits
):
    # Synthetic names, written unescaped. An inch mark opens no quoted field, so quote parity fails.
    names = random.Random(2).choices(
        ["Pip", '5" nail', '"a\nb"', '"\n"', '"x,""\n"",y"'], k=900
    )
    lines = [
        "",
        "\r",
        "",
        "",
        ",".join(FIELDS),
        *(f"{n},{name}" for n, name in enumerate(names)),
    ]
    path = raw / "copy +1 50%.csv"
    path.write_text("\n".join(lines), encoding="utf-8-sig", newline="")
    entry = HadoopFileSystem(spark).entry(str(path))

    rows = read_snapshot(spark, entry).orderBy("row_id").collect()
    assert [[row.pet_id, row.name] for row in rows] == parse_csv("\n".join(lines))[1]
    assert {(row.snapshot_file, row.age) for row in rows} == {(path.name, None)}
    assert (
        scan_csv(spark, [inspect_csv(HadoopFileSystem(spark), entry)]).records.count()
        == 900
    )
    with pytest.raises(DataError, match="2 fields"):
        read_snapshot(spark, entry, strict=True)


def test_rejects_hidden_file_instead_of_reading_it_as_empty(spark, raw):
    with pytest.raises(DataError, match="_a.csv"):
        read_in_order(spark, write_csv(raw / "_a.csv", [record(1)]))
    write_csv(raw / "_b.csv" / "part-0.csv", [record(1)])
    assert len(read_in_order(spark, raw / "_b.csv")) == 1


def test_write_snapshot_preserves_values_and_row_order(spark, raw):
    records = generate_edge_case_records()
    df = (
        make_raw_df(spark, records)
        .repartitionByRange(12, "row_id")
        .sortWithinPartitions("row_id")
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        path = write_snapshot(df, str(raw), SNAPSHOT_TIMESTAMP)
    assert [entry.name for entry in raw.iterdir()] == [snapshot("20250110_080000")]
    assert read_in_order(spark, path) == records
    with pytest.raises(FileExistsError):
        write_snapshot(df, str(raw), SNAPSHOT_TIMESTAMP)


def test_unquoted_file_is_partitioned_in_order_without_shuffle(spark, raw):
    records = [record(number, adopted_date=None) for number in range(600)]
    path = write_csv(raw / "a.csv", records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        raw_df = read_snapshot(spark, HadoopFileSystem(spark).entry(path))
        assert all(
            df.rdd.getNumPartitions() > 5
            for df in (read_numbered_lines(spark, [path]), raw_df)
        )
        assert (
            "Exchange hashpartitioning" not in raw_df._jdf.queryExecution().toString()
        )
        assert read_in_order(spark, path) == records


def test_rejects_file_with_unclosed_quote(spark, raw, small_splits):
    (raw / "a.csv").write_text(",".join(FIELDS) + '\n1,"Pip\n' + "2,Rex\n" * 2000)
    with pytest.raises(DataError, match="unclosed_quote"):
        read_in_order(spark, raw / "a.csv")


def test_rejects_mismatched_part_headers_and_cr_line_endings(spark, raw):
    write_csv(raw / "a.csv" / "part-0.csv", [record(1)], FIELDS[::-1])
    write_csv(raw / "a.csv" / "part-1.csv", [record(2)])
    with pytest.raises(DataError, match="mixed_headers"):
        read_in_order(spark, raw / "a.csv")
    with pytest.raises(DataError, match="unreadable"):
        read_in_order(spark, write_csv(raw / "b.csv", [record(1)], line_end="\r"))


def test_maps_columns_by_per_file_header_and_adds_source_file_name(spark, raw):
    row = record(1, adopted_date="2025-01-02")
    headers = {
        "plain.csv": FIELDS,
        "copy +1 [50%] {é}.csv": FIELDS[::-1],
        "extras.csv": ("Status", "", "a.b`c", *FIELDS, "two\nlines"),
        "lacking.csv": FIELDS[1:],
    }
    for name, header in headers.items():
        write_csv(raw / name, [row], header)
    duplicate_column_csv = f"{','.join(FIELDS)},name\n\n{','.join(row.values())},Other"
    (raw / "repeated.csv").write_text(duplicate_column_csv, encoding="utf-8-sig")
    (raw / "blank.csv").touch()

    snapshots = read_snapshots(spark, HadoopFileSystem(spark).entries(str(raw)))
    valid_files = {*headers, "repeated.csv"} - {"lacking.csv"}
    assert to_multiset(snapshots.rows.drop("row_id")) == to_multiset(
        (name, *row.values(), False) for name in valid_files
    )
    parsed_headers = collect_as_dict(snapshots.files, "snapshot_file", "header_names")
    assert (parsed_headers["lacking.csv"], parsed_headers["blank.csv"]) == (
        list(FIELDS[1:]),
        None,
    )
    with pytest.raises(MissingColumnsError, match="pet_id"):
        read_in_order(spark, raw / "lacking.csv")


def test_pads_or_truncates_ragged_records_unless_strict(spark, raw):
    (raw / "a.csv").write_text(f"{','.join(FIELDS)}\nshort,Pip\n{'x,' * 15}x\n")
    assert [row["snapshot_date"] for row in read_in_order(spark, raw / "a.csv")] == [
        None,
        "x",
    ]
    with pytest.raises(DataError, match="has a record of"):
        read_in_order(spark, raw / "a.csv", strict=True)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_flags_only_records_with_more_fields_than_header(spark, raw, line_end):
    rng, header = random.Random(4), [*FIELDS, "extra"]
    field_values = ["", "x" * 60, '"a,""b"', '"a\nb"']
    field_counts = rng.choices([2, 14, 15, 15, 16, 20], k=5000)
    records = [
        header,
        *(rng.choices(field_values, k=field_count) for field_count in field_counts),
    ]
    text = "".join(
        ",".join(fields) + line_end * rng.randint(1, 2) for fields in records
    )
    (raw / "a.csv").write_text(text, newline="")
    df = read_snapshot(spark, HadoopFileSystem(spark).entry(f"{raw}/a.csv"))
    assert [row.too_long for row in df.orderBy("row_id").collect()] == [
        n > 15 for n in field_counts
    ]


def test_resolve_snapshot_defaults_to_latest_by_name(spark, raw):
    with pytest.raises(FileNotFoundError):
        resolve_snapshot(spark, str(raw))
    for name in (snapshot("2"), snapshot("1"), snapshot("3") + ".tmp", "notes.txt"):
        (raw / name).touch()
    assert resolve_snapshot(spark, str(raw)).name == snapshot("2")
    assert resolve_snapshot(spark, str(raw), str(raw / "notes.txt")).name == "notes.txt"
    with pytest.raises(FileNotFoundError):
        resolve_snapshot(spark, str(raw), str(raw / "absent.csv"))
