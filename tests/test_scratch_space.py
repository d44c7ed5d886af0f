"""Tests for the intermediate data written and shuffled during a load."""

import pyarrow.parquet as pq

from shelterlake.jobs.backfill import backfill, write_cleaned
from shelterlake.sources import scratch
from shelterlake.sources.csv_lines import read_numbered_lines, find_multiline_blocks
from tests.support import record, snapshot, write_csv


def test_scratch_copies_of_input_use_zstd_compression(
    raw, tmp_path, store, monkeypatch
):
    codecs = set()

    def write_cleaned_spy(*args):
        for path in tmp_path.glob("scratch/**/*.parquet"):
            footer = pq.read_metadata(path)
            if footer.num_rows and {"line", "pet_id"} & set(footer.schema.names):
                codecs.add(footer.row_group(0).column(0).compression)
        return write_cleaned(*args)

    monkeypatch.setattr("shelterlake.jobs.backfill.write_cleaned", write_cleaned_spy)
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: f"{tmp_path}/scratch")
    write_csv(raw / snapshot("1"), [record(1)])
    backfill(str(raw), store)
    assert codecs == {"ZSTD"}


def test_find_multiline_blocks_does_not_rescan_source_csv(spark, raw):
    path = write_csv(raw / "a.csv", [record(1, name="two\nlines")])
    blocks_df = find_multiline_blocks(read_numbered_lines(spark, [path]))
    assert not any(name.endswith("a.csv") for name in blocks_df.inputFiles())
    assert [row.edges for row in blocks_df.collect()] == [[1, 2]]
