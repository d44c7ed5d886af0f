from datetime import date

from pyspark.sql import functions as F

from shelterlake.functions.csv_text import split_fields
from shelterlake.jobs.land import land_snapshot
from tests.support import record, write_csv


def test_landing_splits_each_record_once(spark, raw, tmp_path, monkeypatch):
    split_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def increment_split_count(text):
        split_count.add(1)
        return text

    def split_fields_spy(text):
        return F.transform(F.array(increment_split_count(text)), split_fields)[0]

    monkeypatch.setattr("shelterlake.sources.csv_files.split_fields", split_fields_spy)
    source_path = write_csv(raw / "a.csv", map(record, range(50)))
    land_snapshot(spark, source_path, str(tmp_path / "landing"), date(2025, 1, 6))
    assert split_count.value == 50
