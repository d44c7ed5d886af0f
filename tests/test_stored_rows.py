import re

import pytest
from pyspark.sql import functions as F

from shelterlake.operators import stored_rows
from shelterlake.operators.merge import keep_last
from shelterlake.operators.stored_rows import keep_last_stored, with_row_positions
from shelterlake.sources.scratch import materialize
from tests.support import to_multiset


@pytest.fixture(scope="module")
def stored(spark):
    df = spark.range(140_000, numPartitions=2).selectExpr(
        "id",
        "nullif(id % 60000, 7) AS key",
        "hash(id) AS rank",
        "string(id) AS payload",
    )
    return materialize(df)


@pytest.mark.parametrize("most", [stored_rows.MAX_MARKED_ROWS, 10])
def test_keep_last_stored_matches_keep_last_with_and_without_bitmaps(
    stored, monkeypatch, most
):
    monkeypatch.setattr(stored_rows, "MAX_MARKED_ROWS", most)
    predicate = F.col("id") % 11 > 0
    deduped_df = keep_last_stored(
        with_row_positions(stored).filter(predicate), F.col("key"), ["rank", "id"]
    )
    assert to_multiset(deduped_df) == to_multiset(
        keep_last(stored.filter(predicate), ["key"], ["rank", "id"])
    )


def test_keep_last_stored_does_not_sort_or_shuffle_full_rows(stored, capsys):
    keep_last_stored(with_row_positions(stored), F.col("key"), ["id"]).explain()
    assert not re.search(r"\b(Exchange|Sort)\b", capsys.readouterr().out)
