import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelterlake.errors import MissingColumnsError
from shelterlake.operators.cleaning import clean_snapshot, parse_and_flag
from shelterlake.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from shelterlake.operators.constraints import check_not_null, require_columns
from shelterlake.operators.date_formats import parse_dates_with_inferred_formats
from shelterlake.operators.dimensions import normalize_snapshot, with_labels
from shelterlake.operators.merge import insert_if_absent, upsert
from shelterlake.plans.cleaning import parse_dates_by_guessed_format
from shelterlake.plans.inputs import raw_rows
from shelterlake.schemas import FIELDS, LEDGER
from shelterlake.session import create_local_dataframe
from tests import brute_force
from tests.support import to_multiset, collect_as_dict, make_raw_df, read_table, record


def test_cleaning_matches_reference_implementation(spark, data_dir):
    expected = [
        brute_force.clean(row).values() for row in read_table(data_dir, "raw_animals")
    ]
    assert to_multiset(
        clean_snapshot(raw_rows(spark, data_dir)).select(*FIELDS)
    ) == to_multiset(expected)


def test_bad_age_flags_only_fractional_or_out_of_range_numbers(spark):
    expected_flags = {
        "3.5": True,
        " 1e30 ": True,
        "2147483648": True,
        "-2147483648": False,
        "two": False,
    }
    raw_df = make_raw_df(
        spark, [record(1, age=age, name=age) for age in expected_flags]
    )
    assert collect_as_dict(parse_and_flag(raw_df), "name", "bad_age") == expected_flags


def test_normalization_is_lossless(spark, odd_dir):
    cleaned_df = clean_snapshot(raw_rows(spark, odd_dir))
    denormalized_df = with_labels(normalize_snapshot(cleaned_df.repartition(5)))
    assert to_multiset(denormalized_df) == to_multiset(
        cleaned_df.select(*FIELDS, "snapshot_file")
    )


def test_require_columns_reports_all_missing_columns():
    with pytest.raises(MissingColumnsError, match="breed, city"):
        require_columns(
            ["Breed", "state", "extra"], ["breed", "city", "state"], "a file"
        )


def test_not_null_check_covers_each_required_column(spark):
    ledger_df = create_local_dataframe(
        spark, [("a", date(2025, 1, 1), None)], LEDGER.ddl
    )
    expected = [("snapshot_date", 1, 0, True), ("loaded_at", 1, 1, False)]
    assert to_multiset(check_not_null(ledger_df, LEDGER)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (upsert, [(1, 1, None, "kept"), (1, 2, "old", "kept"), (2, 1, "second", None)]),
        (
            insert_if_absent,
            [(1, 1, "old", "kept"), (1, 2, "old", "kept"), (2, 1, "first", None)],
        ),
    ],
)
def test_merges_column_subset_on_composite_key(spark, merge, expected):
    target_rows = [(1, 1, "old", "kept"), (1, 2, "old", "kept")]
    target_df = create_local_dataframe(
        spark, target_rows, "j int, k int, sent string, unsent string"
    )
    source_rows = [(1, 1, None, 1), (2, 1, "second", 3), (2, 1, "first", 2)]
    source_df = create_local_dataframe(
        spark, source_rows, "j int, k int, sent string, position int"
    )
    merged_df = merge(target_df, source_df, ["j", "k"], ["position"])
    assert to_multiset(merged_df) == to_multiset(expected)
    assert to_multiset(
        merge(merged_df, source_df, ["j", "k"], ["position"])
    ) == to_multiset(expected)
    assert to_multiset(
        merge(target_df, source_df.limit(0), ["j", "k"], ["position"])
    ) == to_multiset(target_rows)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(220)
    ]
    edges += [(9000, 9000), (1, 0)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )

    components_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert {tuple(row[1]) for row in members} == {
        tuple(sorted(nodes)) for nodes in component_by_node.values()
    }


def test_shared_key_edges_link_each_node_to_smallest_id(spark):
    nodes_df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id < 600 THEN 'same' END AS key"
    )
    assert to_multiset(build_edges_by_shared_key(nodes_df, "id", "key")) == to_multiset(
        (n, 0) for n in range(1, 600)
    )


def test_date_format_is_inferred_per_file_from_first_valid_date(spark):
    march_4 = date(2025, 3, 4)
    cases_by_file = {
        "iso": [
            ("2025-03-04T09:30", march_4),
            (" 2025-3-4 ", march_4),
            ("03/04/2025", None),
        ],
        "month first": [
            ("03/04/2025 00:00", march_4),
            ("17/03/2025", None),
            ("2025-03-04", None),
        ],
        "day first": [("17.03.2025", date(2025, 3, 17)), ("04.03.2025", march_4)],
        "words": [
            ("March 4, 2025", march_4),
            ("mar 04, 2025", march_4),
            ("Smarch 4, 2025", None),
        ],
        "whole words": [("May 4, 2025", date(2025, 5, 4)), ("March 4, 2025", march_4)],
        "not months": [
            ("Junk 4, 2025", None),
            ("Mar 4, 2025", march_4),
            ("Mayhem 4, 2025", None),
        ],
        "short year": [("4-Mar-25", march_4), ("31-Feb-25", None)],
        "pivot": [("4-Mar-69", date(1969, 3, 4)), ("4-Mar-68", date(2068, 3, 4))],
        "compact": [("20250304", march_4), ("2025034", None)],
        "junk first": [
            ("NA", None),
            (None, None),
            ("2025-02-30", None),
            ("2025/03/04", march_4),
        ],
        "no dates": [
            ("one two six", None),
            ("2025 2025 2025", None),
            ("0000-01-01", None),
        ],
    }
    cases = [
        (name, text, expected)
        for name, values in cases_by_file.items()
        for text, expected in values
    ]
    rows = [record(1, snapshot_file=name, date_arrived=text) for name, text, _ in cases]
    parsed = (
        parse_dates_with_inferred_formats(make_raw_df(spark, rows).repartition(3))
        .orderBy("row_id")
        .collect()
    )
    assert [row.date_arrived for row in parsed] == [
        expected for _, _, expected in cases
    ]
    assert {row.snapshot_date for row in parsed} == {date(2025, 1, 10)}
    assert {row.adopted_date_format for row in parsed} == {None}


def test_inferred_and_declared_formats_agree_on_sample_snapshot_dates(
    spark, sample_root
):
    sample_dir = str(sample_root / "sf0.01")
    inferred_dates = collect_as_dict(
        parse_dates_by_guessed_format(spark, sample_dir), "row_id", "snapshot_date"
    )
    assert inferred_dates == collect_as_dict(
        clean_snapshot(raw_rows(spark, sample_dir)), "row_id", "snapshot_date"
    )
