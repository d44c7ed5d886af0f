"""Each report on a few made-up rows whose result was worked out by hand."""

from datetime import date, datetime, timedelta, timezone

import pytest

from shelterlake.plans import analytics, checks, cleaning, history
from shelterlake.schemas import FIELDS
from tests.support import to_multiset, record, snapshot, uid, write_tables

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
NORTH = ("North", "Ayr", "AA")
SOUTH = ("South", "Ayr", "AA")
WEST = ("West", "Ayr", "AA")
SHELTER_WITHOUT_LOCATION = ("North", None, None)
A, B, C = map(snapshot, "abc")


def make_shelter_rows(**places: tuple) -> list[dict]:
    columns = ("shelter_id", "shelter_name", "city", "state")
    return [dict(zip(columns, (key, *place))) for key, place in places.items()]


# Dog and North are each stored under two ids.
DIMENSIONS = {
    "pet_types": [
        {"type_id": key, "type": key[:3].title()} for key in ("dog", "dog2", "cat")
    ],
    "breeds": [
        {"breed_id": key, "breed": key.upper(), "type_id": "dog2"} for key in "wxyz"
    ],
    "shelters": make_shelter_rows(
        n=NORTH, n2=NORTH, s=SOUTH, none=SHELTER_WITHOUT_LOCATION
    ),
}


def date_from_day_offset(day: int | None) -> date | None:
    """A day counted from the end of 2024, so that 32 is the first of February."""
    return None if day is None else date(2024, 12, 31) + timedelta(day)


def make_snapshot_record(pet: int, day: int, **values) -> dict:
    return record(pet, snapshot_date=str(date_from_day_offset(day)), **values)


def raw(*rows: dict) -> dict:
    return {
        "raw_animals": [
            {"row_id": n, "snapshot_file": A} | row for n, row in enumerate(rows)
        ]
    }


def pet(number: int, arrived=1, adopted=None, day=20, **values) -> dict:
    dates = dict(
        date_arrived=date_from_day_offset(arrived),
        adopted_date=date_from_day_offset(adopted),
        snapshot_date=date_from_day_offset(day),
    )
    ids = dict(pet_id=uid(number), type_id="dog", breed_id="w", shelter_id="n")
    return ids | dates | {"status": "Available", "snapshot_file": "old"} | values


def arrivals(*names: str) -> list[dict]:
    return [
        dict(snapshot_file=name, arrived_at=NOON + timedelta(n), header_names=FIELDS)
        for n, name in enumerate(names)
    ]


def ledger(*names: str) -> list[dict]:
    return [
        dict(snapshot_file=name, snapshot_date=date_from_day_offset(1), loaded_at=NOON)
        for name in names
    ]


@pytest.fixture
def gives(spark, tmp_path):
    def check(query, tables: dict, expected: list[tuple], where: str = "true") -> None:
        folder = tmp_path / query.__name__
        folder.mkdir()
        found = query(spark, write_tables(folder, **DIMENSIONS | tables))
        assert to_multiset(found.filter(where)) == to_multiset(expected)

    return check


def test_differences_between_the_last_two_dates(gives):
    rows = [
        make_snapshot_record(1, 1),
        make_snapshot_record(2, 2),
        make_snapshot_record(3, 9, status=None),
        make_snapshot_record(4, 2, city=None),
    ]
    rows += [
        make_snapshot_record(4, 9, city="NA"),
        make_snapshot_record(5, 2),
        make_snapshot_record(5, 9),
        make_snapshot_record(5, 9, state=None, name="Rex"),
    ]
    expected = [
        (uid(2), "removed", None, "Available", None),
        (uid(3), "added", None, None, None),
        (uid(5), "changed", "name,state", "Available", "Available"),
    ]
    gives(history.diff_latest_snapshots, raw(*rows), expected)


def test_periods_and_transitions_over_gaps_and_null_statuses(gives):
    statuses = {1: "Available", 5: "Available", 6: None, 7: None, 9: "Available"}
    rows = raw(
        *(
            make_snapshot_record(1, day, status=status)
            for day, status in statuses.items()
        ),
        make_snapshot_record(2, 3),
    )
    periods = [
        (
            uid(1),
            date_from_day_offset(1),
            date_from_day_offset(6),
            date_from_day_offset(5),
            "Available",
            *NORTH,
            2,
        ),
        (
            uid(1),
            date_from_day_offset(6),
            date_from_day_offset(9),
            date_from_day_offset(7),
            None,
            *NORTH,
            2,
        ),
        (
            uid(1),
            date_from_day_offset(9),
            None,
            date_from_day_offset(9),
            "Available",
            *NORTH,
            1,
        ),
        (
            uid(2),
            date_from_day_offset(3),
            None,
            date_from_day_offset(3),
            "Available",
            *NORTH,
            1,
        ),
    ]
    gives(history.pet_status_periods, rows, periods)
    both = ("Available", None)
    gives(
        history.status_transitions,
        rows,
        [("Dog", a, b, 1, 1, 0.5) for a in both for b in both],
    )


def test_census_counts_a_pet_once_a_day(gives):
    rows = [
        make_snapshot_record(1, 1),
        make_snapshot_record(1, 1, status="pending"),
        make_snapshot_record(2, 1, status=None),
    ]
    rows += [
        make_snapshot_record(1, 8, status="adopted"),
        make_snapshot_record(2, 4, city=None, state=None),
    ]
    expected = [
        (date_from_day_offset(1), *NORTH, 2, 0, 1, 0, 1, None),
        (date_from_day_offset(8), *NORTH, 1, 0, 0, 1, 0, -1),
        (date_from_day_offset(4), *SHELTER_WITHOUT_LOCATION, 1, 1, 0, 0, 0, None),
    ]
    gives(history.shelter_census_by_day, raw(*rows), expected)


def test_returns_pass_over_rows_without_status(gives):
    rows = [
        make_snapshot_record(1, 2, status="Adopted"),
        make_snapshot_record(1, 3, status=" "),
        make_snapshot_record(1, 6, shelter_name="West"),
    ]
    rows += [
        make_snapshot_record(1, 7, adopted_date="2025-01-10"),
        make_snapshot_record(1, 8, status="Pending"),
        make_snapshot_record(2, 9),
    ]
    expected = [
        (
            uid(1),
            date_from_day_offset(6),
            "Available",
            date_from_day_offset(2),
            *NORTH,
            4,
        ),
        (
            uid(1),
            date_from_day_offset(8),
            "Pending",
            date_from_day_offset(10),
            *NORTH,
            -2,
        ),
    ]
    gives(history.returned_pets, raw(*rows), expected)


def test_transfers_and_their_networks(gives):
    route = ["West", None, "South", "West", "South"]
    rows = [
        make_snapshot_record(1, day, shelter_name=name)
        for day, name in enumerate(route, 1)
    ]
    rows += [
        make_snapshot_record(2, 1, shelter_name="South"),
        make_snapshot_record(2, 2, city=None),
        make_snapshot_record(2, 3),
    ]
    rows = raw(*rows, make_snapshot_record(3, 1, shelter_name="Alone"))
    transfers = [
        (*WEST, *SOUTH, 2, 1, date_from_day_offset(3), date_from_day_offset(5)),
        (*SOUTH, *WEST, 1, 1, date_from_day_offset(4), date_from_day_offset(4)),
        (*SOUTH, *NORTH, 1, 1, date_from_day_offset(3), date_from_day_offset(3)),
    ]
    gives(history.shelter_transfers, rows, transfers)
    network = [(*NORTH, *NORTH, 3, 1), (*SOUTH, *NORTH, 3, 2), (*WEST, *NORTH, 3, 1)]
    gives(history.shelter_transfer_networks, rows, network)


def test_month_ends_carry_unlisted_pets_forward(gives):
    rows = [
        make_snapshot_record(1, 5, status="Pending"),
        make_snapshot_record(1, 31),
        make_snapshot_record(2, 31),
        make_snapshot_record(2, 60, status=None),
    ]
    expected = [
        (date_from_day_offset(31), "Dog", "Available", 2, 2),
        (date(2025, 3, 31), "Dog", "Available", 1, 0),
        (date(2025, 3, 31), "Dog", None, 1, 1),
    ]
    gives(history.animals_as_of_month_end, raw(*rows), expected)


def test_registrations_link_through_a_renaming_but_not_through_null_names(gives):
    rows = [
        make_snapshot_record(3, 1),
        make_snapshot_record(2, 1),
        make_snapshot_record(2, 2, name="Rex", city=None),
    ]
    rows += [
        make_snapshot_record(1, 3, name="Rex", city=None),
        make_snapshot_record(4, 1, name=None),
        make_snapshot_record(5, 1, name=None),
    ]
    expected = [(uid(n), uid(1), 3) for n in (1, 2, 3)] + [
        (uid(n), uid(n), 1) for n in (4, 5)
    ]
    gives(history.link_reregistered_pets, raw(*rows), expected)


def test_spellings_link_in_chains_within_one_city(gives):
    near = ("NORT", "ayr", "aa")
    far = ("Nor", "Ayr", "AA")
    shelters = make_shelter_rows(
        a=NORTH, b=NORTH, c=near, d=far, e=SHELTER_WITHOUT_LOCATION, f=SOUTH
    )
    animals = [pet(n, shelter_id=key) for n, key in enumerate("abdd")]
    expected = [(*NORTH, 2, 3, "Nor"), (*near, 0, 3, "Nor"), (*far, 2, 3, "Nor")]
    expected += [(*SHELTER_WITHOUT_LOCATION, 0, 1, "North"), (*SOUTH, 0, 1, "South")]
    gives(
        analytics.merge_shelter_spellings,
        dict(shelters=shelters, animals=animals),
        expected,
    )


def test_adoption_rates_keep_null_places_apart_from_totals(gives):
    animals = [pet(1, adopted=3), pet(2, shelter_id="n2"), pet(3, shelter_id="none")]
    animals += [pet(4, day=19), pet(5, shelter_id="unknown")]
    expected = [
        ("shelter", "AA", "Ayr", "North", 2, 1, 0.5),
        ("city", "AA", "Ayr", None, 2, 1, 0.5),
        ("state", "AA", None, None, 2, 1, 0.5),
        ("shelter", None, None, "North", 1, 0, 0.0),
        ("city", None, None, None, 1, 0, 0.0),
        ("state", None, None, None, 1, 0, 0.0),
        ("total", None, None, None, 3, 1, 1 / 3),
    ]
    gives(analytics.adoption_rate_rollup, {"animals": animals}, expected)


def test_stay_lengths_and_the_adoption_curve(gives):
    animals = [pet(1, 5, 5), pet(2, 5, 7, type_id="dog2"), pet(3, 5, 4), pet(4, 18, 30)]
    animals += [pet(5, 10, 20), pet(6, None, 3), pet(7, 1, 2, type_id=None)]
    lengths = [("Dog", "W", 4, 6, 6, 11.4, 12)]
    gives(analytics.length_of_stay_by_breed, {"animals": animals}, lengths)
    curve = [
        ("Dog", 0, 4, 1, 0, 0.75),
        ("Dog", 2, 3, 1, 1, 0.5),
        ("Dog", 10, 1, 1, 0, 0.0),
    ]
    gives(analytics.time_to_adoption_curve, {"animals": animals}, curve)


def test_occupancy_includes_the_snapshot_day_but_not_the_adoption_day(gives):
    animals = [
        pet(1, 1, None, 10),
        pet(2, 10, 12, 14, shelter_id="n2"),
        pet(3, 14, None, 14),
    ]
    animals += [
        pet(4, 11, 11, 14),
        pet(5, None, None, 14),
        pet(6, 1, None, 14, shelter_id=None),
    ]
    expected = [
        (*NORTH, date_from_day_offset(10), 2, 1),
        (*NORTH, date_from_day_offset(11), 1, 0),
        (*NORTH, date_from_day_offset(14), 1, 1),
    ]
    gives(analytics.shelter_occupancy_by_day, {"animals": animals}, expected)


def test_weeks_run_from_monday_to_sunday(gives):
    animals = [
        pet(1, 6, 13),
        pet(2, 12, shelter_id="s"),
        pet(3, None, 5, shelter_id="unknown"),
    ]
    animals += [pet(4, 6, shelter_id="none")]
    expected = [
        ("AA", date_from_day_offset(6), 2, 0, 2),
        ("AA", date_from_day_offset(13), 0, 1, 1),
    ]
    expected += [
        (None, date_from_day_offset(-1), 0, 1, -1),
        (None, date_from_day_offset(6), 1, 0, 0),
    ]
    gives(analytics.weekly_arrivals_and_adoptions, {"animals": animals}, expected)


def test_top_breeds_break_ties_by_type_and_breed(gives):
    animals = [pet(n, breed_id=key) for n, key in enumerate("zyx")] + [
        pet(3, breed_id=None)
    ]
    animals += [
        pet(4, breed_id="z", type_id="dog2", shelter_id="n2"),
        pet(5, type_id="cat"),
    ]
    places = [(1, "Dog", "Z", 2, 0.4), (2, "Cat", "W", 1, 0.2), (3, "Dog", "X", 1, 0.2)]
    gives(
        analytics.top_breeds_per_shelter,
        {"animals": animals},
        [(*NORTH, *p) for p in places],
    )


def test_the_ten_longest_waiting(gives):
    animals = [pet(n, 20) for n in range(11)] + [
        pet(20, 2, status="AVAILABLE", shelter_id=None)
    ]
    animals += [pet(21, status=" available"), pet(22, 1, 2), pet(23, 21, type_id="cat")]
    expected = [("Dog", n + 2, uid(n), None, "North", 0) for n in range(9)]
    expected += [("Dog", 1, uid(20), None, None, 18)]
    gives(analytics.longest_waiting_animals, {"animals": animals}, expected)


def test_key_checks(gives):
    facts = [
        pet(1),
        pet(1, pet_id=uid(1).upper()),
        pet(1, name="Other"),
        pet(2, pet_id=None),
    ]
    facts += [pet(1, batch_id=2, type_id="new", breed_id=None)]
    facts += [pet(3, type_id="new", shelter_id="N")]
    tables = {
        "curated_animals": [
            {"batch_id": 1, "row_id": n} | row for n, row in enumerate(facts)
        ],
        "curated_pet_types": [dict(batch_id=1, type_id="new", type="")],
        "curated_breeds": [dict(batch_id=3, breed_id="v", breed=None, type_id="new")],
    }
    gives(checks.check_primary_keys, tables, [(1, uid(1), 3, 2, 2), (1, None, 1, 1, 3)])
    nulls = [
        (1, "curated_animals", "pet_id", 5, 1, False),
        (2, "curated_animals", "pet_id", 1, 0, True),
        (1, "curated_pet_types", "type", 1, 0, True),
        (3, "curated_breeds", "breed", 1, 1, False),
    ]
    gives(checks.check_not_null, tables, nulls)
    orphans = [(1, "animals.shelter_id", "N", 1), (2, "animals.type_id", "new", 1)]
    gives(
        checks.check_foreign_keys, tables, [*orphans, (3, "breeds.type_id", "new", 1)]
    )


def test_column_types_at_their_limits(gives):
    facts = [
        dict(pet_id=uid(1).upper(), age=-(2**31)),
        dict(type_id=f"{uid(1)}\n", age=2**31),
    ]
    tables = {
        "curated_animals": [
            dict(row, batch_id=1, row_id=n) for n, row in enumerate(facts)
        ]
    }
    expected = [(1, "type_id", 1, f"{uid(1)}\n"), (1, "age", 1, "2147483648")]
    gives(checks.check_column_types, tables, expected)


def test_implausible_and_delisted_animals(gives):
    animals = [
        pet(1, 20, 20, status="ADOPTED", age=0),
        pet(2, 5, 4, status=None, age=-1),
    ]
    animals += [pet(3, 21, status="adopted"), pet(4, None, day=17, shelter_id="n2")]
    animals += [pet(5, day=3, shelter_id="s")]
    broken = {2: "date_without_status adopted_before_arrival negative_age"}
    broken[3] = "status_without_date arrival_after_snapshot"
    expected = [
        (uid(n), rule, "old") for n, rules in broken.items() for rule in rules.split()
    ]
    gives(checks.implausible_animals, {"animals": animals}, expected)
    delisted = [(uid(4), "Available", *NORTH, date_from_day_offset(17), 3)]
    gives(checks.delisted_animals, {"animals": animals}, delisted)


def test_reconciling_and_the_two_meanings_of_latest(gives):
    animals = [pet(1), pet(2, day=None), pet(3, snapshot_file=B, shelter_id="unknown")]
    animals += [pet(4, day=19, snapshot_file=None)]
    tables = raw(
        make_snapshot_record(1, 1),
        make_snapshot_record(1, 1),
        make_snapshot_record(1, 1, snapshot_file=C),
    ) | {"animals": animals}
    tables |= {
        "raw_files": arrivals(A, B, "notes"),
        "loaded_snapshots": ledger("old", "ancient"),
    }
    findings = [
        ("old", False, True, 0, 2, "loaded"),
        ("ancient", False, True, 0, 0, "superseded"),
        (A, True, False, 2, 0, "waiting"),
        (B, True, False, 0, 1, "unrecorded"),
        (C, False, False, 1, 0, "ignored"),
        ("notes", True, False, 0, 0, "ignored"),
    ]
    gives(checks.reconcile_ledger, tables, findings)
    gives(
        checks.latest_definitions_compared,
        tables,
        [("North", 1, 0, 1), (None, 0, 1, 0)],
    )


def test_stale_overwrites_go_by_arrival_and_change_counts_by_name(gives):
    rows = [
        make_snapshot_record(1, 10),
        make_snapshot_record(1, 10, status="Pending"),
        make_snapshot_record(2, 10),
    ]
    rows += [make_snapshot_record(number, 20, snapshot_file=B) for number in (1, 3)]
    rows += [make_snapshot_record(1, 2, snapshot_file=C, age="0.5")]
    tables = raw(*rows) | {
        "raw_files": arrivals(B, A, C),
        "animals": [pet(1), pet(2, day=None)],
    }
    stale = [
        (
            uid(1),
            A,
            date_from_day_offset(10),
            "Pending",
            B,
            date_from_day_offset(20),
            "Available",
        )
    ]
    gives(checks.stale_overwrites, tables, stale)
    gives(checks.load_change_counts, tables, [(A, 3, 0, 2, 1, 1), (B, 2, 1, 1, 0, 2)])


def test_lookups_take_the_smallest_id_and_match_null_places(gives):
    rows = raw(
        make_snapshot_record(1, 1, breed="X"),
        make_snapshot_record(1, 1, type="cat", breed="X", city=None, state=None),
    )
    gives(
        cleaning.lookup_warehouse_ids,
        rows,
        [(0, "dog", "x", "n"), (1, "cat", None, "none")],
    )


def test_raw_quality(gives):
    rows = [
        record(1, age="3.0", status=None, adopted_date="2025-01-02 10:00"),
        record(1, age="NA"),
    ]
    rows += [record(1, age="3.5\xa0", status=" adopted", adopted_date=" ")] * 2
    rows = raw(*rows, record(1, age=None, adopted_date=" ", snapshot_file=B))
    gives(cleaning.repair_counts_by_file, rows, [(A, 4, 1, 2), (B, 1, 0, 0)])
    profiles = [(A, "age", 4, 1, 2, 2, 4), (B, "age", 1, 1, 0, 0, None)]
    gives(cleaning.profile_raw_fields, rows, profiles, where="field_name = 'age'")
    lost = [("age", "3.5\xa0", 2, 1, A), ("adopted_date", " ", 3, 2, A)]
    gives(cleaning.unparsable_raw_values, rows, lost)
