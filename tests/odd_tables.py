"""A small synthetic test dataset with a high density of edge-case values."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from itertools import count

from shelterlake.schemas import FIELDS
from tests.support import snapshot, uid

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)

NAMES = [
    "Pip",
    "Pip",
    "Pip",
    "Rex",
    "",
    "NA",
    " NA",
    None,
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
]
NAMES += ["back\\", '\\"', "#1", "Жук 🐾", " padded\t", '"', "x" * 40_000]
AGES = [
    "0",
    "3",
    "3.0",
    " 4 ",
    "1e1",
    "+5",
    "07",
    "-1",
    "5.",
    "two",
    "3d",
    "2,5",
    "nan",
    " ",
    None,
]
STATUSES = [
    "Available",
    " available\xa0",
    "PENDING",
    "adopted",
    "Adopted",
    "on_hold",
    "vet's care",
]
STATUSES += ["2nd look", " ", "null", None]
DATES = [
    "2025-01-05",
    "2025-01-05",
    "01/05/2025",
    f"2025-02-01T10:00{WIDE_SPACE}",
    "2025-02-30",
]
DATES += [
    "2024-02-29 x",
    "0001-01-01",
    "9999-12-31",
    "0000-01-01",
    "2025-1-5",
    "2025",
    "N/A",
    None,
]
TYPES = ["Dog", "dog", "\x1fDOG ", "Dog", "GUINEA-PIG", "DÈGU", "None", " "]
BREEDS = ["Mixed", "Mixed", " Mixed", "mixed", "", "Collie, Rough"]
PLACES = [
    ("North", "Ayr", "AA"),
    ("North", "Ayr", "AA"),
    (" North", "Ayr\t", "AA"),
    ("NORTH", "AYR", "aa"),
    ("Nort", "Ayr", "AA"),
    ("Nört", "Ayr", "AA"),
    ("Nört🐾", "Ayr", "AA"),
    ("North", "Bray", "BB"),
    ("South", None, "BB"),
    ("South", " ", "BB"),
    ("Sooth", None, None),
    ("", "Ayr", "AA"),
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return (
        _generate_raw_tables(rng)
        | _generate_upload_tables(rng)
        | _generate_warehouse_tables(rng)
        | _generate_curated_tables(rng)
    )


def generate_edge_case_record(rng: random.Random, snapshot_date: str) -> dict:
    pet_id = uid(rng.randrange(40))
    values = [
        rng.choice([pet_id, pet_id.upper(), f" {pet_id}\xa0"]),
        rng.choice(NAMES),
        rng.choice(AGES),
        rng.choice(["Male", "female ", "<NA>"]),
        rng.choice(["Small", None]),
        rng.choice(STATUSES),
        rng.choice(DATES),
        rng.choice(DATES + [""] * 12),
        rng.choice(TYPES),
        rng.choice(BREEDS),
        *rng.choice(PLACES),
        rng.choice([snapshot_date] * 8 + [f"{snapshot_date} 06:00", "TBD"]),
    ]
    return dict(zip(FIELDS, values))


def _generate_raw_tables(rng: random.Random) -> dict:
    default_header = list(FIELDS)
    # File name, arrival offset in hours, header, snapshot date, and bad values for the last record.
    file_specs = [
        (snapshot("01"), 0, default_header, "2025-01-31", {}),
        (snapshot("02"), 50, default_header[::-1], "02/10/2025", {}),
        (
            snapshot("03 copy+1"),
            24,
            ["Status ", "note", *default_header],
            "2025-02-10",
            {},
        ),
        (snapshot("04 [50%] {é}"), 24, default_header, "2025-04-03", {}),
        (
            snapshot("05"),
            30,
            default_header,
            "2025-04-04",
            {"age": "3.5", "pet_id": "abc"},
        ),
        (snapshot("06"), 80, default_header, "2025-04-04", {"age": "1e30"}),
        (snapshot("07"), 100, default_header, "2025-04-05", {"age": "2147483648"}),
        (snapshot("08"), 130, default_header, "2025-04-05", {"pet_id": "NULL"}),
        (
            snapshot("09"),
            160,
            default_header,
            "2025-04-06",
            {"snapshot_date": "2025-04-07"},
        ),
        (snapshot("10"), 200, default_header[1:] + ["Pet_ID"], "2025-04-07", {}),
        (snapshot("11"), 230, None, "2025-04-07", {}),
        (snapshot("12"), 231, default_header, None, {}),
        (snapshot("loaded"), 260, default_header, "2025-01-02", {}),
        (snapshot("z"), 11, default_header, "2025-01-15", {}),
        ("animals_snapshot_zz.CSV", 400, default_header, "2025-04-06", {}),
        ("unlisted.csv", None, default_header, "2025-04-06", {}),
    ]
    listing, rows, row_ids = [], [], count(0, 3)
    for name, offset_hours, header, snapshot_date, overrides in file_specs:
        if offset_hours is not None:
            arrived_at = NOON + timedelta(hours=offset_hours)
            listing.append(
                dict(snapshot_file=name, arrived_at=arrived_at, header_names=header)
            )
        if snapshot_date:
            records = [generate_edge_case_record(rng, snapshot_date) for _ in range(30)]
            records += [
                records[0],
                records[1] | {"pet_id": uid(rng.randrange(50))} | overrides,
            ]
            rows += [
                {"row_id": next(row_ids), "snapshot_file": name} | row
                for row in records
            ]
    rng.shuffle(rows)
    return {"raw_files": listing, "raw_animals": rows}


def _generate_upload_tables(rng: random.Random) -> dict:
    texts = ["", "\n\r\n", BYTE_ORDER_MARK, ",", '""\n""', ",".join(FIELDS)]
    for _ in range(60):
        header = rng.sample(FIELDS, rng.choice([14] * 6 + [12]))
        header += rng.choice(
            [[], [], ["name"], ["a,b", "", "a,b"], ["Age", "two\nlines"]]
        )
        rows = [header]
        for _ in range(rng.randrange(6)):
            values = generate_edge_case_record(rng, "2025-03-01")
            fields = [values.pop(name, "again") for name in header] + [""]
            rows += [[]] * rng.choice([0, 0, 2]) + [
                fields[: rng.choice([-1] * 12 + [-3, 1, 99])]
            ]
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, 0])
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
        prefix = rng.choice(["", BYTE_ORDER_MARK, BYTE_ORDER_MARK + line_end])
        texts.append(
            prefix + buffer.getvalue().removesuffix(rng.choice(["", line_end]))
        )
    names = [f"upload {number:02d}" for number in range(1, len(texts))] + [
        snapshot("loaded")
    ]
    files = [
        dict(snapshot_file=n, arrived_at=NOON, csv_text=t) for n, t in zip(names, texts)
    ]
    return {"snapshot_uploads": files}


def _generate_fact_row(rng: random.Random, pet_number: int, beyond: int) -> dict:
    """Generate a fact row, allowing ``beyond`` orphan foreign key values per dimension."""

    def random_date(*offsets: int | None) -> date | None:
        offset = rng.choice(offsets)
        return None if offset is None else date(2025, 2, 20) + timedelta(offset)

    return {
        "pet_id": uid(pet_number),
        "name": rng.choice(NAMES),
        "age": rng.choice([0, 3, 9, -1, 2**31 - 1, -(2**31), None]),
        "gender": rng.choice(["Male", "", None]),
        "size": rng.choice(["Small", "NA", None]),
        "status": rng.choice(
            ["Available", "AVAILABLE", " available", "adopted", "Gone", None]
        ),
        "date_arrived": random_date(0, -1, -9, -20, -40, -80, -120, 5, -700_000, None),
        "adopted_date": random_date(0, -9, -30, -70, -100, 3, None, None, None),
        "type_id": rng.choice([uid(rng.randrange(4 + beyond), "b")] * 9 + [None]),
        "breed_id": rng.choice([uid(rng.randrange(12 + beyond), "c")] * 9 + [None]),
        "shelter_id": rng.choice([uid(rng.randrange(24 + beyond), "d")] * 9 + [None]),
        "snapshot_date": random_date(0, 0, 0, -9, -50, None),
        "snapshot_file": rng.choice(
            [snapshot("loaded"), "tie a", "tie b", "unrecorded", None]
        ),
    }


def _generate_warehouse_tables(rng: random.Random) -> dict:
    load_offsets = {
        snapshot("loaded"): 0,
        "superseded": 1,
        "tie a": 999_999,
        "tie b": 999_999,
    }
    type_ids = [uid(number, "b") for number in range(5)] + [None]
    return {
        "animals": [
            _generate_fact_row(rng, number, beyond=1) for number in range(20, 320)
        ],
        "pet_types": [
            {"type_id": uid(number, "b"), "type": label}
            for number, label in enumerate(["Dog", "Dog", "dog", "Dègu"])
        ],
        "breeds": [
            {
                "breed_id": uid(n, "c"),
                "breed": ["Mixed", ""][n // 6],
                "type_id": type_ids[n % 6],
            }
            for n in range(12)
        ],
        "shelters": [
            {
                "shelter_id": uid(number, "d"),
                "shelter_name": name,
                "city": city,
                "state": state,
            }
            for number, (name, city, state) in enumerate(PLACES * 2)
        ],
        "loaded_snapshots": [
            {
                "snapshot_file": name,
                "snapshot_date": date(2025, 1, 2),
                "loaded_at": NOON + timedelta(microseconds=micros),
            }
            for name, micros in load_offsets.items()
        ],
    }


def _generate_curated_tables(rng: random.Random) -> dict:
    # Map each batch ID to its snapshot file and the overrides for its last fact row.
    batches = {
        1: (snapshot("loaded"), {"pet_id": None}),
        2: ("b", {"age": 2**31}),
        3: (
            "b",
            {"type_id": uid(50, "b"), "snapshot_file": None, "snapshot_date": None},
        ),
        4: ("b", {"pet_id": f"{uid(1)}\n"}),
        5: ("b", {"snapshot_date": date(2025, 1, 1)}),
        6: ("c", {"snapshot_file": "d"}),
        7: ("e", {"shelter_id": uid(0, "D"), "breed_id": "junk"}),
        8: ("f", {}),
        9: ("g", {}),
        10: ("a", {}),
        11: (None, {"pet_id": None}),
    }
    facts, row_ids = [], count()
    for batch_id, (name, overrides) in batches.items():
        snapshot_date = date(2025, 2, 23) - timedelta(batch_id)
        rows = [_generate_fact_row(rng, rng.randrange(30), beyond=0) for _ in range(12)]
        rows += [
            rows[0],
            rows[1] | {"pet_id": rows[1]["pet_id"].upper(), "name": "Later"},
        ]
        metadata = {
            "batch_id": batch_id,
            "snapshot_file": name,
            "snapshot_date": snapshot_date,
        }
        facts += [row | metadata | {"row_id": next(row_ids)} for row in rows]
        facts[-1] |= overrides
    return {
        "curated_animals": facts[::-1],
        "curated_pet_types": [
            {"batch_id": 3, "type_id": uid(50, "b"), "type": "Newt"},
            {"batch_id": 10, "type_id": uid(1, "b"), "type": "Relabelled"},
            {"batch_id": 12, "type_id": uid(51, "b"), "type": "Without facts"},
        ],
        "curated_breeds": [
            {
                "batch_id": 9,
                "breed_id": uid(50, "c"),
                "breed": "Stray",
                "type_id": uid(51, "b"),
            },
            {"batch_id": 10, "breed_id": uid(51, "c"), "breed": "", "type_id": None},
        ],
        "curated_shelters": [
            {"batch_id": 3, "shelter_id": uid(0, "d"), "shelter_name": "Renamed"},
            {"batch_id": 8, "shelter_id": uid(50, "d"), "shelter_name": None},
        ],
    }
