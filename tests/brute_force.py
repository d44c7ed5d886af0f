"""Pure Python reference implementations of the row and file rules, used to verify the jobs."""

import csv
import io
import re
from datetime import date, datetime
from decimal import Decimal

from shelterlake.functions.text import MISSING_MARKERS
from shelterlake.schemas import DATE_FIELDS, FIELDS


def to_number(text: str | None) -> Decimal | None:
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII
    )
    return Decimal(text) if is_number else None


def to_int(text: str | None, bits: int = 64) -> int | None:
    number = to_number(text)
    if number is None or not -(2 ** (bits - 1)) <= number < 2 ** (bits - 1):
        return None
    return int(number) if number == int(number) else None


def to_date(text: str | None) -> date | None:
    for pattern, date_format in (
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        (r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
    ):
        if re.match(rf"{pattern}([ T]|\Z)", text or "", re.ASCII):
            try:
                return datetime.strptime(text[:10], date_format).date()
            except ValueError:
                return None
    return None


def clean(raw: dict) -> dict:
    row = {name: None if raw[name] in MISSING_MARKERS else raw[name] for name in FIELDS}
    for name in set(FIELDS) - {"name", "gender", "size"}:
        if row[name] is not None:
            text = row[name].strip()
            row[name] = text.title() if name in ("status", "type") else text
        elif name in ("type", "breed", "shelter_name"):
            row[name] = "Unknown"
    row |= {name: to_date(row[name]) for name in DATE_FIELDS} | {
        "age": to_int(row["age"])
    }
    if row["adopted_date"]:
        row["status"] = "Adopted"
    elif row["status"] == "Adopted":
        row["adopted_date"] = row["snapshot_date"]
    return row


def parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into its header and records."""
    rows = list(
        filter(
            None, csv.reader(io.StringIO(text.removeprefix(chr(0xFEFF)), newline=""))
        )
    )
    return (rows[0], rows[1:]) if rows else ([], [])


def map_cells_to_fields(header: list[str], cells: list[str]) -> dict:
    padded = cells + [None] * len(header)
    return {name: padded[header.index(name)] for name in FIELDS}


def validate_upload(text: str) -> tuple[str, list[dict]]:
    """Return a not-yet-loaded file's outcome and cleaned rows (empty if columns are missing)."""
    header, records = parse_csv(text)
    if not set(FIELDS) <= set(header):
        return "missing_columns", []
    raw_rows = [map_cells_to_fields(header, cells) for cells in records]
    rows = list(map(clean, raw_rows))
    ages = [(row["age"] or "").strip() for row in raw_rows]
    uuid_pattern = re.compile(
        r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE
    )
    violations = {
        "long_records": any(len(cells) > len(header) for cells in records),
        "bad_age": any(
            to_number(age) is not None and to_int(age, 32) is None for age in ages
        ),
        "bad_date": len({row["snapshot_date"] for row in rows} - {None}) != 1,
        "bad_id": not all(uuid_pattern.fullmatch(row["pet_id"] or "") for row in rows),
    }
    return (
        next(
            (reason for reason, is_violated in violations.items() if is_violated),
            "loadable",
        ),
        rows,
    )
