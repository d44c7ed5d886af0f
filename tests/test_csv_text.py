"""Exhaustively test CSV parsing of short synthetic strings against a reference implementation."""

import re
from itertools import product

from pyspark.sql import functions as F

from shelterlake.functions import csv_text
from shelterlake.functions.csv_text import ends_in_quotes, split_fields
from shelterlake.session import create_local_dataframe
from tests.support import to_multiset

LINES = [
    "".join(chars) for length in range(8) for chars in product('é,"\r', repeat=length)
]
FIELD_PATTERN = re.compile(r',((?:"(?:[^"]|"")*"?)?[^,]*)')


def values(record: str) -> str:
    return "|".join(
        field[1:-1].replace('""', '"') if field[:1] == field[-1:] == '"' else field
        for field in FIELD_PATTERN.findall(f",{record}")
    )


def has_unclosed_quote(record: str) -> bool:
    return bool(re.fullmatch(r'"(?:[^"]|"")*', FIELD_PATTERN.findall(f",{record}")[-1]))


def read(spark, lines):
    line = F.col("line")
    return create_local_dataframe(spark, zip(lines), "line string").select(
        line,
        F.array_join(split_fields(line), "|"),
        ends_in_quotes(line, starts_in_quotes=False),
        ends_in_quotes(line, starts_in_quotes=True),
    )


def test_line_parsing_matches_reference_implementation(spark):
    expected = [
        (line, values(line), has_unclosed_quote(line), has_unclosed_quote(f'"{line}'))
        for line in LINES
    ]
    assert to_multiset(read(spark, LINES)) == to_multiset(expected)


def test_simple_quoting_skips_per_field_unquoting(spark, monkeypatch):
    monkeypatch.setattr(csv_text, "_unquoted", lambda field: F.lit("slow"))
    monkeypatch.setattr(csv_text, "_UNFINISHED_RECORD", "")
    line = '1,"Aid, Inc.",,"","Ayr",2'
    assert to_multiset(read(spark, [line])) == to_multiset(
        [(line, "1|Aid, Inc.|||Ayr|2", False, False)]
    )
