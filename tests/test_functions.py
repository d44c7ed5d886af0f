import random
import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shelterlake.functions.keys import is_uuid, surrogate_key
from shelterlake.functions.names import is_snapshot_name, format_snapshot_name, utc_date
from shelterlake.functions.parsing import parse_date, parse_int
from shelterlake.functions.text import null_if_missing, strip_text, title_case
from shelterlake.session import create_local_dataframe
from tests import brute_force
from tests.support import settings, uid


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def random_texts(tokens, max_length: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_length))) for _ in range(4000)
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_null_markers_match_exactly_without_trimming(spark):
    expected = {
        "NA": None,
        "#N/A N/A": None,
        "": None,
        " NA": " NA",
        "Na": "Na",
        None: None,
    }
    assert apply_to_texts(spark, null_if_missing, expected) == expected


def test_strip_text_matches_python_strip(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = random_texts([*whitespace, *"a~é🐾\x00\x7f", chr(0x200B), chr(0xFEFF)], 5)
    assert apply_to_texts(spark, strip_text, texts) == {
        text: text.strip() for text in texts
    }


def test_title_case_matches_python_title(spark):
    texts = ["on_hold", "o'neil", "2nd chance", *random_texts("aBzéÈЖж -_'2\t🐾", 8)]
    assert apply_to_texts(spark, title_case, texts) == {
        text: text.title() for text in texts
    }


def test_parse_int_is_exact(either_mode):
    expected = {
        "3.0": 3,
        "1e1": 10,
        "+5": 5,
        "07": 7,
        "250e-1": 25,
        "-0.0": 0,
        "0e99999999999": 0,
    }
    expected |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    expected |= dict.fromkeys(
        ["two", "3d", "3.5", "2,5", str(2**63), "3\n", "٣", "inf", None]
    )
    expected |= dict.fromkeys(
        ["1." + "0" * 50 + "1", "0." + "9" * 50, "1e-99999999", "1e99999999"]
    )
    expected |= {"4." + "0" * 60: 4, "0" * 60 + "4": 4, "1" + "0" * 60 + "e-60": 1}
    assert apply_to_texts(either_mode, parse_int, expected) == expected


def test_parse_int_matches_decimal_arithmetic(either_mode):
    texts = random_texts("0001259.e-+", 6)
    assert apply_to_texts(either_mode, parse_int, texts) == {
        t: brute_force.to_int(t) for t in texts
    }


def test_parse_date_accepts_only_valid_iso_and_us_dates(either_mode):
    texts = [
        template.format(year, month, day) + suffix
        for template in ("{}-{}-{}", "{1}/{2}/{0}", "{}/{}/{}")
        for year in ("0000", "0001", "1582", "1900", "2024", "25", "12025")
        for month in ("00", "02", "2", "10", "13")
        for day in ("00", "05", "5", "29", "31")
        for suffix in ("", "T", " 14:05", "T25:61\nx", "Z", "\n")
    ]
    assert apply_to_texts(either_mode, parse_date, texts) == {
        t: brute_force.to_date(t) for t in texts
    }


def test_is_uuid(spark):
    expected = {uid(1): True, uid(1).upper(): True}
    malformed = [None, "", f"{uid(1)}\n", f" {uid(1)}", uid(1, "z"), uid(1)[1:]]
    expected |= dict.fromkeys(malformed, False)
    assert apply_to_texts(spark, is_uuid, expected) == expected


def test_surrogate_keys_distinguish_column_boundaries_and_nulls(spark):
    keys = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "~"),
        ("1:a", ""),
    ]
    df = create_local_dataframe(spark, keys, "x string, y string")
    ids_df = df.select(surrogate_key("n", F.col("x"), F.col("y")).alias("id"))
    assert ids_df.filter(is_uuid(F.col("id"))).distinct().count() == len(keys)


def test_snapshot_names_and_dates_use_utc(spark):
    timestamp = datetime(2025, 1, 10, 1, 2, 3, 999, timezone(timedelta(hours=2)))
    assert format_snapshot_name(timestamp) == "animals_snapshot_20250109_230203.csv"
    assert is_snapshot_name("animals_snapshot_.csv")
    assert not is_snapshot_name("animals_snapshot_1.CSV")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert spark.range(1).select(utc_date(F.lit(timestamp))).first()[0] == date(
            2025, 1, 9
        )
