"""Lenient date and integer parsing: invalid input returns null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"
_US_DATE_PATTERN = r"(?s)\A(\d\d)/(\d\d)/(?!0000)(\d{4})(?:[ T].*)?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD or MM/DD/YYYY date, ignoring anything after a space or ``T``.

    The patterns guard the cast, which alone would also accept ``2025`` and ``2025-1-5``.
    """
    iso_text = F.when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_US_DATE_PATTERN),
        F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"),
    )
    return iso_text.try_cast("date")


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number, with optional sign, point and exponent."""
    return text.isNotNull() & text.rlike(_NUMBER_PATTERN)


def parse_int(text: Column) -> Column:
    """Parse a 64-bit integer, accepting ``3.0`` and ``1e1`` but not ``3.5`` or ``3d``.

    A decimal cast rounds silently, so its result is used only if no significant digit was lost.
    The range check runs first because an exact cast of an extreme exponent is very slow.
    """
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(19,0)")
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    return (
        F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))
        .when(~is_number(text), None)
        .when(digits == "", 0)
        .when(
            in_range & (digits == _significant_digits(rounded.cast("string"))),
            rounded.try_cast("bigint"),
        )
    )


def overflows_int32(number: Column) -> Column:
    """Check whether a number is outside the signed 32-bit range. Returns false for null."""
    return number.isNotNull() & ~number.between(INT_MIN, INT_MAX)


def _significant_digits(number_text: Column) -> Column:
    return F.btrim(F.regexp_replace(number_text, r"[eE].*|\D", ""), F.lit("0"))
