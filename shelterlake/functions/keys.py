"""Validate UUID strings and derive surrogate keys from natural keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_HYPHEN_POSITIONS = (9, 14, 19, 24)


def is_uuid(text: Column) -> Column:
    """Check for exactly 8-4-4-4-12 hexadecimal digits, ignoring case. Never returns null."""
    return text.isNotNull() & text.rlike(_UUID_PATTERN)


def digest(namespace: str, *parts: Column) -> Column:
    """Return a 128-bit hash of the namespace and string columns as 32 hexadecimal digits.

    Each part is length-prefixed, so ``("ab", "c")`` differs from ``("a", "bc")`` and null
    differs from every string.
    """
    encoded_parts = [
        F.coalesce(
            F.concat(F.length(part).cast("string"), F.lit(":"), part), F.lit("~")
        )
        for part in parts
    ]
    return F.md5(F.concat_ws(":", F.lit(namespace), *encoded_parts))


def surrogate_key(namespace: str, *parts: Column) -> Column:
    """Derive a deterministic, lowercase UUID string from the namespace and key parts.

    Any task can compute an id without a lookup, and a retried task computes the same one.
    """
    key = digest(namespace, *parts).cast("binary")
    for position in _HYPHEN_POSITIONS:
        key = F.overlay(key, F.lit(b"-"), position, 0)
    return key.cast("string")
