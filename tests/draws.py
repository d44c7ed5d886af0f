"""Deterministic pseudo-random column expressions.

Each value is derived by hashing a per-row ``seed`` with a ``salt`` naming its use. Unlike
``rand``, the result does not change with partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PROBABILITY_RESOLUTION = 1_000_000


def random_int(seed: Column, salt: str, low: int, high: int | Column) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    return (F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(high - low + 1)) + low).cast(
        "int"
    )


def random_choice(seed: Column, salt: str, choices: Sequence[str] | Column) -> Column:
    """Sample an element uniformly from a list or an array column."""
    choices_col = choices if isinstance(choices, Column) else F.lit(list(choices))
    return F.element_at(choices_col, random_int(seed, salt, 1, F.size(choices_col)))


def random_bool(seed: Column, salt: str, probability: float) -> Column:
    """Return a boolean column that is true with the given probability."""
    return (
        random_int(seed, salt, 0, _PROBABILITY_RESOLUTION - 1)
        < probability * _PROBABILITY_RESOLUTION
    )


def random_date(
    seed: Column, salt: str, base_date: Column, min_days: int, max_days: int
) -> Column:
    """Sample a date uniformly from ``min_days`` to ``max_days`` days after ``base_date``."""
    return F.date_add(base_date, random_int(seed, salt, min_days, max_days))
