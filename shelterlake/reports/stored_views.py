"""SQL definitions of the views in ``reports.views``, for storing in a catalog or database.

The SQL supports Spark, PostgreSQL and Derby. The length checks are needed because Derby ignores
trailing spaces in string comparisons, and the casts because it cannot compare its long text type.
"""

import re
from typing import Literal

LatestMode = Literal["date", "load"]

# Each view has _by_date and _by_load variants; the unsuffixed name is an alias for one of them.
MODE_DEPENDENT_VIEWS = (
    "v_latest_animals",
    "v_latest_available_animals",
    "v_latest_adopted_animals",
)

_DIALECT_REPLACEMENTS = {
    "postgresql": {},
    "spark": {"TEXT": "STRING", '"': "`"},
    "derby": {"TEXT": "VARCHAR(32672)", "LIMIT 1": "FETCH FIRST ROW ONLY"},
}
_DIMENSIONS = {
    "type": ("pet_types", "type_id"),
    "breed": ("breeds", "breed_id"),
    "shelter_name": ("shelters", "shelter_id"),
}
# Assumes that only identifiers and string literals are lowercase in the queries below.
_IDENTIFIER_REGEX = re.compile(r"(?<!')\b[a-z_]+\b")
_STATUS_EXPR = "LOWER(CAST(status AS TEXT))"
_SNAPSHOT_FILE_EXPR = "CAST(snapshot_file AS TEXT)"


def _count_by_label_sql(
    fact_table: str,
    label_col: str,
    count_col: str,
    by_day: bool = False,
    where_clause: str = "",
) -> str:
    dim_table, join_key = _DIMENSIONS[label_col]
    date_prefix = "snapshot_date, " if by_day else ""
    order_by = "snapshot_date NULLS LAST" if by_day else f"{count_col} DESC"
    return f"""
        SELECT {date_prefix}{label_col}, CAST(SUM(n) AS BIGINT) AS {count_col}
        FROM (SELECT {date_prefix}{join_key}, CAST(COUNT(*) AS BIGINT) AS n FROM {fact_table} {where_clause}
              GROUP BY {date_prefix}{join_key}) counted
        JOIN (SELECT {join_key}, CAST({label_col} AS TEXT) AS {label_col}, LENGTH({label_col}) AS letters
              FROM {dim_table}) labels ON labels.{join_key} = counted.{join_key}
        GROUP BY {date_prefix}{label_col}, letters ORDER BY {order_by}, {label_col}"""


# Listed in dependency order: each view follows the views it selects from.
_QUERIES = {
    "v_latest_snapshot": """
        SELECT * FROM loaded_snapshots ORDER BY loaded_at DESC, snapshot_file DESC LIMIT 1""",
    "v_latest_animals_by_date": """
        SELECT * FROM animals WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM animals)""",
    "v_latest_available_animals_by_date": f"""
        SELECT * FROM v_latest_animals_by_date WHERE {_STATUS_EXPR} LIKE 'available'""",
    "v_latest_adopted_animals_by_date": """
        SELECT * FROM v_latest_animals_by_date WHERE adopted_date IS NOT NULL""",
    "v_latest_animals_by_load": f"""
        SELECT * FROM animals WHERE {_SNAPSHOT_FILE_EXPR} = (SELECT snapshot_file FROM v_latest_snapshot)
        AND LENGTH(snapshot_file) = (SELECT LENGTH(snapshot_file) FROM v_latest_snapshot)""",
    "v_latest_available_animals_by_load": f"""
        SELECT * FROM v_latest_animals_by_load
        WHERE {_STATUS_EXPR} LIKE 'available' AND adopted_date IS NULL""",
    "v_latest_adopted_animals_by_load": f"""
        SELECT * FROM v_latest_animals_by_load
        WHERE {_STATUS_EXPR} LIKE 'adopted' OR adopted_date IS NOT NULL""",
    "v_latest_animals_by_type": _count_by_label_sql(
        "v_latest_animals_by_date", "type", "total_animals"
    ),
    "v_latest_animals_by_breed": _count_by_label_sql(
        "v_latest_animals_by_date", "breed", "total_animals"
    ),
    "v_latest_animals_by_shelter": _count_by_label_sql(
        "v_latest_animals_by_date", "shelter_name", "total_animals"
    ),
    "v_latest_adoptions_by_shelter": _count_by_label_sql(
        "v_latest_adopted_animals_by_date", "shelter_name", "total_adoptions"
    ),
    "v_animals_by_type_by_day": _count_by_label_sql(
        "animals", "type", "total_animals", by_day=True
    ),
    "v_adoptions_by_shelter_by_day": _count_by_label_sql(
        "animals",
        "shelter_name",
        "total_adoptions",
        True,
        "WHERE adopted_date IS NOT NULL",
    ),
}

VIEW_NAMES = (*_QUERIES, *MODE_DEPENDENT_VIEWS)


def validate_latest_mode(latest: LatestMode) -> None:
    if latest not in ("date", "load"):
        raise ValueError(f"latest must be 'date' or 'load', not {latest!r}")


def view_queries(latest: LatestMode, dialect: str) -> dict[str, str]:
    """Return each view's query in the ``spark``, ``postgresql`` or ``derby`` dialect."""
    validate_latest_mode(latest)

    def translate_query(query: str) -> str:
        query = _IDENTIFIER_REGEX.sub(r'"\g<0>"', query)
        for original, replacement in _DIALECT_REPLACEMENTS[dialect].items():
            query = query.replace(original, replacement)
        return query

    queries = _QUERIES | {
        name: f"SELECT * FROM {name}_by_{latest}" for name in MODE_DEPENDENT_VIEWS
    }
    return {name: translate_query(query) for name, query in queries.items()}
