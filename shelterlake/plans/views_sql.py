"""DuckDB SQL equivalents of ``plans.views``."""

import re

from shelterlake.plans.common_sql import (
    BATCH_OUTCOMES,
    LATEST_BY_DATE,
    LATEST_BY_LOAD,
    LATEST_LOAD,
    WITH_BATCHES_LOADED,
)

V_LATEST_ANIMALS_BY_TYPE = f"""
    SELECT type, count(*) AS total_animals
    FROM {LATEST_BY_DATE} JOIN pet_types USING (type_id) GROUP BY ALL"""

V_LATEST_ANIMALS_BY_BREED = f"""
    SELECT breed, count(*) AS total_animals
    FROM {LATEST_BY_DATE} JOIN breeds USING (breed_id) GROUP BY ALL"""

V_LATEST_ANIMALS_BY_SHELTER = f"""
    SELECT shelter_name, count(*) AS total_animals
    FROM {LATEST_BY_DATE} JOIN shelters USING (shelter_id) GROUP BY ALL"""

V_LATEST_ADOPTIONS_BY_SHELTER = f"""
    SELECT shelter_name, count(adopted_date) AS total_adoptions
    FROM {LATEST_BY_DATE} JOIN shelters USING (shelter_id)
    GROUP BY ALL HAVING total_adoptions > 0"""

V_ANIMALS_BY_TYPE_BY_DAY = """
    SELECT snapshot_date, type, count(*) AS total_animals
    FROM animals JOIN pet_types USING (type_id) GROUP BY ALL"""

V_ADOPTIONS_BY_SHELTER_BY_DAY = """
    SELECT snapshot_date, shelter_name, count(adopted_date) AS total_adoptions
    FROM animals JOIN shelters USING (shelter_id) GROUP BY ALL HAVING total_adoptions > 0"""

V_LATEST_ANIMALS_BY_DATE = f"SELECT * FROM {LATEST_BY_DATE}"

V_LATEST_AVAILABLE_ANIMALS_BY_DATE = (
    f"{V_LATEST_ANIMALS_BY_DATE} WHERE lower(status) = 'available'"
)

V_LATEST_ADOPTED_ANIMALS_BY_DATE = (
    f"{V_LATEST_ANIMALS_BY_DATE} WHERE adopted_date IS NOT NULL"
)

V_LATEST_SNAPSHOT = f"SELECT * FROM {LATEST_LOAD}"

V_LATEST_ANIMALS_BY_LOAD = f"SELECT * FROM {LATEST_BY_LOAD}"

V_LATEST_AVAILABLE_ANIMALS_BY_LOAD = f"""
    {V_LATEST_ANIMALS_BY_LOAD} WHERE lower(status) = 'available' AND adopted_date IS NULL"""

V_LATEST_ADOPTED_ANIMALS_BY_LOAD = f"""
    {V_LATEST_ANIMALS_BY_LOAD} WHERE lower(status) = 'adopted' OR adopted_date IS NOT NULL"""

_VIEWS = {
    "v_latest_animals_by_type": V_LATEST_ANIMALS_BY_TYPE,
    "v_latest_animals_by_breed": V_LATEST_ANIMALS_BY_BREED,
    "v_latest_animals_by_shelter": V_LATEST_ANIMALS_BY_SHELTER,
    "v_latest_adoptions_by_shelter": V_LATEST_ADOPTIONS_BY_SHELTER,
    "v_animals_by_type_by_day": V_ANIMALS_BY_TYPE_BY_DAY,
    "v_adoptions_by_shelter_by_day": V_ADOPTIONS_BY_SHELTER_BY_DAY,
    "v_latest_animals_by_date": V_LATEST_ANIMALS_BY_DATE,
    "v_latest_available_animals_by_date": V_LATEST_AVAILABLE_ANIMALS_BY_DATE,
    "v_latest_adopted_animals_by_date": V_LATEST_ADOPTED_ANIMALS_BY_DATE,
    "v_latest_snapshot": V_LATEST_SNAPSHOT,
    "v_latest_animals_by_load": V_LATEST_ANIMALS_BY_LOAD,
    "v_latest_available_animals_by_load": V_LATEST_AVAILABLE_ANIMALS_BY_LOAD,
    "v_latest_adopted_animals_by_load": V_LATEST_ADOPTED_ANIMALS_BY_LOAD,
}

PUBLISH_REPORTING_VIEWS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM ({sql})"
    for name, sql in _VIEWS.items()
)


def _view_totals_sql(name: str, sql: str) -> str:
    if "total_" not in sql:
        return f"SELECT '{name}', snapshot_date, snapshot_file, count(*) FROM ({sql}) GROUP BY 2, 3"
    return f"SELECT '{name}', {'*' if name.endswith('by_day') else 'NULL::DATE, *'} FROM ({sql})"


_TOTALS = " UNION ALL ".join(
    _view_totals_sql(name, sql) for name, sql in _VIEWS.items()
)
_TABLE_NAME_REGEX = r"\b(animals|pet_types|breeds|shelters|loaded_snapshots)\b"
_TOTALS_AFTER = re.sub(_TABLE_NAME_REGEX, r"new_\1", _TOTALS)

SERVE_LASTING_VIEWS = f"""{WITH_BATCHES_LOADED},
    new_loaded_snapshots AS MATERIALIZED (
        FROM loaded_snapshots UNION ALL BY NAME
        SELECT snapshot_file, snapshot_date,
            now() + to_seconds(rank() OVER (ORDER BY batch_id)) AS loaded_at
        FROM {BATCH_OUTCOMES} WHERE outcome = 'loaded')
    FROM (SELECT 'before', * FROM ({_TOTALS}) UNION ALL SELECT 'after', * FROM ({_TOTALS_AFTER}))
        AS served(stage, view_name, snapshot_date, label, total)"""
