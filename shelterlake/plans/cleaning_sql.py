"""DuckDB reference queries for ``plans.cleaning``."""

from shelterlake.plans.common_sql import (
    BREED_ID,
    CLEANED,
    FIELDS,
    PARSED,
    REPAIR_COUNTS,
    SHELTER_COLUMNS,
    SHELTER_ID,
    WHITESPACE_CHARS,
    TYPE_ID,
    null_if_missing_sql,
)

CLEAN_SNAPSHOT_ROWS = f"SELECT row_id, snapshot_file, {FIELDS} FROM {CLEANED}"

REPAIR_COUNTS_BY_FILE = (
    f"SELECT snapshot_file, {REPAIR_COUNTS} FROM {PARSED} GROUP BY ALL"
)

PROFILE_RAW_FIELDS = f"""
    SELECT snapshot_file, field_name, count(*) AS n_rows, count(*) - count(text) AS n_missing,
        count(*) FILTER (regexp_matches(text, '^[{WHITESPACE_CHARS}]|[{WHITESPACE_CHARS}]$')) AS n_padded,
        count(DISTINCT text) AS n_distinct, max(length(text))::INT AS max_length
    FROM (
        SELECT snapshot_file, field_name, {null_if_missing_sql("written")} AS text
        FROM raw_animals UNPIVOT INCLUDE NULLS (written FOR field_name IN ({FIELDS})))
    GROUP BY ALL"""

UNPARSABLE_RAW_VALUES = f"WITH parsed AS MATERIALIZED {PARSED}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, r.{name} AS raw_value, count(*) AS n_rows,
        count(DISTINCT r.snapshot_file) AS n_files, min(r.snapshot_file) AS first_file
    FROM raw_animals r JOIN parsed p USING (row_id)
    WHERE p.{name} IS NULL AND {null_if_missing_sql(f"r.{name}")} IS NOT NULL GROUP BY ALL"""
    for name in ("age", "date_arrived", "adopted_date", "snapshot_date")
)

CLEANED_LABEL_CHANGES = f"WITH parsed AS MATERIALIZED {PARSED}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, r.{name} AS raw_value, p.{name} AS label, count(*) AS n_rows
    FROM raw_animals r JOIN parsed p USING (row_id)
    WHERE r.{name} IS DISTINCT FROM p.{name} GROUP BY ALL"""
    for name in ("status", "type", "breed", "shelter_name", "city", "state")
)

DIM_PET_TYPES = f"SELECT DISTINCT type, {TYPE_ID} FROM {CLEANED}"

DIM_BREEDS = f"SELECT DISTINCT type, breed, {BREED_ID}, {TYPE_ID} FROM {CLEANED}"

DIM_SHELTERS = f"SELECT DISTINCT {SHELTER_COLUMNS}, {SHELTER_ID} FROM {CLEANED}"

LOOKUP_WAREHOUSE_IDS = f"""
    SELECT row_id,
        (SELECT min(t.type_id) FROM pet_types t WHERE t.type = c.type) AS type_id,
        (SELECT min(b.breed_id) FROM breeds b JOIN pet_types t ON t.type_id = b.type_id
         WHERE t.type = c.type AND b.breed = c.breed) AS breed_id,
        (SELECT min(s.shelter_id) FROM shelters s
         WHERE s.shelter_name = c.shelter_name AND s.city IS NOT DISTINCT FROM c.city
            AND s.state IS NOT DISTINCT FROM c.state) AS shelter_id
    FROM {CLEANED} c"""
