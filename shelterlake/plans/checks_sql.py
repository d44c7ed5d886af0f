"""DuckDB reference queries for ``plans.checks``."""

from shelterlake.plans.common_sql import (
    AGE_IN_INT_RANGE,
    BATCH_OUTCOMES,
    FACT_COLUMNS,
    HAS_UUID,
    LATEST_DATE,
    LATEST_FILE,
    MANDATORY_VALUES,
    FILE_NAME_MATCHES,
    ORPHAN_KEYS,
    SHELTER_COLUMNS,
    file_outcomes_sql,
    last_per_key_sql,
    loadable_rows_sql,
)

RAW_FILE_OUTCOMES = f"""
    SELECT snapshot_file, outcome, n_rows, only_date AS snapshot_date FROM {file_outcomes_sql()}"""

CURATED_BATCH_OUTCOMES = f"SELECT * FROM {BATCH_OUTCOMES}"

CHECK_PRIMARY_KEYS = f"""
    SELECT batch_id, pet_id, count(*) AS n_rows, count(DISTINCT ({FACT_COLUMNS})) AS n_versions,
        max(row_id) AS last_row_id
    FROM (SELECT * REPLACE (lower(pet_id) AS pet_id) FROM curated_animals)
    GROUP BY batch_id, pet_id HAVING pet_id IS NULL OR n_rows > 1"""

CHECK_NOT_NULL = f"""
    SELECT batch_id, 'curated_' || table_name AS table_name, column_name, count(*) AS n_rows,
        count(*) - count(value) AS n_null, count(*) = count(value) AS passed
    FROM {MANDATORY_VALUES} GROUP BY ALL"""

CHECK_FOREIGN_KEYS = f"SELECT * FROM {ORPHAN_KEYS}"

CHECK_COLUMN_TYPES = f"""
    SELECT row_id, column_name, batch_id, bad_value
    FROM curated_animals
    UNPIVOT (bad_value FOR column_name IN (pet_id, type_id, breed_id, shelter_id))
    WHERE NOT {HAS_UUID.replace("pet_id", "bad_value")}
    UNION ALL SELECT row_id, 'age', batch_id, age::VARCHAR FROM curated_animals
    WHERE NOT {AGE_IN_INT_RANGE}"""

IMPLAUSIBLE_ANIMALS = " UNION ALL ".join(
    f"SELECT pet_id, '{rule}' AS rule_name, snapshot_file FROM animals WHERE {predicate}"
    for rule, predicate in {
        "date_without_status": "adopted_date NOT NULL AND lower(status) IS DISTINCT FROM 'adopted'",
        "status_without_date": "adopted_date IS NULL AND lower(status) = 'adopted'",
        "adopted_before_arrival": "adopted_date < date_arrived",
        "arrival_after_snapshot": "date_arrived > snapshot_date",
        "negative_age": "age < 0",
    }.items()
)

_VIOLATION_PREDICATES = {
    "primary_key": "{column} IS NULL OR count(*) OVER (PARTITION BY {column}) > 1",
    "not_null": "{column} IS NULL",
    "uuid": "lower({column}) IS DISTINCT FROM TRY_CAST({column} AS UUID)::VARCHAR",
    "foreign_key": "{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})",
}
_PARENT_TABLES = {
    "type_id": "pet_types",
    "breed_id": "breeds",
    "shelter_id": "shelters",
}
# Constrained columns per table, grouped in the same order as ``_VIOLATION_PREDICATES``.
_TABLE_CONSTRAINTS = {
    "pet_types": (["type_id"], ["type"], ["type_id"], []),
    "breeds": (["breed_id"], ["breed"], ["breed_id", "type_id"], ["type_id"]),
    "shelters": (["shelter_id"], ["shelter_name"], ["shelter_id"], []),
    "animals": (
        ["pet_id"],
        ["pet_id"],
        ["pet_id", *_PARENT_TABLES],
        list(_PARENT_TABLES),
    ),
    "loaded_snapshots": (["snapshot_file"], ["snapshot_date", "loaded_at"], [], []),
}

CHECK_WAREHOUSE_CONSTRAINTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{kind}' AS constraint_kind, '{column}' AS column_name,
        count(*) FILTER (broken) AS n_violations
    FROM (
        SELECT {predicate.format(column=column, parent=_PARENT_TABLES.get(column))} AS broken FROM {table})"""
    for table, column_groups in _TABLE_CONSTRAINTS.items()
    for (kind, predicate), columns in zip(_VIOLATION_PREDICATES.items(), column_groups)
    for column in columns
)

DELISTED_ANIMALS = f"""
    SELECT pet_id, status, {SHELTER_COLUMNS}, snapshot_date AS last_listed,
        (max(snapshot_date) OVER (PARTITION BY {SHELTER_COLUMNS}) - snapshot_date)::INT AS days_unlisted
    FROM animals JOIN shelters USING (shelter_id)
    QUALIFY days_unlisted > 0 AND adopted_date IS NULL"""

_FILE_PRESENCE = """
    SELECT snapshot_file,
        snapshot_file IN (SELECT snapshot_file FROM raw_files) AS in_folder,
        snapshot_file IN (SELECT snapshot_file FROM loaded_snapshots) AS in_ledger,
        (SELECT count(*) FROM raw_animals r WHERE r.snapshot_file = n.snapshot_file) AS raw_rows,
        (SELECT count(*) FROM animals a WHERE a.snapshot_file = n.snapshot_file) AS stored_rows
    FROM (
        SELECT snapshot_file FROM raw_files UNION SELECT snapshot_file FROM raw_animals
        UNION SELECT snapshot_file FROM loaded_snapshots UNION SELECT snapshot_file FROM animals) n
    WHERE snapshot_file IS NOT NULL"""

RECONCILE_LEDGER = f"""
    SELECT *, CASE
        WHEN in_ledger THEN if(stored_rows > 0, 'loaded', 'superseded')
        WHEN stored_rows > 0 THEN 'unrecorded'
        WHEN in_folder AND {FILE_NAME_MATCHES} THEN 'waiting'
        ELSE 'ignored' END AS finding
    FROM ({_FILE_PRESENCE})"""

LATEST_DEFINITIONS_COMPARED = f"""
    SELECT shelter_name, count(*) FILTER (by_date AND by_load) AS n_both,
        count(*) FILTER (NOT by_load) AS n_date_only, count(*) FILTER (NOT by_date) AS n_load_only
    FROM (
        SELECT shelter_id, coalesce(snapshot_date = {LATEST_DATE}, false) AS by_date,
            coalesce(snapshot_file = {LATEST_FILE}, false) AS by_load
        FROM animals)
    LEFT JOIN shelters USING (shelter_id) WHERE by_date OR by_load GROUP BY ALL"""

STALE_OVERWRITES = f"""
    SELECT pet_id, snapshot_file, snapshot_date, status,
        lag(snapshot_file) OVER versions AS previous_file,
        lag(snapshot_date) OVER versions AS previous_date,
        lag(status) OVER versions AS previous_status
    FROM (
        FROM {last_per_key_sql(loadable_rows_sql(), "pet_id, snapshot_file", "row_id")}
        UNION ALL BY NAME FROM animals)
    WINDOW versions AS (PARTITION BY pet_id ORDER BY arrived_at NULLS FIRST, snapshot_file)
    QUALIFY snapshot_date < previous_date"""

LOAD_CHANGE_COUNTS = f"""
    SELECT snapshot_file, count(*) AS n_rows,
        count(DISTINCT pet_id) FILTER (is_new) AS n_inserted,
        count(DISTINCT pet_id) FILTER (NOT is_new) AS n_updated,
        count(*) - count(DISTINCT pet_id) AS n_repeated,
        count(DISTINCT pet_id) FILTER (survives) AS n_surviving
    FROM (
        SELECT snapshot_file, pet_id,
            snapshot_file = min(snapshot_file) OVER (PARTITION BY pet_id)
                AND pet_id NOT IN (SELECT pet_id FROM animals) AS is_new,
            snapshot_file = max(snapshot_file) OVER (PARTITION BY pet_id) AS survives
        FROM {loadable_rows_sql()})
    GROUP BY ALL"""
