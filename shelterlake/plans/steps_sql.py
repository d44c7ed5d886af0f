"""DuckDB SQL equivalents of ``plans.steps``."""

from shelterlake.plans.common_sql import (
    BATCH_OUTCOMES,
    BREED_ID,
    CLEANED,
    FACT_COLUMNS,
    FIELDS,
    MANDATORY_VALUES,
    PARSED,
    SHELTER_ID,
    STORABLE_FACTS,
    TYPE_ID,
    file_outcomes_sql,
    last_per_key_sql,
    null_if_missing_sql,
)

_STRINGIFIED_FIELDS = ", ".join(
    f"if({null_if_missing_sql(f'r.{name}')} IS NULL, '{placeholder}', c.{name}) AS {name}"
    for names, placeholder in (
        ("type", "Nan"),
        ("pet_id breed shelter_name city state", "nan"),
    )
    for name in names.split()
)

UNLOADED_SNAPSHOTS = """
    SELECT snapshot_file, count(*) AS n_rows
    FROM raw_animals ANTI JOIN loaded_snapshots USING (snapshot_file) GROUP BY ALL"""

REPAIR_STATUS = f"""
    SELECT row_id, snapshot_file, adopted_date, p.status AS old_status, 'Adopted' AS status
    FROM {PARSED} p WHERE adopted_date IS NOT NULL AND p.status IS DISTINCT FROM 'Adopted'"""

FILL_ADOPTED_DATE = f"""
    SELECT row_id, snapshot_file, snapshot_date AS adopted_date
    FROM {PARSED} p WHERE p.adopted_date IS NULL AND status = 'Adopted'"""

STRINGIFY = f"""
    SELECT row_id, snapshot_file, {FIELDS} FROM (
        SELECT c.* REPLACE ({_STRINGIFIED_FIELDS}, coalesce(c.status, 'Nan') AS status)
        FROM {CLEANED} c JOIN raw_animals r USING (row_id))"""

NORMALIZE_SNAPSHOT = f"""
    SELECT {FACT_COLUMNS}, row_id FROM (SELECT *, {TYPE_ID}, {BREED_ID}, {SHELTER_ID} FROM {CLEANED})"""

QUARANTINED_ROWS = f"""
    SELECT r.*, if(bad_id, 'bad_id', 'bad_age') AS reason
    FROM raw_animals r JOIN {CLEANED} c USING (row_id)
    JOIN {file_outcomes_sql()} f ON f.snapshot_file = r.snapshot_file
    WHERE (bad_id OR bad_age) AND outcome IN ('bad_id', 'bad_age') AND only_date IS NOT NULL"""

ROW_COUNTS = f"""
    SELECT batch_id, table_name, count(*) AS n_rows FROM {MANDATORY_VALUES} GROUP BY ALL"""

CONFORM_TYPES = f"SELECT * FROM {STORABLE_FACTS}"

KEEP_LAST = (
    f"SELECT * FROM {last_per_key_sql(STORABLE_FACTS, 'batch_id, pet_id', 'row_id')}"
)

UPSERT = f"""
    SELECT {FACT_COLUMNS} FROM {last_per_key_sql(STORABLE_FACTS, "pet_id", "batch_id, row_id")}
    UNION ALL FROM animals ANTI JOIN {STORABLE_FACTS} USING (pet_id)"""

INSERT_IF_ABSENT = f"""
    SELECT * FROM animals UNION ALL BY NAME
    SELECT DISTINCT pet_id FROM {STORABLE_FACTS} ANTI JOIN animals USING (pet_id)"""

RECORD_LOAD = f"""
    SELECT snapshot_file, snapshot_date, 1 = row_number() OVER (
        ORDER BY batch_id DESC NULLS LAST, loaded_at DESC, snapshot_file DESC) AS is_latest
    FROM (
        FROM loaded_snapshots UNION ALL BY NAME FROM {BATCH_OUTCOMES} WHERE outcome = 'loaded')"""
