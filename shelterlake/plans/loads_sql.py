"""DuckDB SQL equivalents of ``plans.loads``."""

from shelterlake.plans.common_sql import (
    FACT_COLUMNS,
    FACTS_WITH_UUID,
    FIELDS,
    VALID_ID_ROWS,
    SHELTER_COLUMNS,
    STORABLE_FACTS,
    STORED_ANIMALS,
    WITH_BATCHES_LOADED,
    animals_after_upsert_sql,
    file_outcomes_sql,
    join_dimensions_sql,
    last_per_key_sql,
    loadable_rows_sql,
)

LOAD_CURATED_BATCHES = f"""{WITH_BATCHES_LOADED}
    SELECT * FROM {join_dimensions_sql("new_animals", "new_pet_types", "new_breeds", "new_shelters")}"""

BACKFILL_WITH_QUARANTINE = animals_after_upsert_sql(
    f"""(FROM {VALID_ID_ROWS} JOIN {file_outcomes_sql()} USING (snapshot_file)
    WHERE outcome IN ('loadable', 'bad_age', 'bad_id') AND only_date IS NOT NULL AND NOT bad_age)"""
)

RESUME_STOPPED_BACKFILL = f"""
    SELECT snapshot_file, ledger.snapshot_date, loaded_in, count(pet_id) AS n_animals
    FROM (
        SELECT snapshot_file, snapshot_date, 'before' AS loaded_in FROM loaded_snapshots
        UNION ALL
        SELECT snapshot_file, only_date,
            if(snapshot_file = max(snapshot_file) OVER (), 'second', 'first')
        FROM {file_outcomes_sql()} WHERE outcome = 'loadable') ledger
    LEFT JOIN ({animals_after_upsert_sql(loadable_rows_sql())}) USING (snapshot_file) GROUP BY ALL"""

RESET_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
        0::BIGINT AS rows_after,
        string_agg(column_name || ':' || CASE column_type
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
            ELSE 'timestamp' END, ',' ORDER BY column_name) AS column_list
    FROM (DESCRIBE {table})"""
    for table in ("animals", "pet_types", "breeds", "shelters", "loaded_snapshots")
)

_FIELDS_AS_TEXT = ", ".join(
    f"nullif({name}::VARCHAR, '') AS {name}" for name in FIELDS.split(", ")
)

EXPORT_WAREHOUSE_SNAPSHOT = f"""
    SELECT (
        SELECT strftime(make_timestamp(coalesce(max(epoch_us(loaded_at)), 0)),
            'animals_snapshot_%Y%m%d_%H%M%S.csv')
        FROM loaded_snapshots) AS snapshot_file, {_FIELDS_AS_TEXT}
    FROM {STORED_ANIMALS}"""

COMPACT_DIMENSIONS = f"""
    SELECT a.* REPLACE (
        coalesce(t.survivor, a.type_id) AS type_id,
        coalesce(b.survivor, a.breed_id) AS breed_id,
        coalesce(s.survivor, a.shelter_id) AS shelter_id)
    FROM animals a
    LEFT JOIN (
        SELECT type_id, min(type_id) OVER (PARTITION BY type) AS survivor FROM pet_types
    ) t ON t.type_id = a.type_id
    LEFT JOIN (
        SELECT breed_id, min(breed_id) OVER (PARTITION BY breed, type) AS survivor
        FROM breeds LEFT JOIN pet_types USING (type_id)
    ) b ON b.breed_id = a.breed_id
    LEFT JOIN (
        SELECT shelter_id, min(shelter_id) OVER (PARTITION BY {SHELTER_COLUMNS}) AS survivor FROM shelters
    ) s ON s.shelter_id = a.shelter_id"""

REFRESH_TYPE_TREND_AFTER_LOAD = f"""{WITH_BATCHES_LOADED}
    SELECT snapshot_date, type, count(*) FILTER (NOT is_new) AS total_before,
        count(*) FILTER (is_new) AS total_after, total_after - total_before AS difference
    FROM (
        SELECT snapshot_date, type, false AS is_new FROM animals JOIN pet_types USING (type_id)
        UNION ALL
        SELECT snapshot_date, type, true FROM new_animals JOIN new_pet_types USING (type_id))
    GROUP BY snapshot_date, type"""

UPSERT_STATUS_COLUMNS = f"""
    SELECT pet_id, a.name, a.age, a.gender, a.size, i.status, a.date_arrived, i.adopted_date,
        a.type_id, a.breed_id, a.shelter_id, i.snapshot_date, i.snapshot_file
    FROM {last_per_key_sql(FACTS_WITH_UUID, "pet_id", "batch_id, row_id")} i
    LEFT JOIN animals a USING (pet_id)
    UNION ALL FROM animals WHERE pet_id NOT IN (SELECT pet_id FROM {FACTS_WITH_UUID})"""

INSERT_NEW_PETS_ONLY = f"""
    SELECT * FROM animals UNION ALL
    SELECT {FACT_COLUMNS} FROM {STORABLE_FACTS} WHERE pet_id NOT IN (SELECT pet_id FROM animals)
    QUALIFY row_number() OVER (PARTITION BY pet_id ORDER BY batch_id, row_id) = 1"""

_CANDIDATES = f"(FROM animals UNION ALL BY NAME FROM {STORABLE_FACTS})"

MERGE_NEWEST_SNAPSHOT_WINS = f"""
    SELECT {FACT_COLUMNS} FROM {last_per_key_sql(_CANDIDATES, "pet_id", "snapshot_date, batch_id, row_id")}"""
