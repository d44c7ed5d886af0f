"""Shared subqueries for the DuckDB reference queries.

These deliberately avoid the library's helpers so that they validate it independently.
"""

FIELDS = (
    "pet_id, name, age, gender, size, status, date_arrived, adopted_date, "
    "type, breed, shelter_name, city, state, snapshot_date"
)
FIELD_LIST = str(FIELDS.split(", "))
FACT_COLUMNS = (
    "pet_id, name, age, gender, size, status, date_arrived, adopted_date, "
    "type_id, breed_id, shelter_id, snapshot_date, snapshot_file"
)
SHELTER_COLUMNS = "shelter_name, city, state"

# Strings treated as null in raw fields.
NULL_MARKERS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

HAS_UUID = (
    "coalesce(regexp_full_match(pet_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'),"
    " false)"
)
AGE_IN_INT_RANGE = "coalesce(age BETWEEN -2147483648 AND 2147483647, true)"
FILE_NAME_MATCHES = "snapshot_file GLOB 'animals_snapshot_*.csv'"
MISSING_COLUMNS = f"""coalesce(array_to_string(list_filter(
    {FIELD_LIST},
    lambda field: NOT coalesce(list_contains(header_names, field), false)), ','), '')"""


def null_if_missing_sql(column: str) -> str:
    return f"CASE WHEN {column} NOT IN {NULL_MARKERS} THEN {column} END"


def surrogate_key_sql(table: str, *columns: str) -> str:
    parts = "".join(
        f" || coalesce(':' || length({c}) || ':' || {c}, ':~')" for c in columns
    )
    return f"md5('{table}'{parts})::UUID::VARCHAR"


def last_per_key_sql(relation: str, keys: str, order_by: str) -> str:
    """Build a subquery that keeps the last row per key by ``order_by``; nulls sort lowest."""
    order_desc = ", ".join(f"{name} DESC NULLS LAST" for name in order_by.split(", "))
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_desc})"
    return f"(FROM {relation} QUALIFY {row_number} = 1)"


def join_dimensions_sql(
    animals: str, pet_types: str, breeds: str, shelters: str
) -> str:
    return f"""(
    SELECT {FIELDS}, snapshot_file FROM {animals} a
    LEFT JOIN {pet_types} t ON t.type_id = a.type_id
    LEFT JOIN {breeds} b ON b.breed_id = a.breed_id
    LEFT JOIN {shelters} s ON s.shelter_id = a.shelter_id)"""


def _trim_sql(column: str) -> str:
    padding = rf"[{WHITESPACE_CHARS}\x1c-\x1f]+"
    return f"regexp_replace({null_if_missing_sql(column)}, '^{padding}|{padding}$', '', 'g')"


def _title_case_sql(column: str) -> str:
    tokens = rf"regexp_extract_all({column}, '\p{{L}}+|\P{{L}}+')"
    capitalized = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return (
        f"CASE WHEN {column} = '' THEN '' ELSE array_to_string({capitalized}, '') END"
    )


def _parse_date_sql(column: str) -> str:
    return rf"""CASE
        WHEN regexp_matches({column}, '^(\d\d/\d\d/)?0000') THEN NULL
        WHEN regexp_matches({column}, '^\d{{4}}-\d\d-\d\d([ T]|$)')
            THEN try_strptime({column}[:10], '%Y-%m-%d')
        WHEN regexp_matches({column}, '^\d\d/\d\d/\d{{4}}([ T]|$)')
            THEN try_strptime({column}[:10], '%m/%d/%Y') END::DATE"""


_TRIMMED_FIELDS = ", ".join(
    f"{null_if_missing_sql(name) if name in ('name', 'gender', 'size') else _trim_sql(name)} AS {name}"
    for name in FIELDS.split(", ")
)

PARSED = rf"""(
    SELECT * REPLACE (
        CASE WHEN age_is_number AND TRY_CAST(age AS DOUBLE) % 1 = 0
            THEN TRY_CAST(TRY_CAST(age AS DECIMAL(38, 0)) AS BIGINT) END AS age,
        {_title_case_sql("status")} AS status,
        coalesce({_title_case_sql("type")}, 'Unknown') AS type,
        coalesce(breed, 'Unknown') AS breed,
        coalesce(shelter_name, 'Unknown') AS shelter_name,
        {_parse_date_sql("date_arrived")} AS date_arrived,
        {_parse_date_sql("adopted_date")} AS adopted_date,
        {_parse_date_sql("snapshot_date")} AS snapshot_date)
    FROM (
        SELECT *, coalesce(
            regexp_full_match(age, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) AS age_is_number
        FROM (SELECT row_id, snapshot_file, {_TRIMMED_FIELDS} FROM raw_animals)))"""

CLEANED = f"""(
    SELECT * EXCLUDE (age_is_number) REPLACE (
        CASE WHEN adopted_date IS NOT NULL THEN 'Adopted' ELSE status END AS status,
        coalesce(adopted_date, if(status = 'Adopted', snapshot_date, NULL)) AS adopted_date),
        age_is_number AND (age IS NULL OR NOT {AGE_IN_INT_RANGE}) AS bad_age,
        NOT {HAS_UUID} AS bad_id
    FROM {PARSED})"""

REPAIR_COUNTS = """count(*) AS n_rows,
    count(*) FILTER (adopted_date IS NOT NULL AND status IS DISTINCT FROM 'Adopted')
        AS status_repairs,
    count(*) FILTER (adopted_date IS NULL AND status = 'Adopted') AS date_fills"""

VALID_ID_ROWS = (
    f"(SELECT * REPLACE (lower(pet_id) AS pet_id) FROM {CLEANED} WHERE NOT bad_id)"
)
LISTINGS = f"(FROM {VALID_ID_ROWS} WHERE snapshot_date IS NOT NULL)"
HISTORY = last_per_key_sql(LISTINGS, "pet_id, snapshot_date", "snapshot_file, row_id")

TYPE_ID = f"{surrogate_key_sql('pet_types', 'type')} AS type_id"
BREED_ID = f"{surrogate_key_sql('breeds', 'type', 'breed')} AS breed_id"
SHELTER_ID = (
    f"{surrogate_key_sql('shelters', 'shelter_name', 'city', 'state')} AS shelter_id"
)

FACTS_WITH_UUID = f"""(
    SELECT * REPLACE (lower(pet_id) AS pet_id) FROM curated_animals WHERE {HAS_UUID})"""
STORABLE_FACTS = f"""(
    SELECT * REPLACE (TRY_CAST(age AS INT) AS age) FROM {FACTS_WITH_UUID} WHERE {AGE_IN_INT_RANGE})"""

STORED_ANIMALS = join_dimensions_sql("animals", "pet_types", "breeds", "shelters")
LATEST_DATE = "(SELECT max(snapshot_date) FROM animals)"
LATEST_LOAD = (
    "(FROM loaded_snapshots ORDER BY loaded_at DESC, snapshot_file DESC LIMIT 1)"
)
LATEST_FILE = f"(SELECT snapshot_file FROM {LATEST_LOAD})"
LATEST_BY_DATE = f"(FROM animals WHERE snapshot_date = {LATEST_DATE})"
LATEST_BY_LOAD = f"(FROM animals WHERE snapshot_file = {LATEST_FILE})"


def file_outcomes_sql(ledger: str = "loaded_snapshots") -> str:
    return f"""(
    SELECT snapshot_file, arrived_at, coalesce(n_rows, 0) AS n_rows, only_date, CASE
        WHEN NOT {FILE_NAME_MATCHES} THEN 'ignored'
        WHEN snapshot_file IN (SELECT snapshot_file FROM {ledger}) THEN 'skipped'
        WHEN {MISSING_COLUMNS} <> '' THEN 'missing_columns'
        WHEN any_bad_age THEN 'bad_age'
        WHEN only_date IS NULL THEN 'bad_date'
        WHEN any_bad_id THEN 'bad_id'
        ELSE 'loadable' END AS outcome
    FROM raw_files LEFT JOIN (
        SELECT snapshot_file, count(*) AS n_rows,
            bool_or(bad_age) AS any_bad_age, bool_or(bad_id) AS any_bad_id,
            CASE WHEN count(DISTINCT snapshot_date) = 1 THEN max(snapshot_date) END AS only_date
        FROM {CLEANED} GROUP BY snapshot_file) USING (snapshot_file))"""


def loadable_rows_sql(ledger: str = "loaded_snapshots") -> str:
    return f"""(FROM {VALID_ID_ROWS} JOIN {file_outcomes_sql(ledger)} USING (snapshot_file)
    WHERE outcome = 'loadable')"""


def animals_after_upsert_sql(
    relation: str, order_by: str = "snapshot_file, row_id"
) -> str:
    """Build a query for the denormalized animals after upserting cleaned rows in the given order."""
    return f"""
    WITH incoming AS MATERIALIZED {last_per_key_sql(relation, "pet_id", order_by)}
    SELECT * REPLACE (age::INT AS age) FROM (SELECT {FIELDS}, snapshot_file FROM incoming)
    UNION ALL FROM {STORED_ANIMALS} WHERE pet_id NOT IN (SELECT pet_id FROM incoming)"""


def _orphan_keys_sql(child: str, key: str, parent: str) -> str:
    return f"""
    SELECT batch_id, '{child}.{key}' AS foreign_key, {key} AS missing_id, count(*) AS n_rows
    FROM curated_{child} c
    WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent}) AND NOT EXISTS (
        FROM curated_{parent} p WHERE p.batch_id = c.batch_id AND p.{key} = c.{key})
    GROUP BY ALL"""


ORPHAN_KEYS = f"""({_orphan_keys_sql("animals", "type_id", "pet_types")}
    UNION ALL {_orphan_keys_sql("animals", "breed_id", "breeds")}
    UNION ALL {_orphan_keys_sql("animals", "shelter_id", "shelters")}
    UNION ALL {_orphan_keys_sql("breeds", "type_id", "pet_types")})"""

MANDATORY_VALUES = """(
    SELECT batch_id, 'pet_types' AS table_name, 'type' AS column_name, type AS value
    FROM curated_pet_types
    UNION ALL SELECT batch_id, 'breeds', 'breed', breed FROM curated_breeds
    UNION ALL SELECT batch_id, 'shelters', 'shelter_name', shelter_name FROM curated_shelters
    UNION ALL SELECT batch_id, 'animals', 'pet_id', pet_id FROM curated_animals)"""

BATCH_OUTCOMES = f"""(
    WITH alone AS MATERIALIZED (
        SELECT batch_id, coalesce(n_rows, 0) AS n_rows, only_file, only_date, CASE
            WHEN only_file IS NULL THEN 'bad_file'
            WHEN only_date IS NULL THEN 'bad_date'
            WHEN only_file IN (SELECT snapshot_file FROM loaded_snapshots) THEN 'skipped'
            WHEN NOT storable THEN 'bad_value'
            WHEN batch_id IN (SELECT batch_id FROM {MANDATORY_VALUES} WHERE value IS NULL)
                THEN 'null_label'
            WHEN batch_id IN (SELECT batch_id FROM {ORPHAN_KEYS}) THEN 'orphan'
            ELSE 'loaded' END AS verdict
        FROM (SELECT DISTINCT batch_id FROM {MANDATORY_VALUES}) LEFT JOIN (
            SELECT batch_id, count(*) AS n_rows, bool_and({HAS_UUID} AND {AGE_IN_INT_RANGE}) AS storable,
                if(count(DISTINCT snapshot_file) = 1, max(snapshot_file), NULL) AS only_file,
                if(count(DISTINCT snapshot_date) = 1, max(snapshot_date), NULL) AS only_date
            FROM curated_animals GROUP BY batch_id) USING (batch_id))
    SELECT batch_id,
        CASE WHEN verdict <> 'bad_date' AND EXISTS (
            FROM alone e
            WHERE e.verdict = 'loaded' AND e.only_file = a.only_file AND e.batch_id < a.batch_id)
        THEN 'skipped' ELSE verdict END AS outcome,
        n_rows, only_file AS snapshot_file, only_date AS snapshot_date
    FROM alone a)"""


def _upsert_batches_cte(table: str, key: str, order_by: str = "batch_id") -> str:
    projection = (
        "* REPLACE (lower(pet_id) AS pet_id, age::INT AS age)"
        if key == "pet_id"
        else "*"
    )
    union_sql = f"""(FROM {table} UNION ALL BY NAME
        SELECT {projection} FROM curated_{table} WHERE batch_id IN (FROM loaded_batches))"""
    return f"new_{table} AS {last_per_key_sql(union_sql, key, order_by)}"


# CTEs for the post-load warehouse tables: new_animals, new_pet_types, new_breeds and new_shelters.
WITH_BATCHES_LOADED = f"""
    WITH loaded_batches AS MATERIALIZED (
        SELECT batch_id FROM {BATCH_OUTCOMES} WHERE outcome = 'loaded'),
    {_upsert_batches_cte("pet_types", "type_id")},
    {_upsert_batches_cte("breeds", "breed_id")},
    {_upsert_batches_cte("shelters", "shelter_id")},
    {_upsert_batches_cte("animals", "pet_id", "batch_id, row_id")}"""
