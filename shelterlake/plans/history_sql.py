"""DuckDB reference queries for ``plans.history``."""

from shelterlake.plans.common_sql import (
    FIELDS,
    HISTORY,
    VALID_ID_ROWS,
    LISTINGS,
    SHELTER_COLUMNS,
)

_BY_DAY_WINDOW = "WINDOW by_day AS (PARTITION BY pet_id ORDER BY snapshot_date)"
_CHANGED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN n.{name} IS DISTINCT FROM o.{name} THEN '{name}' END"
    for name in FIELDS.split(", ")[1:-1]
)

PET_DAILY_HISTORY = f"SELECT {FIELDS}, snapshot_file FROM {HISTORY}"

DIFF_LATEST_SNAPSHOTS = f"""
    WITH ranked AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS recency FROM {HISTORY})
    SELECT coalesce(n.pet_id, o.pet_id) AS pet_id,
        CASE WHEN o.pet_id IS NULL THEN 'added' WHEN n.pet_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        CASE WHEN n.pet_id = o.pet_id THEN concat_ws(',', {_CHANGED_FIELD_EXPRS}) END AS changed_fields,
        o.status AS old_status, n.status AS new_status
    FROM (FROM ranked WHERE recency = 1) n
    FULL JOIN (FROM ranked WHERE recency = 2) o ON o.pet_id = n.pet_id
    WHERE changed_fields IS DISTINCT FROM ''"""

PET_STATUS_PERIODS = f"""
    SELECT pet_id, min(snapshot_date) AS valid_from,
        lead(min(snapshot_date)) OVER (PARTITION BY pet_id ORDER BY min(snapshot_date)) AS valid_to,
        max(snapshot_date) AS last_seen, status, {SHELTER_COLUMNS}, count(*) AS n_snapshots
    FROM (
        SELECT *, row_number() OVER by_day - row_number() OVER (
            PARTITION BY pet_id, status, {SHELTER_COLUMNS} ORDER BY snapshot_date) AS run
        FROM {HISTORY} {_BY_DAY_WINDOW})
    GROUP BY pet_id, status, {SHELTER_COLUMNS}, run"""

SHELTER_CENSUS_BY_DAY = f"""
    SELECT snapshot_date, {SHELTER_COLUMNS}, count(*) AS n_animals,
        count(*) FILTER (status = 'Available') AS n_available,
        count(*) FILTER (status = 'Pending') AS n_pending,
        count(*) FILTER (status = 'Adopted') AS n_adopted,
        count(*) FILTER (coalesce(status, '') NOT IN ('Available', 'Pending', 'Adopted'))
            AS n_other,
        count(*) - lag(count(*)) OVER (PARTITION BY {SHELTER_COLUMNS} ORDER BY snapshot_date) AS growth
    FROM {HISTORY} GROUP BY snapshot_date, {SHELTER_COLUMNS}"""

STATUS_TRANSITIONS = f"""
    SELECT type, from_status, status AS to_status, count(*) AS n_pairs,
        count(DISTINCT pet_id) AS n_pets,
        count(*) / sum(count(*)) OVER (PARTITION BY type, from_status) AS share
    FROM (
        SELECT *, lag(status) OVER by_day AS from_status FROM {HISTORY}
        {_BY_DAY_WINDOW} QUALIFY row_number() OVER by_day > 1)
    GROUP BY type, from_status, status"""

RETURNED_PETS = f"""
    SELECT pet_id, lead(snapshot_date) OVER by_day AS returned_on,
        lead(status) OVER by_day AS new_status, adopted_date, {SHELTER_COLUMNS},
        (returned_on - adopted_date)::INT AS days_away
    FROM {HISTORY} WHERE status <> ''
    {_BY_DAY_WINDOW} QUALIFY status = 'Adopted' AND new_status <> 'Adopted'"""

SHELTER_TRANSFERS = f"""
    SELECT from_name, from_city, from_state,
        shelter_name AS to_name, city AS to_city, state AS to_state,
        count(*) AS n_transfers, count(DISTINCT pet_id) AS n_pets,
        min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM (
        SELECT *, lag(shelter_name) OVER by_day AS from_name,
            lag(city) OVER by_day AS from_city, lag(state) OVER by_day AS from_state
        FROM {HISTORY} WHERE shelter_name <> 'Unknown' AND city IS NOT NULL AND state IS NOT NULL
        {_BY_DAY_WINDOW})
    WHERE from_name <> shelter_name OR from_city <> city OR from_state <> state GROUP BY ALL"""

SHELTER_TRANSFER_NETWORKS = f"""
    WITH RECURSIVE moves AS MATERIALIZED (
        SELECT [from_name, from_city, from_state] AS a, [to_name, to_city, to_state] AS b
        FROM ({SHELTER_TRANSFERS})),
    links AS MATERIALIZED (SELECT DISTINCT * FROM (FROM moves UNION ALL SELECT b, a FROM moves)),
    reach(a, b) AS (
        FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
    SELECT a[1] AS shelter_name, a[2] AS city, a[3] AS state,
        min(b)[1] AS network_name, min(b)[2] AS network_city, min(b)[3] AS network_state,
        count(*) AS network_size, (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_partners
    FROM reach GROUP BY reach.a"""

ANIMALS_AS_OF_MONTH_END = f"""
    WITH history AS MATERIALIZED {HISTORY}
    SELECT month_end, type, status, count(*) AS n_animals,
        count(*) FILTER (last_day(snapshot_date) = month_end) AS n_listed
    FROM (
        FROM (SELECT DISTINCT last_day(snapshot_date) AS month_end FROM history)
        JOIN history ON snapshot_date <= month_end
        QUALIFY row_number() OVER (PARTITION BY month_end, pet_id ORDER BY snapshot_date DESC) = 1)
    GROUP BY month_end, type, status"""

LINK_REREGISTERED_PETS = f"""
    WITH RECURSIVE registrations AS MATERIALIZED (
        SELECT DISTINCT pet_id, CASE WHEN name IS NOT NULL AND date_arrived IS NOT NULL
            THEN dense_rank() OVER (ORDER BY name, type, breed, date_arrived, {SHELTER_COLUMNS})
        END AS details
        FROM {VALID_ID_ROWS}),
    links AS MATERIALIZED (
        SELECT DISTINCT x.pet_id AS a, y.pet_id AS b
        FROM registrations x JOIN registrations y USING (details)),
    reach(a, b) AS (
        SELECT DISTINCT pet_id, pet_id FROM registrations
        UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
    SELECT a AS pet_id, min(b) AS animal_id, count(*) AS group_size FROM reach GROUP BY a"""

# Exact counts and sets used to check ``approx_distinct_pets`` and ``approx_snapshot_overlap``.
EXACT_DISTINCT_PETS = f"""
    SELECT state, period, count(DISTINCT pet_id) AS n_pets
    FROM (SELECT *, unnest([strftime(snapshot_date, '%Y-%m'), 'all']) AS period FROM {LISTINGS})
    GROUP BY ALL"""

PETS_BY_FILE = (
    f"SELECT snapshot_file, list(pet_id) AS pets FROM {VALID_ID_ROWS} GROUP BY ALL"
)
