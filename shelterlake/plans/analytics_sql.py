"""DuckDB reference queries for ``plans.analytics``."""

from shelterlake.plans.common_sql import LATEST_BY_DATE, LATEST_DATE, SHELTER_COLUMNS

ADOPTION_RATE_ROLLUP = f"""
    SELECT CASE grouping(state, city, shelter_name)
            WHEN 0 THEN 'shelter' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total'
        END AS rollup_level,
        state, city, shelter_name, count(*) AS total_animals,
        count(adopted_date) AS total_adoptions, count(adopted_date) / count(*) AS adoption_rate
    FROM {LATEST_BY_DATE} JOIN shelters USING (shelter_id)
    GROUP BY ROLLUP (state, city, shelter_name) HAVING count(*) > 0"""

LENGTH_OF_STAY_BY_BREED = """
    SELECT type, breed, count(*) AS n_stays, avg(stay) AS mean_days,
        quantile_cont(stay::DOUBLE, 0.5) AS median_days,
        quantile_cont(stay::DOUBLE, 0.9) AS p90_days, max(stay)::INT AS max_days
    FROM (SELECT *, adopted_date - date_arrived AS stay FROM animals)
    JOIN pet_types USING (type_id) JOIN breeds USING (breed_id) WHERE stay >= 0 GROUP BY ALL"""

SHELTER_OCCUPANCY_BY_DAY = f"""
    SELECT {SHELTER_COLUMNS}, care_date, count(*) AS n_in_care,
        count(*) FILTER (care_date = date_arrived) AS n_arrived
    FROM animals JOIN shelters USING (shelter_id) JOIN (
        SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS care_date
        FROM animals) ON care_date BETWEEN date_arrived AND snapshot_date
    WHERE adopted_date IS NULL OR care_date < adopted_date GROUP BY {SHELTER_COLUMNS}, care_date"""

WEEKLY_ARRIVALS_AND_ADOPTIONS = """
    SELECT state, week_start, count(*) FILTER (step = 1) AS n_arrivals,
        count(*) FILTER (step = -1) AS n_adoptions,
        (sum(sum(step)) OVER (PARTITION BY state ORDER BY week_start))::BIGINT AS running_balance
    FROM (
        SELECT shelter_id, date_trunc('week', date_arrived)::DATE AS week_start, 1 AS step
        FROM animals
        UNION ALL SELECT shelter_id, date_trunc('week', adopted_date)::DATE, -1 FROM animals)
    LEFT JOIN shelters USING (shelter_id) WHERE week_start IS NOT NULL GROUP BY state, week_start"""

TOP_BREEDS_PER_SHELTER = f"""
    SELECT {SHELTER_COLUMNS},
        (row_number() OVER (PARTITION BY {SHELTER_COLUMNS} ORDER BY count(*) DESC, type, breed))::INT
            AS place,
        type, breed, count(*) AS total_animals,
        count(*) / sum(count(*)) OVER (PARTITION BY {SHELTER_COLUMNS}) AS share
    FROM {LATEST_BY_DATE} JOIN pet_types USING (type_id) JOIN breeds USING (breed_id)
    JOIN shelters USING (shelter_id) GROUP BY {SHELTER_COLUMNS}, type, breed QUALIFY place <= 3"""

LONGEST_WAITING_ANIMALS = f"""
    SELECT type,
        (row_number() OVER (PARTITION BY type ORDER BY date_arrived, pet_id))::INT AS place,
        pet_id, name, shelter_name, (snapshot_date - date_arrived)::INT AS days_waiting
    FROM {LATEST_BY_DATE} JOIN pet_types USING (type_id) LEFT JOIN shelters USING (shelter_id)
    WHERE lower(status) = 'available' AND adopted_date IS NULL AND date_arrived <= snapshot_date
    QUALIFY place <= 10"""

TIME_TO_ADOPTION_CURVE = """
    SELECT *, product(1 - n_adopted / n_at_risk) OVER (PARTITION BY type ORDER BY stay_days)
        AS still_waiting
    FROM (
        SELECT type, stay_days,
            (sum(count(*)) OVER (PARTITION BY type ORDER BY stay_days DESC))::BIGINT AS n_at_risk,
            count(*) FILTER (adopted) AS n_adopted, count(*) FILTER (NOT adopted) AS n_censored
        FROM (
            SELECT type, coalesce(adopted_date <= snapshot_date, false) AS adopted,
                (if(adopted, adopted_date, snapshot_date) - date_arrived)::INT AS stay_days
            FROM animals JOIN pet_types USING (type_id))
        WHERE stay_days >= 0 GROUP BY type, stay_days)"""

MERGE_SHELTER_SPELLINGS = f"""
    WITH RECURSIVE spellings AS MATERIALIZED (
        SELECT {SHELTER_COLUMNS}, count(pet_id) AS n_animals, lower(shelter_name) AS text,
            row_number() OVER (ORDER BY {SHELTER_COLUMNS}) AS id,
            dense_rank() OVER (ORDER BY lower(city), lower(state)) AS town
        FROM shelters LEFT JOIN animals USING (shelter_id) GROUP BY {SHELTER_COLUMNS}),
    links AS MATERIALIZED (
        SELECT DISTINCT x.id AS a, y.id AS b
        FROM (SELECT *, unnest(range(length(text) + 1)) AS kept FROM spellings) x
        JOIN spellings y USING (town)
        WHERE left(x.text, kept) = left(y.text, kept) AND (
            substr(x.text, kept + 2) IN (substr(y.text, kept + 1), substr(y.text, kept + 2))
            OR substr(x.text, kept + 1) = substr(y.text, kept + 2))),
    reach(a, b) AS (
        FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
    SELECT x.shelter_name, x.city, x.state, x.n_animals, count(*) AS group_size,
        first(y.shelter_name ORDER BY y.n_animals DESC, y.shelter_name) AS canonical_name
    FROM reach JOIN spellings x ON x.id = a JOIN spellings y ON y.id = b GROUP BY ALL"""

# Sorted lengths of stay, used to check the ranks estimated by ``approx_stay_quantiles``.
SORTED_STAYS = """
    SELECT state, type, list_sort(list(adopted_date - date_arrived)) AS stays
    FROM animals JOIN pet_types USING (type_id) JOIN shelters USING (shelter_id)
    WHERE adopted_date >= date_arrived GROUP BY ALL"""

# Expected output of the three prediction queries, excluding the prediction column.
CHANCE_OUTCOMES = f"""
    SELECT pet_id,
        CASE WHEN age_of_stay >= 75 THEN 'train' WHEN age_of_stay >= 30 THEN 'test' ELSE 'score' END
            AS data_split,
        if(data_split = 'score', NULL,
            coalesce(adopted_date - date_arrived BETWEEN 0 AND 30, false)) AS adopted_in_30
    FROM (SELECT *, {LATEST_DATE} - date_arrived AS age_of_stay FROM animals)
    WHERE age_of_stay IS NOT NULL"""

STAY_OUTCOMES = f"""
    SELECT pet_id,
        CASE WHEN actual_days IS NULL THEN 'score'
            WHEN adopted_date <= {LATEST_DATE} - 45 THEN 'train' ELSE 'test' END AS data_split,
        actual_days
    FROM (
        SELECT *, if(
            adopted_date - date_arrived BETWEEN 0 AND 365 AND adopted_date <= {LATEST_DATE},
            adopted_date - date_arrived, NULL) AS actual_days
        FROM animals)"""

ARRIVAL_OUTCOMES = f"""
    SELECT state, today - back::INT AS arrival_date,
        count(*) FILTER (date_arrived = today - back::INT) AS actual,
        count(*) FILTER (today - date_arrived BETWEEN 14 AND 69) / 56 AS baseline
    FROM (SELECT *, {LATEST_DATE} AS today, unnest(range(14)) AS back FROM animals)
    JOIN shelters USING (shelter_id) WHERE state IS NOT NULL
    GROUP BY state, today, back HAVING min(date_arrived) <= today - 14"""
