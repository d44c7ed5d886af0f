"""Reports on length of stay, shelter occupancy and animals awaiting adoption."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.operators.filters import filter_latest_date, has_status
from shelterlake.operators.merge import top_n_per_group
from shelterlake.schemas import SHELTER_COLUMNS
from shelterlake.sources.tables import Tables


def completed_stays(animals_df: DataFrame) -> DataFrame:
    """Add ``stay``, the days from arrival to adoption, and keep rows where it is non-negative."""
    return animals_df.withColumn(
        "stay", F.datediff("adopted_date", "date_arrived")
    ).filter("stay >= 0")


def adoption_rates(tables: Tables) -> DataFrame:
    """Roll up adoption rates on the latest date by shelter, city and state, with a grand total."""
    counts_by_id_df = (
        filter_latest_date(tables.animals)
        .groupBy("shelter_id")
        .agg(F.count("*").alias("animals"), F.count("adopted_date").alias("adoptions"))
    )
    rollup_level_sql = (
        "elt(bit_count(grouping_id()) + 1, 'shelter', 'city', 'state', 'total')"
    )
    totals_df = (
        counts_by_id_df.join(tables.shelters, "shelter_id")
        .rollup("state", "city", "shelter_name")
        .agg(
            F.expr(rollup_level_sql).alias("rollup_level"),
            F.sum("animals").alias("total_animals"),
            F.sum("adoptions").alias("total_adoptions"),
        )
    )
    return totals_df.selectExpr(
        "rollup_level",
        "* EXCEPT (rollup_level)",
        "total_adoptions / total_animals AS adoption_rate",
    )


def stay_lengths_by_breed(tables: Tables) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum length of stay by type and breed.

    Quantiles are exact. They are computed from a histogram of whole days, whose size does not
    grow with the number of animals.
    """
    stays_df = _with_type_and_breed(completed_stays(tables.animals), tables)
    histogram_df = stays_df.groupBy("type", "breed", "stay").agg(
        F.count("*").alias("n")
    )
    summary_df = histogram_df.groupBy("type", "breed").agg(
        F.expr("sum(n) AS n_stays"),
        F.expr("sum(stay * n) / sum(n) AS mean_days"),
        F.expr("percentile(stay, array(0.5, 0.9), n) AS quantiles"),
        F.expr("max(stay) AS max_days"),
    )
    return summary_df.selectExpr(
        "type",
        "breed",
        "n_stays",
        "mean_days",
        "quantiles[0] AS median_days",
        "quantiles[1] AS p90_days",
        "max_days",
    )


def daily_occupancy(tables: Tables) -> DataFrame:
    """Count animals in care per shelter on each day between the first and last snapshot dates.

    An animal is in care from its arrival until its last snapshot or the day before its adoption.
    Each animal emits two deltas instead of one row per day; only the running totals are
    exploded into daily rows.
    """
    animals_df = tables.animals
    min_snapshot_date = animals_df.agg(F.min("snapshot_date")).scalar()
    care_intervals_df = (
        animals_df.dropna(subset=["date_arrived", "snapshot_date"])
        .withColumn("first", F.greatest("date_arrived", min_snapshot_date))
        .withColumn("gone", F.least(F.date_add("snapshot_date", 1), "adopted_date"))
        .filter("first < gone")
    )
    deltas_sql = "stack(2, first, 1, first = date_arrived, gone, -1, false) AS (day, step, arrives)"
    net_changes_df = (
        care_intervals_df.selectExpr("shelter_id", deltas_sql)
        .groupBy("shelter_id", "day")
        .agg(F.sum("step").alias("change"), F.count_if("arrives").alias("arrivals"))
        .join(tables.shelters, "shelter_id")
        .groupBy(*SHELTER_COLUMNS, "day")
        .agg(*_sum_columns("change", "arrivals"))
    )
    shelter_window = Window.partitionBy(*SHELTER_COLUMNS).orderBy("day")
    running_totals_df = net_changes_df.withColumns(
        {
            "n_in_care": F.sum("change").over(shelter_window),
            "until": F.lead("day").over(shelter_window),
        }
    )
    day_offsets = F.explode(F.expr("sequence(0, datediff(until, day) - 1)"))
    return (
        running_totals_df.filter("n_in_care > 0")
        .withColumn("offset", day_offsets)
        .selectExpr(
            *SHELTER_COLUMNS,
            "date_add(day, offset) AS care_date",
            "n_in_care",
            "IF(offset = 0, arrivals, 0) AS n_arrived",
        )
    )


def weekly_flow(tables: Tables) -> DataFrame:
    """Count arrivals and adoptions by state and week (Monday start), with a running balance."""
    events_df = tables.animals.selectExpr(
        "shelter_id",
        "stack(2, date_arrived, true, adopted_date, false) AS (day, arrives)",
    )
    weekly_df = (
        events_df.filter("day IS NOT NULL")
        .groupBy("shelter_id", F.expr("date_sub(day, weekday(day)) AS week_start"))
        .agg(
            F.expr("count_if(arrives) AS n_arrivals"),
            F.expr("count_if(NOT arrives) AS n_adoptions"),
        )
        .join(tables.shelters, "shelter_id", "left")
        .groupBy("state", "week_start")
        .agg(*_sum_columns("n_arrivals", "n_adoptions"))
    )
    state_window = Window.partitionBy("state").orderBy("week_start")
    return weekly_df.withColumn(
        "running_balance", F.expr("sum(n_arrivals - n_adoptions)").over(state_window)
    )


def top_breeds(tables: Tables, places: int = 3) -> DataFrame:
    """Rank each shelter's top breeds on the latest date, with their share of its animals."""
    counts_by_id_df = (
        filter_latest_date(tables.animals)
        .groupBy("shelter_id", "type_id", "breed_id")
        .count()
    )
    breed_counts_df = (
        _with_type_and_breed(counts_by_id_df, tables)
        .join(tables.shelters, "shelter_id")
        .groupBy(*SHELTER_COLUMNS, "type", "breed")
        .agg(F.sum("count").alias("total_animals"))
    )
    shelter_total = F.sum("total_animals").over(Window.partitionBy(*SHELTER_COLUMNS))
    shares_df = breed_counts_df.withColumn(
        "share", F.col("total_animals") / shelter_total
    )
    top_df = top_n_per_group(
        shares_df, SHELTER_COLUMNS, [F.desc("total_animals"), "type", "breed"], places
    )
    return top_df.select(
        *SHELTER_COLUMNS, "place", "type", "breed", "total_animals", "share"
    )


def longest_waiting(tables: Tables, places: int = 10) -> DataFrame:
    """Return the longest-waiting available animals of each type on the latest date."""
    waiting_df = (
        filter_latest_date(tables.animals)
        .withColumn("days_waiting", F.datediff("snapshot_date", "date_arrived"))
        .filter(has_status("available"))
        .filter("adopted_date IS NULL AND days_waiting >= 0")
        .join(tables.pet_types, "type_id")
    )
    top_df = top_n_per_group(
        waiting_df, ["type"], [F.desc("days_waiting"), "pet_id"], places
    )
    return top_df.join(tables.shelters, "shelter_id", "left").select(
        "type", "place", "pet_id", "name", "shelter_name", "days_waiting"
    )


def adoption_curve(tables: Tables) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share still waiting, by type and length of stay.

    An animal that was not adopted by its own snapshot date is right-censored at that date.
    """
    stays_df = tables.animals.filter("snapshot_date IS NOT NULL").selectExpr(
        "type_id",
        "coalesce(adopted_date <= snapshot_date, false) AS adopted",
        "datediff(least(adopted_date, snapshot_date), date_arrived) AS stay_days",
    )
    outcome_counts_df = (
        stays_df.filter("stay_days >= 0")
        .join(tables.pet_types, "type_id")
        .groupBy("type", "stay_days")
        .agg(
            F.expr("count_if(adopted) AS n_adopted"),
            F.expr("count_if(NOT adopted) AS n_censored"),
        )
    )
    type_window = Window.partitionBy("type")
    n_at_risk = F.expr("sum(n_adopted + n_censored)").over(
        type_window.orderBy(F.desc("stay_days"))
    )
    survival_prob = F.product(F.expr("1 - n_adopted / n_at_risk")).over(
        type_window.orderBy("stay_days")
    )
    return outcome_counts_df.withColumn("n_at_risk", n_at_risk).select(
        "type",
        "stay_days",
        "n_at_risk",
        "n_adopted",
        "n_censored",
        survival_prob.alias("still_waiting"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _with_type_and_breed(animals_df: DataFrame, tables: Tables) -> DataFrame:
    return animals_df.join(tables.pet_types, "type_id").join(
        tables.breeds.drop("type_id"), "breed_id"
    )
