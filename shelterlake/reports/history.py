"""Reports on how pets and shelters change across snapshots.

The input is a daily history: either ``daily_history`` applied to raw rows, or the table written
by ``jobs.history``. It is deduplicated, so a window partitioned by pet or shelter contains at
most one row per snapshot date, regardless of duplicates in the raw files.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelterlake.operators.cleaning import ADOPTED, UNKNOWN, listings
from shelterlake.operators.merge import keep_last
from shelterlake.schemas import FIELDS, SHELTER_COLUMNS
from shelterlake.sources.scratch import materialize

_LISTING_ORDER = ("snapshot_file", "row_id")
_COMPARED_FIELDS = tuple(
    name for name in FIELDS if name not in ("pet_id", "snapshot_date")
)


def last_listing_per_day(rows: DataFrame) -> DataFrame:
    """Deduplicate by pet and snapshot date, keeping the last row by file name and row ID."""
    return keep_last(rows, ["pet_id", "snapshot_date"], _LISTING_ORDER)


def daily_history(raw_df: DataFrame) -> DataFrame:
    """Return one cleaned row per pet and snapshot date, dropping rows with no valid ID or date."""
    return last_listing_per_day(listings(raw_df))


def latest_changes(rows: DataFrame) -> DataFrame:
    """Return the pets added, removed or changed between the two most recent snapshot dates.

    ``rows`` is a daily history or the output of ``listings``. Only rows from those two dates
    are shuffled.
    """
    latest_dates = (
        rows.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).take(2)
    )
    new_date, old_date = [
        *(F.lit(row[0]) for row in latest_dates),
        F.lit(None),
        F.lit(None),
    ][:2]
    date_col = F.col("snapshot_date")
    values = F.struct(*_COMPARED_FIELDS)
    comparison_df = (
        rows.filter(date_col.isin(new_date, old_date))
        .groupBy("pet_id")
        .agg(
            F.max_by(
                values, F.when(date_col == new_date, F.struct(*_LISTING_ORDER))
            ).alias("new"),
            F.max_by(
                values, F.when(date_col == old_date, F.struct(*_LISTING_ORDER))
            ).alias("old"),
        )
    )
    changed_fields = [
        F.expr(f"IF(new.{name} <=> old.{name}, NULL, '{name}')")
        for name in _COMPARED_FIELDS
    ]
    change_kind = F.expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' END"
    )
    return comparison_df.filter("NOT new <=> old").select(
        "pet_id",
        F.coalesce(change_kind, F.lit("changed")).alias("change_kind"),
        F.when(change_kind.isNull(), F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
    )


def status_periods(history: DataFrame) -> DataFrame:
    """Collapse each pet's history into SCD Type 2 periods of unchanged status and shelter.

    ``valid_to`` is the next period's start, or null for the current period. Only the first row
    of each period is kept; its end date and snapshot count are derived from the next such row.
    """
    pet_window = _pet_history_window()
    unbounded_window = pet_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct("status", *SHELTER_COLUMNS)
    period_starts_df = history.select(
        "pet_id",
        "snapshot_date",
        "status",
        *SHELTER_COLUMNS,
        (~tracked_values.eqNullSafe(F.lag(tracked_values).over(pet_window))).alias(
            "is_start"
        ),
        F.lag("snapshot_date").over(pet_window).alias("seen_before"),
        F.row_number().over(pet_window).alias("position"),
        F.max("snapshot_date").over(unbounded_window).alias("seen_last"),
        (F.count("*").over(unbounded_window) + 1).alias("end_position"),
    ).filter("is_start")
    end_position = F.coalesce(F.lead("position").over(pet_window), "end_position")
    return period_starts_df.select(
        "pet_id",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(pet_window).alias("valid_to"),
        F.coalesce(F.lead("seen_before").over(pet_window), "seen_last").alias(
            "last_seen"
        ),
        "status",
        *SHELTER_COLUMNS,
        (end_position - F.col("position")).alias("n_snapshots"),
    )


def shelter_census(history: DataFrame) -> DataFrame:
    """Count pets by status per shelter and date, with growth since the shelter's last snapshot."""
    census_df = history.groupBy("snapshot_date", *SHELTER_COLUMNS).agg(
        F.count("*").alias("n_animals"),
        F.expr("count_if(status = 'Available') AS n_available"),
        F.expr("count_if(status = 'Pending') AS n_pending"),
        F.expr("count_if(status = 'Adopted') AS n_adopted"),
    )
    previous_count = F.lag("n_animals").over(
        Window.partitionBy(*SHELTER_COLUMNS).orderBy("snapshot_date")
    )
    return census_df.withColumns(
        {
            "n_other": F.expr("n_animals - n_available - n_pending - n_adopted"),
            "growth": F.col("n_animals") - previous_count,
        }
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Compute the count and share of status transitions between consecutive listings, by type."""
    grouped_pairs = _with_previous_values(history, "status").groupBy(
        "type",
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
    )
    counts_df = grouped_pairs.agg(
        F.count("*").alias("n_pairs"), F.count_distinct("pet_id").alias("n_pets")
    )
    from_status_total = F.sum("n_pairs").over(Window.partitionBy("type", "from_status"))
    return counts_df.withColumn("share", F.col("n_pairs") / from_status_total)


def returned_pets(history: DataFrame) -> DataFrame:
    """Find returned pets: those listed as adopted whose next non-empty status is different."""
    pairs_df = _with_previous_values(
        history.filter("status != ''"), "status", "adopted_date", *SHELTER_COLUMNS
    )
    returns_df = pairs_df.filter(
        (F.col("previous.status") == ADOPTED) & (F.col("status") != ADOPTED)
    )
    return returns_df.selectExpr(
        "pet_id",
        "snapshot_date AS returned_on",
        "status AS new_status",
        *(f"previous.{name}" for name in ("adopted_date", *SHELTER_COLUMNS)),
        "datediff(snapshot_date, previous.adopted_date) AS days_away",
    )


def shelter_transfers(history: DataFrame) -> DataFrame:
    """Count pet transfers between fully identified shelters, by origin and destination."""
    known_shelter_df = history.filter(F.col("shelter_name") != UNKNOWN).dropna(
        subset=["city", "state"]
    )
    transfers_df = _with_previous_values(known_shelter_df, *SHELTER_COLUMNS).filter(
        F.col("previous") != F.struct(*SHELTER_COLUMNS)
    )
    suffixes = dict(zip(SHELTER_COLUMNS, ("name", "city", "state")))
    return transfers_df.groupBy(
        *(
            F.col(f"previous.{column}").alias(f"from_{suffix}")
            for column, suffix in suffixes.items()
        ),
        *(F.col(column).alias(f"to_{suffix}") for column, suffix in suffixes.items()),
    ).agg(
        F.count("*").alias("n_transfers"),
        F.count_distinct("pet_id").alias("n_pets"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )


def month_end_counts(rows: DataFrame) -> DataFrame:
    """Count pets by last known type and status at the end of each month that has a snapshot.

    ``rows`` is a daily history or the output of ``listings``. To avoid replicating pets into
    every later month, each pet emits a +1 delta when it enters a group and a -1 delta when it
    is next listed. The running totals are then forward-filled across months.
    """
    monthly_df = keep_last(
        rows.withColumn("month", F.last_day("snapshot_date")),
        ["pet_id", "month"],
        ["snapshot_date", *_LISTING_ORDER],
    )
    next_listed_month = F.lead("month").over(
        Window.partitionBy("pet_id").orderBy("month")
    )
    deltas_df = monthly_df.withColumn("until", next_listed_month).selectExpr(
        "type", "status", "stack(2, month, 1, until, -1) AS (month, step)"
    )
    net_changes_df = materialize(
        deltas_df.filter("month IS NOT NULL")
        .groupBy("type", "status", "month")
        .agg(F.sum("step").alias("change"), F.expr("count_if(step = 1) AS entered"))
    )
    group_window = Window.partitionBy("type", "status").orderBy("month")
    running_totals_df = net_changes_df.withColumns(
        {
            "n_animals": F.sum("change").over(group_window),
            "until": F.lead("month").over(group_window),
        }
    ).withColumn("all_months", net_changes_df.agg(F.collect_set("month")).scalar())
    months_in_range_sql = (
        "filter(all_months, day -> day >= month AND (until IS NULL OR day < until))"
    )
    filled_df = running_totals_df.filter("n_animals > 0").withColumn(
        "month_end", F.explode(F.expr(months_in_range_sql))
    )
    return filled_df.selectExpr(
        "month_end",
        "type",
        "status",
        "n_animals",
        "IF(month_end = month, entered, 0) AS n_listed",
    )


def _pet_history_window() -> WindowSpec:
    return Window.partitionBy("pet_id").orderBy("snapshot_date")


def _with_previous_values(history: DataFrame, *columns: str) -> DataFrame:
    """Add the lagged ``columns`` as a ``previous`` struct and drop each pet's first row."""
    previous = F.lag(F.struct(*columns)).over(_pet_history_window())
    return history.withColumn("previous", previous).filter("previous IS NOT NULL")
