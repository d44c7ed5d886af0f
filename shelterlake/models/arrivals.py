"""Daily intake forecasts per state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.filters import latest_date
from shelterlake.operators.joins import count_by_label
from shelterlake.sources.scratch import materialize
from shelterlake.sources.tables import Tables

TEST_DAYS = 14
BASELINE_DAYS = 56
# Exponential smoothing half-lives, in weeks, for the overall level, each state's share of it,
# and day-of-week seasonality.
LEVEL_HALF_LIFE = 1
SHARE_HALF_LIFE = 8
WEEKDAY_HALF_LIFE = 16


def backtest_arrivals(tables: Tables) -> DataFrame:
    """Return forecast and actual daily arrivals per state, holding out the last 14 days.

    The forecast is the recent weekly intake across all states, multiplied by the state's share
    and the weekday's share. Pooling the level and seasonality avoids overfitting small states.
    ``baseline`` is the state's daily mean over the 56 days before the holdout period.
    """
    animals_df = tables.animals
    shelters_df = tables.shelters.filter("state IS NOT NULL")
    daily_df = materialize(
        count_by_label(
            animals_df, shelters_df, "shelter_id", "state", "n", within=["date_arrived"]
        )
        .withColumn("today", latest_date(animals_df))
        .selectExpr("state", "today", "datediff(today, date_arrived) AS days_ago", "n")
        .filter("days_ago >= 0")
    )
    history_df = daily_df.filter(F.col("days_ago") >= TEST_DAYS)
    state_intake_df = history_df.groupBy("state", "today").agg(
        F.expr(f"{_build_smoothing_sql(SHARE_HALF_LIFE)} AS intake"),
        F.expr(f"sum(IF(days_ago < {TEST_DAYS + BASELINE_DAYS}, n, 0)) AS recent"),
    )
    horizon_df = state_intake_df.withColumn(
        "factors", _compute_weekday_factors(history_df).scalar()
    ).withColumn("days_ago", F.expr(f"explode(sequence(0, {TEST_DAYS - 1}))"))
    return horizon_df.join(
        daily_df.drop("today"), ["state", "days_ago"], "left"
    ).selectExpr(
        "state",
        "date_sub(today, days_ago) AS arrival_date",
        "coalesce(n, 0) AS actual",
        f"recent / {BASELINE_DAYS} AS baseline",
        "coalesce(intake * factors[days_ago % 7], 0) AS forecast",
    )


def _build_smoothing_sql(half_life: int, arrivals_sql: str = "n") -> str:
    """Build SQL for the exponentially weighted average of weekly arrivals."""
    decay = 0.5 ** (1 / half_life)
    return f"sum({arrivals_sql} * pow({decay}D, (days_ago - {TEST_DAYS}) DIV 7)) * {1 - decay}D"


def _compute_weekday_factors(history_df: DataFrame) -> DataFrame:
    """Return one row of seven factors that scale a state's smoothed intake to a daily forecast."""
    trend_sql = f"try_divide({_build_smoothing_sql(LEVEL_HALF_LIFE)}, {_build_smoothing_sql(SHARE_HALF_LIFE)})"
    total_sql = _build_smoothing_sql(WEEKDAY_HALF_LIFE)
    weekday_exprs = [
        _build_smoothing_sql(WEEKDAY_HALF_LIFE, f"IF(days_ago % 7 = {day}, n, 0)")
        for day in range(7)
    ]
    factors = [
        F.expr(f"{trend_sql} * try_divide({weekday_sql}, {total_sql})")
        for weekday_sql in weekday_exprs
    ]
    return history_df.agg(F.array(*factors))
