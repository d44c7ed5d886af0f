"""Analytics and prediction queries over the warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelterlake.models import adoption, arrivals
from shelterlake.reports import estimates, linking, stays
from shelterlake.sources.tables import open_folder


def adoption_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest adoption rate per shelter, with subtotals per city and state."""
    return stays.adoption_rates(open_folder(spark, data_dir))


def length_of_stay_by_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from arrival to adoption per type and breed."""
    return stays.stay_lengths_by_breed(open_folder(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of days to adoption per state and type."""
    return estimates.stay_quantiles(open_folder(spark, data_dir))


def shelter_occupancy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count animals in care per shelter and calendar day."""
    return stays.daily_occupancy(open_folder(spark, data_dir))


def weekly_arrivals_and_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and adoptions per state and week."""
    return stays.weekly_flow(open_folder(spark, data_dir))


def top_breeds_per_shelter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common breeds at each shelter on the latest snapshot date."""
    return stays.top_breeds(open_folder(spark, data_dir))


def longest_waiting_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten available animals of each type that have waited longest."""
    return stays.longest_waiting(open_folder(spark, data_dir))


def time_to_adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days to adoption per type."""
    return stays.adoption_curve(open_folder(spark, data_dir))


def merge_shelter_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of each shelter name to a canonical name."""
    return linking.shelter_spellings(open_folder(spark, data_dir))


def predict_adoption_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each animal's probability of adoption within 30 days of arrival."""
    return adoption.adoption_chances(open_folder(spark, data_dir))


def predict_days_to_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from arrival to adoption for each animal."""
    return adoption.expected_stays(open_folder(spark, data_dir))


def forecast_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-week forecast of daily arrivals per state against actuals."""
    return arrivals.backtest_arrivals(open_folder(spark, data_dir))
