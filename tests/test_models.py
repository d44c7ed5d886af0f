"""Tests for model train/test splits, labels, holdout accuracy and data leakage."""

from datetime import date, timedelta

import pytest

from shelterlake.plans.analytics import (
    forecast_daily_arrivals,
    predict_adoption_within_30_days,
    predict_days_to_adoption,
)
from shelterlake.plans.analytics_sql import (
    ARRIVAL_OUTCOMES,
    CHANCE_OUTCOMES,
    STAY_OUTCOMES,
)
from tests.support import assert_matches_sql, collect_as_dict, uid, write_tables

TODAY = date(2025, 6, 1)


def write_stays_warehouse(warehouse_dir, stays) -> str:
    """Write a warehouse of synthetic pets from (days since arrival, days to adoption) pairs."""
    animals = [
        {
            "pet_id": uid(pet_number),
            "age": pet_number % 9,
            "shelter_id": "s",
            "snapshot_date": TODAY,
            "date_arrived": TODAY - timedelta(days_since_arrival),
            "adopted_date": (
                None
                if stay_days is None
                else TODAY - timedelta(days_since_arrival - stay_days)
            ),
        }
        for pet_number, (days_since_arrival, stay_days) in enumerate(stays)
    ]
    warehouse_dir.mkdir(exist_ok=True)
    shelters = [{"shelter_id": "s", "shelter_name": "North", "state": "AA"}]
    return write_tables(warehouse_dir, animals=animals, shelters=shelters)


@pytest.mark.parametrize(
    ("model", "sql", "prediction", "highest"),
    [
        (predict_adoption_within_30_days, CHANCE_OUTCOMES, "probability", 1),
        (predict_days_to_adoption, STAY_OUTCOMES, "predicted_days", 365),
        (forecast_daily_arrivals, ARRIVAL_OUTCOMES, "forecast", 1e6),
    ],
    ids=["chance", "stay", "arrivals"],
)
def test_every_row_has_label_and_prediction(
    spark, data_dir, model, sql, prediction, highest
):
    result_df = model(spark, data_dir)
    assert_matches_sql(result_df.drop(prediction), sql, data_dir)
    assert all(
        0 <= value <= highest for (value,) in result_df.select(prediction).collect()
    )


def test_adoption_probabilities_outperform_base_rate(spark, sample_root):
    predictions = predict_adoption_within_30_days(
        spark, str(sample_root / "sf0.1")
    ).toPandas()
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    baseline_brier_score = (
        (test.adopted_in_30 - train.adopted_in_30.mean()) ** 2
    ).mean()
    assert (
        (test.adopted_in_30 - test.probability) ** 2
    ).mean() <= 0.95 * baseline_brier_score


def test_predicted_days_to_adoption_outperform_median_baseline(spark, sample_root):
    predictions = predict_days_to_adoption(spark, str(sample_root / "sf0.1")).toPandas()
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    baseline_mae = (test.actual_days - train.actual_days.median()).abs().mean()
    assert (test.actual_days - test.predicted_days).abs().mean() <= 0.95 * baseline_mae


def test_arrival_forecast_outperforms_recent_mean_baseline(spark, sample_root):
    forecasts = forecast_daily_arrivals(spark, str(sample_root / "sf0.1")).toPandas()
    baseline_abs_error = (forecasts.actual - forecasts.baseline).abs().sum()
    assert (
        forecasts.actual - forecasts.forecast
    ).abs().sum() <= 0.95 * baseline_abs_error


@pytest.mark.parametrize(
    ("model", "key", "prediction"),
    [
        (predict_adoption_within_30_days, "pet_id", "probability"),
        (predict_days_to_adoption, "pet_id", "predicted_days"),
        (forecast_daily_arrivals, "arrival_date", "forecast"),
    ],
    ids=["chance", "stay", "arrivals"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, model, key, prediction
):
    train_stays = [(150 + i, i % 9 * 7) for i in range(45)]
    results = [
        collect_as_dict(
            model(
                spark,
                write_stays_warehouse(tmp_path / name, train_stays + test_stays * 9),
            ),
            key,
            prediction,
        )
        for name, test_stays in {
            "a": [(40, 1), (3, 0)],
            "b": [(40, 39), (9, None)],
        }.items()
    ]
    assert results[0] == pytest.approx(results[1])


@pytest.mark.parametrize(
    ("stays", "chance", "days"),
    [
        ([(5, 2)], 0.5, 0),
        ([(200, 10), (5, None)], 1, 10),
        ([(200, 99), (201, 99)], 0, 99),
    ],
    ids=["untrained", "one row", "one outcome"],
)
def test_degenerate_training_sets(spark, tmp_path, stays, chance, days):
    warehouse_dir = write_stays_warehouse(tmp_path, stays)
    assert predict_adoption_within_30_days(spark, warehouse_dir).first()[
        -1
    ] == pytest.approx(chance)
    assert predict_days_to_adoption(spark, warehouse_dir).first()[-1] == pytest.approx(
        days
    )
