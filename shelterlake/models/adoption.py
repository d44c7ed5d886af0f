"""Models that predict adoption probability and length of stay from intake features.

Both are regularized linear models over hashed features. Feature hashing keeps the model size
independent of the number of shelters and breeds, and handles categories unseen in training. The
train/test split is chronological, so the ``test`` rows measure out-of-time performance.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.dimensions import with_labels
from shelterlake.operators.filters import latest_date
from shelterlake.sources.scratch import materialize
from shelterlake.sources.tables import Tables

HORIZON_DAYS = 30
TEST_DAYS = 45
MAX_STAY_DAYS = 365

HASH_BUCKETS = 1 << 16
ITERATIONS = 20
# Regularization strength: a category needs about this many training rows to outweigh the prior.
PRIOR_ROWS = 20

_FEATURES = {
    # Increases with age but is bounded by -1 and 1, so a mistyped age cannot dominate the fit.
    "maturity": "tanh((double(age) - 5) / 10)",
    "age_group": "coalesce(string(age), 'unknown')",
    "sex": "lower(trim(gender))",
    "build": "lower(trim(size))",
    "species": "type",
    "variety": "concat(type, '/', breed)",
    "place": "lower(concat_ws('/', shelter_name, city, state))",
}


def adoption_chances(tables: Tables) -> DataFrame:
    """Return the predicted ``probability`` and actual outcome of adoption within 30 days.

    Animals without an arrival date are excluded. Arrivals in the last 30 days have no label yet
    and are only scored. The preceding 45 days form the test set, and all earlier arrivals form
    the training set.
    """
    days_since_arrival_sql = "datediff(today, date_arrived)"
    stay_days_sql = "datediff(adopted_date, date_arrived)"
    examples_df, train_df, n_train = _build_examples(
        _get_labelled_animals(tables).dropna(subset=["today", "date_arrived"]),
        f"""CASE WHEN {days_since_arrival_sql} >= {HORIZON_DAYS + TEST_DAYS} THEN 'train'
                 WHEN {days_since_arrival_sql} >= {HORIZON_DAYS} THEN 'test'
                 ELSE 'score' END AS data_split""",
        f"""CASE WHEN {days_since_arrival_sql} >= {HORIZON_DAYS}
                 THEN coalesce({stay_days_sql} BETWEEN 0 AND {HORIZON_DAYS}, false) END AS adopted_in_30""",
    )
    probability = F.lit(0.5)
    if n_train:
        estimator = LogisticRegression(
            family="binomial",
            regParam=PRIOR_ROWS / 4 / n_train,
            standardization=False,
            maxIter=ITERATIONS,
        )
        model = estimator.fit(
            train_df.selectExpr("features", "double(adopted_in_30) AS label")
        )
        examples_df = model.transform(examples_df)
        probability = vector_to_array("probability")[1]
    return examples_df.select(
        "pet_id", "data_split", "adopted_in_30", probability.alias("probability")
    )


def expected_stays(tables: Tables) -> DataFrame:
    """Return each animal's ``predicted_days`` to adoption and its actual stay, if known.

    Adoptions in the last 45 days form the test set, and earlier ones form the training set. The
    target is log-transformed, so the model predicts a typical length of stay rather than a mean
    skewed by a few very long stays.
    """
    stay_days_sql = "datediff(adopted_date, date_arrived)"
    has_label_sql = (
        f"{stay_days_sql} BETWEEN 0 AND {MAX_STAY_DAYS} AND adopted_date <= today"
    )
    examples_df, train_df, n_train = _build_examples(
        _get_labelled_animals(tables),
        f"""CASE WHEN {has_label_sql} AND datediff(today, adopted_date) >= {TEST_DAYS} THEN 'train'
                 WHEN {has_label_sql} THEN 'test'
                 ELSE 'score' END AS data_split""",
        f"CASE WHEN {has_label_sql} THEN {stay_days_sql} END AS actual_days",
    )
    predicted_days = F.lit(0.0)
    if n_train:
        estimator = LinearRegression(
            regParam=PRIOR_ROWS / n_train, standardization=False, maxIter=ITERATIONS
        )
        model = estimator.fit(
            train_df.selectExpr("features", "log1p(actual_days) AS label")
        )
        examples_df = model.transform(examples_df)
        predicted_days = F.expr(
            f"least(greatest(expm1(prediction), 0), {MAX_STAY_DAYS})"
        )
    return examples_df.select(
        "pet_id", "data_split", "actual_days", predicted_days.alias("predicted_days")
    )


def _get_labelled_animals(tables: Tables) -> DataFrame:
    return with_labels(tables.star).withColumn("today", latest_date(tables.animals))


def _build_examples(
    animals_df: DataFrame, split_sql: str, label_sql: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return all rows with hashed ``features``, the training subset, and its row count."""
    feature_exprs = [
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    ]
    features_df = materialize(
        animals_df.selectExpr("pet_id", split_sql, label_sql, *feature_exprs)
    )
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS, inputCols=list(_FEATURES), outputCol="features"
    )
    examples_df = hasher.transform(features_df)
    train_df = examples_df.filter("data_split = 'train'")
    return examples_df, train_df, train_df.count()
