"""Shared sampling, training and scoring utilities for the text classifiers."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.llm.arrays import iter_text_slices
from shelterlake.llm.rows import frugally
from shelterlake.llm.words import IndicatorMatrix

Featurizer = Callable[[pa.Array], IndicatorMatrix]
Solver = Callable[[list[np.ndarray], np.ndarray], tuple]


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def prefilter_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Keep the rows of roughly ``2 * sample_size`` keys with the lowest hashes, without a shuffle.

    This reduces the input to the exact sampling step that follows.
    """
    (num_keys,) = df.agg(F.approx_count_distinct(key)).first()
    fraction = min((2 * sample_size + 1000) / max(num_keys, 1), 1)
    return df.filter(F.xxhash64(key) <= int(fraction * 2**64) - 2**63 - 1)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a hash-based sample of at most ``max_rows`` rows of ``(doc_id, label, text)``.

    Labels with a null id or a value other than 0 or 1 are ignored. Ids are deduplicated by taking
    the maximum label and text. The sampled ids are broadcast to avoid shuffling the corpus.
    """
    valid_labels = labels.select(
        "doc_id", F.col("label").try_cast("double").alias("label")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    valid_labels = prefilter_by_hash(valid_labels, "doc_id", max_rows)
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    joined_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return joined_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def fit_sample(sample_df: DataFrame, featurizer: Featurizer, solver: Solver) -> tuple:
    """Run a sequential solver on a single executor and return its result.

    ``sample_df`` comes from ``sample_labelled_documents``. The solver receives the feature rows
    and labels in a deterministic pseudo-random order.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            labels += batch["label"].to_pylist()
            for text_slice in iter_text_slices(batch["text"]):
                rows += featurizer(batch["text"][text_slice]).rows()
        yield pa.record_batch(
            {"model": [pickle.dumps(solver(rows, np.array(labels, float)))]}
        )

    sorted_df = sample_df.repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id"
    )
    with frugally(sample_df.sparkSession):
        model_rows = sorted_df.mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(model_rows[0].model) if model_rows else solver([], np.empty(0))


def build_score_column(
    text: Column | str, load_scorer: Callable[[], Callable]
) -> Column:
    """Score texts in batches. Each task calls ``load_scorer`` once to get the scoring function."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = load_scorer()
        for texts in batches:
            scores = np.empty(len(texts))
            for text_slice in iter_text_slices(texts):
                scores[text_slice] = scorer(texts[text_slice])
            yield pa.array(scores)

    return score(text)
