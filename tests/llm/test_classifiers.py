import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelterlake.llm import queries
from shelterlake.llm.quality import (
    drop_low_quality,
    fit_linear_svm,
    compute_log_count_ratios,
    train_quality_model,
)
from shelterlake.llm.toxicity import (
    Ftrl,
    features,
    train_toxicity_model,
    compute_max_margins,
)
from shelterlake.llm.training import sample_labelled_documents
from shelterlake.llm.words import build_ngram_indicators, words
from shelterlake.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import to_multiset, read_table

TRAINERS = [train_quality_model, train_toxicity_model]
QUERIES = [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]
EDGE_CASE_LABELS = [(1, 1), (1, 1), (2, 0), (2, 1), (4, 0), (5, None), (None, 1)]
EDGE_CASE_LABELS += [(7, 0), (15, 1), (99, 7)]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize("query, label", QUERIES)
def test_held_out_accuracy(spark, sample_root, query, label):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table(sample_root / "sf0.1", "labels")
    }
    predictions = query(spark, str(sample_root / "sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    for value in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean([row.predicted == value for row in held_out_rows]) >= 0.95


@pytest.mark.parametrize("query, label", QUERIES)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_root, tmp_path, query, label
):
    folder = str(sample_root / "sf0.001")
    baseline_df = query(spark, folder)
    flipped_df = queries.table(spark, folder, "labels").join(baseline_df, "doc_id")
    flipped_df = flipped_df.withColumn(
        label, F.expr(f"IF(held_out, 1 - {label}, {label})")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(baseline_df)


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize("given", [EDGE_CASE_LABELS, [(1, 1)], []])
def test_handles_edge_case_documents_and_labels(spark, train, given):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    model = train(docs_df, labels(spark, given))
    scores = docs_df.select("text", model.score("text")).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert given or {score for _, score in scores} == {0.5}


@pytest.mark.parametrize("train", TRAINERS)
def test_handles_empty_input(spark, train):
    docs_df = documents(spark, [])
    assert docs_df.select(
        train(docs_df, labels(spark, EDGE_CASE_LABELS)).score("text")
    ).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    doc_rows = [(n % 3000, f"w{n}") for n in range(6000)]
    label_rows = [(n, n % 2) for n in range(3000)]
    first, second = (
        to_multiset(
            sample_labelled_documents(
                documents(spark, doc_rows, num_partitions),
                labels(spark, label_rows),
                10,
            )
        )
        for num_partitions in (1, 7)
    )
    assert first == second and first.total() == 10


def test_rejects_repetitive_text_with_unseen_words(spark):
    rows = [
        (n, generate_text(n, 80) if n % 2 else f"{generate_text(n, 1)} " * 80)
        for n in range(60)
    ]
    labels_df = labels(spark, [(n, n % 2) for n, _ in rows])
    model = train_quality_model(documents(spark, rows), labels_df)
    input_df = documents(spark, [(1, generate_text(999, 80)), (2, "quux " * 80)])
    assert to_multiset(drop_low_quality(input_df, model, 0.3)) == to_multiset(
        input_df.filter("doc_id = 1")
    )


def test_skip_grams_detect_non_contiguous_phrases(spark):
    # "zorp ... blat" is a synthetic toxic phrase; the same words in reverse order are non-toxic.
    phrases = ["blat w{} zorp", "zorp w{} blat"]
    rows = [
        (n, f"{generate_text(n, 20)} {phrases[n % 2].format(n)} {generate_text(-n, 9)}")
        for n in range(400)
    ]
    labels_df = labels(spark, [(n, n % 2) for n in range(300)])
    model = train_toxicity_model(documents(spark, rows), labels_df)
    held_out_scores = (
        documents(spark, rows[300:]).select("doc_id", model.score("text")).collect()
    )
    assert all((score > 0.5) == n % 2 for n, score in held_out_scores)
    assert len(model.weights.value[0]) < 100


def test_non_toxic_padding_does_not_mask_toxic_passage():
    # "zorp" is a synthetic toxic word; every other feature has a small negative (non-toxic) weight.
    weights = np.full(1 << 22, -0.001)
    weights[features(pa.array(["zorp"]), 22).features] = 2
    padding = generate_text(1, 3000)
    texts = pa.array([f"{padding} zorp", None, padding, "", f"zorp {padding}", "zorp"])
    assert (features(texts, 22).dot(weights) > 0).tolist() == [0, 0, 0, 0, 0, 1]
    assert (compute_max_margins(texts, weights, 22, 100) > 0).tolist() == [
        1,
        0,
        0,
        0,
        1,
        1,
    ]


def test_passages_cover_all_words_in_long_texts():
    passages, text_indices = words(
        pa.array(["a b c", None, "a b c d", "a b c d e f g"])
    ).passages(3)
    assert text_indices.tolist() == [2, 2, 3, 3, 3]
    assert np.bincount(passages.owners).tolist() == [2, 2, 3, 2, 2]


def test_dual_coordinate_descent_finds_maximum_margin():
    feature_rows = [np.array([0]), np.array([1])]
    targets = np.array([1.0, 0.0])
    ratios = compute_log_count_ratios(feature_rows, targets, 2, 1.0)
    assert ratios == pytest.approx([np.log(2), -np.log(2)])
    weights, bias = fit_linear_svm(feature_rows, targets, ratios, cost=100)
    assert [*weights, bias] == pytest.approx([1, -1, 0], abs=0.05)


def test_single_ftrl_step_matches_manual_calculation():
    optimizer = Ftrl(alpha=2, beta=1, l1=0.2, l2=0.25, epochs=1, dropout=0)
    active_features, weights, bias = optimizer.fit([np.array([3])], np.array([1.0]), 8)
    assert active_features.tolist() == [3] and [*weights, bias] == pytest.approx(
        [0.3, 0.3]
    )


def test_hashes_full_words_and_ngrams_do_not_cross_documents():
    long_prefix = "a" * 40
    tokens = words(
        pa.array(
            ["Éa, b—éA", None, f"{long_prefix}x {long_prefix}y {long_prefix}x", "b"]
        )
    )
    assert tokens.owners.tolist() == [0, 0, 0, 2, 2, 2, 3]
    assert [tokens.hashes.tolist().index(h) for h in tokens.hashes] == [
        0,
        1,
        0,
        3,
        4,
        3,
        1,
    ]
    bigrams = build_ngram_indicators(tokens, [(tokens.hashes, (0, 1))], 20)
    assert np.diff(bigrams.offsets).tolist() == [2, 0, 2, 0]
