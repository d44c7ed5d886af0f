import pytest

import corpus_pipeline
from shelterlake.llm import queries
from shelterlake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import to_multiset, read_table


def test_each_stage_removes_expected_documents(spark, sample_root):
    folder = sample_root / "sf0.01"
    high_quality_ids = {
        row["doc_id"] for row in read_table(folder, "labels") if row["quality"]
    }
    benchmark_texts = [row["text"] for row in read_table(folder, "benchmark")]
    clean_text_by_lang = {
        row["lang"]: row["text"]
        for row in sorted(
            read_table(folder, "documents"), key=lambda row: row["n_chars"]
        )
        if row["doc_id"] in high_quality_ids
        and not any(text in row["text"] for text in benchmark_texts)
    }
    first, second, third = list(clean_text_by_lang.values())[:3]
    # Inject noisy text, an exact duplicate, a near-duplicate and benchmark contamination.
    rows = [
        (1, first.replace(" ", "### ")),
        (2, first),
        (13, second + " more"),
        (10, first),
    ]
    rows += [(11, second), (14, f"{third} {benchmark_texts[0]}")]

    docs_df, removed_ids_by_stage = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, str(folder)))
        removed_ids_by_stage.append(
            input_ids - {row.doc_id for row in docs_df.collect()}
        )
    assert removed_ids_by_stage == [{1}, {2}, {13}, {14}, set()]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_and_empty_input(spark, sample_root, rows):
    input_df = documents(spark, rows)
    folder = str(sample_root / "sf0.001")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, input_df, folder)
        assert filtered_df.dtypes == input_df.dtypes and to_multiset(
            filtered_df
        ) <= to_multiset(input_df)
    first_pieces_df = pack_stage(spark, input_df, folder).filter("piece = 0")
    assert to_multiset(first_pieces_df.select("doc_id")) == to_multiset(
        input_df.select("doc_id")
    )


def test_pipeline_packs_most_documents_and_excludes_low_quality(spark, sample_root):
    folder = str(sample_root / "sf0.001")
    packed_ids_df = corpus_pipeline.run(spark, folder).select("doc_id").distinct()
    scores_df = queries.quality_scores(spark, folder)
    assert packed_ids_df.count() > 0.6 * scores_df.count()
    assert packed_ids_df.join(scores_df.filter("predicted = 0"), "doc_id").isEmpty()
