"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram overlap.

Questions and answers are indexed separately. The index terms are the same word n-grams that the
overlap check counts, and the query is a whole document, so the criteria imply a lower bound on the
score of any leak. Using that bound as the retrieval threshold guarantees no false negatives. The
index is broadcast, so the corpus is only scanned. A benchmark too large for one broadcast is
split into shards, with one scan per shard.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from shelterlake.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    deduplicate_sorted,
    iter_text_slices,
)
from shelterlake.llm.bm25 import (
    InvertedIndex,
    build_index,
    compute_score_lower_bound,
    search,
    lookup_term_ids,
)
from shelterlake.llm.rows import null_to_empty, settle
from shelterlake.llm.words import Tokens, words

_SIZING_BUCKETS = 4096
_WORDS_PER_BATCH = 1 << 16
# Collect the index in chunks, because the JVM holds several copies of a row while sending it.
_TEXT_CHUNK_BYTES = 1 << 14
# Fraction of the minimum score allotted to common terms. Affects performance only.
_COMMON_TERM_FRACTION = 0.6


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of
    ``gram_words`` words that also occur in the document. An item has leaked if both overlaps reach
    ``both_overlap``, or if one reaches ``single_overlap`` with at least ``single_words`` matching
    words, so that a short answer alone cannot flag a document. Regardless of overlap, a match of
    ``excerpt_words`` consecutive words is also a leak, even across the question/answer boundary.

    Each index entry holds up to ``entry_words`` consecutive n-grams. An item is checked if one of
    its entries scores at least ``min_score``. This defaults to the lowest score that a leak of the
    given items can have; a higher value can miss leaks.
    """

    min_score: float | None = None
    entry_words: int = 32
    gram_words: int = 4
    both_overlap: float = 0.5
    single_overlap: float = 0.7
    single_words: int = 10
    excerpt_words: int = 13

    def __post_init__(self):
        if self.min_score is not None and not 0 < self.min_score <= 1:
            raise ValueError("min_score must be above 0 and at most 1")
        if (
            self.both_overlap <= 0
            or min(self.entry_words, self.gram_words, self.single_words) < 1
        ):
            raise ValueError("both_overlap and word counts must be positive")
        if self.excerpt_words < self.gram_words:
            raise ValueError("excerpt_words must be at least gram_words")


def split_items(items: DataFrame) -> DataFrame:
    """Split completion items (``item_id``, ``text``) in half, into a question and an answer."""
    tokenized = items.select(
        "item_id", F.split(null_to_empty("text"), r"\s+").alias("words")
    )
    midpoint = F.ceil(F.size("words") / 2).cast("int")
    return tokenized.select(
        "item_id",
        F.array_join(F.slice("words", 1, midpoint), " ").alias("question"),
        F.array_join(F.slice("words", midpoint + 1, midpoint), " ").alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    *,
    max_index_bytes: int = 1 << 23,
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the items found in each ``text``, ordered by id.

    ``items`` has ``item_id``, ``question`` and ``answer``. Each leak has ``item_id``, ``score``,
    ``question_overlap`` and ``answer_overlap``; the overlap of an empty field is null. Case and
    punctuation are ignored. Each index covers at most ``max_index_bytes`` of item text, and
    ``ValueError`` is raised if the items cannot be partitioned to fit that limit.

    Rows are evaluated independently and keep their other columns. Null texts are treated as
    empty. Empty documents and empty items never match, and duplicate items count once.
    """
    items = items.select(
        "item_id", *(null_to_empty(name).alias(name) for name in ("question", "answer"))
    )
    metrics_schema = StructType.fromDDL(
        "score double, question_overlap double, answer_overlap double"
    )
    id_schema = StructType().add("item_id", items.schema["item_id"].dataType)
    leaks_type = ArrayType(StructType([*id_schema, *metrics_schema]))

    rows = documents.drop("leaks").select(F.struct("*").alias("row"))
    rows = rows.withColumn("leaks", F.array().cast(leaks_type))
    for shard_index, shard in enumerate(
        _partition_items_by_size(items.distinct(), max_index_bytes)
    ):
        shard_leaks = _build_leaks_column(
            _broadcast_benchmark(shard, criteria), criteria, leaks_type
        )
        rows = settle(rows) if shard_index else rows
        rows = rows.withColumn("leaks", F.concat("leaks", shard_leaks))
    return rows.select("row.*", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    **options,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    wrapped = documents.select(F.struct("*").alias("document"), "text")
    clean = find_leaks(wrapped, items, criteria, **options).where("size(leaks) = 0")
    return clean.select("document.*")


def _partition_items_by_size(items: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition items into shards of at most ``max_bytes`` of text each."""
    bucket = F.pmod(F.xxhash64("question", "answer"), F.lit(_SIZING_BUCKETS))
    size = F.sum(F.octet_length("question") + F.octet_length("answer") + 1)
    start_bucket, shard_bytes = 0, 0
    for bucket_id, bucket_bytes in sorted(items.groupBy(bucket).agg(size).collect()):
        if bucket_bytes > max_bytes:
            raise ValueError(
                f"max_index_bytes must be at least {bucket_bytes} for these items"
            )
        if shard_bytes + bucket_bytes > max_bytes:
            yield items.where(bucket.between(start_bucket, bucket_id - 1))
            start_bucket, shard_bytes = bucket_id, 0
        shard_bytes += bucket_bytes
    if shard_bytes:
        yield items.where(bucket >= start_bucket)


def _broadcast_benchmark(
    items: DataFrame, criteria: ContaminationCriteria
) -> Broadcast:
    """Index a size-bounded shard of items on an executor and broadcast the result."""

    def build_serialized_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pickled = pickle.dumps(
            _build_benchmark_index(pa.concat_batches(list(batches)), criteria)
        )
        for start in range(0, len(pickled), _TEXT_CHUNK_BYTES):
            yield pa.record_batch(
                {"piece": [pickled[start : start + _TEXT_CHUNK_BYTES]]}
            )

    sorted_items = items.repartition(1).sortWithinPartitions(*items.columns)
    payload = b"".join(
        row.piece
        for row in sorted_items.mapInArrow(
            build_serialized_index, "piece binary"
        ).collect()
    )
    return items.sparkSession.sparkContext.broadcast(pickle.loads(payload))


def _build_benchmark_index(
    items: pa.RecordBatch, criteria: ContaminationCriteria
) -> dict | None:
    """Build the inverted index and its metadata, or return None if the items contain no words.

    ``bounds[2 * i:2 * i + 3]`` holds the word offsets delimiting item ``i``'s question and answer.
    """
    qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    tokens = words(
        pa.array([field for pair in qa_pairs for field in pair], pa.string())
    )
    if not len(tokens.hashes):
        return None
    bounds = counts_to_offsets(np.bincount(tokens.owners, minlength=tokens.texts))
    item_indices, span_starts, span_sizes = _select_spans_to_index(bounds, criteria)
    span_ngram_sizes = np.minimum(span_sizes, criteria.gram_words)
    ngram_counts = span_sizes - span_ngram_sizes + 1
    ngram_sizes = np.unique(span_ngram_sizes).tolist()
    span_ids = counts_to_parent_indices(ngram_counts)
    ngram_starts = concat_ranges(span_starts, ngram_counts)
    terms = np.empty(len(ngram_starts), np.uint64)
    for n in ngram_sizes:
        size_mask = span_ngram_sizes[span_ids] == n
        terms[size_mask] = _hash_ngrams(tokens.hashes, n)[ngram_starts[size_mask]]

    entry_counts = -(-ngram_counts // criteria.entry_words)
    entry_ids = (
        counts_to_offsets(entry_counts)[span_ids]
        + concat_ranges(0, ngram_counts)
        * entry_counts[span_ids]
        // ngram_counts[span_ids]
    )
    min_score = criteria.min_score or compute_score_lower_bound(
        entry_ids, terms, _compute_min_overlap_ratio(criteria)
    )
    return {
        "index": tuple(
            build_index(entry_ids, terms, min_score * _COMMON_TERM_FRACTION)
        ),
        "min_score": min_score,
        "run_sizes": ngram_sizes,
        "item_of_entry": np.repeat(item_indices, entry_counts),
        "ids": items["item_id"].to_pylist(),
        "hashes": tokens.hashes,
        "bounds": bounds,
    }


def _select_spans_to_index(
    bounds: np.ndarray, criteria: ContaminationCriteria
) -> np.ndarray:
    """Return the item index, start and size of the word spans needed to retrieve every leak.

    A question or answer too short to count alone can only leak together with the other field, so
    indexing the longer one is enough. This stops an answer such as "yes" from making its item a
    candidate for every text containing that word. A third span covers the excerpts that cross the
    question/answer boundary.
    """
    sizes = np.diff(bounds)
    excerpt_words = criteria.excerpt_words
    item_indices, field_indices = np.divmod(np.arange(len(sizes)), 2)
    is_longer = field_indices == sizes.reshape(-1, 2).argmax(axis=1)[item_indices]
    min_sizes = np.where(is_longer, 1, min(criteria.single_words, excerpt_words))
    field_spans = np.stack((item_indices, bounds[:-1], sizes))

    words_before, words_after = np.minimum(sizes, excerpt_words - 1).reshape(-1, 2).T
    boundary_spans = np.stack(
        (item_indices[::2], bounds[1::2] - words_before, words_before + words_after)
    )
    return np.hstack(
        (
            field_spans[:, sizes >= min_sizes],
            boundary_spans[:, words_before + words_after >= excerpt_words],
        )
    )


def _compute_min_overlap_ratio(criteria: ContaminationCriteria) -> float:
    """Return the n-gram match ratio that at least one entry of any leaked item must reach.

    An n-gram covers at most ``gram_words`` words, and some entry's ratio is at least that of its
    span. An excerpt's n-grams fully cover every entry they overlap except the first and the last.
    """
    overlap_bound = (
        min(criteria.both_overlap, criteria.single_overlap) / criteria.gram_words
    )
    excerpt_ngrams = criteria.excerpt_words - criteria.gram_words + 1
    return min(
        overlap_bound,
        excerpt_ngrams / (excerpt_ngrams + 2 * (criteria.entry_words - 1)),
    )


def _build_leaks_column(
    benchmark: Broadcast, criteria: ContaminationCriteria, leaks_type: ArrayType
) -> Column:
    arrow_type = to_arrow_type(leaks_type)

    @F.arrow_udf(leaks_type)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        if benchmark.value is None:
            return pa.array([[]] * len(texts), arrow_type)
        detect = partial(
            _detect_leaks_in_batch, benchmark=benchmark.value, criteria=criteria
        )
        return pa.array(
            [x for batch in iter_text_slices(texts) for x in detect(texts[batch])],
            arrow_type,
        )

    return detect_leaks("row.text")


def _detect_leaks_in_batch(
    texts: pa.Array, benchmark: dict, criteria: ContaminationCriteria
) -> list[list[tuple]]:
    tokens = words(texts)
    scores = _retrieve_candidates(tokens, benchmark)
    text_indices, item_indices = np.array(list(scores), np.int64).reshape(-1, 2).T
    bounds = benchmark["bounds"][2 * item_indices[:, None] + (0, 1, 2)]
    sizes = np.diff(bounds)
    field_spans = np.stack(
        (np.repeat(text_indices, 2), bounds[:, :2].ravel(), sizes.ravel())
    )
    overlap_counts = _count_overlapping_words(
        tokens, benchmark["hashes"], field_spans, criteria.gram_words
    ).reshape(-1, 2)
    item_spans = np.stack((text_indices, bounds[:, 0], sizes.sum(axis=1)))
    excerpt_word_counts = _count_overlapping_words(
        tokens, benchmark["hashes"], item_spans, criteria.excerpt_words
    )

    leaks_by_text = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(
        _is_leak(overlap_counts, sizes, excerpt_word_counts, criteria)
    ):
        overlaps = (
            count / size if size else None
            for count, size in zip(overlap_counts[i], sizes[i])
        )
        score = min(scores[text_indices[i], item_indices[i]], 1.0)
        leaks_by_text[text_indices[i]].append(
            (benchmark["ids"][item_indices[i]], score, *overlaps)
        )
    return leaks_by_text


def _retrieve_candidates(
    tokens: Tokens, benchmark: dict
) -> dict[tuple[int, int], float]:
    """Return the best score for each (text index, item index) pair that reaches ``min_score``."""
    index = InvertedIndex(*benchmark["index"])
    term_ids, offsets = _lookup_indexed_terms(tokens, index, benchmark["run_sizes"])
    entry_to_item = memoryview(benchmark["item_of_entry"])
    scores = {}
    for text_index, entry_id, score in search(
        index, term_ids, offsets, benchmark["min_score"]
    ):
        pair = text_index, entry_to_item[entry_id]
        scores[pair] = max(score, scores.get(pair, 0.0))
    return scores


def _lookup_indexed_terms(
    tokens: Tokens, index: InvertedIndex, ngram_sizes: list[int]
) -> tuple:
    """Return each text's distinct indexed term ids as a flat array with per-text offsets."""
    packed_keys = []
    for n in ngram_sizes:
        term_ids = lookup_term_ids(index, _hash_ngrams(tokens.hashes, n))
        hits = np.flatnonzero(term_ids >= 0)
        hits = hits[tokens.owners[hits] == tokens.owners[hits + n - 1]]
        packed_keys.append(tokens.owners[hits] << 32 | term_ids[hits])
    packed_keys = deduplicate_sorted(np.concatenate(packed_keys))
    return packed_keys & 0xFFFFFFFF, np.searchsorted(
        packed_keys, np.arange(tokens.texts + 1) << 32
    )


def _count_overlapping_words(
    tokens: Tokens, hashes: np.ndarray, spans: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words in each span covered by an n-gram that also occurs in the paired text.

    A span is a question, an answer or a whole item. Each column of ``spans`` holds a text index
    and the span's start and size in ``hashes``. A span shorter than ``ngram_size`` words is
    treated as a single n-gram.
    """
    overlap_counts = np.zeros(spans.shape[1], np.int64)
    ngram_sizes = np.minimum(spans[2], ngram_size)
    for n in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
        span_indices = np.flatnonzero(ngram_sizes == n)
        token_mask = np.isin(tokens.owners, spans[0, span_indices])
        text_ngrams = np.sort(
            _hash_ngrams_by_text(
                tokens.hashes[token_mask], tokens.owners[token_mask], n
            )
        )
        if not len(text_ngrams):
            continue
        for batch in iter_chunk_slices(spans[2, span_indices], _WORDS_PER_BATCH):
            text_indices, span_starts, sizes = spans[:, span_indices[batch]]
            word_to_span = counts_to_parent_indices(sizes)
            span_ngrams = _hash_ngrams_by_text(
                hashes[concat_ranges(span_starts, sizes)], text_indices[word_to_span], n
            )
            is_match = (
                text_ngrams.take(np.searchsorted(text_ngrams, span_ngrams), mode="clip")
                == span_ngrams
            )
            match_starts = np.flatnonzero(
                is_match & (word_to_span[: len(span_ngrams)] == word_to_span[n - 1 :])
            )
            covered_words = np.minimum(
                np.diff(match_starts, append=len(word_to_span)), n
            )
            overlap_counts[span_indices[batch]] = np.bincount(
                word_to_span[match_starts], covered_words, len(sizes)
            )
    return overlap_counts


def _hash_ngrams_by_text(
    hashes: np.ndarray, text_indices: np.ndarray, size: int
) -> np.ndarray:
    """Hash every n-gram of ``size`` words, salted with the index of its text."""
    return _hash_ngrams(mix64(hashes + text_indices.view(np.uint64)), size)


def _hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words."""
    ngram_hashes = hashes
    for offset in range(1, size):
        ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[offset:]
    return ngram_hashes


def _is_leak(
    overlap_counts: np.ndarray,
    sizes: np.ndarray,
    excerpt_word_counts: np.ndarray,
    criteria: ContaminationCriteria,
) -> np.ndarray:
    """Flag the candidates whose question, answer and excerpt word counts meet the criteria."""
    overlaps = overlap_counts / np.maximum(sizes, 1)
    is_empty = sizes == 0
    single_match = (overlaps >= criteria.single_overlap) & (
        overlap_counts >= criteria.single_words
    )
    both_match = (is_empty | (overlaps >= criteria.both_overlap)).all(axis=1)
    return (
        both_match
        | (single_match & ~is_empty).any(axis=1)
        | (excerpt_word_counts >= criteria.excerpt_words)
    )
