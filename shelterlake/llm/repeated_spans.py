"""Exact substring deduplication using a distributed suffix array.

Identical windows have identical anchors (see ``minimizers``), so the suffix array can be
partitioned into one bucket per anchor and each bucket sorted independently:

1. Count anchors without shuffling any text. An anchor that occurs once cannot be in a duplicate.
2. Extract the remaining segments and merge identical ones before the shuffle.
3. Split oversized buckets on longer contexts, up to whole windows if necessary.
4. Order each bucket's suffixes by deep-shallow sorting. A suffix with no ties is unique, and
   every other window in those segments is a duplicate.

Hashes only assign suffixes to buckets. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_run_starts,
    get_utf8_buffers,
    iter_text_slices,
    rebatch_by_group,
)
from shelterlake.llm.minimizers import get_anchor_size, segments
from shelterlake.llm.rows import (
    ROW_KEY,
    salted_join_groups,
    null_to_empty,
    row_key,
    settle,
)
from shelterlake.llm.suffix_sort import rank_suffixes

BUCKET_FAN_OUT = 12

_ROW_KEY_SCHEMA = "id_hash long, content_hash long"
_SEGMENTS_PER_BATCH = 2048
_BYTES_PER_BATCH = 1 << 21

Batches = Iterator[pa.RecordBatch]


def remove_repeated_spans(
    documents: DataFrame, length: int = 200, *, max_bucket: int = 2048
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that occurs more than once.

    ``documents`` must have ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row with ``doc_id``, ``n_bytes``, ``spans`` (maximal removed byte ranges ``[start, end)``)
    and ``kept`` (the remaining text). ``kept`` is binary because a span may end mid-character.

    All occurrences are removed, including overlapping ones and those within a single text, so no
    copy of a duplicated text is kept. Null text is treated as empty, text shorter than ``length``
    is unchanged, and ids may be null or duplicated. ``max_bucket`` is the approximate limit on
    distinct segments that a task sorts per bucket; it does not affect the result.
    """
    if length < 8 or max_bucket < 1:
        raise ValueError("length must be at least 8 and max_bucket at least 1")
    text = null_to_empty("text").cast("binary")
    texts = documents.select("doc_id", text.alias("text"), *row_key("doc_id", text))

    candidates = settle(_find_candidate_segments(texts, length))
    segments_df = (
        texts.drop("doc_id")
        .join(candidates, ROW_KEY)
        .mapInArrow(
            partial(_cut_segments, length=length),
            f"{_ROW_KEY_SCHEMA}, bucket long, first int, lead int, copies int, bytes binary",
        )
    )
    unique_windows = (
        _bucket_segments(segments_df, length, max_bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_unique_windows, length=length),
            f"{_ROW_KEY_SCHEMA}, start int, end int",
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("cleared"))
    )
    spans = candidates.join(unique_windows, ROW_KEY, "left").mapInArrow(
        partial(_find_covered_spans, length=length),
        f"{_ROW_KEY_SCHEMA}, spans array<struct<start: long, end: long>>",
    )
    return (
        texts.join(settle(spans.filter("size(spans) > 0")), ROW_KEY, "left")
        .select("doc_id", "text", F.coalesce("spans", F.array()).alias("spans"))
        .mapInArrow(
            _remove_spans,
            texts.select("doc_id")
            .schema.add("n_bytes", "long")
            .add(spans.schema["spans"])
            .add("kept", "binary"),
        )
    )


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """For each row key, collect the ``segments`` whose anchor occurs more than once in the corpus."""
    segments_df = texts.drop("doc_id").mapInArrow(
        partial(_find_segments, length=length),
        f"{_ROW_KEY_SCHEMA}, anchor long, first int, windows int, lead int, copies int",
    )
    segments_df = settle(segments_df)
    anchor_counts = segments_df.groupBy("anchor").agg(F.sum("copies").alias("n"))
    repeated_anchors = settle(anchor_counts.filter("n > 1"))
    segment = F.struct("anchor", "first", "windows", "lead", "copies")
    return (
        salted_join_groups(
            segments_df, repeated_anchors, "anchor", "left_semi", [*ROW_KEY, "first"]
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(segment).alias("segments"))
    )


def _bucket_segments(segments_df: DataFrame, length: int, max_bucket: int) -> DataFrame:
    """Deduplicate segments, summing their ``copies``, and split buckets larger than ``max_bucket``.

    A segment's row key and position are only valid, and only needed, when it has a single copy.
    """
    levels = []
    width = length - get_anchor_size(length) + 1
    while True:
        location_aggs = [F.max(name).alias(name) for name in (*ROW_KEY, "first")]
        merged = segments_df.groupBy("bucket", "lead", "bytes").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
        merged = settle(merged)
        if width > 1:
            bucket_sizes = merged.groupBy("bucket").count()
            oversized_buckets = settle(
                bucket_sizes.filter(F.col("count") > max_bucket).select("bucket")
            )
        if width == 1 or oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, levels, merged)
        levels.append(merged.join(oversized_buckets, "bucket", "left_anti"))
        width = -(-width // BUCKET_FAN_OUT)
        segments_df = _split_segments(
            merged.join(oversized_buckets, "bucket", "left_semi"), length, width
        )


def _split_segments(segments_df: DataFrame, length: int, width: int) -> DataFrame:
    """Rebucket windows by anchor offset, in ranges of ``width`` bytes.

    All windows in a range share the same ``length - width + 1`` bytes around the anchor. Identical
    windows match on both the range and those bytes, so together they form a finer bucket key.
    """
    min_lead = f"lead - (length(bytes) - {length})"
    parts = F.expr(
        f"explode(sequence(int(({min_lead}) div {width}), int(lead div {width})))"
    )
    low = f"part * {width}"
    high = f"least(lead, (part + 1) * {width} - 1)"
    size = f"{high} - greatest({low}, {min_lead}) + {length}"
    return segments_df.withColumn("part", parts).selectExpr(
        *ROW_KEY,
        f"xxhash64(bucket, part, substr(bytes, lead - {low} + 1, {length - width + 1})) AS bucket",
        f"first + lead - {high} AS first",
        f"{high} AS lead",
        "copies",
        f"substr(bytes, lead - {high} + 1, {size}) AS bytes",
    )


def _find_segments(batches: Batches, length: int) -> Batches:
    for batch in _split_batches(batches):
        segment_batches = [
            _with_row_keys(batch, columns.pop("owner"), columns)
            for columns in segments(*get_utf8_buffers(batch["text"]), length)
        ]
        if segment_batches:
            yield pa.concat_batches(segment_batches)


def _cut_segments(batches: Batches, length: int) -> Batches:
    for batch in _split_batches(batches):
        row_indices, fields = _flatten_struct_lists(batch["segments"])
        data, offsets = get_utf8_buffers(batch["text"])
        text, starts = data.tobytes(), offsets[row_indices] + fields["first"]
        bounds = zip(
            starts.tolist(), (starts + fields["windows"] + length - 1).tolist()
        )
        columns = {name: fields[name] for name in ("first", "lead", "copies")}
        segment_bytes = pa.array(
            [text[start:end] for start, end in bounds], pa.binary()
        )
        yield _with_row_keys(
            batch,
            row_indices,
            {"bucket": fields["anchor"], **columns, "bytes": segment_bytes},
        )


def _find_unique_windows(batches: Batches, length: int) -> Batches:
    """Yield ``[start, end)`` ranges of the start offsets of windows that occur exactly once."""
    for batch in rebatch_by_group(batches, ["bucket"], _SEGMENTS_PER_BATCH):
        bucket, first, lead, copies = (
            batch[name].to_numpy() for name in ("bucket", "first", "lead", "copies")
        )
        data, offsets = get_utf8_buffers(batch["bytes"])
        window_counts = np.diff(offsets) - length + 1
        segment_ids = counts_to_parent_indices(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        bucket_ids = counts_to_parent_indices(
            np.diff(find_run_starts(bucket), append=len(batch))
        )
        # Identical windows also have the same anchor offset.
        sort_buckets = (bucket_ids * length + lead)[segment_ids] - window_offsets
        ranks = rank_suffixes(
            data, offsets[segment_ids] + window_offsets, sort_buckets, length
        )

        unique = np.flatnonzero(np.bincount(ranks, copies[segment_ids])[ranks] == 1)
        segment_ids, starts = (
            segment_ids[unique],
            first[segment_ids[unique]] + window_offsets[unique],
        )
        run_starts = find_run_starts(segment_ids, unique - np.arange(len(unique)))
        bounds = {
            "start": starts[run_starts],
            "end": starts[run_starts] + np.diff(run_starts, append=len(unique)),
        }
        yield _with_row_keys(
            batch,
            segment_ids[run_starts],
            {k: v.astype(np.int32) for k, v in bounds.items()},
        )


def _find_covered_spans(batches: Batches, length: int) -> Batches:
    """Find the byte spans covered by non-unique candidate windows by sweeping their endpoints."""
    for batch in batches:
        for offset in range(0, len(batch), _SEGMENTS_PER_BATCH):
            chunk = batch.slice(offset, _SEGMENTS_PER_BATCH)
            candidate_rows, candidates = _flatten_struct_lists(chunk["segments"])
            unique_rows, unique = _flatten_struct_lists(chunk["cleared"])
            segment_starts = (candidate_rows << 32) + candidates["first"]
            opens = (segment_starts, (unique_rows << 32) + unique["end"])
            closes = (
                segment_starts + candidates["windows"] * candidates["copies"],
                (unique_rows << 32) + unique["start"],
            )
            starts = np.sort(np.concatenate(opens))
            ends = np.sort(np.concatenate(closes))
            starts, ends = starts[starts < ends], ends[starts < ends] + length - 1

            overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
            starts = np.delete(starts, overlaps + 1)
            ends = np.delete(ends, overlaps)
            bounds = [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
            spans = pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(starts >> 32, minlength=len(chunk))),
                pa.StructArray.from_arrays(bounds, ["start", "end"]),
            )
            yield chunk.select(ROW_KEY).append_column("spans", spans)


def _remove_spans(batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        row_indices, spans = _flatten_struct_lists(batch["spans"])
        data, offsets = get_utf8_buffers(batch["text"])
        boundaries = (
            np.column_stack((spans["start"], spans["end"])) + offsets[row_indices, None]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        removed_counts = np.bincount(
            row_indices, spans["end"] - spans["start"], len(batch)
        )
        kept_offsets = counts_to_offsets(
            np.diff(offsets) - removed_counts.astype(np.int64)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
        kept_texts = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        columns = [batch["doc_id"], np.diff(offsets), batch["spans"], kept_texts]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _BYTES_PER_BATCH):
            yield batch[row_slice]


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, dict]:
    """Flatten lists of structs into parent row indices and a dict of field arrays."""
    elements = lists.flatten()
    fields = {
        field.name: elements.field(field.name).to_numpy() for field in elements.type
    }
    return (
        counts_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        fields,
    )


def _with_row_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray, columns: dict
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in ROW_KEY} | columns
    )
