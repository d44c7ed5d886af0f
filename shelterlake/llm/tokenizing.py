"""Tokenize whole documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelterlake.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    get_utf8_buffers,
    iter_text_slices,
)

_BYTES_PER_BATCH = 1 << 23
_WORDS_PER_BATCH = 1 << 16
_WORD_CACHE_SIZE = 1 << 19
_WORDS_PER_STRING = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. It is broadcast, so executors need no
    local copy. Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``tokens`` (the
    ids as little-endian uint32). Only a document's first piece can be shorter than ``capacity``.

    A null or empty text produces one piece containing ``eos_id``. Every row is tokenized, even if
    its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    can_encode_by_word = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(broadcast_json.value)
        encode = encoder.by_distinct_word if can_encode_by_word else encoder.by_text
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _BYTES_PER_BATCH):
                chunk = batch[row_slice]
                for text_slice, ids, counts in encode(chunk["text"]):
                    ids = np.insert(ids, np.cumsum(counts), eos_id)
                    yield _build_pieces_batch(
                        chunk["doc_id"][text_slice], ids, counts + 1, capacity
                    )
        # The Python worker is reused and would otherwise hold this memory while idle.
        del encoder, encode
        pa.default_memory_pool().release_unused()

    texts = documents.select("doc_id", "text")
    fields = StructType.fromDDL(
        "piece int, start long, length long, tokens binary"
    ).fields
    return texts.mapInArrow(tokenize, StructType([texts.schema[0], *fields]))


class _Encoder:
    """Batch text encoder. Both encoding methods yield (text slice, flat token ids, tokens per text)."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        self.token_bytes = np.zeros(max(sizes) + 1, np.int32)
        self.token_bytes[list(sizes)] = list(sizes.values())
        self.known = pa.array([], pa.large_string())
        self.ids = np.empty(0, "<u4")
        self.id_counts = np.empty(0, np.int32)

    def by_text(self, texts: pa.Array) -> Iterator[tuple]:
        for text_slice in iter_text_slices(texts, 1 << 17):
            strings = texts[text_slice].fill_null("").to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
            yield text_slice, np.concatenate(ids), np.array(
                [len(token_ids) for token_ids in ids]
            )

    def by_distinct_word(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the same ids as ``by_text`` several times faster by encoding each distinct word once."""
        data, offsets = get_utf8_buffers(texts)
        is_split_point = _mark_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = _build_string_array(data, split_points).dictionary_encode()
        cache_indices = self._learn(words.dictionary)[words.indices.to_numpy()]
        word_offsets = np.searchsorted(split_points, offsets)
        id_offsets = counts_to_offsets(self.id_counts)
        for text_slice in iter_chunk_slices(np.diff(word_offsets), _WORDS_PER_BATCH):
            bounds = word_offsets[text_slice.start : text_slice.stop + 1]
            indices = cache_indices[bounds[0] : bounds[-1]]
            counts = np.diff(
                counts_to_offsets(self.id_counts[indices])[bounds - bounds[0]]
            )
            yield text_slice, self.ids[
                concat_ranges(id_offsets[indices], self.id_counts[indices])
            ], counts

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any cache misses.

        When the cache is full, the most recently added words are evicted, as they are the rarest.
        """
        self.known = self.known[:_WORD_CACHE_SIZE]
        self.id_counts = self.id_counts[:_WORD_CACHE_SIZE]
        positions = pc.index_in(self.known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        ids, id_counts = self._encode_words(words.take(misses))
        self.known = pa.concat_arrays([self.known, words.take(misses)])
        self.ids = np.concatenate((self.ids[: self.id_counts.sum()], ids))
        self.id_counts = np.concatenate((self.id_counts, id_counts), dtype=np.int32)
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in bulk, then recover each word's token count from the tokens' byte lengths."""
        data, offsets = get_utf8_buffers(words)
        is_string_start = ~_mark_safe_split_points(data)[offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        id_chunks = [
            ids
            for _, ids, _ in self.by_text(
                _build_string_array(data, offsets[is_string_start])
            )
        ]
        ids = np.concatenate([np.empty(0, "<u4"), *id_chunks])
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self.token_bytes[ids]), offsets)
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, where no token crosses a ``_mark_safe_split_points`` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and config["model"].get("type") == "BPE"
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in added_token["content"]
            or added_token["rstrip"]
            or added_token["lstrip"]
            for added_token in config.get("added_tokens", [])
        )
    )


def _mark_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark each space that follows a visible ASCII or U+00C0-07FF character (never whitespace)."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = data[:-1] - 0x21 <= 0x7E - 0x21
    is_split_point[2:-1] |= data[:-2] - 0xC3 <= 0xDF - 0xC3
    is_split_point[:-1] &= data == 0x20
    return is_split_point


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = counts_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    offsets = (4 * counts_to_offsets(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    tokens = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    return pa.record_batch(
        [
            doc_ids.take(doc_indices),
            piece_indices.astype(np.int32),
            starts,
            ends - starts,
            tokens,
        ],
        ["doc_id", "piece", "start", "length", "tokens"],
    )
