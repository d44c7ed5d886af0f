"""Near-duplicate document detection using SimHash (Charikar, 2002) and a trie self-join."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelterlake.llm.rows import (
    ROW_KEY,
    salted_join_groups,
    filter_by_keep_flag,
    null_to_empty,
    row_key,
    settle,
    materialize_with_ids,
)
from shelterlake.llm.trie_join import find_near_duplicate_edges
from shelterlake.operators.components import connected_components

SEED = 42

_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's 64-bit SimHash as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Words
    are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is one shingle; null text or no words gives zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    hash_text = partial(_compute_simhash, shingle_words=shingle_words)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(text.as_py()) for text in texts], pa.int64())

    return simhash(null_to_empty(text).cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int, distance: int, **join_options
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming ``distance``.

    Returns one row per row of ``documents`` (doc_id, text) with ``doc_id``, ``fingerprint``,
    ``component_id`` (the group's smallest id), ``kept`` and the row key. Exactly one row per group
    is kept, even if that id is duplicated. A null id is chosen only if all the group's ids are null.
    Texts without words have fingerprint zero and form a group. Other columns are ignored.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize_with_ids(
        documents.select("doc_id", fingerprint_col, *row_key("doc_id", "text"))
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "content_hash", "serial"
    )
    group_size = F.count("*").alias("n")
    fingerprints = settle(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), group_size
        )
    )

    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint"), distance, **join_options
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = fingerprints.join(components, "fingerprint")
    canonical_docs = settle(
        members.groupBy("component").agg(F.min("claim").alias("winner"), group_size)
    )
    canonical_map = salted_join_groups(
        components, canonical_docs, "component", "inner", ["fingerprint"]
    ).drop("n")
    canonical = F.coalesce("winner", "claim").alias("winner")
    assignments = settle(
        fingerprints.join(canonical_map, "fingerprint", "left").select(
            "fingerprint", canonical, "n"
        )
    )
    return salted_join_groups(hashed_docs, assignments, "fingerprint", "inner").select(
        "doc_id",
        "fingerprint",
        F.col("winner.doc_id").alias("component_id"),
        (F.col("serial") == F.col("winner.serial")).alias("kept"),
        *ROW_KEY,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Return the row that ``find_near_duplicate_groups`` keeps per group, with all its columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, distance)
    return filter_by_keep_flag(documents, row_key("doc_id", "text"), groups)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
