"""Exact duplicates by content-defined chunk recipes, with built-in functions only.

A text is cut where a hash of its sentences says so. Its recipe is the ordered list of its chunks'
identifiers. Only distinct chunks are shuffled, once, to verify that an identifier stands for one
chunk. After that, documents are grouped and joined by their short recipes.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.llm.rows import (
    ROW_KEY,
    salted_join_groups,
    filter_by_keep_flag,
    null_to_empty,
    row_key,
    settle,
    materialize_with_ids,
)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. ``lower`` is faster, and does just that to ASCII text."""
    only_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(translated)


def find_exact_duplicate_groups(
    documents: DataFrame, *, chunk_sentences: int = 12, id_bits: int = 64
) -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z. Null is the empty text.

    Each row of ``documents`` (doc_id, text) gives one of ``doc_id``, ``keep_id`` (the group's
    largest id), ``group_size``, ``kept``, ``text_sha256`` (of the lower-cased text) and its row
    key. Repeated rows all count, and exactly one row of a group is kept. A null id wins only in
    a group without any other. Other columns are ignored.

    ``chunk_sentences``, the mean size of a chunk, and ``id_bits`` do not affect the result:
    chunks whose hashes collide are told apart by their bytes.
    """
    chunked = _chunk_documents(documents, chunk_sentences)

    def identifier(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - id_bits)

    recipes = chunked.withColumn("recipe", F.transform("chunks", identifier)).drop(
        "chunks"
    )
    recipes = materialize_with_ids(recipes)

    chunks = chunked.select(
        *ROW_KEY, F.posexplode_outer("chunks").alias("position", "chunk")
    )
    chunks = chunks.withColumn("id", identifier(F.col("chunk")))
    meanings = (
        chunks.select("chunk")
        .distinct()
        .groupBy(identifier(F.col("chunk")).alias("id"))
    )
    ambiguous = settle(meanings.count().filter("count > 1").select("id"))
    if not ambiguous.isEmpty():
        recipes = settle(
            _resolve_hash_collisions(recipes, chunks.join(ambiguous, "id", "left_semi"))
        )

    claim = F.struct("doc_id", "content_hash", "serial")
    groups = recipes.groupBy("recipe").agg(
        F.max(claim).alias("winner"), F.count("*").alias("n")
    )
    winner = F.coalesce("winner", claim)
    return salted_join_groups(
        recipes, settle(groups.filter("n > 1")), "recipe", "left"
    ).select(
        "doc_id",
        winner["doc_id"].alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (winner["serial"] == F.col("serial")).alias("kept"),
        "text_sha256",
        *ROW_KEY,
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The row that ``exact_duplicate_groups`` keeps of each group, with all its columns."""
    return filter_by_keep_flag(
        documents, row_key("doc_id", "text"), find_exact_duplicate_groups(documents)
    )


def _chunk_documents(documents: DataFrame, chunk_sentences: int) -> DataFrame:
    """``chunks`` that give the normalized text when joined by full stops. There is always one.

    A chunk ends at a full stop if the hash of the sentences on both sides is a multiple of
    ``chunk_sentences``, so an edit moves no boundaries but those beside it.
    """
    is_end = (
        f"i = size(parts) OR pmod(hash(parts[i - 1], parts[i]), {chunk_sentences}) = 0"
    )
    start = "coalesce(get(ends, n - 1), 0)"
    # Within a lambda, slice would copy all the parts for every chunk.
    chunk = f"array_join(transform(sequence({start}, last - 1), i -> parts[i]), '.')"
    normalized = lower_ascii(null_to_empty("text")).alias("normalized")
    return (
        documents.select("doc_id", *row_key("doc_id", "text"), normalized)
        .withColumn("text_sha256", F.sha2("normalized", 256))
        .withColumn("parts", F.split("normalized", r"\."))
        .withColumn("ends", F.expr(f"filter(sequence(1, size(parts)), i -> {is_end})"))
        .withColumn("chunks", F.expr(f"transform(ends, (last, n) -> {chunk})"))
        .drop("normalized", "parts", "ends")
    )


def _resolve_hash_collisions(recipes: DataFrame, colliding: DataFrame) -> DataFrame:
    """Extend each recipe by which of the chunks with one hash it means, position by position."""
    colliding = settle(colliding.distinct())
    number = F.row_number().over(Window.partitionBy("id").orderBy("chunk"))
    variants = colliding.select("id", "chunk").distinct().withColumn("variant", number)
    meant = F.sort_array(F.collect_list(F.struct("position", "variant"))).alias(
        "variants"
    )
    by_row = (
        colliding.join(settle(variants), ["id", "chunk"]).groupBy(*ROW_KEY).agg(meant)
    )
    extended = recipes.join(by_row, ROW_KEY, "left")
    return extended.withColumn("recipe", F.struct("recipe", "variants")).drop(
        "variants"
    )
