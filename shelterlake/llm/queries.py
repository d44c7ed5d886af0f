"""Queries that run the operators with production settings on a directory of ``<name>.parquet`` tables."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm import chat, warc
from shelterlake.llm.decontamination import find_leaks, split_items
from shelterlake.llm.exact_dedup import find_exact_duplicate_groups
from shelterlake.llm.packing import pack_pieces
from shelterlake.llm.quality import QualityModel, train_quality_model
from shelterlake.llm.repeated_spans import remove_repeated_spans
from shelterlake.llm.simhash import find_near_duplicate_groups
from shelterlake.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from shelterlake.llm.toxicity import train_toxicity_model
from shelterlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from shelterlake.sources.parquet import scan_parquet
from shelterlake.sources.scratch import new_scratch_path

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
REPEAT_BYTES = 200
SCORE_THRESHOLD = 0.3
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, f"{data_dir}/{name}.parquet")


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs that match a rule train the model that classifies the rest."""
    urls = table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(urls, URL_RULES))
    return classify_urls(urls, model, URL_RULES).drop("url")


def summarize_repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed byte and span counts, and a SHA-256 of the remaining text."""
    removed_bytes = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_spans(
        table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the documents in ``data_dir``, holding out 20% of the labels."""
    labels = _load_training_labels(spark, data_dir, "quality", _is_quality_holdout())
    return train_quality_model(table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    score = build_quality_model(spark, data_dir).score("text")
    return _predict_holdout(
        table(spark, data_dir, "documents"), _is_quality_holdout(), score
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 25% of the labels."""
    documents = table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, folds=4)
    model = train_toxicity_model(
        documents, _load_training_labels(spark, data_dir, "toxic", is_holdout)
    )
    return _predict_holdout(documents, is_holdout, model.score("text"))


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add a CRC32 checksum of each piece's token ids."""
    pieces = tokenize_pieces(
        documents,
        resolve_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("tokens"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position."""
    pieces = tokenize_documents(table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("tokens"), SEQUENCE_TOKENS)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    documents = table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    groups = find_exact_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def compute_conversation_digests(
    turns: DataFrame, budget: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Format conversations, parse the resulting windows, and hash their turns and targets.

    Single-section conversations are hashed in the partition that formatted them. Partial SHA-256
    digests cannot be merged, so unlike the formatting step, this audit collects each
    multi-section conversation into a single row.
    """
    lines = F.expr(r"transform(turns, t -> concat(t.role, '\n', t.text, '\n'))")
    windows = chat.parse_new_turns(chat.format_windows(turns, budget)).withColumns(
        {
            "n_turns": F.size("turns"),
            "turns": F.array_join(lines, ""),
            "targets": F.array_join("targets", ""),
            "formatted_chars": F.length("text"),
        }
    )
    windows = windows.withColumn("loss_chars", F.length("targets"))
    is_single_section = F.col("n_sections") == 1
    sections = _aggregate_in_order(
        windows, ["conv_id", "n_sections", "section"], "window", is_single_section
    )
    return _aggregate_in_order(
        sections, ["conv_id", "n_sections"], "section", ~is_single_section
    ).select(
        "conv_id",
        "n_turns",
        F.col("turns").alias("turns_sha256"),
        "loss_chars",
        F.col("targets").alias("loss_sha256"),
        "formatted_chars",
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_items(table(spark, data_dir, "benchmark"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the best match for each."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    best_match = F.expr(
        "array_max(transform(leaks, leak -> struct(leak.score, leak AS leak))).leak"
    )
    matches = find_leaks(documents, load_benchmark_items(spark, data_dir)).withColumn(
        "best", best_match
    )
    return matches.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        "best.*",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    captures = warc.pages_to_captures(
        table(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    warc.write_archives(captures, archive_dir, min_bytes=0)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _aggregate_in_order(
    df: DataFrame, keys: list[str], order_col: str, should_hash: Column
) -> DataFrame:
    """Sum each group's counts and concatenate its texts in order, hashing them if ``should_hash``."""
    text_cols = ("turns", "targets")
    count_cols = ("n_turns", "loss_chars", "formatted_chars")
    sorted_parts = F.sort_array(F.collect_list(F.struct(order_col, *text_cols))).alias(
        "parts"
    )
    groups = df.groupBy(*keys).agg(
        sorted_parts, *(F.sum(name).alias(name) for name in count_cols)
    )
    concatenated = {name: F.array_join(f"parts.{name}", "") for name in text_cols}
    return groups.withColumns(
        {
            name: F.when(should_hash, F.sha2(text, 256)).otherwise(text)
            for name, text in concatenated.items()
        }
    ).drop("parts")


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. False for null ids, which cannot be labeled."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(0, folds=5)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    labels = table(spark, data_dir, "labels").filter(~is_holdout)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predict_holdout(
    documents: DataFrame, is_holdout: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
