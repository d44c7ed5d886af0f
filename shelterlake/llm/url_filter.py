"""URL classification using host and path rules, with gradient-boosted trees as a fallback."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.llm.exact_dedup import lower_ascii
from shelterlake.llm.rows import null_to_empty, settle
from shelterlake.llm.training import prefilter_by_hash

ALLOW, BLOCK = "allow", "block"
# Pseudo-count used to smooth each suffix's block rate towards the global block rate.
SUFFIX_SMOOTHING = 10

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:\A|\.)([^.]*)\z"),
    "domain": ("host", r"(?:\A|\.)([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([^./]*)\z"),
}
_ROWS_PER_TRAINING_TASK = 50_000


@dataclass(frozen=True)
class Rule:
    """Allow or block rule for a lowercase ``host`` and its subdomains, with a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """GBT model and per-suffix statistics, whose size is bounded by the training sample."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``block_score`` in [0, 1] to a DataFrame with ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return df.withColumn("block_score", F.lit(self.blocked_share))
        scored_df = self.trees.transform(
            _with_features(df, self.suffixes, self.blocked_share)
        )
        block_probability = vector_to_array("probability")[1]
        return scored_df.select(*df.columns, block_probability.alias("block_score"))


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. A URL that is null or has no
    ``://`` gets an empty host and path. Ties are broken by rule order; if no rule matches, rule
    and verdict are null. Rules compile to one expression, which scales to a few hundred rules.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.array(F.lit(str(rule)), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return _with_host_and_path(urls).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def train_url_model(
    labelled_urls: DataFrame,
    *,
    max_rows: int = 200_000,
    trees: int = 15,
    depth: int = 4,
) -> UrlModel:
    """Train on a hash-based sample of at most ``max_rows`` distinct ``(url, verdict)`` rows.

    Other columns, and verdicts other than allow and block, are ignored. If either class is
    missing, every URL is scored with the smoothed block rate, which is 0.5 without labels.
    """
    valid_df = labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        null_to_empty("url").alias("url"),
        (F.col("verdict") == BLOCK).cast("double").alias("label"),
    )
    deduped_df = prefilter_by_hash(valid_df, "url", max_rows).distinct()
    sample_df = deduped_df.orderBy(F.xxhash64("url"), "url", "label").limit(max_rows)
    parsed_df = settle(_with_host_and_path(sample_df))
    num_rows, num_blocked = parsed_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    block_rate = (num_blocked + 1) / (num_rows + 2)

    suffix_map = F.create_map(
        *(
            part
            for kind in _SUFFIX_PATTERNS
            for part in (F.lit(kind), _hash_suffix(kind))
        )
    )
    exploded_df = parsed_df.select(
        "label", F.explode(suffix_map).alias("kind", "suffix")
    )
    agg_exprs = F.count("*").alias("urls"), F.sum("label").alias("blocked")
    suffix_stats = settle(exploded_df.groupBy("kind", "suffix").agg(*agg_exprs))
    if num_blocked in (0, num_rows):
        return UrlModel(None, suffix_stats, block_rate)

    train_df = _with_features(parsed_df, suffix_stats, block_rate).select(
        "features", "label"
    )
    train_df = settle(train_df.repartition(1 + num_rows // _ROWS_PER_TRAINING_TASK))
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(classifier.fit(train_df), suffix_stats, block_rate)


def classify_urls(
    urls: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), threshold: float = 0.5
) -> DataFrame:
    """Apply ``rules`` and add ``block_score``, blocking unmatched URLs above ``threshold``.

    Rows are classified independently, without a shuffle, and other columns are preserved. A null
    URL is scored as an empty string.
    """
    output_cols = ["host", "path", "rule", "verdict", "block_score"]
    df = urls.drop(*output_cols).select(
        F.struct("*").alias("row"), null_to_empty("url").alias("url")
    )
    prediction = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored_df = model.score(apply_rules(df, rules))
    return scored_df.withColumn("verdict", F.coalesce("verdict", prediction)).select(
        "row.*", *output_cols
    )


def build_lexical_features() -> dict[str, Column]:
    """Build feature expressions from ``url``, ``host`` and ``path``, which must not be null."""
    url = F.col("url")
    url_length = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column | str, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = (F.length(url) - F.length(F.replace(url, character))) / url_length
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length(query),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": count_matches(url, "[0-9]") / url_length,
        "entropy": F.aggregate(
            F.array_distinct(F.split(url, "")), F.lit(0.0), add_entropy_term
        ),
        "parameters": count_matches(query, "[^&]+"),
        "parameters_with_value": count_matches(query, "=[^&]+"),
    }


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return urls.withColumns({"host": lower_ascii(host), "path": path})


def _hash_suffix(kind: str) -> Column:
    return F.xxhash64(F.regexp_extract(*_SUFFIX_PATTERNS[kind], 1))


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    feature_cols = list(build_lexical_features().values())
    smoothed_rate = (F.col("blocked") + SUFFIX_SMOOTHING * block_rate) / (
        F.col("urls") + SUFFIX_SMOOTHING
    )
    for kind in _SUFFIX_PATTERNS:
        # Exclude suffixes seen only once, as their target encoding would leak the URL's label.
        lookup_df = suffix_stats.filter(
            (F.col("kind") == kind) & (F.col("urls") > 1)
        ).select(
            F.col("suffix").alias(kind),
            F.struct("urls", smoothed_rate.alias("share")).alias(f"{kind}s"),
        )
        df = df.withColumn(kind, _hash_suffix(kind)).join(
            F.broadcast(lookup_df), kind, "left"
        )
        feature_cols.append(F.coalesce(f"{kind}s.urls", F.lit(0)))
        feature_cols.append(F.coalesce(f"{kind}s.share", F.lit(block_rate)))
    return df.withColumn("features", array_to_vector(F.array(*feature_cols)))
