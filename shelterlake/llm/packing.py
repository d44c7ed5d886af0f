"""Pack pieces into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from the corpus-wide
length histogram, which has at most ``capacity`` entries. Spark then assigns each piece to a slot.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.llm.rows import settle, materialize_with_ids
from shelterlake.session import create_local_dataframe

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, place long"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and ``offset``, leaving no gaps in a sequence.

    Only ``length`` is read. Other columns pass through, and existing ``sequence_id`` and ``offset``
    columns are replaced. Duplicate rows are packed individually. Rows whose length is null or below
    1 use no capacity and get nulls. A length above ``capacity`` raises ``ValueError``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    length = F.when(F.col("length") > 0, F.col("length")).otherwise(0).cast("long")
    num_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    materialized = materialize_with_ids(
        pieces.select(F.struct("*").alias("row"), length.alias("length"))
    )
    materialized = materialized.withColumn(
        "shard", F.pmod(F.xxhash64("serial"), F.lit(num_shards))
    )

    shard_counts = settle(materialized.groupBy("length", "shard").count())
    by_length = shard_counts.filter("length > 0").groupBy(
        F.least("length", F.lit(capacity + 1))
    )
    histogram = dict(by_length.agg(F.sum("count")).collect())
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")
    slots = create_local_dataframe(
        spark, _iter_slots(pack_minimum_slack_bins(histogram, capacity)), _SLOT_SCHEMA
    )

    # Rank within each shard, then add the shard's offset, to avoid skew on common lengths.
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("serial")) - 1
    )
    # The window already sorts by the join keys, so a sort-merge join is free and needs no broadcast.
    offsets = shard_counts.select(
        "length", "shard", shard_offset.alias("earlier")
    ).hint("merge")
    ranked = materialized.withColumn("within", rank_in_shard).join(
        offsets, ["length", "shard"]
    )
    ranked = ranked.selectExpr("row", "length AS size", "earlier + within AS rank")
    join_condition = F.expr("size = length AND rank >= first_rank AND rank < end_rank")
    assigned = ranked.join(F.broadcast(slots), join_condition, "left").selectExpr(
        "row",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "place + (rank - first_rank) % each * size AS offset",
    )
    return assigned.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tokens``, total ``length`` and ordered ``pieces``."""
    piece = F.struct("offset", "doc_id", "piece", "length", "tokens")
    grouped = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece)).alias("parts"),
    ).select(
        "sequence_id",
        "length",
        F.transform("parts", lambda part: part.dropFields("tokens")).alias("pieces"),
        F.aggregate("parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "tokens"
        ),
    )


def pack_minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return packing patterns as (piece counts by length, number of bins) pairs.

    Each bin takes the longest remaining piece (Fleszar and Hindi, 2002) plus the combination that
    leaves the least slack. That pattern remains the best until one of its lengths runs short, so it
    is applied as many times as possible. The number of patterns depends on ``capacity``, not on
    the corpus size.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    patterns = []
    while remaining:
        max_length = next(iter(remaining))
        pattern = _solve_subset_sum(
            remaining | {max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        num_bins = min(
            remaining[length] // count_per_bin
            for length, count_per_bin in pattern.items()
        )
        patterns.append((pattern, num_bins))
        for length, count_per_bin in pattern.items():
            remaining[length] -= count_per_bin * num_bins
            if not remaining[length]:
                del remaining[length]
    return patterns


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Solve subset sum with a bitset, where bit ``s`` is set if some pieces add up to ``s``.

    Lengths are expected in descending order and the search stops at the first exact fit, which
    saves short pieces for the bins that need them. Equal-length pieces are added in groups of 1,
    2, 4 and so on (binary decomposition).
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & mask
            count = count - group_size
            group_size = 2 * group_size

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _iter_slots(patterns: list[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield one slot row per pattern and length, with the range of piece ranks assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in patterns:
        offset = 0
        for length, count_per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count_per_bin * num_bins, sequence_id, count_per_bin, offset
            next_rank[length] += count_per_bin * num_bins
            offset += count_per_bin * length
        sequence_id += num_bins
