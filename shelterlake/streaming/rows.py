"""Streaming jobs that incrementally update tables from raw rows.

Results do not depend on row order, batch boundaries or restarts. See ``runner.start`` for
``every`` and ``checkpoint``. Each job needs its own store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelterlake.functions.names import utc_date
from shelterlake.operators.cleaning import (
    ADOPTED,
    clean_snapshot,
    filter_valid_pet_rows,
    listings,
    parse_and_flag,
    parse_fields,
    repair_adoptions,
    repair_count_aggregates,
    row_rejection_reason,
)
from shelterlake.operators.filters import filter_without_pushdown
from shelterlake.operators.merge import (
    keep_last,
    filter_matching_keys,
    exclude_matching_keys,
)
from shelterlake.schemas import CLEAN_TYPES, FIELDS, QUARANTINE, SHELTER_COLUMNS, Table
from shelterlake.sources.scratch import temporary_table
from shelterlake.sources.store import Draft, TableStore
from shelterlake.sources.tables import Tables
from shelterlake.streaming.runner import deduplicate_keys, create_table_sink, start

CLEAN_ROWS = Table(
    "clean_rows",
    {"row_id": "bigint", "snapshot_file": "string", **CLEAN_TYPES},
    key=("snapshot_file", "row_id"),
)
TYPE_COUNTS = Table(
    "type_counts_by_day",
    {"snapshot_date": "date", "type": "string", "total_animals": "bigint"},
    key=("snapshot_date", "type"),
)
REPAIR_RATES = Table(
    "repair_rates",
    {
        "window_start": "date",
        "n_rows": "bigint",
        "status_repairs": "bigint",
        "date_fills": "bigint",
        "repair_rate": "double",
    },
    key=("window_start",),
)
# Holds one row per pet for each micro-batch that updated it, until ``compact_pet_states`` runs.
PET_STATES = Table(
    "pet_states",
    {
        "pet_id": "string",
        "first_seen": "date",
        "last_seen": "date",
        "n_rows": "bigint",
        "ever_adopted": "boolean",
        **dict.fromkeys(("status", *SHELTER_COLUMNS), "string"),
        "batch_id": "bigint",
    },
    key=("pet_id", "batch_id"),
)
ADOPTION_FEED = Table(
    "new_adoptions",
    {"pet_id": "string", "adopted_date": "date"},
    key=("pet_id", "adopted_date"),
)

REPAIR_WINDOW_DAYS = 7


def clean_and_quarantine(
    rows: DataFrame,
    curated_path: str,
    quarantine_path: str,
    checkpoint: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append cleaned rows to ``curated_path`` and invalid rows to ``quarantine_path``.

    Rows with an invalid ID or age are quarantined with their raw values and the rejection reason.
    Each output has its own query, whose file sink writes every row exactly once.
    """
    flagged_df = parse_and_flag(rows.withColumn("as_written", F.struct(*FIELDS)))
    validated_df = repair_adoptions(flagged_df).withColumn(
        "reason", row_rejection_reason()
    )
    is_valid = F.col("reason").isNull()
    accepted_df = filter_without_pushdown(validated_df, is_valid).select(
        *CLEAN_ROWS.columns
    )
    rejected_df = filter_without_pushdown(validated_df, ~is_valid).select(
        *QUARANTINE.key, "as_written.*", "reason"
    )

    def start_parquet_sink(
        output_df: DataFrame, path: str, name: str
    ) -> StreamingQuery:
        sink = output_df.writeStream.format("parquet").option("path", path)
        return start(rows.sparkSession, sink, f"{checkpoint}/{name}", every)

    return [
        start_parquet_sink(accepted_df, curated_path, "curated"),
        start_parquet_sink(rejected_df, quarantine_path, "quarantine"),
    ]


def read_row_outcomes(
    spark: SparkSession, curated_path: str, quarantine_path: str
) -> DataFrame:
    """Read both outputs of ``clean_and_quarantine`` as cleaned rows with an ``outcome`` column."""
    accepted_df = spark.read.schema(CLEAN_ROWS.ddl).parquet(curated_path)
    rejected_df = clean_snapshot(
        spark.read.schema(QUARANTINE.ddl).parquet(quarantine_path)
    )
    return accepted_df.withColumn("outcome", F.lit("accepted")).unionByName(
        rejected_df.withColumnRenamed("reason", "outcome")
    )


def track_type_counts(
    rows: DataFrame, store: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the exact count of distinct pets listed per snapshot date and type."""

    def increment_counts(draft: Draft, table: Table, batch_df: DataFrame) -> None:
        counts_df = draft[table].unionByName(
            batch_df.selectExpr(*table.key, "1 AS total_animals")
        )
        total = F.sum("total_animals").alias("total_animals")
        draft.replace(table, counts_df.groupBy(*table.key).agg(total))

    new_listings_df = deduplicate_keys(listings(rows), [*TYPE_COUNTS.key, "pet_id"])
    sink = create_table_sink(new_listings_df, store, TYPE_COUNTS, increment_counts)
    return start(store.spark, sink.outputMode("update"), checkpoint, every)


def track_repair_rates(
    rows: DataFrame,
    files: DataFrame,
    store: TableStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the fraction of rows needing an adoption repair over seven-day sliding windows.

    Windows use the arrival time in ``files``; rows from unlisted files are ignored. State holds
    one aggregate per UTC day, and only these aggregates, not the raw rows, are exploded into the
    seven overlapping windows.
    """

    def write_sliding_window_rates(
        draft: Draft, table: Table, batch_df: DataFrame
    ) -> None:
        offsets = F.expr(f"explode(sequence(0, {REPAIR_WINDOW_DAYS - 1}))")
        windows_df = (
            batch_df.withColumn("offset", offsets)
            .groupBy(F.date_sub("day", "offset").alias("window_start"))
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_rows", "status_repairs", "date_fills")
                )
            )
        )
        rate = F.expr("(status_repairs + date_fills) / n_rows")
        draft.replace(table, windows_df.withColumn("repair_rate", rate))

    arrivals_df = files.select(
        "snapshot_file", utc_date(F.col("arrived_at")).alias("day")
    )
    daily_counts_df = (
        parse_fields(rows)
        .join(arrivals_df, "snapshot_file")
        .groupBy("day")
        .agg(*repair_count_aggregates())
    )
    sink = create_table_sink(
        daily_counts_df, store, REPAIR_RATES, write_sliding_window_rates
    )
    return start(store.spark, sink.outputMode("complete"), checkpoint, every)


def track_pet_states(
    rows: DataFrame, store: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each pet's latest status and shelter, first/last seen dates and ever-adopted flag.

    Rows are ordered by snapshot date, file and row ID, so late data never overwrites newer data.
    Each micro-batch appends only the pets it updates; use ``pet_states`` to read the current state.
    """
    sort_key = F.struct("snapshot_date", "snapshot_file", "row_id")
    states_df = (
        listings(rows)
        .groupBy("pet_id")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.count("*").alias("n_rows"),
            F.bool_or(F.col("status").eqNullSafe(ADOPTED)).alias("ever_adopted"),
            F.max_by(F.struct("status", *SHELTER_COLUMNS), sort_key).alias("newest"),
        )
        .select("*", "newest.*")
    )
    sink = create_table_sink(states_df, store, PET_STATES, Draft.append)
    return start(store.spark, sink.outputMode("update"), checkpoint, every)


def pet_states(tables: Tables) -> DataFrame:
    """Return each pet's current state."""
    return keep_last(tables[PET_STATES], ["pet_id"], ["batch_id"]).drop("batch_id")


def compact_pet_states(store: TableStore) -> None:
    """Rewrite the table with only each pet's latest state. Run it while the stream is stopped."""
    with store.change() as draft:
        draft.replace(
            PET_STATES, keep_last(draft[PET_STATES], ["pet_id"], ["batch_id"])
        )


def feed_new_adoptions(
    rows: DataFrame,
    animals: DataFrame,
    store: TableStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each reported adoption that is not in ``animals`` to the feed exactly once.

    Only adoption dates present in the source count, not those imputed during cleaning. Small
    micro-batches are joined to ``animals`` without shuffling that table.
    """

    def append_new_adoptions(draft: Draft, table: Table, batch_df: DataFrame) -> None:
        with temporary_table(batch_df) as reported_df:
            existing_df = filter_matching_keys(animals, reported_df, table.key)
            draft.append(
                table, exclude_matching_keys(reported_df, existing_df, table.key)
            )

    adoptions_df = deduplicate_keys(
        filter_valid_pet_rows(parse_fields(rows), "adopted_date"), ADOPTION_FEED.key
    )
    sink = create_table_sink(adoptions_df, store, ADOPTION_FEED, append_new_adoptions)
    return start(store.spark, sink.outputMode("update"), checkpoint, every)
