"""Shared streaming helpers: the row source, query startup and an exactly-once table sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelterlake.errors import DataError
from shelterlake.schemas import RAW_ROWS, Table
from shelterlake.session import create_local_dataframe
from shelterlake.sources.files import literal_path
from shelterlake.sources.store import Draft, TableStore

# Late data is always accepted, so there is no watermark to evict state. Keep it on disk in RocksDB.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Records the ID of the query that writes to a store and its last committed micro-batch.
STREAM_PROGRESS = Table(
    "stream_progress", {"query": "string", "batch": "bigint"}, key=("query",)
)


def read_row_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw rows from Parquet files as they arrive in ``folder``."""
    reader = spark.readStream.schema(RAW_ROWS.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(literal_path(folder))


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If set, the query runs until
    stopped; otherwise it processes the available data and terminates. State store settings not
    already set on the session are applied to this query only.
    """
    conf = spark.conf
    unset_keys = [key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None]
    trigger = {"processingTime": every} if every else {"availableNow": True}
    try:
        for key in unset_keys:
            conf.set(key, STATE_STORE_SETTINGS[key])
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def create_table_sink(
    stream_df: DataFrame,
    store: TableStore,
    table: Table,
    write_batch: Callable[[Draft, Table, DataFrame], object],
) -> DataStreamWriter:
    """Create a sink that applies each micro-batch to a stored table exactly once.

    ``write_batch`` receives the batch with a ``batch_id`` column. The ID is committed with the
    table, so batches replayed after a crash are detected. A query with a different checkpoint
    fails because it would double-count or lose rows; call ``drop_stream_table`` first to rebuild
    the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with store.change() as draft:
            last_commit = (
                draft[STREAM_PROGRESS].first() if STREAM_PROGRESS in draft else None
            )
            if last_commit and last_commit.query != query_id:
                raise DataError(f"{store.root} was written from another checkpoint")
            if last_commit and batch_id <= last_commit.batch:
                # Force evaluation: Spark saves a replayed batch's state only if it is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(draft, table, batch_df.withColumn("batch_id", F.lit(batch_id)))
            draft.replace(
                STREAM_PROGRESS,
                create_local_dataframe(
                    store.spark, [(query_id, batch_id)], STREAM_PROGRESS.ddl
                ),
            )

    return stream_df.writeStream.foreachBatch(process_batch)


def drop_stream_table(store: TableStore, table: Table) -> None:
    """Drop a stream's table and progress so that a query with a new checkpoint can rebuild it."""
    with store.change() as draft:
        draft.drop(table)
        draft.drop(STREAM_PROGRESS)


def deduplicate_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the first micro-batch containing it. Requires output mode ``update``.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas partial aggregation
    combines them before the shuffle. The timestamp is constant within a batch, even on replay, so
    a key is new if and only if its first and last timestamps are equal.
    """
    grouped = stream_df.select(
        *keys, F.current_timestamp().alias("batch_time")
    ).groupBy(*keys)
    time_ranges_df = grouped.agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("last")
    )
    return time_ranges_df.filter("first = last").select(*keys)
