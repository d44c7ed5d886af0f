"""Deduplicate stored Parquet tables without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.merge import keep_last
from shelterlake.sources.scratch import materialize

# At one bit per row, this limits the broadcast bitmap to 64 MB.
MAX_MARKED_ROWS = 1 << 29

# Split the bitmap into 64-bit words, since Spark would copy a binary bitmap for every row it
# tests. The words are big-endian, so bit n of each 8-byte chunk is bit n XOR 56 of the word.
_BITMAP_WORDS_SQL = """transform(sequence(1, length(_bitmap), 8),
    start -> bigint(conv(hex(substring(_bitmap, start, 8)), 16, -10)))"""


def with_row_positions(stored: DataFrame) -> DataFrame:
    """Add each row's Parquet file name (``_file``) and 1-based index in that file (``_number``)."""
    return stored.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index + 1 AS _number"
    )


def keep_last_stored(rows: DataFrame, key: Column, order: Sequence[str]) -> DataFrame:
    """Deduplicate like ``keep_last``, optimized for wide rows from ``with_row_positions``.

    Only keys, ordering columns and row positions are sorted and shuffled. A second scan then
    filters the rows with a broadcast bitmap. Falls back to a full shuffle for tables with more
    than ``MAX_MARKED_ROWS`` rows.
    """
    keyed_df = rows.withColumn("_key", key)
    file_row_counts = rows.groupBy("_file").agg(F.max("_number").alias("size"))
    if file_row_counts.agg(F.zeroifnull(F.sum("size"))).first()[0] > MAX_MARKED_ROWS:
        return keep_last(keyed_df, ["_key"], order).drop("_key", "_file", "_number")

    bucket = F.bitmap_bucket_number("_number")
    bit = F.bitmap_bit_position("_number").cast("int")
    latest_df = keep_last(
        keyed_df.select("_key", *order, "_file", "_number"), ["_key"], order
    )
    bitmaps_df = latest_df.groupBy("_file", bucket.alias("_bucket")).agg(
        F.bitmap_construct_agg(bit).alias("_bitmap")
    )
    bitmap_words_df = materialize(
        bitmaps_df.withColumn("_bitmap", F.expr(_BITMAP_WORDS_SQL))
    )
    return (
        rows.withColumn("_bucket", bucket)
        .join(F.broadcast(bitmap_words_df), ["_file", "_bucket"])
        .filter(
            F.getbit(F.get("_bitmap", F.shiftright(bit, 6)), (bit % 64).bitwiseXOR(56))
            == 1
        )
        .drop("_file", "_number", "_bucket", "_bitmap")
    )
