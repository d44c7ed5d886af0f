"""Assemble text lines into CSV records, allowing line breaks in quoted fields.

Spark's text source splits files of any size across tasks. Most lines are complete records and
need no shuffle; only the lines of multiline records are shuffled, grouped by record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterlake.functions.csv_text import ends_in_quotes
from shelterlake.sources.files import literal_path, position_in_file
from shelterlake.sources.scratch import materialize

LINES_PER_BLOCK = 512


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` with its ``position`` and its final quote state for both initial states.

    Positions depend on how Spark splits a file, so materialize the result before reusing it.
    """
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    line = F.col("value")
    return reader.text([literal_path(path) for path in paths], lineSep="\n").select(
        "_metadata.file_path",
        position_in_file().alias("position"),
        F.make_valid_utf8(line).alias("line"),
        ends_in_quotes(line, starts_in_quotes=False).alias("opens"),
        ends_in_quotes(line, starts_in_quotes=True).alias("stays_open"),
        (~line.isin("", "\r")).alias("has_text"),
    )


def find_multiline_blocks(lines_df: DataFrame) -> DataFrame:
    """Find the blocks of lines that overlap a multiline record.

    ``edges`` holds the alternating start and end positions of these records; the first may be in
    an earlier block. A file's last block is ``unclosed`` if it ends inside quotes. Each block is
    evaluated for both initial quote states, so the window only processes one small row per block.
    """
    transition_sql = (
        "IF(opens OR NOT stays_open, struct(position, opens, stays_open), NULL)"
    )
    transitions = F.expr(f"sort_array(collect_list({transition_sql})) AS marks")
    blocks_df = (
        select_quote_transitions(lines_df)
        .groupBy("file_path", "block")
        .agg(transitions)
    )
    boundaries_sql = (
        f"array({_quote_boundaries_sql(0)}, {_quote_boundaries_sql(1)}) AS ways"
    )
    blocks_df = materialize(blocks_df.selectExpr("file_path", "block", boundaries_sql))

    file_window = Window.partitionBy("file_path").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # Start at the last block whose final state is the same either way, then count state inversions.
    base_state = F.expr(
        "last(IF(ends[0] = ends[1], ends[0] - flips, NULL), true)"
    ).over(preceding_window)
    start_states_df = (
        blocks_df.selectExpr(
            "file_path",
            "block",
            "transform(ways, (edges, inside) -> (size(edges) + inside) % 2) AS ends",
            "transform(ways, edges -> try_element_at(edges, -1)) AS lasts",
        )
        .withColumn(
            "flips", F.expr("count_if(ends[0] > ends[1])").over(preceding_window)
        )
        .withColumn(
            "inside",
            F.pmod(F.zeroifnull(base_state) + F.col("flips"), F.lit(2)).cast("int"),
        )
        .withColumn("begun", F.expr("max(lasts[inside])").over(preceding_window))
        .withColumn("is_last", F.lead("block").over(file_window).isNull())
    )
    return (
        blocks_df.join(start_states_df, ["file_path", "block"])
        .selectExpr(
            "file_path",
            "block",
            "IF(inside = 1, array_prepend(ways[1], begun), ways[0]) AS edges",
            "is_last AND ends[inside] = 1 AS unclosed",
        )
        .filter("size(edges) > 0")
    )


def select_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Select the flags of lines that may change quote state, with at least one row per ``block``.

    An ordinary quoted line ends outside quotes regardless of its initial state, so only the first
    in a consecutive run matters. Flags are packed into 64-line bitmasks to drop the rest without
    a sort.
    """
    bit_sql = "shiftleft(1L, int(position % 64))"
    lines_by_word = lines_df.groupBy(
        "file_path", _block_index().alias("block"), F.expr("position DIV 64 AS word")
    )
    return (
        lines_by_word.agg(
            F.expr(f"bit_or(IF(opens, {bit_sql}, 0L)) AS opening"),
            F.expr(f"bit_or(IF(stays_open, 0L, {bit_sql})) AS closing"),
        )
        .withColumn("ordinary", F.expr("closing & ~opening"))
        .withColumn("turning", F.expr("opening | (ordinary & ~shiftleft(ordinary, 1))"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("place = 0 OR getbit(turning, place) = 1")
        .selectExpr(
            "file_path",
            "block",
            "word * 64 + place AS position",
            "getbit(opening, place) = 1 AS opens",
            "getbit(closing, place) = 0 AS stays_open",
        )
    )


def merge_multiline_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Merge each record's lines into its first; return ``file_path``, ``position`` and ``line``."""
    edge_count_sql = "size(filter(edges, edge -> edge < position))"
    start_sql = "CASE WHEN passed % 2 = 1 THEN edges[passed - 1] "
    start_sql += "WHEN get(edges, passed) = position THEN position END"
    annotated_df = (
        lines_df.withColumn("block", _block_index())
        .join(blocks_df, ["file_path", "block"], "left")
        .withColumn("passed", F.expr(edge_count_sql))
        .withColumn("start", F.expr(start_sql))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))["line"]
    lines_by_record = annotated_df.filter("start IS NOT NULL").groupBy(
        "file_path", "start"
    )
    single_line_df = annotated_df.filter("start IS NULL").select(
        "file_path", "position", "line"
    )
    return single_line_df.union(lines_by_record.agg(F.array_join(sorted_lines, "\n")))


def _block_index() -> Column:
    return F.expr(f"position DIV {LINES_PER_BLOCK}")


def _quote_boundaries_sql(starts_in_quotes: int) -> str:
    """Build SQL that collects the positions in ``marks`` where the quote state changes."""
    is_boundary_sql = f"IF((size(edges) + {starts_in_quotes}) % 2 = 0, mark.opens, NOT mark.stays_open)"
    merge_sql = f"(edges, mark) -> IF({is_boundary_sql}, array_append(edges, mark.position), edges)"
    return f"aggregate(marks, CAST(array() AS array<bigint>), {merge_sql})"
