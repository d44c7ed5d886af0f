"""Read CSV tables from disk, resolving columns by header name.

A table is either a single file or a Spark-style folder of ``part-*`` files that each repeat the
header. Compression is inferred from the file extension. Regardless of file size, LF or CRLF
terminates a record and empty lines are skipped. Spark's CSV source cannot guarantee this: it
supports one line separator per file and reads a file with quoted line breaks in a single task.
"""

import csv
import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from io import TextIOBase
from itertools import count
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException, PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from shelterlake.errors import DataError
from shelterlake.functions.csv_text import split_fields
from shelterlake.session import create_local_dataframe
from shelterlake.sources.csv_lines import (
    merge_multiline_records,
    read_numbered_lines,
    find_multiline_blocks,
)
from shelterlake.sources.files import FileEntry, HadoopFileSystem
from shelterlake.sources.scratch import materialize

UNREADABLE = "unreadable"
UNCLOSED_QUOTE = "unclosed_quote"
MIXED_HEADERS = "mixed_headers"

# Escape quotes by doubling, not with backslashes; keep whitespace; write null and "" as empty.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_LINES_SCHEMA = (
    "file_path string, position long, line string, opens boolean, stays_open boolean, "
    "has_text boolean"
)
_PARTS_SCHEMA = "file_path string, header_at long, first_id long, source int"
# A row id packs the part index into the high bits and the position into this many low bits.
_POSITION_BITS = 43
_MAX_HEADER_LINE_LENGTH = 1 << 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvTable:
    """A CSV file or folder, its header if present, and any ``problem`` that makes it invalid."""

    entry: FileEntry
    header: tuple[str, ...] | None = None
    problem: str | None = None

    def require_sound(self) -> None:
        if self.problem:
            raise DataError(f"{self.entry.path} is refused: {self.problem}")


@dataclass(frozen=True)
class CsvScan:
    """The scanned tables and the data ``records`` of the valid ones.

    Each record has its table's index as ``source``, a ``row_id`` that is increasing but not
    consecutive within the table, and a variable-length array of ``cells``.
    """

    tables: list[CsvTable]
    records: DataFrame

    def columns(self, names: Sequence[str]) -> DataFrame:
        """Select ``row_id``, ``snapshot_file`` (the table name), the named fields and ``too_long``.

        Fields that are empty or missing from the header or record are null. ``too_long`` flags
        records with more fields than the header, whose values may be misaligned.

        Spark generates one method for this projection and the first cleaning step. Keep it short:
        a method that is too large for the JVM to compile makes every load much slower.
        """
        layouts = [
            (
                source_id,
                table.entry.name,
                len(header),
                [_find_column_index(header, name) for name in names],
            )
            for source_id, table in enumerate(self.tables)
            if (header := table.header)
        ]
        schema = "source int, snapshot_file string, width int, at array<int>"
        layouts_df = create_local_dataframe(self.records.sparkSession, layouts, schema)
        cells = F.transform("cells", lambda cell: F.when(cell != "", cell))
        records_df = self.records.withColumn("cells", cells)
        return records_df.join(layouts_df, "source").selectExpr(
            "row_id",
            "snapshot_file",
            *(f"get(cells, get(at, {i})) AS `{name}`" for i, name in enumerate(names)),
            "size(cells) > width AS too_long",
        )


def inspect_csv(fs: HadoopFileSystem, entry: FileEntry) -> CsvTable:
    """Read only a table's header. Read errors are recorded in the table's ``problem``."""
    try:
        header_file = fs.last_match(entry.path, "[!_.]*") if entry.is_folder else entry
        if header_file is None or header_file.is_folder:
            return CsvTable(entry)
        if header_file.is_hidden:
            raise OSError("Spark skips files whose name starts with _ or a dot")
        with fs.open_text(header_file.path) as stream:
            header = next(filter(None, csv.reader(_iter_header_lines(stream))), None)
        return CsvTable(entry, header and tuple(header))
    except (OSError, csv.Error, Py4JJavaError, IllegalArgumentException) as error:
        _warn_unreadable(entry, error)
        return CsvTable(entry, problem=UNREADABLE)


def scan_csv(spark: SparkSession, tables: Sequence[CsvTable]) -> CsvScan:
    """Read all tables that have a header in a single scan, even if their headers differ.

    A table yields no records if it is corrupt, has an unclosed quote, or has part files with
    mismatched headers.
    """
    entries_by_id = {
        i: t.entry for i, t in enumerate(tables) if t.header and not t.problem
    }
    lines_df, unreadable = _read_lines(
        spark, list(dict.fromkeys(entries_by_id.values()))
    )
    problems = {
        i: UNREADABLE for i, entry in entries_by_id.items() if entry in unreadable
    }
    part_metadata = _describe_parts(lines_df)

    ids_by_path: dict[str, list[int]] = {}
    for source_id, entry in entries_by_id.items():
        ids_by_path.setdefault(_strip_scheme(entry.path), []).append(source_id)

    def get_source_ids(file_path: str) -> list[int]:
        path = _strip_scheme(unquote(file_path))
        return ids_by_path.get(path, []) + ids_by_path.get(path.rpartition("/")[0], [])

    header_hashes: dict[int, int] = {}
    for part in part_metadata:
        for source_id in get_source_ids(part.file_path):
            if header_hashes.setdefault(source_id, part.heading) != part.heading:
                problems[source_id] = MIXED_HEADERS
    if any(part.multi_line for part in part_metadata):
        blocks_df = materialize(find_multiline_blocks(lines_df))
        unclosed_paths = [
            row.file_path for row in blocks_df.filter("unclosed").collect()
        ]
        problems |= {
            i: UNCLOSED_QUOTE for path in unclosed_paths for i in get_source_ids(path)
        }
        lines_df = merge_multiline_records(
            lines_df.filter(~F.col("file_path").isin(unclosed_paths)), blocks_df
        )

    row_id_offsets = {
        source_id: count(0, 1 << _POSITION_BITS) for source_id in entries_by_id
    }
    valid_parts = [
        (part.file_path, part.header_at, next(row_id_offsets[source_id]), source_id)
        for part in part_metadata
        for source_id in get_source_ids(part.file_path)
        if source_id not in problems
    ]
    record = F.expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)")
    records_df = (
        lines_df.join(
            create_local_dataframe(spark, valid_parts, _PARTS_SCHEMA), "file_path"
        )
        .filter(r"position > header_at AND line NOT IN ('', '\r')")
        .select(
            "source", F.expr("first_id + position AS row_id"), record.alias("record")
        )
        .select("source", "row_id", split_fields(F.col("record")).alias("cells"))
    )
    checked_tables = [
        replace(t, problem=problems.get(i, t.problem)) for i, t in enumerate(tables)
    ]
    return CsvScan(checked_tables, records_df)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 CSV writer that includes a header and round-trips all text exactly."""
    return df.write.format("csv").options(**WRITE_OPTIONS)


def _read_lines(
    spark: SparkSession, entries: Sequence[FileEntry]
) -> tuple[DataFrame, list[FileEntry]]:
    """Return the lines of fully readable entries, and the unreadable entries found by bisection."""
    if not entries:
        return create_local_dataframe(spark, [], _LINES_SCHEMA), []
    try:
        lines_df = read_numbered_lines(spark, [entry.path for entry in entries])
        return materialize(lines_df, compact=True), []
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        if len(entries) == 1:
            _warn_unreadable(entries[0], error)
            return create_local_dataframe(spark, [], _LINES_SCHEMA), list(entries)
    (left_df, left_failed), (right_df, right_failed) = (
        _read_lines(spark, entries[i::2]) for i in (0, 1)
    )
    return left_df.union(right_df), left_failed + right_failed


def _describe_parts(lines_df: DataFrame) -> list[Row]:
    """Return each file's header position, header hash and multiline flag, in natural path order."""
    line_hash = F.xxhash64(F.btrim("line", F.lit("\r")))
    lines_by_file = lines_df.filter("has_text").groupBy("file_path")
    metadata_df = lines_by_file.agg(
        F.min("position").alias("header_at"),
        F.min_by(line_hash, "position").alias("heading"),
        F.bool_or("opens").alias("multi_line"),
    )
    return sorted(
        metadata_df.collect(), key=lambda part: _natural_sort_key(part.file_path)
    )


def _find_column_index(header: Sequence[str], name: str) -> int:
    return header.index(name) if name in header else -1


def _iter_header_lines(stream: TextIOBase) -> Iterator[str]:
    """Yield lines lazily, failing on an oversized line instead of reading the whole file."""
    while line := stream.readline(_MAX_HEADER_LINE_LENGTH):
        if len(line) == _MAX_HEADER_LINE_LENGTH:
            raise csv.Error("the header does not end")
        yield line


def _warn_unreadable(entry: FileEntry, error: Exception) -> None:
    log.warning("Cannot read %s: %s", entry.path, " ".join(str(error).splitlines()[:2]))


def _natural_sort_key(path: str) -> list:
    """Sort part-99999-<job>-c999 before part-99999-<job>-c1000 and part-100000-<job>-c000."""
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split("([0-9]+)", path))
    ]


def _strip_scheme(path: str) -> str:
    return path.partition("/")[2].lstrip("/")
