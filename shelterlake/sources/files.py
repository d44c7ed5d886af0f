"""File listing and small reads and writes on any file system Spark is configured for."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# monotonically_increasing_id stores the row index within a task in its lower 33 bits.
_MAX_ROWS_PER_TASK = 1 << 33
# Larger JVM responses span two packets, and the second is delayed by tens of milliseconds.
_BYTES_PER_READ = 4096
# The 48-bit bzip2 end-of-stream marker, which is followed by a 32-bit checksum and padding.
_BZIP2_END_MARKER = 0x177245385090


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder. ``size`` is the file size in bytes."""

    path: str
    is_folder: bool
    size: int
    modified_at: datetime

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry."""
        return self.name.startswith(("_", "."))


def row_index_in_task() -> Column:
    """Return the zero-based row index within each task."""
    return F.monotonically_increasing_id() % _MAX_ROWS_PER_TASK


def position_in_file() -> Column:
    """Return an increasing, non-consecutive row position in a text file, however it is split.

    Select it directly from the scan. A split has more bytes than rows, so adding the row index to
    its byte offset never overlaps the next split.
    """
    return F.col("_metadata.file_block_start") + row_index_in_task()


def literal_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession):
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop("fs.Path")

    def locate(self, path: str) -> tuple:
        """Return the JVM ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def entry(self, path: str) -> FileEntry:
        fs, hadoop_path = self._locate_existing(path)
        return _to_file_entry(fs.getFileStatus(hadoop_path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's non-hidden entries, sorted by name."""
        fs, hadoop_path = self._locate_existing(folder)
        all_entries = [_to_file_entry(status) for status in fs.listStatus(hadoop_path)]
        visible_entries = [entry for entry in all_entries if not entry.is_hidden]
        return sorted(visible_entries, key=lambda entry: entry.name)

    def total_size(self, path: str) -> int:
        """Return the size in bytes of a file, or of a folder's entire contents."""
        fs, hadoop_path = self._locate_existing(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def matches(self, folder: str, pattern: str) -> list[FileEntry]:
        """List the entries under a folder that match a glob pattern, sorted by path."""
        fs, hadoop_path = self.locate(f"{literal_path(folder)}/{pattern}")
        return [_to_file_entry(status) for status in fs.globStatus(hadoop_path) or ()]

    def last_match(self, folder: str, pattern: str) -> FileEntry | None:
        """Return the glob match whose name sorts last, or None if nothing matches."""
        fs, hadoop_path = self.locate(f"{literal_path(folder)}/{pattern}")
        matches = fs.globStatus(hadoop_path)
        return _to_file_entry(matches[len(matches) - 1]) if matches else None

    @contextmanager
    def open_text(self, path: str) -> Iterator[io.TextIOBase]:
        """Open a UTF-8 text stream, inferring compression from the file extension.

        Any byte-order mark is stripped. Only LF terminates a line, and line endings are preserved.
        """
        fs, hadoop_path = self._locate_existing(path)
        if path.endswith(".bz2"):
            self._require_bzip2_end(path)
        codec = self._codecs.getCodec(hadoop_path)
        with closing(fs.open(hadoop_path)) as raw_stream:
            with closing(
                codec.createInputStream(raw_stream) if codec else raw_stream
            ) as stream:
                buffered = io.BufferedReader(_JvmInputStream(stream))
                yield io.TextIOWrapper(buffered, "utf-8-sig", "replace", "\n")

    def replace_text(self, path: str, text: str) -> None:
        """Create or replace a small file with one rename, so readers never see a partial write."""
        fs, hadoop_path = self.locate(path)
        is_local = fs.getScheme() == "file"
        # Bypass the local file system's checksum file, which would need a second rename.
        fs = fs.getRawFileSystem() if is_local else fs
        temp_path = self._path(hadoop_path.getParent(), f"_{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not (is_local and fs.rename(temp_path, hadoop_path)):
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("fs.FileContext").getFileContext(
                fs.getUri(), self._settings
            )
            context.rename(temp_path, hadoop_path, options)

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder, raising if the target already exists."""
        fs, hadoop_path = self.locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    @cached_property
    def _codecs(self):
        return self._hadoop("io.compress.CompressionCodecFactory")(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def _require_bzip2_end(self, path: str) -> None:
        """Raise if a bzip2 file is truncated, which Hadoop's block-by-block reader may miss."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            stream.seek(max(self.entry(path).size - 11, 0))
            trailer = int.from_bytes(stream.readNBytes(11), "big") >> 32
        if all(
            (trailer >> padding) % 2**48 != _BZIP2_END_MARKER for padding in range(8)
        ):
            raise OSError(f"{path} is cut off")

    def _locate_existing(self, path: str) -> tuple:
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        return fs, hadoop_path


class _JvmInputStream(io.RawIOBase):
    """Adapter that exposes a JVM input stream as a Python raw stream."""

    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._stream.readNBytes(min(len(buffer), _BYTES_PER_READ))
        buffer[: len(chunk)] = chunk
        return len(chunk)


def _to_file_entry(status) -> FileEntry:
    modified_at = EPOCH + timedelta(milliseconds=status.getModificationTime())
    return FileEntry(
        status.getPath().toString(), status.isDirectory(), status.getLen(), modified_at
    )
