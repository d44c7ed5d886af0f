"""Read and write WARC files through Spark's file sources, on any file system it supports."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelterlake.sources.files import HadoopFileSystem, literal_path

_RECORD_SCHEMA = (
    "archive string, headers map<string, string>, http_head binary, payload binary"
)
_BYTES_PER_BATCH = 1 << 22
_EMPTY_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_WBITS = 31
# Record start marker. It can also occur in a payload, so boundaries must come from Content-Length.
_MAGIC = b"WARC/"


def write_records(
    records: DataFrame, folder: str, records_per_file: int, level: int = 3
) -> None:
    """Write the binary column ``record`` to a new folder of ``.warc.gz`` files.

    Each record is a separate gzip member, as indexing tools expect. Spark's text writer commits
    the files, so task retries leave no duplicates. The writer appends a separator to every value,
    so each member's trailing NUL byte is stripped and then restored by using NUL as the separator.
    """

    @F.arrow_udf("binary")
    def compress_records(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_gzip_member(record.as_py(), level)[:-1] for record in batch],
            pa.binary(),
        )

    writer = records.select(compress_records("record").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    fs = HadoopFileSystem(records.sparkSession)
    for part_file in fs.entries(folder):
        fs.rename(part_file.path, part_file.path.removesuffix(".txt") + ".warc.gz")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder's ``.warc.gz`` and ``.warc`` files.

    Compressed files are streamed regardless of size. Uncompressed files are loaded fully into
    memory, because Spark would otherwise split them mid-record.

    ``headers`` has lowercase keys. HTTP message blocks are split into ``http_head`` and
    ``payload``; other blocks go entirely into ``payload``. A corrupt file fails the job with an
    error that includes its path.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        chunks = (
            row for b in batches for row in zip(b["path"].to_pylist(), b["content"])
        )
        for path, file_chunks in groupby(chunks, itemgetter(0)):
            for record in _parse_records(
                path, _ReassembledStream(chunk.as_py() for _, chunk in file_chunks)
            ):
                rows.append(record)
                batch_bytes += len(record["payload"]) + 1024
                if batch_bytes > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_files(file_format: str, glob_pattern: str, **options: str) -> DataFrame:
        reader = spark.read.options(
            ignoreCorruptFiles=False, pathGlobFilter=glob_pattern, **options
        )
        return reader.load(literal_path(folder), file_format)

    # Gzip is not splittable, so a single task receives all chunks of a file in order.
    compressed_df = read_files("text", "*.warc.gz", lineSep=_MAGIC.decode())
    compressed_df = compressed_df.select(
        "_metadata.file_path", F.col("value").cast("binary")
    )
    uncompressed_df = read_files("binaryFile", "*.warc").select("path", "content")
    return uncompressed_df.union(compressed_df).mapInArrow(parse_partition, schema)


class _ReassembledStream(io.RawIOBase):
    """Byte stream that lazily reassembles a file from chunks split on ``_MAGIC``."""

    def __init__(self, chunks: Iterator[bytes]):
        self.pieces = chunks
        self.current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self.current.readinto(buffer)):
            if (chunk := next(self.pieces, None)) is None:
                break
            self.current = io.BytesIO(_MAGIC + chunk)
        return bytes_read


def _compress_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record, ensuring that the output ends with a NUL byte.

    The trailing size field ends with NUL for records under 16 MiB. Otherwise an empty member,
    which always ends with NUL, is appended.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member


def _parse_records(path: str, raw_stream: io.RawIOBase) -> Iterator[dict]:
    stream = io.BufferedReader(raw_stream)
    if stream.peek().startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(_MAGIC):
                raise ValueError("a record lacks its version line")
            headers = _parse_headers(stream)
            block = stream.read(int(headers["content-length"]))
            if len(block) != int(headers["content-length"]):
                raise ValueError("a record is cut short")
            payload_offset = 0
            if headers.get("content-type", "").startswith("application/http"):
                payload_offset = (
                    match.end()
                    if (match := _EMPTY_LINE_PATTERN.search(block))
                    else len(block)
                )
            http_head, payload = block[:payload_offset], block[payload_offset:]
            yield {
                "archive": path,
                "headers": headers,
                "http_head": http_head,
                "payload": payload,
            }
    except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
        raise ValueError(f"{path} is not a sound WARC file: {error}") from error


def _parse_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode("utf-8", "replace"):
        if line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers
