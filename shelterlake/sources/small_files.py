"""Write partitions of one small text file each, using the same layout as Spark's writer.

Spark's writer stages all partitions and then commits them sequentially. On a mounted file system
it may also spawn several processes per file just to set permissions. Both take far longer than
writing a small file, so here tasks write new partitions directly to their final location.
"""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.joins import join_null_safe
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.scratch import materialize

# Characters that Spark percent-encodes in partition folder names.
_RESERVED_CHARS_REGEX = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def create_partitions(
    df: DataFrame, output_path: str, keys: Sequence[str]
) -> DataFrame:
    """Write each row's ``text`` to a new partition defined by ``keys``; return the remaining rows.

    Files are written atomically and never overwritten. The remaining rows need Spark's writer:
    partitions that already exist or have multiple rows, empty or non-ASCII partition values (their
    on-disk encoding depends on the JVM), and all rows if the output is not a mounted file system.
    """
    spark = df.sparkSession
    scheme, _, root = HadoopFileSystem(spark).qualified(output_path).partition(":")
    if scheme != "file":
        return df

    def try_create_partition(values: Sequence, content: bytes) -> bool:
        names = ["" if value is None else str(value) for value in values]
        if not all(name and name.isascii() for name in (root, *names)):
            return False
        escaped = (
            _RESERVED_CHARS_REGEX.sub(lambda m: f"%{ord(m[0]):02X}", name)
            for name in names
        )
        folder = Path(root, *map("=".join, zip(keys, escaped)))
        try:
            folder.mkdir(parents=True)
        except FileExistsError:
            return False
        temp_path = folder / f"_{uuid.uuid4().hex}"
        temp_path.write_bytes(content + b"\n")
        os.rename(temp_path, folder / "part-00000.txt")
        return True

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partitions = zip(*(batch[key].to_pylist() for key in keys))
            skipped = [
                not try_create_partition(values, text.as_py())
                for values, text in zip(partitions, batch["text"])
            ]
            yield batch.select(keys).filter(pa.array(skipped, pa.bool_()))

    contents_df = df.select(*keys, F.col("text").cast("binary"))
    skipped_keys_df = materialize(
        contents_df.mapInArrow(write_batches, df.select(*keys).schema).distinct()
    )
    return join_null_safe(df, skipped_keys_df, keys)
