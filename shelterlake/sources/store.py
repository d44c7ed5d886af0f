"""Update multiple Parquet tables atomically by writing new folders, then swapping a pointer file.

    <root>/<table>/write=<id>/day=<date>/   immutable data folders written by Spark
    <root>/current.json                     pointer file listing each table's current folders

A job that fails before replacing the pointer leaves only unreferenced folders. Unpartitioned
tables and null dates use ``day=none``. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.operators.merge import filter_matching_keys, exclude_matching_keys
from shelterlake.schemas import Table
from shelterlake.sources.buckets import read_bucketed, write_bucketed
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.tables import ParquetTables

POINTER_FILE = "current.json"
MANAGED_FOLDERS_GLOB = "*/write=w*/day=*"

_NULL_DAY_PARTITION = "none"


class TableStore:
    """A folder of tables committed together, such as the warehouse. It need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> ParquetTables:
        """Return the last published version of the tables, isolated from later changes."""
        return ParquetTables(self.spark, self.begin().locations)

    def begin(self) -> "Draft":
        """Begin a transaction based on the current tables."""
        return Draft(self.spark, self.root)

    @contextmanager
    def change(self) -> Iterator["Draft"]:
        """Yield a draft and publish it if the context exits without an error."""
        draft = self.begin()
        yield draft
        draft.publish()


class Draft(ParquetTables):
    """An uncommitted transaction. It reads its own writes; others see them after ``publish``.

    Methods that add rows return the number of rows accepted. Different tables may be written from
    different threads. ``buckets`` holds the bucket count of each partitioned table that is also
    bucketed by key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._files = HadoopFileSystem(spark)
        manifest = {"tables": {}, "buckets": {}}
        if self._files.exists(f"{root}/{POINTER_FILE}"):
            with self._files.open_text(f"{root}/{POINTER_FILE}") as stream:
                manifest = json.load(stream)
        tables = manifest["tables"].items()
        super().__init__(
            spark, {name: [f"{root}/{f}" for f in folders] for name, folders in tables}
        )
        self.buckets: dict[str, int] = manifest["buckets"]

    def create_if_missing(self, table: Table) -> None:
        """Create an empty table if it does not already exist."""
        if table not in self:
            self.replace(table, self[table])

    def drop(self, table: Table) -> None:
        """Drop a table from the store if it exists."""
        self.locations.pop(table.name, None)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.locations[table.name] = self._write(table, rows)
        if not self.locations[table.name]:
            # Write a zero-row file so that readers without the declared schema can infer it.
            self[table].write.parquet(
                f"{self._new_folder(table)}/day={_NULL_DAY_PARTITION}"
            )

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows without rewriting the table."""
        folders = self._write(table, rows)
        if row_count := self._scan(table, folders).count():
            self.locations.setdefault(table.name, []).extend(folders)
        return row_count

    def insert_new(self, table: Table, rows: DataFrame) -> int:
        """Append rows whose key is not yet in the table. ``rows`` must be unique by key."""
        return self.append(table, exclude_matching_keys(rows, self[table], table.key))

    def upsert(self, table: Table, rows: DataFrame) -> int:
        """Insert new rows and fully replace matching ones. ``rows`` must be unique by key.

        The incoming rows are written first, so they are computed only once and Spark can
        broadcast their keys if they are small enough.
        """
        folders = self._write(table, rows)
        incoming_df = self._scan(table, folders)
        if row_count := incoming_df.count():
            self.exclude(table, incoming_df.select(*table.key))
            self.locations.setdefault(table.name, []).extend(folders)
        return row_count

    def exclude(self, table: Table, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all its columns. The keys must be distinct.

        A scan of just these columns finds the affected folders, and only those are rewritten.
        """
        folders = self.locations.get(table.name)
        if not folders:
            return
        folder_path = F.regexp_replace("_metadata.file_path", "/[^/]*+$", "").alias(
            "_folder"
        )
        with self._join_side(table, folders) as existing_df:
            matched_df = filter_matching_keys(
                existing_df.select(*keys_df.columns, folder_path),
                keys_df,
                keys_df.columns,
            )
            paths = matched_df.select("_folder").distinct().collect()
        matched_names = {_name(unquote(path)) for (path,) in paths}
        if affected_folders := [
            folder for folder in folders if _name(folder) in matched_names
        ]:
            with self._join_side(table, affected_folders) as existing_df:
                new_folders = self._write(
                    table,
                    exclude_matching_keys(existing_df, keys_df, keys_df.columns),
                    by_day=True,
                )
            self.locations[table.name] = [
                f for f in folders if _name(f) not in matched_names
            ] + new_folders

    def publish(self) -> None:
        """Commit all changes atomically."""
        tables = {
            name: list(map(_name, folders)) for name, folders in self.locations.items()
        }
        manifest = json.dumps(
            {"tables": tables, "buckets": self.buckets}, sort_keys=True
        )
        self._files.replace_text(f"{self._root}/{POINTER_FILE}", manifest)

    def _write(self, table: Table, rows: DataFrame, by_day: bool = False) -> list[str]:
        """Write one partition per date. Rows already clustered ``by_day`` need no shuffle."""
        typed_df = rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.types.items()
            )
        )
        output_path = self._new_folder(table)
        if not table.partition_by:
            typed_df.write.parquet(f"{output_path}/day={_NULL_DAY_PARTITION}")
            return [f"{output_path}/day={_NULL_DAY_PARTITION}"]
        output_df = typed_df.selectExpr(
            "*", f"nvl(string({table.partition_by}), '{_NULL_DAY_PARTITION}') AS day"
        )
        if num_buckets := self.buckets.get(table.name):
            write_bucketed(output_df, table, output_path, num_buckets, in_place=by_day)
        else:
            (output_df if by_day else output_df.hint("rebalance", "day")).write.parquet(
                output_path, None, "day"
            )
        return [
            f"{output_path}/{entry.name}" for entry in self._files.entries(output_path)
        ]

    def _new_folder(self, table: Table) -> str:
        return f"{self._root}/{table.name}/write=w{uuid.uuid4().hex}"

    def _join_side(
        self, table: Table, folders: Sequence[str]
    ) -> AbstractContextManager[DataFrame]:
        if table.partition_by and (num_buckets := self.buckets.get(table.name)):
            return read_bucketed(self.spark, table, folders, num_buckets)
        return nullcontext(self._scan(table, folders))


def _name(folder: str) -> str:
    """Return the root-relative path used in the pointer file, which keeps the store relocatable."""
    return "/".join(folder.split("/")[-3:])
