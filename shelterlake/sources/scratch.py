"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, lets later steps read only the columns they need, and has
a true size, from which Spark decides whether a join may broadcast it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    cache_key = (spark.sparkContext.applicationId, _shared_folder(spark))
    if cache_key not in _application_folders:
        folder = f"{cache_key[1].rstrip('/')}/shelterlake-{uuid.uuid4().hex}"
        fs, hadoop_path = HadoopFileSystem(spark).locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = folder
    return f"{_application_folders[cache_key]}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Compute ``rows`` once into a scratch table and read it back, truncating the lineage.

    The table lasts until the enclosing ``scratch_scope`` or, if none, the application exits.
    """
    scope = _scope_folder.get()
    path = (
        f"{scope}/{uuid.uuid4().hex}"
        if scope
        else new_scratch_path(rows.sparkSession, "table")
    )
    return write_parquet(rows, path, compact=compact)


@contextmanager
def temporary_table(rows: DataFrame, compact: bool = False) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits."""
    with temporary_folder(rows.sparkSession, "table") as path:
        yield write_parquet(rows, path, compact=compact)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up tables this thread materializes in the context, for long-running applications."""
    with temporary_folder(spark, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch path and delete it recursively when the context exits."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = HadoopFileSystem(spark).locate(path)
        fs.delete(hadoop_path, True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="shelterlake-")
