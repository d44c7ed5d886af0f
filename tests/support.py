"""Shared test data builders and assertion helpers."""

import csv
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelterlake import schemas
from shelterlake.operators.dimensions import with_labels
from shelterlake.schemas import FIELDS
from shelterlake.session import create_local_dataframe

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
FOLDER_TABLES = {
    table.name: table.types
    for table in (
        *schemas.WAREHOUSE_TABLES,
        schemas.RAW_FILES,
        schemas.RAW_ROWS,
        schemas.UPLOADS,
    )
} | {
    f"curated_{table.name}": {"batch_id": "bigint", **table.types}
    for table in schemas.STAR_TABLES
}
FOLDER_TABLES["curated_animals"] |= {"row_id": "bigint", "age": "bigint"}


def uid(number: int, kind: str = "a") -> str:
    return f"{kind * 8}-0000-4000-8000-{number:012x}"


def record(number: int, **values) -> dict:
    """Build a raw pet record from valid defaults, applying ``values`` as overrides."""
    line = f"{uid(number)},Pip,3,Male,Small,Available,2025-01-01,,Dog,Mixed,North,Ayr,AA,2025-01-10"
    return dict(zip(FIELDS, line.split(","))) | values


def snapshot(stamp: str) -> str:
    return f"animals_snapshot_{stamp}.csv"


def write_csv(path: Path, records, header=FIELDS, line_end="\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(header)
        writer.writerows([row.get(name) for name in header] for row in records)
    return str(path)


def write_tables(folder: Path, **tables) -> str:
    """Write lists of dicts to ``folder`` as Parquet tables; omitted tables are written empty."""
    for name, types in FOLDER_TABLES.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_raw_df(spark, records):
    rows = [
        {"row_id": n, "snapshot_file": snapshot("1")} | row
        for n, row in enumerate(records)
    ]
    columns = schemas.RAW_ROWS.columns
    return create_local_dataframe(
        spark, [map(row.get, columns) for row in rows], schemas.RAW_ROWS.ddl
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, normalizing floats and timestamps."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return value.timestamp() if isinstance(value, datetime) else value

    collected = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(normalize, row)) for row in collected)


def collect_as_dict(df, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def read_stored_pets(store) -> dict:
    """Return stored animals with dimension labels by pet number, asserting no duplicates."""
    rows = with_labels(store.current().star).collect()
    pets = {int(row.pet_id[-12:], 16): row for row in rows}
    assert len(pets) == len(rows)
    return pets


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in FOLDER_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert to_multiset(df) == to_multiset(expected)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
