"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb

from shelterlake.session import create_local_dataframe

LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row id_hash content_hash serial kept score label features fingerprint recipe chunks words "
    "spans leaks part section turns system payload date shard count rank place n domain"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text whose most frequent words are the same for all seeds."""
    rng = random.Random(seed)
    word_ids = (int(50_000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("tahenisorl"[int(digit)] for digit in str(n)) for n in word_ids
    )


def documents(spark, rows, num_partitions: int = 3):
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string"), num_partitions
    )


def with_conflicting_columns(df, num_partitions: int = 3):
    extra_columns = [
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "with.dot")
    ]
    return df.repartition(num_partitions).selectExpr("*", *extra_columns)


def run_sql(sql: str, data_dir: Path, table: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 300)),
    (2, generate_text(1, 300).upper()),
    (3, generate_text(1, 300) + " tail"),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (7, generate_text(7, 120)),
    (7, generate_text(7, 120)),
    (7, generate_text(8, 120)),
    (None, generate_text(9, 120)),
    (None, generate_text(10, 120)),
    (-11, generate_text(10, 120)),
    (12, "Éclair 😀 İ\u00a0straße\x00 " * 30),
    (13, "éclair 😀 İ\u00a0straße\x00 " * 30),
    (14, "two words"),
    (15, generate_text(15, 60_000)),
    (2**62, "x" * 100_000),
]
