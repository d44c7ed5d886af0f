"""Warehouse constraint checks, implemented as queries because Parquet does not enforce them."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.errors import MissingColumnsError
from shelterlake.functions.keys import is_uuid
from shelterlake.functions.parsing import overflows_int32
from shelterlake.operators.dimensions import StarSchema
from shelterlake.operators.joins import union_all
from shelterlake.operators.merge import exclude_matching_keys
from shelterlake.schemas import DIMENSIONS, STAR_TABLES, Table


def missing_columns(
    columns: Iterable[str] | None, required: Sequence[str]
) -> list[str]:
    """Return the missing required columns. Matching is case-sensitive; extra columns are fine."""
    names = set(columns or ())
    return [name for name in required if name not in names]


def require_columns(
    columns: Iterable[str] | None, required: Sequence[str], source: str
) -> None:
    """Raise a single ``MissingColumnsError`` listing all missing columns, if there are any."""
    if missing := missing_columns(columns, required):
        raise MissingColumnsError(source, missing)


def missing_header_columns(header: Column, required: Sequence[str]) -> Column:
    """Return the comma-separated required names missing from a header array (all if it is null)."""
    names = F.lit(list(required))
    return F.array_join(F.coalesce(F.array_except(names, header), names), ",")


def single_distinct_value(name: str) -> Column:
    """Aggregate a column to its only distinct non-null value, or null if it has none or several."""
    return F.expr(f"CASE WHEN min({name}) = max({name}) THEN min({name}) END AS {name}")


def row_counts(tables: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n_rows`` for each table and ``by`` group."""
    return union_all(
        df.groupBy(*by).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for name, df in tables.items()
    )


def conform_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table columns present in ``df`` to their declared types and lowercase the pet id.

    Run this before matching keys, on rows that passed ``check_column_types``.
    """
    columns = set(df.columns)
    cast_exprs = {
        name: F.expr(f"CAST({name} AS {data_type})")
        for name, data_type in table.types.items()
        if name in columns
    }
    if "pet_id" in cast_exprs:
        cast_exprs["pet_id"] = F.lower(cast_exprs["pet_id"])
    return df.withColumns(cast_exprs)


def check_column_types(df: DataFrame, table: Table, keep: Sequence[str]) -> DataFrame:
    """Return one row per non-UUID id and per integer that overflows int32. Nulls are allowed."""
    invalid_exprs = []
    for name, data_type in table.types.items():
        value = F.col(name)
        if name in table.ids:
            invalid_exprs.append(F.when(~is_uuid(value), value).alias(name))
        elif data_type == "int":
            invalid_exprs.append(
                F.when(overflows_int32(value), value.cast("string")).alias(name)
            )
    unpivoted_df = df.select(*keep, *invalid_exprs).unpivot(
        list(keep), None, "column_name", "bad_value"
    )
    return unpivoted_df.filter("bad_value IS NOT NULL")


def check_primary_key(
    df: DataFrame, table: Table, order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each null or duplicate key with its row count, version count and max ``order_col``.

    Identical rows are pre-aggregated, which partitions a hot key by its distinct versions.
    """
    last_col = f"last_{order_col}"
    versions_df = df.groupBy(*by, *table.columns).agg(
        F.count("*").alias("n_rows"), F.max(order_col).alias(last_col)
    )
    key_stats_df = versions_df.groupBy(*by, *table.key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.max(last_col).alias(last_col),
    )
    return key_stats_df.filter(_primary_key_violation_sql(table))


def check_not_null(df: DataFrame, table: Table, by: Sequence[str] = ()) -> DataFrame:
    """Return the null count for each non-nullable column and ``by`` group."""
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(name) for name in table.not_null
    ]
    counts_df = df.groupBy(*by).agg(F.count("*").alias("n_rows"), *null_counts)
    return counts_df.unpivot([*by, "n_rows"], None, "column_name", "n_null").selectExpr(
        *by, "column_name", "n_rows", "n_null", "n_null = 0 AS passed"
    )


def check_foreign_keys(batches: StarSchema, warehouse: StarSchema) -> DataFrame:
    """Return one row per batch, foreign key and id missing from both the batch and the warehouse.

    Each table is scanned once and reduced to its distinct ids before any join. Nulls are allowed.
    """
    references_df = union_all(
        _select_referenced_ids(batches[table], table)
        for table in STAR_TABLES
        if table.foreign_keys
    )
    counts_df = references_df.groupBy("batch_id", "foreign_key", "parent", "id").count()
    return (
        counts_df.join(
            _select_dimension_ids(batches, "batch_id"),
            ["batch_id", "parent", "id"],
            "left_anti",
        )
        .join(_select_dimension_ids(warehouse), ["parent", "id"], "left_anti")
        .selectExpr("batch_id", "foreign_key", "id AS missing_id", "count AS n_rows")
    )


def count_violations(df: DataFrame, table: Table, parents: StarSchema) -> DataFrame:
    """Return the number of rows that violate each of the table's declared constraints."""

    def aggregate_violations(
        source_df: DataFrame, counts: Mapping[tuple[str, str], Column]
    ) -> DataFrame:
        violation_structs = [
            F.struct(
                F.lit(kind).alias("constraint_kind"),
                F.lit(column).alias("column_name"),
                F.zeroifnull(count).alias("n_violations"),
            )
            for (kind, column), count in counts.items()
        ]
        return source_df.agg(F.array(*violation_structs).alias("findings"))

    def count_by(*columns: str) -> DataFrame:
        return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))

    null_counts = {
        ("not_null", name): F.count_if(F.isnull(name)) for name in table.not_null
    }
    invalid_uuid_counts = {
        ("uuid", name): F.count_if(F.isnotnull(name) & ~is_uuid(F.col(name)))
        for name in table.ids
    }
    invalid_keys_df = count_by(*table.key).filter(_primary_key_violation_sql(table))
    summary_dfs = [
        aggregate_violations(df, null_counts | invalid_uuid_counts),
        aggregate_violations(
            invalid_keys_df, {("primary_key", ",".join(table.key)): F.sum("n_rows")}
        ),
    ]
    for name, parent in table.foreign_keys.items():
        orphans_df = exclude_matching_keys(
            count_by(name).filter(F.isnotnull(name)), parents[parent], [name]
        )
        summary_dfs.append(
            aggregate_violations(orphans_df, {("foreign_key", name): F.sum("n_rows")})
        )
    return union_all(summary_dfs).select(
        F.lit(table.name).alias("table_name"), F.inline("findings")
    )


def _primary_key_violation_sql(table: Table) -> str:
    return " OR ".join(["n_rows > 1", *(f"{name} IS NULL" for name in table.key)])


def _select_referenced_ids(df: DataFrame, table: Table) -> DataFrame:
    stack_rows = [
        f"'{table.name}.{column}', '{parent.name}', {column}"
        for column, parent in table.foreign_keys.items()
    ]
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (foreign_key, parent, id)"
    return df.selectExpr("batch_id", stack_sql).filter("id IS NOT NULL")


def _select_dimension_ids(star: StarSchema, *extra_columns: str) -> DataFrame:
    return union_all(
        star[table].selectExpr(
            *extra_columns, f"'{table.name}' AS parent", f"{table.key[0]} AS id"
        )
        for table in DIMENSIONS
    )
