"""Expose the warehouse tables and reports to SQL as temporary or persistent views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.operators.joins import union_all
from shelterlake.reports.stored_views import (
    MODE_DEPENDENT_VIEWS,
    VIEW_NAMES,
    LatestMode,
    validate_latest_mode,
    view_queries,
)
from shelterlake.reports.views import VIEWS
from shelterlake.schemas import WAREHOUSE_TABLES, Table
from shelterlake.session import create_local_dataframe, map_concurrently
from shelterlake.sources.files import HadoopFileSystem, literal_path
from shelterlake.sources.store import POINTER_FILE, TableStore
from shelterlake.sources.tables import Tables

# The catalog schemas in which a warehouse has published its views.
VIEW_SCHEMAS = Table("view_schemas", {"name": "string"}, key=("name",))


def publish_views(
    warehouse: TableStore, schema: str, latest: LatestMode = "date"
) -> None:
    """Create or replace persistent views of the five tables and the reports in a catalog schema.

    Every session that shares the catalog can query them; with a metastore, that includes other
    applications. The views read the warehouse's pointer file at query time, so they show exactly
    the committed loads. See ``register_views`` for ``latest``.
    """
    report_queries = view_queries(latest, "spark")
    with warehouse.change() as draft:
        for table in WAREHOUSE_TABLES:
            draft.create_if_missing(table)
        draft.insert_new(
            VIEW_SCHEMAS,
            create_local_dataframe(draft.spark, [(schema,)], VIEW_SCHEMAS.ddl),
        )

    # A view resolves names in the schema that was current when it was created.
    session = warehouse.spark.newSession()
    root = HadoopFileSystem(session).qualified(warehouse.root)
    create_schema_sql = (
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {{folder}}"
    )
    session.sql(create_schema_sql, folder=f"{root}/_views")
    session.sql(f"USE {_quote_identifier(schema)}")
    table_queries = {
        table.name: _build_current_rows_sql(literal_path(root), table)
        for table in WAREHOUSE_TABLES
    }
    for name, query in (table_queries | report_queries).items():
        session.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def register_views(warehouse: Tables, latest: LatestMode = "date") -> None:
    """Create or replace temporary reporting views over the current version of the tables.

    ``latest`` selects what the three unsuffixed views show: the maximum snapshot date, or
    the most recently loaded file.
    """
    validate_latest_mode(latest)
    for name, build_view in VIEWS.items():
        build_view(warehouse).createOrReplaceTempView(name)
    for name in MODE_DEPENDENT_VIEWS:
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {name} AS TABLE {name}_by_{latest}"
        )


def register_tables(warehouse: Tables) -> None:
    """Register the five warehouse tables as temporary views with the same names."""
    for table in WAREHOUSE_TABLES:
        warehouse[table].createOrReplaceTempView(table.name)


def drop_views(warehouse: TableStore) -> None:
    """Drop the temporary reporting views and any persistent views the warehouse published."""
    spark = warehouse.spark
    tables = warehouse.current()
    for name in reversed(VIEW_NAMES):
        spark.catalog.dropTempView(name)
    for (schema,) in tables[VIEW_SCHEMAS].collect() if VIEW_SCHEMAS in tables else ():
        if spark.catalog.databaseExists(_quote_identifier(schema)):
            for name in (
                *reversed(VIEW_NAMES),
                *(table.name for table in WAREHOUSE_TABLES),
            ):
                spark.sql(f"DROP VIEW IF EXISTS {_quote_identifier(schema)}.{name}")


def count_view_rows(spark: SparkSession) -> DataFrame:
    """Return ``view_name`` and ``n_rows`` for each registered view, queried through SQL."""
    count_queries = [
        f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM {name}"
        for name in VIEWS
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def compute_view_totals(spark: SparkSession, schema: str) -> DataFrame:
    """Summarize the published views as ``view_name``, ``snapshot_date``, ``label`` and ``total``.

    Aggregate views contribute their rows as is. Detail views are counted per date and file.
    """

    def summarize_view(name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {_quote_identifier(schema)}.{name}")
        if "snapshot_file" in df.columns:
            df = df.groupBy("snapshot_date", "snapshot_file").count()
        elif "snapshot_date" not in df.columns:
            df = df.select(F.lit(None).cast("date"), "*")
        return df.select(F.lit(name), "*").toDF(
            "view_name", "snapshot_date", "label", "total"
        )

    return union_all(map_concurrently(spark, summarize_view, VIEWS))


def _build_current_rows_sql(root: str, table: Table) -> str:
    folders_expr = (
        f"from_json(value, 'tables map<string, array<string>>').tables['{table.name}']"
    )
    return f"""
        SELECT {", ".join(table.columns)} FROM parquet.{_quote_identifier(f"{root}/{table.name}")}
        WHERE concat('{table.name}/write=', write, '/day=', day) IN (
            SELECT explode({folders_expr}) FROM text.{_quote_identifier(f"{root}/{POINTER_FILE}")})"""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
