"""Warehouse maintenance: copy, reset, bucket, compact and refresh a materialized report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.jobs.publish import VIEW_SCHEMAS, drop_views
from shelterlake.operators.dimensions import NATURAL_KEYS, breeds_with_type
from shelterlake.operators.joins import join_dimension, with_group_aggregates
from shelterlake.reports.views import animals_by_type_by_day
from shelterlake.schemas import (
    ANIMALS,
    BREEDS,
    DIMENSIONS,
    QUARANTINE,
    REFUSED_SNAPSHOTS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    WATCHER,
    Table,
)
from shelterlake.session import map_concurrently
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.store import MANAGED_FOLDERS_GLOB, TableStore
from shelterlake.sources.tables import Tables

TYPE_TREND = Table(
    "animals_by_type_by_day",
    {"snapshot_date": "date", "type": "string", "total_animals": "bigint"},
    key=("snapshot_date", "type"),
)


def copy_warehouse(
    source: Tables, root: str, num_buckets: int | None = None
) -> TableStore:
    """Copy the five ``source`` tables to a new warehouse at ``root``; see ``bucket_animals``."""
    warehouse = TableStore(source.spark, root)
    with warehouse.change() as draft:
        if draft.locations:
            raise FileExistsError(f"{root} already holds tables")
        if num_buckets:
            draft.buckets[ANIMALS.name] = num_buckets
        map_concurrently(
            source.spark,
            lambda table: draft.replace(table, source[table]),
            WAREHOUSE_TABLES,
        )
    return warehouse


def reset_warehouse(warehouse: TableStore) -> None:
    """Drop the views and tables, then recreate the five warehouse tables empty.

    The ledger and watcher state are also cleared; otherwise old files would be skipped although
    their rows are gone. Old data files stay on disk; ``list_unreferenced_folders`` lists them.
    """
    drop_views(warehouse)
    with warehouse.change() as draft:
        for table in (
            *WAREHOUSE_TABLES,
            QUARANTINE,
            REFUSED_SNAPSHOTS,
            WATCHER,
            VIEW_SCHEMAS,
            TYPE_TREND,
        ):
            draft.drop(table)
        map_concurrently(warehouse.spark, draft.create_if_missing, WAREHOUSE_TABLES)


def list_unreferenced_folders(store: TableStore) -> list[str]:
    """List the managed folders that no table references, as input for a retention policy."""
    fs = HadoopFileSystem(store.spark)
    locations = store.current().locations
    if not locations:
        raise FileNotFoundError(f"{store.root} holds no tables")
    referenced = {
        fs.qualified(folder) for folders in locations.values() for folder in folders
    }
    return [
        entry.path
        for entry in fs.matches(store.root, MANAGED_FOLDERS_GLOB)
        if entry.path not in referenced
    ]


def bucket_animals(warehouse: TableStore, num_buckets: int) -> None:
    """Bucket the animals table by pet id from now on, at the cost of one full rewrite.

    A load that is too large to broadcast then shuffles only incoming rows, never stored ones.
    Aim for a few gigabytes per bucket; a load writes up to one file per date and bucket.
    """
    with warehouse.change() as draft:
        draft.buckets[ANIMALS.name] = num_buckets
        draft.replace(ANIMALS, draft.animals)


def compact_dimensions(warehouse: TableStore) -> None:
    """Deduplicate dimensions by natural key, keeping the smallest id, and remap foreign keys.

    Batches that generate new surrogate keys on every run add a duplicate of each dimension row
    per load. Null and orphaned foreign keys are left unchanged.
    """
    draft = warehouse.begin()
    original_star = draft.star
    dimensions_with_survivor = {}
    for table in DIMENSIONS:
        df = original_star[table]
        if table is BREEDS:
            df = breeds_with_type(df, original_star.pet_types)
        survivor_id = F.min(table.key[0]).alias("survivor")
        dimensions_with_survivor[table] = with_group_aggregates(
            df, NATURAL_KEYS[table], survivor_id
        )

    def rewrite_table(table: Table) -> None:
        df = original_star[table]
        if table in dimensions_with_survivor:
            df = (
                dimensions_with_survivor[table]
                .filter(F.col(table.key[0]) == F.col("survivor"))
                .drop("survivor")
            )
        for foreign_key, parent in table.foreign_keys.items():
            id_mapping_df = dimensions_with_survivor[parent].select(
                foreign_key, "survivor"
            )
            joined_df = join_dimension(
                df, id_mapping_df, foreign_key, "left", table.key
            )
            df = joined_df.withColumn(
                foreign_key, F.coalesce("survivor", foreign_key)
            ).drop("survivor")
        draft.replace(table, df)

    map_concurrently(warehouse.spark, rewrite_table, STAR_TABLES)
    draft.publish()


def refresh_type_trend(warehouse: TableStore) -> DataFrame:
    """Materialize animal counts per snapshot date and type; return a diff against the old counts.

    A reloaded pet moves out of its earlier date, so any group can shrink or disappear. A full
    refresh reads two columns and shuffles only counts, which is cheaper than looking up the
    previous rows of the reloaded pets.
    """
    draft = warehouse.begin()
    keys = TYPE_TREND.key
    before_df = draft[TYPE_TREND].selectExpr(
        *keys, "total_animals AS before", "0 AS after"
    )
    draft.replace(TYPE_TREND, animals_by_type_by_day(draft))
    draft.publish()
    after_df = draft[TYPE_TREND].selectExpr(
        *keys, "0 AS before", "total_animals AS after"
    )
    return (
        before_df.unionByName(after_df)
        .groupBy(*keys)
        .agg(F.sum("before").alias("total_before"), F.sum("after").alias("total_after"))
        .withColumn("difference", F.expr("total_after - total_before"))
    )
