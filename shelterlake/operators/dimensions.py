"""Normalization of cleaned rows into dimension and fact tables, and denormalizing joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.functions.keys import surrogate_key
from shelterlake.operators.joins import join_dimension, join_null_safe
from shelterlake.schemas import (
    ANIMALS,
    BREEDS,
    FIELDS,
    PET_TYPES,
    SHELTER_COLUMNS,
    SHELTERS,
    Table,
)

NATURAL_KEYS = {
    PET_TYPES: ("type",),
    BREEDS: ("type", "breed"),
    SHELTERS: SHELTER_COLUMNS,
}


@dataclass(frozen=True)
class StarSchema:
    """The animals fact table and the three dimensions it references."""

    pet_types: DataFrame
    breeds: DataFrame
    shelters: DataFrame
    animals: DataFrame

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)


def dim_pet_types(cleaned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct types in each ``by`` group, with stable surrogate keys."""
    return _build_dimension(cleaned_df, PET_TYPES, by)


def dim_breeds(cleaned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per type and breed, with a stable surrogate key and ``type_id``."""
    return _build_dimension(cleaned_df, BREEDS, by).withColumn(
        "type_id", _dimension_surrogate_key(PET_TYPES)
    )


def dim_shelters(cleaned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per name, city and state, with a stable surrogate key.

    Shelters with a missing city or state are kept.
    """
    return _build_dimension(cleaned_df, SHELTERS, by)


def with_surrogate_keys(cleaned_df: DataFrame) -> DataFrame:
    """Add the three dimension ids. They are hashes of the natural keys, so no join is needed."""
    return cleaned_df.withColumns(
        {table.key[0]: _dimension_surrogate_key(table) for table in NATURAL_KEYS}
    )


def normalize_snapshot(cleaned_df: DataFrame, by: Sequence[str] = ()) -> StarSchema:
    """Split cleaned rows into three dimensions and one fact per row, including duplicates.

    Facts keep ``row_id`` so that a loader can identify the last record for each pet.
    """
    return StarSchema(
        pet_types=dim_pet_types(cleaned_df, by).orderBy(*by, "type"),
        breeds=dim_breeds(cleaned_df, by).orderBy(*by, "type", "breed").drop("type"),
        shelters=dim_shelters(cleaned_df, by),
        animals=with_surrogate_keys(cleaned_df).select(*by, *ANIMALS.columns, "row_id"),
    )


def with_labels(star: StarSchema) -> DataFrame:
    """Denormalize facts to the 14 fields plus ``snapshot_file``. Unmatched ids get null labels."""
    shelters_df = star.shelters.select("shelter_id", *SHELTER_COLUMNS)
    return (
        join_dimension(star.animals, shelters_df, "shelter_id", "left")
        .join(star.pet_types.select("type_id", "type"), "type_id", "left")
        .join(star.breeds.select("breed_id", "breed"), "breed_id", "left")
        .select(*FIELDS, "snapshot_file")
    )


def breeds_with_type(breeds_df: DataFrame, pet_types_df: DataFrame) -> DataFrame:
    """Add the ``type`` label, which is part of a breed's natural key."""
    return breeds_df.join(pet_types_df.select("type_id", "type"), "type_id", "left")


def lookup_id(
    cleaned_df: DataFrame, table: Table, dimension_df: DataFrame
) -> DataFrame:
    """Add the existing dimension id for each row's natural key, or null if there is no match.

    If the dimension has duplicate natural keys, the smallest id is used so that the join
    never fans out.
    """
    (key,), natural_key = table.key, NATURAL_KEYS[table]
    lookup_df = dimension_df.groupBy(*natural_key).agg(F.min(key).alias(key))
    return join_null_safe(cleaned_df, lookup_df, natural_key, "left")


def lookup_ids(cleaned_df: DataFrame, warehouse: StarSchema) -> DataFrame:
    """Add each row's existing type, breed and shelter ids. New natural keys get null."""
    df = lookup_id(cleaned_df, PET_TYPES, warehouse.pet_types)
    df = lookup_id(df, BREEDS, breeds_with_type(warehouse.breeds, warehouse.pet_types))
    return lookup_id(df, SHELTERS, warehouse.shelters)


def _build_dimension(
    cleaned_df: DataFrame, table: Table, by: Sequence[str]
) -> DataFrame:
    natural_keys_df = cleaned_df.select(*by, *NATURAL_KEYS[table]).distinct()
    return natural_keys_df.withColumn(table.key[0], _dimension_surrogate_key(table))


@cache
def _dimension_surrogate_key(table: Table) -> Column:
    return surrogate_key(table.name, *map(F.col, NATURAL_KEYS[table]))
