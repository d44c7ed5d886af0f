"""Access to the declared tables that every report reads."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelterlake import schemas
from shelterlake.operators.dimensions import StarSchema
from shelterlake.schemas import Table
from shelterlake.session import create_local_dataframe
from shelterlake.sources.files import literal_path


class Tables(ABC):
    """Interface for reading tables as DataFrames, from either Parquet or a database."""

    spark: SparkSession

    @abstractmethod
    def __getitem__(self, table: Table) -> DataFrame:
        """Return the table as a DataFrame with its declared schema."""

    @property
    def animals(self) -> DataFrame:
        return self[schemas.ANIMALS]

    @property
    def pet_types(self) -> DataFrame:
        return self[schemas.PET_TYPES]

    @property
    def breeds(self) -> DataFrame:
        return self[schemas.BREEDS]

    @property
    def shelters(self) -> DataFrame:
        return self[schemas.SHELTERS]

    @property
    def ledger(self) -> DataFrame:
        return self[schemas.LEDGER]

    @property
    def star(self) -> StarSchema:
        return StarSchema(self.pet_types, self.breeds, self.shelters, self.animals)


class ParquetTables(Tables):
    """Tables mapped by name to Parquet paths. A table with no paths is read as empty."""

    def __init__(self, spark: SparkSession, locations: Mapping[str, Sequence[str]]):
        self.spark = spark
        self.locations = {name: list(paths) for name, paths in locations.items()}

    def __contains__(self, table: Table) -> bool:
        return table.name in self.locations

    def __getitem__(self, table: Table) -> DataFrame:
        return self._scan(table, self.locations.get(table.name, []))

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], table.ddl)
        return self.spark.read.schema(table.ddl).parquet(*map(literal_path, paths))


def open_folder(spark: SparkSession, folder: str) -> ParquetTables:
    """Open the warehouse and raw tables stored in ``folder`` as ``<name>.parquet``."""
    tables = (
        *schemas.WAREHOUSE_TABLES,
        schemas.RAW_FILES,
        schemas.RAW_ROWS,
        schemas.UPLOADS,
    )
    locations = {table.name: [f"{folder}/{table.name}.parquet"] for table in tables}
    return ParquetTables(spark, locations)
