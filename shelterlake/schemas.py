"""Table schemas, keys and constraints for each pipeline stage."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """Table definition: name, schema, constraints enforced on load, and partitioning."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ids(self) -> list[str]:
        """Names of the columns that contain UUID strings."""
        return [
            name for name in self.types if name.endswith("_id") and name != "row_id"
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


# Snapshot fields in canonical order, with their data types after cleaning.
CLEAN_TYPES = {
    "pet_id": "string",
    "name": "string",
    "age": "bigint",
    "gender": "string",
    "size": "string",
    "status": "string",
    "date_arrived": "date",
    "adopted_date": "date",
    "type": "string",
    "breed": "string",
    "shelter_name": "string",
    "city": "string",
    "state": "string",
    "snapshot_date": "date",
}
FIELDS = tuple(CLEAN_TYPES)
DATE_FIELDS = tuple(
    name for name, data_type in CLEAN_TYPES.items() if data_type == "date"
)
SHELTER_COLUMNS = ("shelter_name", "city", "state")

# Raw stage: the raw file listing, raw records, and whole files uploaded by individual shelters.
RAW_FILES = Table(
    "raw_files",
    {
        "snapshot_file": "string",
        "arrived_at": "timestamp",
        "header_names": "array<string>",
    },
    key=("snapshot_file",),
)
RAW_ROWS = Table(
    "raw_animals",
    {"row_id": "bigint", "snapshot_file": "string", **dict.fromkeys(FIELDS, "string")},
    key=("snapshot_file", "row_id"),
)
UPLOADS = Table(
    "snapshot_uploads",
    {"snapshot_file": "string", "arrived_at": "timestamp", "csv_text": "string"},
    key=("snapshot_file",),
)

# Warehouse: three dimensions, a fact table (one row per pet) and a load ledger (one row per file).
PET_TYPES = Table(
    "pet_types",
    {"type_id": "string", "type": "string"},
    key=("type_id",),
    not_null=("type",),
)
BREEDS = Table(
    "breeds",
    {"breed_id": "string", "breed": "string", "type_id": "string"},
    key=("breed_id",),
    not_null=("breed",),
    foreign_keys={"type_id": PET_TYPES},
)
SHELTERS = Table(
    "shelters",
    {
        "shelter_id": "string",
        "shelter_name": "string",
        "city": "string",
        "state": "string",
    },
    key=("shelter_id",),
    not_null=("shelter_name",),
)
ANIMALS = Table(
    "animals",
    {
        "pet_id": "string",
        "name": "string",
        "age": "int",
        "gender": "string",
        "size": "string",
        "status": "string",
        "date_arrived": "date",
        "adopted_date": "date",
        "type_id": "string",
        "breed_id": "string",
        "shelter_id": "string",
        "snapshot_date": "date",
        "snapshot_file": "string",
    },
    key=("pet_id",),
    not_null=("pet_id",),
    foreign_keys={"type_id": PET_TYPES, "breed_id": BREEDS, "shelter_id": SHELTERS},
    partition_by="snapshot_date",
)
LEDGER = Table(
    "loaded_snapshots",
    {"snapshot_file": "string", "snapshot_date": "date", "loaded_at": "timestamp"},
    key=("snapshot_file",),
    not_null=("snapshot_date", "loaded_at"),
)
DIMENSIONS = (PET_TYPES, BREEDS, SHELTERS)
STAR_TABLES = (*DIMENSIONS, ANIMALS)
WAREHOUSE_TABLES = (*STAR_TABLES, LEDGER)

# Quarantined raw rows, stored unmodified with the rejection reason.
QUARANTINE = Table(
    "quarantine", {**RAW_ROWS.types, "reason": "string"}, key=RAW_ROWS.key
)

# Rejected files that the folder watcher skips until they change; ``outcome`` holds the reason.
REFUSED_SNAPSHOTS = Table(
    "refused_snapshots",
    {"snapshot_file": "string", "arrived_at": "timestamp", "outcome": "string"},
    key=("snapshot_file",),
)
# The watcher's checkpoint name. A reset drops it so that all files are rediscovered.
WATCHER = Table("watcher", {"checkpoint": "string"}, key=("checkpoint",))
