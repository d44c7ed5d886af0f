"""Data quality audits of the warehouse and dry-run reports for pending file loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterlake.functions.names import is_snapshot_name
from shelterlake.operators.admission import LOADABLE, classify_files
from shelterlake.operators.cleaning import parse_and_flag, repair_adoptions
from shelterlake.operators.constraints import count_violations
from shelterlake.operators.filters import latest_date, latest_file
from shelterlake.operators.joins import join_dimension, union_all, with_group_aggregates
from shelterlake.operators.merge import keep_last
from shelterlake.schemas import SHELTER_COLUMNS, WAREHOUSE_TABLES
from shelterlake.sources.raw import RawSnapshots
from shelterlake.sources.scratch import materialize
from shelterlake.sources.tables import Tables

_IS_ADOPTED = "coalesce(status ILIKE 'adopted', false)"
PLAUSIBILITY_RULES = {
    "date_without_status": f"adopted_date IS NOT NULL AND NOT {_IS_ADOPTED}",
    "status_without_date": f"adopted_date IS NULL AND {_IS_ADOPTED}",
    "adopted_before_arrival": "adopted_date < date_arrived",
    "arrival_after_snapshot": "date_arrived > snapshot_date",
    "negative_age": "age < 0",
}


def constraint_violations(warehouse: Tables) -> DataFrame:
    """Count violations of each key, not-null, ID and foreign key constraint, including zeros.

    Loads validate these constraints, but they are not enforced for other writers.
    """
    parents = warehouse.star
    return union_all(
        count_violations(warehouse[table], table, parents) for table in WAREHOUSE_TABLES
    )


def implausible_animals(warehouse: Tables) -> DataFrame:
    """Return one row per stored animal and violated plausibility rule."""
    violations = [
        F.when(F.expr(condition), rule)
        for rule, condition in PLAUSIBILITY_RULES.items()
    ]
    return (
        warehouse.animals.filter(F.coalesce(*violations).isNotNull())
        .select(
            "pet_id",
            F.explode(F.array(*violations)).alias("rule_name"),
            "snapshot_file",
        )
        .filter("rule_name IS NOT NULL")
    )


def delisted_animals(warehouse: Tables) -> DataFrame:
    """Return animals that have no adoption date and are not in their shelter's latest snapshot.

    Loads never delete rows, so these keep their last status indefinitely unless corrected.
    """
    animals = warehouse.animals
    latest_by_shelter_id = animals.groupBy("shelter_id").agg(
        F.max("snapshot_date").alias("last_of_id")
    )
    shelters = with_group_aggregates(
        latest_by_shelter_id.join(warehouse.shelters, "shelter_id"),
        SHELTER_COLUMNS,
        F.max("last_of_id").alias("last_of_shelter"),
    )
    return (
        join_dimension(
            animals.filter("adopted_date IS NULL"), shelters, "shelter_id", "inner"
        )
        .filter("snapshot_date < last_of_shelter")
        .selectExpr(
            "pet_id",
            "status",
            *SHELTER_COLUMNS,
            "snapshot_date AS last_listed",
            "datediff(last_of_shelter, snapshot_date) AS days_unlisted",
        )
    )


def reconcile(raw: RawSnapshots, warehouse: Tables) -> DataFrame:
    """Reconcile snapshot files across the raw folder, the ledger and the animals table.

    Returns one row per file with presence flags, raw and stored row counts, and a finding:

    - ``loaded``: in the ledger, with stored rows.
    - ``superseded``: in the ledger, without stored rows.
    - ``unrecorded``: has stored rows but no ledger entry.
    - ``waiting``: an unloaded snapshot in the raw folder.
    - ``ignored``: any other file.
    """
    sources = {
        "folder": raw.files,
        "ledger": warehouse.ledger,
        "raw": raw.rows,
        "stored": warehouse.animals,
    }
    file_references = union_all(
        df.select("snapshot_file", F.lit(source).alias("place"))
        for source, df in sources.items()
    )
    counts = (
        file_references.filter("snapshot_file IS NOT NULL")
        .groupBy("snapshot_file")
        .agg(
            F.expr("bool_or(place = 'folder') AS in_folder"),
            F.expr("bool_or(place = 'ledger') AS in_ledger"),
            F.expr("count_if(place = 'raw') AS raw_rows"),
            F.expr("count_if(place = 'stored') AS stored_rows"),
        )
    )
    finding = (
        F.when(F.expr("in_ledger AND stored_rows > 0"), "loaded")
        .when(F.col("in_ledger"), "superseded")
        .when(F.col("stored_rows") > 0, "unrecorded")
        .when(F.col("in_folder") & is_snapshot_name(F.col("snapshot_file")), "waiting")
        .otherwise("ignored")
    )
    return counts.withColumn("finding", finding)


def compare_latest_definitions(warehouse: Tables) -> DataFrame:
    """Count animals per shelter name that match the latest date, the latest load, or both."""
    animals = warehouse.animals
    by_date = F.col("snapshot_date") == latest_date(animals)
    by_load = F.col("snapshot_file") == latest_file(warehouse.ledger)
    category = (
        F.when(by_date & by_load, "both")
        .when(by_date, "date_only")
        .otherwise("load_only")
    )
    categories = ("both", "date_only", "load_only")
    counts_by_shelter_id = (
        animals.filter(by_date | by_load)
        .select("shelter_id", category.alias("kind"))
        .groupBy("shelter_id")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in categories))
    )
    grouped = counts_by_shelter_id.join(
        warehouse.shelters, "shelter_id", "left"
    ).groupBy("shelter_name")
    return grouped.agg(*(F.sum(name).alias(f"n_{name}") for name in categories))


def stale_overwrites(raw: RawSnapshots, warehouse: Tables) -> DataFrame:
    """Find updates where loading in arrival order would overwrite a pet's row with older data."""
    version_columns = ["snapshot_file", "snapshot_date", "status"]
    rows = _select_loadable_rows(raw, warehouse.ledger, "row_id", "status")
    incoming = keep_last(rows, ["pet_id", "snapshot_file"], ["row_id"])
    versions = incoming.select("pet_id", *version_columns, "arrived_at").unionByName(
        warehouse.animals.select("pet_id", *version_columns), allowMissingColumns=True
    )
    stored_first = F.asc_nulls_first("arrived_at")
    pet_window = Window.partitionBy("pet_id").orderBy(stored_first, "snapshot_file")
    with_previous = versions.withColumn(
        "previous", F.lag(F.struct(*version_columns)).over(pet_window)
    )
    return with_previous.filter("snapshot_date < previous.snapshot_date").selectExpr(
        "pet_id",
        *version_columns,
        "previous.snapshot_file AS previous_file",
        "previous.snapshot_date AS previous_date",
        "previous.status AS previous_status",
    )


def backfill_changes(raw: RawSnapshots, warehouse: Tables) -> DataFrame:
    """Preview a backfill's insert, update, duplicate and surviving row counts per loadable file."""
    row_counts = (
        _select_loadable_rows(raw, warehouse.ledger)
        .groupBy("pet_id", "snapshot_file")
        .count()
    )
    versions = row_counts.unionByName(
        warehouse.animals.select("pet_id"), allowMissingColumns=True
    )
    pet_window = Window.partitionBy("pet_id").orderBy(
        F.asc_nulls_first("snapshot_file")
    )
    flagged = versions.withColumns(
        {
            "is_first": F.row_number().over(pet_window) == 1,
            "is_last": F.lead("snapshot_file").over(pet_window).isNull(),
        }
    )
    return (
        flagged.filter("snapshot_file IS NOT NULL")
        .groupBy("snapshot_file")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count_if(is_first) AS n_inserted"),
            F.expr("count_if(NOT is_first) AS n_updated"),
            F.expr("sum(count - 1) AS n_repeated"),
            F.expr("count_if(is_last) AS n_surviving"),
        )
    )


def _select_loadable_rows(
    raw: RawSnapshots, ledger: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the validation columns and ``extra_columns`` from cleaned rows of loadable files."""
    cleaned = repair_adoptions(parse_and_flag(raw.rows)).withColumn(
        "pet_id", F.lower("pet_id")
    )
    validation_columns = (
        "pet_id",
        "snapshot_file",
        "snapshot_date",
        "bad_age",
        "bad_id",
    )
    rows = materialize(cleaned.select(*validation_columns, *extra_columns))
    outcomes = classify_files(raw.files, rows, ledger, raw.any_name)
    loadable = outcomes.filter(F.col("outcome") == LOADABLE).select(
        "snapshot_file", "arrived_at"
    )
    return rows.join(materialize(loadable), "snapshot_file")
