"""Record linkage reports: shelter name variants, re-registered pets and transfer networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.functions.keys import digest
from shelterlake.operators.cleaning import clean_snapshot, filter_valid_pet_rows
from shelterlake.operators.components import (
    symmetrize_edges,
    connected_components,
    build_edges_by_shared_key,
)
from shelterlake.operators.joins import with_group_aggregates
from shelterlake.reports.history import shelter_transfers
from shelterlake.schemas import SHELTER_COLUMNS
from shelterlake.sources.scratch import materialize
from shelterlake.sources.tables import Tables

_REGISTRATION_KEY = ("name", "type", "breed", "date_arrived", *SHELTER_COLUMNS)


def shelter_spellings(tables: Tables) -> DataFrame:
    """Cluster shelter name variants, using the one with the most animals as the canonical name.

    Two names in the same city and state are linked if their case-insensitive Levenshtein
    distance is at most one. No pairwise comparison is needed: names are within that distance
    if and only if they share a pattern with a single-character wildcard.
    """
    counts_by_id_df = tables.animals.groupBy("shelter_id").count()
    lowercase_cols = [F.lower(name).alias(name) for name in SHELTER_COLUMNS]
    spellings_df = materialize(
        tables.shelters.join(counts_by_id_df, "shelter_id", "left")
        .groupBy(*SHELTER_COLUMNS)
        .agg(F.zeroifnull(F.sum("count")).alias("n_animals"))
        .withColumn("node", digest("spelling", *map(F.lower, SHELTER_COLUMNS)))
    )
    # Fix the partition count, or Spark would size partitions before names explode into patterns.
    num_partitions = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    names_df = (
        spellings_df.select("node", *lowercase_cols)
        .distinct()
        .repartition(num_partitions, "node")
    )
    patterns_df = _wildcard_patterns(names_df)
    components_df = connected_components(
        build_edges_by_shared_key(patterns_df, "node", "pattern")
    )
    clustered_df = spellings_df.join(components_df, "node", "left").select(
        *SHELTER_COLUMNS,
        "n_animals",
        F.coalesce("component", "node").alias("component"),
    )
    return with_group_aggregates(
        clustered_df,
        ["component"],
        F.count("*").alias("group_size"),
        F.expr(
            "min_by(shelter_name, struct(-n_animals, shelter_name)) AS canonical_name"
        ),
    ).drop("component")


def reregistered_pets(raw_rows: DataFrame) -> DataFrame:
    """Map each pet ID to a canonical ``animal_id`` shared by all IDs of the same animal.

    Two IDs are linked if any of their rows match on name, type, breed, arrival date and shelter.
    Rows without a name or an arrival date are excluded from matching.
    """
    registration_hash = digest(
        "registration", *(F.col(name).cast("string") for name in _REGISTRATION_KEY)
    )
    match_key = F.when(
        F.expr("name IS NOT NULL AND date_arrived IS NOT NULL"), registration_hash
    )
    valid_df = filter_valid_pet_rows(clean_snapshot(raw_rows))
    registrations_df = materialize(
        valid_df.select("pet_id", match_key.alias("details")).distinct()
    )
    components_df = connected_components(
        build_edges_by_shared_key(registrations_df, "pet_id", "details")
    )
    linked_df = with_group_aggregates(
        components_df.withColumnRenamed("node", "pet_id"),
        ["component"],
        F.min("pet_id").alias("smallest"),
        F.count("*").alias("size"),
    )
    pet_ids_df = registrations_df.select("pet_id").distinct()
    return pet_ids_df.join(linked_df, "pet_id", "left").selectExpr(
        "pet_id",
        "coalesce(smallest, pet_id) AS animal_id",
        "coalesce(size, 1) AS group_size",
    )


def transfer_networks(history: DataFrame) -> DataFrame:
    """Group shelters linked by transfers into networks named after the member that sorts first."""
    origin, destination = (
        F.expr(
            f"struct({prefix}_name AS shelter_name, {prefix}_city AS city, {prefix}_state AS state)"
        )
        for prefix in ("from", "to")
    )
    edges_df = shelter_transfers(history).select(
        F.least(origin, destination).alias("a"),
        F.greatest(origin, destination).alias("b"),
    )
    edges_df = materialize(edges_df.distinct())
    networks_df = with_group_aggregates(
        connected_components(edges_df),
        ["component"],
        F.min("node").alias("smallest"),
        F.count("*").alias("network_size"),
    )
    degrees_df = (
        symmetrize_edges(edges_df).groupBy("node").agg(F.count("*").alias("n_partners"))
    )
    return networks_df.join(degrees_df, "node").selectExpr(
        "node.*",
        "smallest.shelter_name AS network_name",
        "smallest.city AS network_city",
        "smallest.state AS network_state",
        "network_size",
        "n_partners",
    )


def _wildcard_patterns(names_df: DataFrame) -> DataFrame:
    """Generate hashed patterns by inserting or substituting a wildcard at each name position."""
    splits_df = names_df.withColumn(
        "kept", F.expr("explode(sequence(0, length(shelter_name)))")
    )
    splits_df = splits_df.withColumn(
        "resume", F.expr("explode(array(kept + 1, kept + 2))")
    )
    prefix = F.expr("substring(shelter_name, 1, kept)")
    suffix = F.expr("substring(shelter_name, resume)")
    pattern = digest("pattern", F.col("city"), F.col("state"), prefix, suffix)
    return splits_df.select("node", pattern.alias("pattern"))
