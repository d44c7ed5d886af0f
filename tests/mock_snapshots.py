"""Generate mock snapshots of any size. All animals and shelters are synthetic test data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.functions.keys import surrogate_key
from tests.draws import random_bool, random_date, random_int, random_choice


def _default_breeds() -> dict[str, list[str]]:
    return {
        "Dog": [
            "Akita",
            "Basenji",
            "Collie",
            "Dalmatian",
            "Greyhound",
            "Mixed",
            "Whippet",
        ],
        "Cat": ["Burmese", "Chartreux", "Domestic Shorthair", "Manx", "Mixed"],
    }


@dataclass(frozen=True)
class Population:
    """Categories and ranges from which mock animal attributes are uniformly sampled."""

    breeds: Mapping[str, Sequence[str]] = field(default_factory=_default_breeds)
    shelters: Sequence[str] = (
        "Harbour Rescue",
        "Hilltop Haven",
        "Mill & Meadow Refuge",
    )
    city: str = "Sampletown"
    state: str = "Samplestate"
    genders: Sequence[str] = ("Male", "Female")
    sizes: Sequence[str] = ("Small", "Medium", "Large")
    statuses: Sequence[str] = ("Available", "Pending", "Adopted")
    max_age: int = 15
    max_days_since_arrival: int = 180
    adoption_chance: float = 0.3
    max_days_to_adoption: int = 90


def generate_snapshot(
    spark: SparkSession,
    n_rows: int,
    as_of: date,
    seed: int = 0,
    population: Population = Population(),
) -> DataFrame:
    """Generate a raw snapshot of ``n_rows`` new pets, deterministic for the given arguments."""
    row_seed = F.concat(F.lit(f"{seed}/{as_of}/"), F.col("id").cast("string"))
    return generate_mock_rows(spark.range(n_rows), row_seed, F.lit(as_of), population)


def generate_mock_rows(
    df: DataFrame, seed: Column, as_of: Column, population: Population = Population()
) -> DataFrame:
    """Generate one mock record (14 string columns) per input row, determined by its ``seed`` string.

    Status and adoption date are sampled independently to exercise both adoption repair rules.
    """
    seeded_df = df.select(seed.alias("seed"), as_of.alias("as_of"))
    seed, as_of = F.col("seed"), F.col("as_of")
    pet_type = random_choice(seed, "type", list(population.breeds))
    breeds_by_type = F.map_from_arrays(
        F.lit(list(population.breeds)),
        F.lit([list(names) for names in population.breeds.values()]),
    )
    arrival_date = random_date(
        seed, "arrived", as_of, -population.max_days_since_arrival, 0
    )
    adoption_date = random_date(
        seed, "adopted", arrival_date, 1, population.max_days_to_adoption
    )
    columns = {
        "pet_id": surrogate_key("pet", seed),
        "name": F.format_string("Pet_%d", random_int(seed, "name", 1000, 9999)),
        "age": random_int(seed, "age", 0, population.max_age),
        "gender": random_choice(seed, "gender", population.genders),
        "size": random_choice(seed, "size", population.sizes),
        "status": random_choice(seed, "status", population.statuses),
        "date_arrived": arrival_date,
        "adopted_date": F.when(
            random_bool(seed, "home", population.adoption_chance), adoption_date
        ),
        "type": pet_type,
        "breed": random_choice(seed, "breed", breeds_by_type[pet_type]),
        "shelter_name": random_choice(seed, "shelter", population.shelters),
        "city": F.lit(population.city),
        "state": F.lit(population.state),
        "snapshot_date": as_of,
    }
    return seeded_df.select(
        *(column.cast("string").alias(name) for name, column in columns.items())
    )
