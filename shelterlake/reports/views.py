"""The warehouse's thirteen reporting views.

"Latest" has two meanings. By date, it is the maximum snapshot date, which several files may
share. By load, it is the most recently loaded file, regardless of its snapshot date. The count
views use the date definition, and group by label because one label can map to multiple IDs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.filters import (
    filter_latest_date,
    filter_latest_load,
    has_status,
    get_latest_load,
)
from shelterlake.operators.joins import count_by_label, union_all
from shelterlake.sources.tables import Tables

_HAS_ADOPTION_DATE = "adopted_date IS NOT NULL"


def latest_animals_by_date(tables: Tables) -> DataFrame:
    """Return the animals on the latest snapshot date."""
    return filter_latest_date(tables.animals)


def latest_available_animals_by_date(tables: Tables) -> DataFrame:
    """Return available animals on the latest date, based only on status."""
    return latest_animals_by_date(tables).filter(has_status("available"))


def latest_adopted_animals_by_date(tables: Tables) -> DataFrame:
    """Return adopted animals on the latest date, based only on adoption date."""
    return latest_animals_by_date(tables).filter(_HAS_ADOPTION_DATE)


def latest_snapshot(tables: Tables) -> DataFrame:
    """Return the ledger row for the most recently loaded file."""
    return get_latest_load(tables.ledger)


def latest_animals_by_load(tables: Tables) -> DataFrame:
    """Return the animals from the most recently loaded file."""
    return filter_latest_load(tables.animals, tables.ledger)


def latest_available_animals_by_load(tables: Tables) -> DataFrame:
    """Return animals from the latest load that are available and have no adoption date."""
    is_available = has_status("available") & ~F.expr(_HAS_ADOPTION_DATE)
    return latest_animals_by_load(tables).filter(is_available)


def latest_adopted_animals_by_load(tables: Tables) -> DataFrame:
    """Return animals from the latest load that have an adoption date or an adopted status."""
    return latest_animals_by_load(tables).filter(
        F.expr(_HAS_ADOPTION_DATE) | has_status("adopted")
    )


def latest_animals_by_type(tables: Tables) -> DataFrame:
    """Count animals by type on the latest date, in descending order."""
    latest_df = latest_animals_by_date(tables)
    return _build_ranking(
        latest_df, tables.pet_types, "type_id", "type", "total_animals"
    )


def latest_animals_by_breed(tables: Tables) -> DataFrame:
    """Count animals by breed name, across types, on the latest date, in descending order."""
    latest_df = latest_animals_by_date(tables)
    return _build_ranking(
        latest_df, tables.breeds, "breed_id", "breed", "total_animals"
    )


def latest_animals_by_shelter(tables: Tables) -> DataFrame:
    """Count animals by shelter name, across cities, on the latest date, in descending order."""
    latest_df = latest_animals_by_date(tables)
    return _build_ranking(
        latest_df, tables.shelters, "shelter_id", "shelter_name", "total_animals"
    )


def latest_adoptions_by_shelter(tables: Tables) -> DataFrame:
    """Count the latest date's animals with an adoption date by shelter name, highest first."""
    adopted_df = latest_adopted_animals_by_date(tables)
    return _build_ranking(
        adopted_df, tables.shelters, "shelter_id", "shelter_name", "total_adoptions"
    )


def animals_by_type_by_day(tables: Tables) -> DataFrame:
    """Count animals by snapshot date and type. Each pet counts once, in its last-loaded snapshot."""
    return _build_daily_trend(
        tables.animals, tables.pet_types, "type_id", "type", "total_animals"
    )


def adoptions_by_shelter_by_day(tables: Tables) -> DataFrame:
    """Count animals with an adoption date by snapshot date and shelter name."""
    adopted_df = tables.animals.filter(_HAS_ADOPTION_DATE)
    return _build_daily_trend(
        adopted_df, tables.shelters, "shelter_id", "shelter_name", "total_adoptions"
    )


def _build_ranking(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str, label_col: str, count_col: str
) -> DataFrame:
    return count_by_label(fact_df, dim_df, join_key, label_col, count_col).orderBy(
        F.desc(count_col), label_col
    )


def _build_daily_trend(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str, label_col: str, count_col: str
) -> DataFrame:
    counts_df = count_by_label(
        fact_df, dim_df, join_key, label_col, count_col, within=["snapshot_date"]
    )
    return counts_df.orderBy(F.asc_nulls_last("snapshot_date"), label_col)


VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    f"v_{view.__name__}": view
    for view in (
        latest_animals_by_type,
        latest_animals_by_breed,
        latest_animals_by_shelter,
        latest_adoptions_by_shelter,
        animals_by_type_by_day,
        adoptions_by_shelter_by_day,
        latest_animals_by_date,
        latest_available_animals_by_date,
        latest_adopted_animals_by_date,
        latest_snapshot,
        latest_animals_by_load,
        latest_available_animals_by_load,
        latest_adopted_animals_by_load,
    )
}


def current_counts(tables: Tables) -> DataFrame:
    """Union the four latest-date count views into ``report``, ``label`` and ``total`` columns."""
    report_names = (
        "animals_by_type",
        "animals_by_breed",
        "animals_by_shelter",
        "adoptions_by_shelter",
    )
    return union_all(
        VIEWS[f"v_latest_{name}"](tables)
        .select(F.lit(name), "*")
        .toDF("report", "label", "total")
        for name in report_names
    )
