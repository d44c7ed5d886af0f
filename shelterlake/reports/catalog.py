"""Registry mapping report names to their build functions and required inputs."""

from collections.abc import Callable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from shelterlake.models import adoption, arrivals
from shelterlake.operators.date_formats import guess_date_formats
from shelterlake.reports import (
    audits,
    estimates,
    history,
    linking,
    raw_quality,
    stays,
    views,
)

# These map to ``Tables``, ``RawSnapshots``, ``RawSnapshots.rows`` and a daily history, respectively.
ReportInput = Literal["warehouse", "raw", "raw_rows", "history"]


class Report(NamedTuple):
    build: Callable[..., DataFrame]
    inputs: tuple[ReportInput, ...]


def _build_reports(
    inputs: tuple[ReportInput, ...], *functions: Callable
) -> dict[str, Report]:
    return {function.__name__: Report(function, inputs) for function in functions}


REPORTS: dict[str, Report] = {
    **{name: Report(view, ("warehouse",)) for name, view in views.VIEWS.items()},
    **_build_reports(
        ("warehouse",),
        views.current_counts,
        audits.constraint_violations,
        audits.implausible_animals,
        audits.delisted_animals,
        audits.compare_latest_definitions,
        stays.adoption_rates,
        stays.stay_lengths_by_breed,
        stays.daily_occupancy,
        stays.weekly_flow,
        stays.top_breeds,
        stays.longest_waiting,
        stays.adoption_curve,
        estimates.stay_quantiles,
        linking.shelter_spellings,
        adoption.adoption_chances,
        adoption.expected_stays,
        arrivals.backtest_arrivals,
    ),
    **_build_reports(
        ("raw_rows",),
        raw_quality.repairs_by_file,
        raw_quality.field_profiles,
        raw_quality.lost_values,
        raw_quality.label_changes,
        guess_date_formats,
        estimates.distinct_pets,
        estimates.snapshot_overlap,
        linking.reregistered_pets,
    ),
    **_build_reports(
        ("raw", "warehouse"),
        audits.reconcile,
        audits.stale_overwrites,
        audits.backfill_changes,
    ),
    **_build_reports(
        ("history",),
        history.latest_changes,
        history.status_periods,
        history.shelter_census,
        history.status_transitions,
        history.returned_pets,
        history.shelter_transfers,
        history.month_end_counts,
        linking.transfer_networks,
    ),
}
