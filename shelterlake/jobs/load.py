"""Load curated batches into the warehouse, applying each file only once.

A load has two phases. Staging validates the input and writes the changed tables to locations
not visible to readers. Committing appends to the ledger and then publishes everything
atomically. A load that fails between the phases can safely be rerun.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.admission import LOADED, classify_batches, filter_rejected
from shelterlake.operators.constraints import conform_types
from shelterlake.operators.dimensions import StarSchema
from shelterlake.operators.merge import keep_last
from shelterlake.schemas import ANIMALS, LEDGER, STAR_TABLES, Table
from shelterlake.session import map_concurrently
from shelterlake.sources.scratch import materialize
from shelterlake.sources.store import Draft, TableStore

# Sort keys for applying files; when a pet has several rows, the latest is kept.
ORDER_BY_NAME = ("snapshot_file",)
ORDER_BY_ARRIVAL = ("arrived_at", "snapshot_file")
ORDER_BY_BATCH = ("batch_id",)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The outcome of each file or batch, and the number of rows loaded per table."""

    outcomes: DataFrame
    rows: dict[str, int] = field(default_factory=dict)

    @property
    def refused(self) -> DataFrame:
        return filter_rejected(self.outcomes)


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written but not committed. ``draft`` can be audited before the commit."""

    draft: Draft
    report: LoadReport
    accepted: DataFrame | None = None
    order: Sequence[str] = ORDER_BY_NAME

    def commit(self, loaded_at: datetime | None = None) -> LoadReport:
        """Record the accepted files in the ledger, creating it if missing, and publish."""
        if self.accepted is not None:
            entries_df = build_ledger_entries(
                self.accepted, self.order, self.draft.ledger, loaded_at
            )
            self.draft.insert_new(LEDGER, entries_df)
        self.draft.create_if_missing(LEDGER)
        self.draft.publish()
        log.info("Rows loaded: %s", self.report.rows or "none")
        return self.report


def load_curated(batches: StarSchema, warehouse: TableStore) -> LoadReport:
    """Load valid batches in ascending ``batch_id`` order and skip the rest."""
    return stage_curated(batches, warehouse).commit()


def stage_curated(batches: StarSchema, warehouse: TableStore) -> StagedLoad:
    """Validate the batches and upsert the valid ones, with a single write per table."""
    draft = warehouse.begin()
    outcomes_df = materialize(classify_batches(batches, draft.star, draft.ledger))
    accepted_df = filter_by_outcome(outcomes_df, LOADED)
    if accepted_df is None:
        return StagedLoad(draft, LoadReport(outcomes_df))

    def upsert(table: Table) -> tuple[str, int]:
        return table.name, draft.upsert(
            table, resolve_upsert_rows(batches, table, accepted_df)
        )

    row_counts = dict(map_concurrently(warehouse.spark, upsert, STAR_TABLES))
    return StagedLoad(
        draft, LoadReport(outcomes_df, row_counts), accepted_df, ORDER_BY_BATCH
    )


def resolve_upsert_rows(
    batches: StarSchema, table: Table, accepted_df: DataFrame
) -> DataFrame:
    """Return the latest row per key, as if the accepted batches were applied sequentially."""
    df = batches[table].join(accepted_df.select("batch_id"), "batch_id", "left_semi")
    order_by = [*ORDER_BY_BATCH, "row_id"] if table is ANIMALS else ORDER_BY_BATCH
    return keep_last(conform_types(df, table), table.key, order_by).select(
        *table.columns
    )


def filter_by_outcome(outcomes_df: DataFrame, target_outcome: str) -> DataFrame | None:
    """Log the count of each outcome and return the rows with ``target_outcome``, if any."""
    outcome_counts = (
        outcomes_df.groupBy("outcome")
        .agg(F.count("*"), F.min("snapshot_file"))
        .collect()
    )
    for outcome, count, first_file in outcome_counts:
        log.info("Outcome %s: %d, first %s", outcome, count, first_file)
    if any(row.outcome == target_outcome for row in outcome_counts):
        return outcomes_df.filter(F.col("outcome") == target_outcome)
    return None


def build_ledger_entries(
    accepted_df: DataFrame,
    order_by: Sequence[str],
    ledger_df: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Build one ledger row per accepted file, so that the last file applied is the latest load.

    Ties on load time are broken by file name, so any other ordering adds a microsecond to the last
    file. ``loaded_at`` defaults to now, or to just after the latest ledger entry under clock skew.
    """
    micros = F.unix_micros(F.lit(loaded_at or datetime.now(timezone.utc)))
    if loaded_at is None:
        micros = F.greatest(
            micros, ledger_df.agg(F.max(F.unix_micros("loaded_at"))).scalar() + 1
        )
    if tuple(order_by) != ORDER_BY_NAME:
        last_file = accepted_df.agg(
            F.max_by("snapshot_file", F.struct(*order_by))
        ).scalar()
        micros += (F.col("snapshot_file") == last_file).cast("bigint")
    return accepted_df.select(
        "snapshot_file", "snapshot_date", F.timestamp_micros(micros).alias("loaded_at")
    )
