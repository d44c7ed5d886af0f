"""Test streaming jobs with late and duplicate rows, restarts and a replayed micro-batch."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelterlake.operators.filters import get_latest_load
from shelterlake.plans.inputs import raw_rows
from shelterlake.reports.raw_quality import repairs_by_file
from shelterlake.schemas import RAW_FILES, REFUSED_SNAPSHOTS, SHELTER_COLUMNS
from shelterlake.session import create_local_dataframe
from shelterlake.sources.store import Draft
from shelterlake.sources.tables import open_folder
from shelterlake.streaming import rows as jobs
from shelterlake.streaming.runner import drop_stream_table, read_row_stream
from shelterlake.streaming.snapshots import watch_raw_folder
from tests import brute_force
from tests.scenario import (
    EVENING,
    EXPECTED_FINAL_PETS,
    MORNING,
    OLDER,
    deliver,
    summarize_pets,
)
from tests.support import (
    to_multiset,
    collect_as_dict,
    make_raw_df,
    read_table,
    record,
    snapshot,
    read_stored_pets,
    uid,
    write_csv,
)


@pytest.fixture
def run_with_crash(spark, odd_dir, tmp_path, store, monkeypatch):
    """Run a job over three micro-batches, crashing and restarting after it publishes the second."""
    input_dir = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "checkpoint")
    raw_rows(spark, odd_dir).repartition(3).write.parquet(input_dir)
    original_publish = Draft.publish
    published_drafts = []

    def publish_and_crash_once(draft):
        original_publish(draft)
        published_drafts.append(draft)
        if len(published_drafts) == 2:
            raise ConnectionError

    def run(job, table, *lookups):
        def start_query():
            stream_df = read_row_stream(spark, input_dir, files_per_batch=1)
            return job(stream_df, *lookups, store, checkpoint)

        with pytest.raises(StreamingQueryException):
            start_query().awaitTermination()
        start_query().awaitTermination()
        assert len(published_drafts) == 4
        return to_multiset(store.current()[table])

    monkeypatch.setattr(Draft, "publish", publish_and_crash_once)
    return run


@pytest.fixture(scope="module")
def identified(odd_dir) -> list[dict]:
    """Return cleaned rows with a valid pet ID, adding the unrepaired adoption date as `stated`."""
    rows = []
    for raw_row in read_table(odd_dir, "raw_animals"):
        row = raw_row | brute_force.clean(raw_row)
        if len(row["pet_id"] or "") == 36:
            reported_date = brute_force.to_date((raw_row["adopted_date"] or "").strip())
            rows.append(
                row | {"pet_id": row["pet_id"].lower(), "stated": reported_date}
            )
    return rows


def test_type_counts(run_with_crash, identified):
    dated_rows = [row for row in identified if row["snapshot_date"]]
    listings = {
        (row["snapshot_date"], row["type"], row["pet_id"]) for row in dated_rows
    }
    counts = Counter(listing[:2] for listing in listings)
    expected = to_multiset((*key, count) for key, count in counts.items())
    assert run_with_crash(jobs.track_type_counts, jobs.TYPE_COUNTS) == expected


def test_pet_states(run_with_crash, identified, store):
    rows_by_pet, expected = defaultdict(list), []
    for row in identified:
        if row["snapshot_date"]:
            rows_by_pet[row["pet_id"]].append(row)
    for pet_id, rows in rows_by_pet.items():
        rows.sort(
            key=lambda row: (row["snapshot_date"], row["snapshot_file"], row["row_id"])
        )
        listing_stats = (rows[0]["snapshot_date"], rows[-1]["snapshot_date"], len(rows))
        ever_adopted = any(row["status"] == "Adopted" for row in rows)
        expected.append(
            (
                pet_id,
                *listing_stats,
                ever_adopted,
                *map(rows[-1].get, ("status", *SHELTER_COLUMNS)),
            )
        )
    assert run_with_crash(jobs.track_pet_states, jobs.PET_STATES).total() > len(
        expected
    )
    assert to_multiset(jobs.pet_states(store.current())) == to_multiset(expected)
    jobs.compact_pet_states(store)
    assert to_multiset(
        store.current()[jobs.PET_STATES].drop("batch_id")
    ) == to_multiset(expected)


def test_micro_batch_writes_only_changed_pets(spark, tmp_path, store):
    for batch in ([record(1), record(2)], [record(2)]):
        make_raw_df(spark, batch).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = read_row_stream(spark, f"{tmp_path}/inbox")
        jobs.track_pet_states(
            stream_df, store, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    states_df = store.current()[jobs.PET_STATES].select("batch_id", "pet_id")
    assert to_multiset(states_df) == to_multiset(
        [(0, uid(1)), (0, uid(2)), (1, uid(2))]
    )


def test_new_adoptions(spark, odd_dir, run_with_crash, identified):
    reported = sorted(
        {(row["pet_id"], row["stated"]) for row in identified if row["stated"]}
    )
    known_df = create_local_dataframe(
        spark, dict(reported[:30]).items(), jobs.ADOPTION_FEED.ddl
    )
    feed = run_with_crash(jobs.feed_new_adoptions, jobs.ADOPTION_FEED, known_df)
    assert feed == to_multiset(reported) - to_multiset(known_df)


def test_repair_rates(spark, odd_dir, run_with_crash):
    file_rows = read_table(odd_dir, "raw_files")
    arrival_dates = {
        row["snapshot_file"]: row["arrived_at"].date() for row in file_rows
    }
    windows = defaultdict(list)
    for name, *counts in repairs_by_file(raw_rows(spark, odd_dir)).collect():
        for offset in range(7) if name in arrival_dates else []:
            windows[arrival_dates[name] - timedelta(offset)].append(counts)
    totals = {start: map(sum, zip(*counts)) for start, counts in windows.items()}
    expected = to_multiset(
        (start, n, a, b, (a + b) / n) for start, (n, a, b) in totals.items()
    )
    files_df = open_folder(spark, odd_dir)[RAW_FILES]
    assert (
        run_with_crash(jobs.track_repair_rates, jobs.REPAIR_RATES, files_df) == expected
    )


def test_new_checkpoint_is_rejected_until_table_is_dropped(spark, tmp_path, store):
    def run(checkpoint: str) -> None:
        stream_df = read_row_stream(spark, f"{tmp_path}/inbox")
        jobs.track_type_counts(
            stream_df, store, f"{tmp_path}/{checkpoint}"
        ).awaitTermination()

    make_raw_df(spark, [record(1), record(2)]).write.parquet(f"{tmp_path}/inbox")
    run("lost")
    original_locations = store.current().locations
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run("new")
    assert store.current().locations == original_locations
    drop_stream_table(store, jobs.TYPE_COUNTS)
    run("new")
    assert collect_as_dict(
        store.current()[jobs.TYPE_COUNTS], "type", "total_animals"
    ) == {"Dog": 2}


def test_each_row_is_curated_or_quarantined_once(spark, tmp_path):
    input_dir, curated_dir, quarantine_dir, checkpoint = (
        f"{tmp_path}/{name}" for name in "abcd"
    )
    for batch in (
        [record(1, age="two"), record(2, age="1.5 ")],
        [record(3, pet_id="?", age="9.5")],
    ):
        make_raw_df(spark, batch).write.mode("append").parquet(input_dir)
        stream_df = read_row_stream(spark, input_dir)
        for query in jobs.clean_and_quarantine(
            stream_df, curated_dir, quarantine_dir, checkpoint
        ):
            query.awaitTermination()
    quarantined_df = spark.read.parquet(quarantine_dir).select("age", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [("1.5 ", "bad_age"), ("9.5", "bad_id")]
    )
    outcomes_df = jobs.read_row_outcomes(spark, curated_dir, quarantine_dir).select(
        "outcome", "age"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [("accepted", None), ("bad_age", None), ("bad_id", None)]
    )


def test_watcher_loads_in_arrival_order_and_continues_after_invalid_files(
    raw, tmp_path, store
):
    def run_watcher(*arrivals):
        for mtime, path in arrivals:
            os.utime(path, (mtime, mtime))
        watch_raw_folder(
            str(raw), store, str(tmp_path / "checkpoint")
        ).awaitTermination()

    invalid_file = snapshot("copy +1 50%")
    run_watcher(
        (2e9, deliver(raw, MORNING)),
        (2e9, write_csv(raw / invalid_file, [record(9, age="0.5")])),
    )
    run_watcher((2, deliver(raw, OLDER)), (1, deliver(raw, EVENING)))
    final_version = store.current()
    assert summarize_pets(read_stored_pets(store)) == EXPECTED_FINAL_PETS
    assert get_latest_load(final_version.ledger).first().snapshot_file == OLDER
    assert collect_as_dict(
        final_version[REFUSED_SNAPSHOTS], "snapshot_file", "outcome"
    ) == {invalid_file: "bad_age"}
    run_watcher()
    assert store.current().locations == final_version.locations
