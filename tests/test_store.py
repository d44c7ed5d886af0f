import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelterlake.jobs.maintenance import list_unreferenced_folders
from shelterlake.schemas import Table
from shelterlake.session import create_local_dataframe
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
    temporary_table,
)
from shelterlake.sources.store import TableStore
from tests.support import to_multiset, collect_as_dict

NOTES = Table("notes", {"id": "int", "text": "string"}, key=("id",))


def notes(spark, text_by_id: dict):
    return create_local_dataframe(spark, text_by_id.items(), NOTES.ddl)


def stored(tables) -> dict:
    return collect_as_dict(tables[NOTES], "id", "text")


def test_readers_see_only_published_versions(spark, store):
    with store.change() as draft:
        assert draft.upsert(NOTES, notes(spark, {1: "a", 2: "b"})) == 2
    previous_version = store.current()
    draft = store.begin()
    draft.upsert(NOTES, notes(spark, {2: None}))
    assert draft.insert_new(NOTES, notes(spark, {1: "ignored", 3: "c"})) == 1
    assert stored(store.current()) == {1: "a", 2: "b"}
    draft.publish()
    assert stored(store.current()) == {1: "a", 2: None, 3: "c"}
    assert stored(previous_version) == {1: "a", 2: "b"}
    unreferenced = [
        path.removeprefix("file:") for path in list_unreferenced_folders(store)
    ]
    assert unreferenced == previous_version.locations["notes"]


def test_unmanaged_folders_are_not_listed_as_unreferenced(spark, store):
    Path(store.root, "exports", "january").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        list_unreferenced_folders(store)
    with store.change() as draft:
        draft.replace(NOTES, notes(spark, {1: "a"}))
    assert list_unreferenced_folders(store) == []


def test_failed_change_is_not_published(spark, store):
    with pytest.raises(ZeroDivisionError), store.change() as draft:
        draft.replace(NOTES, notes(spark, {1: "a"}))
        raise ZeroDivisionError
    assert NOTES not in store.current()


def test_upsert_rewrites_only_folders_with_matching_keys(spark, store):
    draft = store.begin()
    draft.upsert(NOTES, notes(spark, {1: "a"}))
    draft.upsert(NOTES, notes(spark, {2: "b", 3: "c"}))
    unaffected_path, affected_path = draft.locations["notes"]
    draft.upsert(NOTES, notes(spark, {3: "changed", 4: "d"}))
    assert {unaffected_path, affected_path} & set(draft.locations["notes"]) == {
        unaffected_path
    }
    assert to_multiset(draft[NOTES]) == to_multiset(
        [(1, "a"), (2, "b"), (3, "changed"), (4, "d")]
    )


def test_copied_store_reads_from_new_root(spark, store, tmp_path):
    with store.change() as draft:
        draft.replace(NOTES, notes(spark, {1: "a"}))
    copy = TableStore(
        spark, shutil.copytree(store.root, f"{tmp_path}/copy [1]")
    ).current()
    assert copy.locations["notes"][0].startswith(f"{tmp_path}/copy [1]/")
    assert stored(copy) == {1: "a"}


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with temporary_table(spark.range(3)) as df:
        part_file = df.inputFiles()[0]
        assert spark.conf.get(CHECKPOINT_SETTING) in part_file
        assert df.count() == 3
    assert not HadoopFileSystem(spark).exists(part_file)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        part_file = materialize(outer_df).inputFiles()[0]
    assert not HadoopFileSystem(spark).exists(part_file)
    assert materialize(outer_df).count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
