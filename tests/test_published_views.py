import pytest
from pyspark.errors import AnalysisException

from shelterlake.jobs.backfill import backfill, stage_snapshots
from shelterlake.jobs.maintenance import reset_warehouse
from shelterlake.jobs.publish import publish_views
from shelterlake.sources.files import HadoopFileSystem
from shelterlake.sources.raw import read_snapshots
from shelterlake.sources.store import TableStore
from tests.scenario import MORNING, OLDER, deliver


def test_committed_loads_are_visible_to_other_sessions_until_reset(
    spark, raw, tmp_path
):
    warehouse = TableStore(spark, str(tmp_path / "vet's [1]"))
    reader_session = spark.newSession()

    def read_latest_pet_numbers() -> list[str]:
        return sorted(
            row.pet_id[-1]
            for row in reader_session.table("shelter.v_latest_animals").collect()
        )

    publish_views(warehouse, "shelter")
    assert read_latest_pet_numbers() == []
    deliver(raw, MORNING)
    backfill(str(raw), warehouse)
    assert read_latest_pet_numbers() == list("12345")

    publish_views(warehouse, "shelter", latest="load")
    older_snapshot = read_snapshots(
        spark, [HadoopFileSystem(spark).entry(deliver(raw, OLDER))]
    )
    staged_load = stage_snapshots(older_snapshot, warehouse)
    assert read_latest_pet_numbers() == list("12345")
    staged_load.commit()
    assert read_latest_pet_numbers() == list("578")

    reset_warehouse(TableStore(spark, warehouse.root))
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        read_latest_pet_numbers()
