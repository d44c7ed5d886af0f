from datetime import datetime, timezone

from shelterlake.jobs.land import READ_TASKS_PER_CORE, archive_uploads, read_archive
from shelterlake.schemas import UPLOADS
from shelterlake.session import create_local_dataframe
from shelterlake.sources.small_files import create_partitions
from tests.support import to_multiset, settings


def read_part_files(folder) -> list[tuple[str, bytes]]:
    return sorted(
        (path.parent.name, path.read_bytes()) for path in folder.glob("*/part-*")
    )


def test_create_partitions_matches_spark_writer_output(spark, tmp_path):
    files = [(f"a{chr(code)}b", f"é\r\n{code}") for code in range(1, 128)]
    df = create_local_dataframe(
        spark, [*files, ("../up", "")], "name string, text string"
    )
    assert create_partitions(df, f"{tmp_path}/own 50%", ["name"]).isEmpty()
    df.write.partitionBy("name").text(f"{tmp_path}/spark")
    assert read_part_files(tmp_path / "own 50%") == read_part_files(tmp_path / "spark")


def test_create_partitions_defers_existing_and_unsupported_partitions_to_spark(
    spark, tmp_path
):
    def write_partitions(*files):
        df = create_local_dataframe(spark, files, "name string, text string")
        return create_partitions(df, str(tmp_path), ["name"])

    write_partitions(("known", "old"))
    deferred = [
        ("known", "new"),
        (None, "1"),
        ("", "2"),
        ("é", "3"),
        ("twice", "4"),
        ("twice", "4"),
    ]
    assert to_multiset(write_partitions(*deferred, ("fresh", "5"))) == to_multiset(
        deferred
    )
    expected_files = {
        "name=fresh": b"5\n",
        "name=known": b"old\n",
        "name=twice": b"4\n",
    }
    assert read_part_files(tmp_path) == sorted(expected_files.items())


def test_archive_read_task_count_does_not_grow_with_file_count(spark, tmp_path):
    num_tasks = READ_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    arrived_at = datetime(2025, 1, 10, tzinfo=timezone.utc)
    files = [(f"{n}.csv", arrived_at, f"x\n{n}") for n in range(2 * num_tasks)]
    archive_uploads(create_local_dataframe(spark, files, UPLOADS.ddl), str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        archive_df = read_archive(spark, str(tmp_path))
        assert (archive_df.rdd.getNumPartitions(), archive_df.count()) == (
            num_tasks,
            len(files),
        )
