from pathlib import Path
from types import SimpleNamespace

import pytest

from marketyard.errors import ConcurrentReleaseError, MarketyardError, NotPublishedError
from marketyard.scratch import get_scratch_root
from marketyard.sources.upserts import UpsertTable
from tests.comparison import collect_sorted_rows


def test_reading_unpublished_table_raises(reopen):
    with pytest.raises(NotPublishedError):
        reopen().read("numbers")


def test_failed_release_commits_no_changes(spark, reopen):
    reopen().publish_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="disk full"), reopen().release() as release:
        release.replace("a", spark.range(5))
        release.marks["step"] = 1
        release.replace(
            "b", spark.range(5).selectExpr("bigint(raise_error('disk full')) AS id")
        )
    warehouse = reopen()
    assert (
        warehouse.read("a").count(),
        warehouse.read("b").count(),
        warehouse.marks,
    ) == (1, 1, {})


def test_overwrite_preserves_previous_snapshot_and_unmanaged_files(
    spark, reopen, output_dir
):
    first_df = reopen().publish("a", spark.range(2))
    (first_folder,) = reopen().folders("a")
    unmanaged_file = Path(output_dir, "notes.txt")
    unmanaged_file.write_text("kept")
    assert reopen().publish("a", spark.range(3)).count() == 3
    assert first_df.count() == 2
    assert unmanaged_file.read_text() == "kept"
    assert reopen().unused_paths() == [
        reopen().root / "_releases/0000000001.json",
        reopen().root / first_folder,
    ]


def test_stale_concurrent_writer_is_rejected(spark, reopen):
    stale_writer = reopen()
    reopen().publish("a", spark.range(1))
    with pytest.raises(ConcurrentReleaseError):
        stale_writer.publish("a", spark.range(2))
    assert reopen().read("a").count() == 1


def test_overlapping_releases_in_same_application_both_commit(spark, reopen):
    warehouse = reopen()
    with warehouse.release() as outer_release:
        outer_release.replace("a", spark.range(1))
        warehouse.publish("b", spark.range(1))
    assert reopen().names == ["a", "b"]


def test_repeated_appends_compact_small_folders(spark, reopen, monkeypatch):
    monkeypatch.setattr("marketyard.sources.warehouse.MAX_FOLDERS", 4)
    reopen().publish("a", spark.range(1000))
    (large_folder,) = reopen().folders("a")
    for start in range(1000, 1006):
        with reopen().release() as release:
            release.append("a", spark.range(start, start + 1))
    assert len(reopen().folders("a")) <= 4 and large_folder in reopen().folders("a")
    assert collect_sorted_rows(reopen().read("a")) == collect_sorted_rows(
        spark.range(1006)
    )


def test_partitions_can_be_replaced_and_emptied(spark, reopen):
    df = spark.sql(
        "SELECT * FROM VALUES ('007', 1), ('b', 2), ('c', 3), (NULL, 4) AS t (part, id)"
    )
    reopen().publish("a", df, ["part"])
    with reopen().release() as release:
        release.replace_partitions(
            "a", spark.sql("SELECT 'b' AS part, 5 AS id"), "part", ["b", "c", None]
        )
    assert collect_sorted_rows(reopen().read("a")) == [("007", 1), ("b", 5)]
    with reopen().release() as release:
        release.replace_partitions("a", df.limit(0), "part", ["007", "b"])
    assert collect_sorted_rows(reopen().read("a")) == []


def test_small_upserts_do_not_rewrite_large_table(spark, reopen):
    table = UpsertTable("a", key=("id",), version=("version",))

    def upsert(start, end, version):
        with reopen().release() as release:
            table.upsert(
                release,
                spark.range(start, end).selectExpr("id", f"{version} AS version"),
            )
        return reopen().folders("a")

    (base_folder,) = upsert(0, 10_000, 5)
    upsert(9_998, 10_002, 7)
    upsert(9_998, 10_002, 7)
    assert upsert(9_997, 10_003, 1)[0] == base_folder
    assert collect_sorted_rows(table.read(reopen()).groupBy("version").count()) == [
        (1, 1),
        (5, 9_998),
        (7, 4),
    ]

    upsert(0, 20_000, 6)
    assert len(upsert(0, 1, 9)) == 1
    assert collect_sorted_rows(table.read(reopen()).groupBy("version").count()) == [
        (6, 19_995),
        (7, 4),
        (9, 1),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(MarketyardError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
