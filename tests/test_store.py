"""Tests for table publishing and scratch directory resolution."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from callmart.operators.frames import materialize, small_frame
from callmart.session import map_concurrently, scratch_folder
from callmart.sources.store import NULL_PARTITION, Store
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_physical_plan,
    session_settings,
)

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


def create_monthly_df(spark, *rows):
    return small_frame(spark, rows, "month date, amount int")


def test_unpublished_writes_are_not_visible(spark, store):
    staged_table = store.write("numbers", spark.range(3))
    with pytest.raises(LookupError, match="numbers"):
        Store(spark, store.root).read("numbers")
    store.publish(staged_table, made_by="test")
    reopened_store = Store(spark, store.root)
    assert (reopened_store.read("numbers").count(), reopened_store.notes) == (
        3,
        {"made_by": "test"},
    )


def test_reader_has_snapshot_isolation(spark, store):
    store.save("numbers", spark.range(3))
    reader = Store(spark, store.root)
    store.save("numbers", spark.range(5))
    assert (
        reader.read("numbers").count(),
        Store(spark, store.root).read("numbers").count(),
    ) == (3, 5)
    assert store.superseded_folders() == [reader.folder(reader["numbers"])]


def test_conflicting_write_is_rejected(spark, store):
    stale_writer = Store(spark, store.root)
    store.save("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        stale_writer.save("numbers", spark.range(5))
    assert Store(spark, store.root).read("numbers").count() == 3


def test_partitions_support_overwrite_truncate_and_append(spark, store):
    store.save(
        "sums",
        create_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)),
        partition_by="month",
    )
    staged_table = store.write(
        "sums",
        create_monthly_df(spark, (JANUARY, 10), (None, 30)),
        partition_by="month",
    )
    store.publish(
        store.extended(staged_table, replacing=[str(FEBRUARY), NULL_PARTITION])
    )
    expected = [(JANUARY, 1), (JANUARY, 10), (None, 30)]
    assert_same_rows(Store(spark, store.root).read("sums"), expected)

    store.compact("sums")
    assert [len(folders) for folders in store["sums"].folders.values()] == [1, 1]
    assert_same_rows(store.read("sums"), expected)


def test_direct_parquet_read_never_mixes_versions(spark, store):
    for _ in range(2):
        store.save("sums", create_monthly_df(spark, (JANUARY, 1)), partition_by="month")
    for folder in (store.root, f"{store.root}/sums"):
        with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
            spark.read.parquet(folder)


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_CONF])
def test_changes_upsert_and_delete_rows_by_key(spark, store, settings):
    def create_df(*rows):
        return small_frame(spark, rows, "month date, key int, note string").coalesce(1)

    def publish_changes(upserted, removed=None) -> None:
        store.publish(
            store.extended(
                store.write_changes("notes", upserted, ["key"], "month", removed)
            )
        )

    publish_changes(
        create_df(
            (JANUARY, 1, "a"),
            (JANUARY, None, "a"),
            (JANUARY, 2, "a"),
            (JANUARY, 3, "a"),
            (None, 4, "a"),
        )
    )
    publish_changes(
        create_df((JANUARY, None, "b"), (FEBRUARY, 2, "b")),
        removed=create_df((JANUARY, 2, "a"), (JANUARY, 3, "a")),
    )
    publish_changes(
        create_df((JANUARY, None, "c"), (JANUARY, 3, "c")),
        removed=create_df((JANUARY, None, "b")),
    )
    expected = [
        (JANUARY, 1, "a"),
        (JANUARY, None, "c"),
        (FEBRUARY, 2, "b"),
        (JANUARY, 3, "c"),
        (None, 4, "a"),
    ]
    with session_settings(spark, settings):
        assert_same_rows(Store(spark, store.root).read("notes"), expected)
        store.compact("notes")
        assert list(store["notes"].changes) == [str(FEBRUARY)]
        assert_same_rows(store.read("notes"), expected)


def test_filters_prune_partitions(spark, store):
    stored_df = store.save(
        "sums",
        create_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2)),
        partition_by="month",
    )
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        stored_df.filter(F.col("month") == JANUARY)
    )


def test_empty_partitioned_table_preserves_schema(spark, store):
    stored_df = store.save("sums", create_monthly_df(spark), partition_by="month")
    assert (stored_df.dtypes, stored_df.count()) == (
        [("month", "date"), ("amount", "int")],
        0,
    )


def test_append_rejects_schema_mismatch(spark, store):
    store.save("sums", create_monthly_df(spark, (JANUARY, 1)))
    with pytest.raises(ValueError, match="do not fit"):
        store.extended(store.write("sums", spark.range(1)))


def test_scratch_data_uses_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert materialize(spark.range(3), "numbers").count() == 3
    assert list(Path(tmp_path, "callmart").glob("numbers-*/*.parquet"))


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "anything")


def test_local_session_sets_checkpoint_dir_when_missing():
    local_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.side_effect": [None, "/made"],
        }
    )
    local_session.sparkContext.master = "local[2]"
    assert scratch_folder(local_session, "anything").startswith(
        "/made/callmart/anything-"
    )
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_concurrent_jobs_preserve_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "billing")
    results = map_concurrently(
        spark, lambda number: (number, sc.getLocalProperty("team")), range(20)
    )
    sc.setLocalProperty("team", None)
    assert results == [(number, "billing") for number in range(20)]
