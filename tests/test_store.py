"""Publishing is atomic, and intermediate tables are materialized in the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import Stopped, collect_sorted_rows, inject_publish_failure
from wardlens.sources.scratch import (
    materialize,
    materialize_all,
    materialize_result,
    get_shared_folder,
)
from wardlens.sources.store import PARTITION_COLUMN, Store


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


def test_release_is_invisible_to_readers_until_committed(spark, store):
    store.publish("a", spark.range(1))
    old_snapshot = store.latest()
    with store.release() as release:
        release.replace("a", spark.range(2))
        release.append("b", spark.range(3))
        assert release.read("a").count() == 2
        assert (store.read("a").count(), store.latest().tables()) == (1, ["a"])
    assert (store.read("a").count(), store.read("b").count()) == (2, 3)
    assert old_snapshot.read("a").count() == 1


def test_failed_release_removes_only_its_own_files(spark, store, output):
    store.publish("a", spark.range(1))
    (Path(output) / "a" / "note.txt").write_text("not ours")
    files_before = set(Path(output).rglob("*"))
    with pytest.raises(Stopped), store.release() as release:
        release.replace("a", spark.range(2))
        release.notes["progress"] = 1
        raise Stopped
    assert set(Path(output).rglob("*")) == files_before
    assert store.latest().notes == {}


def test_uncommitted_files_are_ignored_and_reported_as_unused(
    spark, store, monkeypatch
):
    store.publish("a", spark.range(1))
    inject_publish_failure(monkeypatch, 1)
    with pytest.raises(Stopped):
        store.publish("a", spark.range(2))
    assert store.read("a").count() == 1
    assert spark.read.parquet(*store.unused_folders()).count() == 2


def test_release_fails_on_concurrent_commit(spark, store):
    with pytest.raises(FileExistsError), store.release() as release:
        release.replace("a", spark.range(1))
        store.publish("a", spark.range(2))
    assert store.read("a").count() == 2


def test_merge_rewrites_only_affected_partitions(spark, store):
    def merge(*rows):
        changes_df = spark.createDataFrame(rows, "month string, n long")
        with store.release() as release:
            release.merge(
                "t",
                changes_df,
                F.col("month"),
                lambda combined_df: combined_df.distinct(),
            )

    merge(("2024/01", 1), ("2024/02", 2), ("2024/03", 3))
    january_paths = store.latest().paths("t", ["2024/01"])
    merge(("2024/02", 2), ("2024/03", 4))
    assert store.latest().paths("t", ["2024/01"]) == january_paths
    assert collect_sorted_rows(store.read("t"), "n") == [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(store.read("t", ["2024/03"]), "n") == [(3,), (4,)]
    assert store.unused_folders() == []


def test_overwriting_partition_with_no_rows_empties_it(spark, store):
    df = spark.range(2).withColumn(PARTITION_COLUMN, F.col("id").cast("string"))
    store.publish("t", df, ["0", "1"])
    store.publish("t", df.filter("id = 1"), ["0", "1"])
    assert collect_sorted_rows(store.read("t")) == [(1,)]


def test_reading_unknown_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="no table t"):
        store.read("t")


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in uri for uri in files
    )


def test_materialize_result_deletes_intermediates_and_keeps_input(spark):
    input_df = materialize(spark.range(3))
    intermediates = []

    def build_result():
        intermediates.extend(materialize_all(input_df, input_df))
        return intermediates[0].union(intermediates[1])

    assert materialize_result(spark, build_result).count() == 2 * input_df.count() == 6
    files = [
        Path(uri.removeprefix("file://"))
        for df in intermediates
        for uri in df.inputFiles()
    ]
    assert (
        files
        and files[0].parents[1].exists()
        and not any(file.exists() for file in files)
    )


def test_shared_folder_falls_back_to_warehouse_dir_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "hdfs://cluster/warehouse"}
    session = SimpleNamespace(conf=conf, sparkContext=context)
    assert get_shared_folder(session) == "hdfs://cluster/warehouse/scratch"
    conf["spark.checkpoint.dir"] = "hdfs://cluster/shared"
    assert get_shared_folder(session) == "hdfs://cluster/shared"
