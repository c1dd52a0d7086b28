from pathlib import Path
from types import SimpleNamespace

import pytest

from leadledger.sources import batches
from leadledger.sources.batches import BatchLog, RunningTotals, UpsertTable
from leadledger.sources.files import list_folder, write_marker
from leadledger.sources.schemas import LONG, TEXT, build_schema
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import (
    CHECKPOINT_SETTING,
    scratch_folder,
    get_checkpoint_root,
)
from tests.support import collect_sorted_rows

SCHEMA = build_schema(key=TEXT, value=LONG)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "log", SCHEMA)
    spark.createDataFrame([("half written", 0)], SCHEMA).write.parquet(
        f"{log.path}/batch=2"
    )
    assert collect_sorted_rows(log.read()) == []

    log.append(2, spark.createDataFrame([("a", 1)], SCHEMA))
    log.append(2, spark.createDataFrame([("again", 1)], SCHEMA))
    assert collect_sorted_rows(log.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="out of order"):
        log.append(1, log.read())


def test_compaction_preserves_upsert_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), "table", SCHEMA, ["key"])
    changes = [{"a": 1, "b": 1}, {"a": None}, {"c": 3}, {"b": 4}, {}, {"a": 6}]
    for batch_id, change in enumerate(changes):
        table.upsert(batch_id, spark.createDataFrame(list(change.items()), SCHEMA))

    expected_state = {}
    for batch_id, change in enumerate(changes):
        expected_state |= change
        assert collect_sorted_rows(table.read(through=batch_id)) == sorted(
            expected_state.items()
        )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=5",
    }
    assert collect_sorted_rows(table.batch(5)) == [("a", 6), ("b", 4)]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    stored_df = store_table(spark.range(2), str(tmp_path), "table")
    with pytest.raises(Exception, match="simulated failure"):
        store_table(
            stored_df.selectExpr("bigint(raise_error('simulated failure')) AS id"),
            str(tmp_path),
            "table",
        )
    assert collect_sorted_rows(
        store_table(stored_df.union(stored_df), str(tmp_path), "table")
    ) == [(0,), (0,), (1,), (1,)]
    assert list_folder(spark, str(tmp_path)) == ["table.parquet"]


def test_running_totals_store_only_changed_keys(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path), "totals", SCHEMA, ["key"])
    totals.add(1, spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], SCHEMA))
    totals.add(2, spark.createDataFrame([("a", -3), ("c", None)], SCHEMA))
    assert collect_sorted_rows(totals.batch(2)) == [("a", 0), ("c", 0)]
    assert collect_sorted_rows(totals.read()) == [("a", 0), ("b", 5), ("c", 0)]


def test_scratch_folder_is_under_checkpoint_root_and_cleaned_up(spark):
    with scratch_folder(spark, "test") as folder:
        write_marker(spark, f"{folder}/marker")
        assert folder.startswith(get_checkpoint_root(spark)) and list_folder(
            spark, folder
        ) == ["marker"]
    assert list_folder(spark, folder) == []


def test_default_checkpoint_root_does_not_modify_local_session():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    ).is_dir()


def test_cluster_requires_explicit_checkpoint_root():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={CHECKPOINT_SETTING: "hdfs:///work/"}
    )
    assert get_checkpoint_root(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
