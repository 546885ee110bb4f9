"""Tests for stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tastegrid.session import (
    checkpoint_root,
    materialize,
    run_concurrently,
    scratch_path,
    scratch_scope,
)
from tastegrid.sources import stored
from tastegrid.sources.stored import StoredTable
from tests.helpers import assert_same_rows, collect_rows
from tests.tables import make_df

SCHEMA = "id bigint, value string"


def test_unwritten_table_is_empty(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "missing", SCHEMA)
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert (
        table.read().isEmpty()
        and table.position() is None
        and table.last_id("id") is None
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "old")]), position=-4)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr(
                "id", "if(id < 3, 'new', raise_error('stop')) AS value"
            ),
            position=9,
        )
    assert collect_rows(table.read()) == [(1, "old")] and table.position() == -4
    table.append(make_df(spark, SCHEMA, [(2, "later")]))
    assert_same_rows(collect_rows(table.read()), [(1, "old"), (2, "later")])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_CHANGES", 3)
    table = StoredTable(spark, tmp_path, SCHEMA, key=["id"])
    table.upsert(make_df(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d")]))
    table.upsert(make_df(spark, SCHEMA, [(1, "e")]), position=5)
    table.delete(make_df(spark, SCHEMA, [(2, None), (3, None)]))
    table.upsert(make_df(spark, SCHEMA, [(3, "f"), (3, "g")]))
    assert_same_rows(collect_rows(table.read()), [(1, "e"), (3, "f"), (3, "g")])
    table.delete(make_df(spark, SCHEMA, [(1, None)]))
    assert_same_rows(collect_rows(table.read()), [(3, "f"), (3, "g")])
    assert table.position() == 5 and list(tmp_path.glob("*-full*"))


def test_unseen_filters_out_existing_ids(spark, tmp_path):
    log = StoredTable(spark, tmp_path, SCHEMA, id_column="id")
    log.append(make_df(spark, SCHEMA, [(1, "a"), (5, "b")]))
    log.append(make_df(spark, SCHEMA, []))
    assert log.last_id("id") == 5
    assert collect_rows(
        log.unseen(make_df(spark, SCHEMA, [(3, "late"), (5, "again")]))
    ) == [(3, "late")]


def test_unseen_prunes_files_by_id_range(spark, tmp_path):
    for start_id in (-10, 0, 10):
        StoredTable(spark, tmp_path, id_column="id").append(
            spark.range(start_id, start_id + 10)
        )
    new_df = StoredTable(spark, tmp_path, id_column="id").unseen(spark.range(19, 21))
    assert collect_rows(new_df) == [(20,)] and {
        Path(file).parent.name for file in new_df.inputFiles()
    } == {"00000003-rows"}


def test_recent_prunes_files_by_timestamp(spark, tmp_path):
    def make_events(*times):
        return make_df(spark, SCHEMA, list(enumerate(times))).selectExpr(
            "value", "to_timestamp_ntz('2024-03-31 ' || value) AS ts"
        )

    log = StoredTable(
        spark, tmp_path, "value string, ts timestamp_ntz", time_column="ts"
    )
    assert log.recent(make_events("03:30:00"), 3600).isEmpty()
    StoredTable(spark, tmp_path).append(make_events("03:00:00"))
    for times in (
        ["01:00:00", "02:29:59.999999"],
        ["00:10:00", "02:30:00"],
        ["09:00:00"],
        ["00:20:00"],
        [],
    ):
        log.append(make_events(*times))
    recent_df = log.recent(make_events("04:00:00", "03:30:00"), 3600)
    assert sorted(row.value for row in recent_df.select("value").collect()) == [
        "02:30:00",
        "03:00:00",
        "09:00:00",
    ]
    assert {int(Path(file).parent.name[:8]) for file in recent_df.inputFiles()} == {
        1,
        3,
        4,
    }
    assert log.recent(make_events(), 3600).isEmpty()


def test_cleanup_removes_only_versions_written_in_current_run(spark, tmp_path):
    df = make_df(spark, SCHEMA, [(1, "a")])
    (tmp_path / "notes.txt").write_text("not ours")
    StoredTable(spark, tmp_path, SCHEMA).replace(df)
    table = StoredTable(spark, tmp_path, SCHEMA)
    for _ in range(3):
        table.replace(df)
    remaining = sorted(path.name for path in tmp_path.iterdir())
    assert remaining == ["00000001-full", "00000003-full", "00000004-full", "notes.txt"]


def test_scratch_path_is_under_checkpoint_root(spark):
    assert scratch_path(spark, "table").startswith(checkpoint_root(spark))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, create_scratch_file)
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
