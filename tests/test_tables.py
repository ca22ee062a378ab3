from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from plantlake import session
from plantlake.sources.folders import Folder, Workspace
from plantlake.sources.tables import AppendTable, VersionedTable
from plantlake.streaming import sinks
from tests.support.compare import values

SCHEMA = "part string, n int"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"VALUES {', '.join(map(str, pairs))} AS t (part, n)"
    )


@pytest.fixture
def failing(spark):
    return spark.range(9).selectExpr(
        "'a' AS part", "if(id = 8, raise_error('stopped'), 1) AS n"
    )


def test_unwritten_table_is_empty_with_schema_and_raises_without(folder):
    assert AppendTable(folder, SCHEMA).read().dtypes == [
        ("part", "string"),
        ("n", "int"),
    ]
    assert VersionedTable(folder, SCHEMA, ["part"]).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable(folder).read()


def test_append_matches_columns_by_name_and_read_includes_history(
    spark, folder, rows, tmp_path
):
    history = Folder(spark, tmp_path / "history")
    history.store(rows(("old", 0)))
    table = AppendTable(folder, SCHEMA, history)
    assert values(table.append(rows(("a", 1)).select("n", "part")), "part", "n") == [
        ("a", 1)
    ]
    assert values(table.read(), "n") == [0, 1]
    assert values(table.read_appended(), "n") == [1]
    assert values(spark.read.parquet(folder.path), "n") == [1]


def test_partitions_are_replaced_and_cleared_independently(folder, rows):
    special_char_key = "run é:2026/01 +x%"
    table = VersionedTable(folder, SCHEMA, ["part"])
    table.replace(rows(("a", 1), ("007", 2), (special_char_key, 3)))
    table.replace_partitions(
        rows(("a", 4), (special_char_key, 5)), cleared=[["a"], [special_char_key]]
    )
    assert values(table.read(), "part", "n") == [
        ("007", 2),
        ("a", 4),
        (special_char_key, 5),
    ]
    table.replace_partitions(rows(("b", 6)), cleared=[[special_char_key]])
    assert values(table.read(), "n") == [2, 4, 6]
    table.replace(table.read().filter("n > 4"))
    assert values(table.read(), "n") == [6]


def test_failed_write_leaves_table_unchanged(folder, rows, failing):
    append_table = AppendTable(folder / "appended", SCHEMA)
    versioned_table = VersionedTable(folder / "versioned", SCHEMA, ["part"])
    append_table.append(rows(("a", 5)))
    versioned_table.replace(rows(("a", 5)))
    original_files = set(Path(folder.path).rglob("*.parquet"))
    for write in (
        append_table.append,
        versioned_table.replace,
        versioned_table.replace_partitions,
    ):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing.coalesce(1))
    assert (
        values(append_table.read(), "n") == values(versioned_table.read(), "n") == [5]
    )
    assert set(Path(folder.path).rglob("*.parquet")) == original_files


def test_move_fails_if_target_exists(folder):
    source = (folder / "source").create()
    target = (folder / "target").create()
    with pytest.raises(OSError):
        source.move_to(target)


def test_workspace_cleanup_removes_only_its_own_folder(folder):
    (folder / "kept").create()
    with Workspace(folder) as workspace:
        (workspace / "draft").create()
    assert folder.glob("*") == ["kept"]


def test_keyed_table_handles_replays_deletes_and_compaction(folder, rows, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_AFTER", 2)
    table = sinks.KeyedTable(folder, SCHEMA, ["part"])
    batches = [
        (rows(("a", 1), ("b", 2), ("c", 3)), [1, 2, 3]),
        (rows(("a", 4), ("b", 0)).selectExpr("*", "n = 0 AS is_deleted"), [3, 4]),
        (rows(("d", 5)), [3, 4, 5]),
        (rows(("c", 6), ("b", 7)), [4, 5, 6, 7]),
    ]
    for batch_id, (batch_df, expected) in enumerate(batches):
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id)
        assert values(table.read(), "n") == expected


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = session.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        file.startswith(Folder(spark, checkpoint_dir).uri)
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "step"
        )
