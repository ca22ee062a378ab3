"""Compaction, expiry and retraction have no unintended side effects, even when interrupted."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plantlake.models import constraints
from plantlake.models.star import LAYERS
from plantlake.plans.gold import PUBLISHED_NAMES, RefreshMode, read_model, refresh_gold
from plantlake.plans.quality import check_quality
from plantlake.runs import DEFAULT_RUN, Run
from plantlake.schemas import ORDERS, SCRAP, SHEETS, STOPS
from plantlake.sources import folders
from plantlake.sources.extract import Extract
from plantlake.sources.folders import Folder
from plantlake.sources.tables import AppendTable
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming import orders, stops
from plantlake.streaming.sinks import KeyedTable
from plantlake.upkeep import queries
from plantlake.upkeep.compaction import compact
from plantlake.upkeep.expiry import expire_unreferenced_folders
from plantlake.upkeep.retraction import retract
from tests.support import extracts
from tests.support.compare import (
    assert_same_rows,
    run_reference_query,
    to_records,
    values,
)
from tests.support.faults import SimulatedCrash, stop_at
from tests.support.scans import logged_events, get_task_metrics
from tests.support.worked_example import ROWS, make_order_row, make_scrap_row, stop


def list_data_files(folder: Folder) -> set[Path]:
    return {path for path in Path(folder.path).rglob("*.parquet") if path.is_file()}


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward_dir):
    result = to_records(queries.warehouse_compaction(spark, awkward_dir))
    ids_by_table = {
        ("log", "violation_log"): values(
            run_reference_query(awkward_dir, "broken_rules"), "source_row_id"
        )
    }
    for row in run_reference_query(awkward_dir, "row_verdicts"):
        for layer in ("bronze", row["destination"]):
            ids_by_table.setdefault((layer, row["source_table"]), []).append(row["_id"])
    expected = sorted(
        (*table, len(ids), sum(ids)) for table, ids in ids_by_table.items()
    )
    assert values(result, "layer", "table_name", "row_count", "id_sum") == expected
    assert set(values(result, "files_after")) == {1}
    assert min(values(result, "files_before")) >= 4


def test_interrupted_compaction_adds_no_duplicates_and_keeps_runs_isolated(
    spark, warehouse, load
):
    for run_id in ("first", "second"):
        load(SCRAP, [make_scrap_row(" OF1\t", "01-05"), make_scrap_row(None, None, 0)])
        scrap_bronze = {SCRAP: warehouse.bronze(SCRAP).read()}
        check_quality(warehouse, Run(run_id, DEFAULT_RUN.now), bronze=scrap_bronze)
    tables = [
        warehouse.bronze(SCRAP),
        warehouse.quarantine(SCRAP),
        warehouse.violations,
    ]
    rows_before = [to_records(table.read()) for table in tables]

    with stop_at(AppendTable, "rewrite", after=True), pytest.raises(SimulatedCrash):
        compact(warehouse)
    for table, rows in zip(tables, rows_before):
        assert_same_rows(table.read(), rows)
    assert_same_rows(
        Extract(spark, f"{warehouse.root.path}/bronze").bronze(SCRAP), rows_before[0]
    )

    # The test wrote the Bronze files, so compaction reports them instead of deleting them.
    retained_folders = compact(warehouse)
    assert [folder.parent.name for folder in retained_folders] == [
        f"{SCRAP.table}.parquet"
    ] * 2
    assert all(folder.exists() for folder in retained_folders)
    assert len(list_data_files(warehouse.violations.folder)) == 1
    files = list_data_files(warehouse.root)
    compact(warehouse)
    assert list_data_files(warehouse.root) == files

    retry_bronze = {SCRAP: warehouse.bronze(SCRAP).read().filter("_id = 3")}
    check_quality(warehouse, Run("second", DEFAULT_RUN.now), bronze=retry_bronze)
    assert values(warehouse.violations.of_run("first"), "source_row_id") == [1, 2, 2, 2]
    assert values(warehouse.violations.of_run("second"), "source_row_id") == [3]


def test_streams_process_compacted_rows_exactly_once(warehouse, load):
    def load_batches(n_batches: int) -> None:
        for _ in range(n_batches):
            load(STOPS, [stop("OF1", "01-05")])

    def compact_and_get_batch_ranges() -> list[tuple[int, int]]:
        compact(warehouse)
        return [
            (batch.first, batch.last) for batch in warehouse.bronze(STOPS).batches()
        ]

    load_batches(2)
    orders.update_order_losses(warehouse, DEFAULT_RUN)
    load_batches(9)
    assert compact_and_get_batch_ranges() == [(1, 2), (3, 11)]
    load_batches(2)
    with stop_at(KeyedTable, "upsert", after=True), pytest.raises(
        StreamingQueryException
    ):
        orders.update_order_losses(warehouse, DEFAULT_RUN)
    assert compact_and_get_batch_ranges() == [(1, 2), (3, 11), (12, 12), (13, 13)]
    orders.update_order_losses(warehouse, DEFAULT_RUN)
    assert compact_and_get_batch_ranges() == [(1, 13)]

    load_batches(1)
    orders.update_order_losses(warehouse, DEFAULT_RUN)
    stops.update_shift_downtime(warehouse, DEFAULT_RUN)
    assert values(orders.get_order_losses_table(warehouse).read(), "nb_arrets") == [14]
    assert values(stops.get_shift_downtime_table(warehouse).read(), "n_stops") == [14]


def test_other_sessions_read_only_latest_build_from_catalog(spark, warehouse, load):
    catalog_warehouse = Warehouse(spark, warehouse.root.path, catalog_prefix="plant_")
    reader_session = spark.newSession()
    load(STOPS, ROWS[STOPS])
    for code in ("OF1", "OF2"):
        load(
            ORDERS,
            [make_order_row(code, "01-05"), make_order_row(code, "02-05", "02-06")],
        )
        check_quality(catalog_warehouse, DEFAULT_RUN)
        refresh_gold(catalog_warehouse, RefreshMode.FULL)
    assert values(reader_session.table("plant_gold.fact_production"), "code_of") == [
        "OF1",
        "OF2",
    ]

    compact(catalog_warehouse)
    for name, model in PUBLISHED_NAMES.items():
        assert_same_rows(
            reader_session.table(f"plant_{name}"), read_model(catalog_warehouse, model)
        )
    assert (
        spark.read.parquet(f"{warehouse.root.path}/gold/fact_production").count() == 2
    )
    for layer in set(LAYERS.values()):
        spark.sql(f"DROP SCHEMA plant_{layer} CASCADE")
    assert read_model(catalog_warehouse, "fact_production").count() == 2


def test_expiry_removes_only_superseded_folders_owned_by_this_process(spark, warehouse):
    table = warehouse.table("gold", "fact_arrets", partition_by=["month"])

    def make_monthly_df(n: int, *months: int):
        return spark.createDataFrame(
            [(n, month) for month in months], "n int, month int"
        )

    table.replace(make_monthly_df(0, 1))
    (unowned_version,) = (
        table.folder / name for name in table.folder.glob("version=*")
    )
    folders._owned_paths.remove(unowned_version.path)
    table.replace(make_monthly_df(1, 1, 2))
    table.replace_partitions(make_monthly_df(2, 2))
    table.replace_partitions(make_monthly_df(3, 2))
    unrelated_folder = (table.folder / "_notes").create()

    assert [folder.path for folder in expire_unreferenced_folders(warehouse)] == [
        unowned_version.path
    ]
    assert values(table.read(), "n") == [1, 3]
    assert values(spark.read.parquet(table.folder.path), "n") == [0, 1, 3]
    assert unrelated_folder.exists()


def test_new_streaming_table_excludes_retracted_history(spark, tmp_path):
    rows = [
        stop("OF1", "01-05") | {"_source_file": name}
        for name in ("good.xlsx", "wrong.xlsx")
    ]
    history = extracts.write(tmp_path / "history", {STOPS: rows})
    warehouse = Warehouse(spark, tmp_path / "warehouse", history)
    orders.update_order_losses(warehouse, DEFAULT_RUN)
    retract(warehouse, spark.sql("VALUES ('wrong.xlsx')"))
    orders.update_order_losses(warehouse, DEFAULT_RUN)
    stops.update_shift_downtime(warehouse, DEFAULT_RUN)
    assert values(orders.get_order_losses_table(warehouse).read(), "nb_arrets") == [2]
    assert values(stops.get_shift_downtime_table(warehouse).read(), "n_stops") == [1]
    assert len(extracts.read(history)[STOPS]) == 2


def sum_shuffle_writes(events: list[dict], unit: str) -> int:
    write_metrics = (task["Shuffle Write Metrics"] for task in get_task_metrics(events))
    return sum(metrics[f"Shuffle {unit} Written"] for metrics in write_metrics)


def test_compaction_shuffles_no_rows_and_respects_target_size(
    spark, warehouse, load, tmp_path
):
    for _ in range(12):
        load(STOPS, [stop(f"OF{n}", "01-05") for n in range(100)])
    table = warehouse.bronze(STOPS)
    rows_before = to_records(table.read())
    with logged_events(spark, tmp_path / "events") as events:
        compact(warehouse, target_file_bytes=table.folder.n_bytes() // 4 + 1)
    assert_same_rows(table.read(), rows_before)
    # Counting the rows still shuffles one partial count per task.
    assert sum_shuffle_writes(events, "Records") < 20
    (compacted_batch,) = table.batches()
    assert 2 <= len(list_data_files(compacted_batch.folder)) <= 6


def test_tables_default_to_zstd_unless_session_sets_codec(spark, warehouse):
    append_table = AppendTable(warehouse.root / "appended", "id bigint")
    append_table.append(spark.range(3))
    append_table.rewrite(append_table.batches(), spark.range(2))
    warehouse.table("gold", "replaced").replace(spark.range(3))
    assert {path.suffixes[-2] for path in list_data_files(warehouse.root)} == {".zstd"}

    session = spark.newSession()
    table = warehouse.table("gold", "chosen")
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    table.replace(session.range(3))
    assert {path.suffixes[-2] for path in list_data_files(table.folder)} == {".snappy"}


def test_uniqueness_check_is_exact_and_shuffles_fewer_bytes_than_raw_keys(
    spark, tmp_path
):
    duplicate_keys = ["0a", "0A", "a", "", " ", "é", "\n"]
    edge_cases_df = spark.createDataFrame(
        [(key,) for key in [*duplicate_keys, None] * 2 + ["61"]], "key string"
    )
    keys_df = (
        spark.range(50_000).selectExpr("md5(string(id)) AS key").union(edge_cases_df)
    )
    check = constraints.Check("fact", "key", constraints.UNIQUE)
    with logged_events(spark, tmp_path / "events") as events:
        duplicates = to_records(
            constraints.find_duplicate_values({"fact": keys_df}, [check])
        )
    actual = values(duplicates, "model", "column_name", "unique_field", "n_records")
    assert sorted(actual) == [("fact", "key", key, 2) for key in sorted(duplicate_keys)]
    assert sum_shuffle_writes(events, "Bytes") < 50_000 * 32
