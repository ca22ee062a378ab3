from decimal import Decimal

import pytest
from plantlake.models.features import LOSS_COLUMNS
from plantlake.plans import daily
from plantlake.plans.gold import (
    ConstraintError,
    RefreshMode,
    read_model,
    refresh_gold,
    store_model,
)
from plantlake.plans.quality import check_quality
from plantlake.runs import DEFAULT_RUN, Run
from plantlake.schemas import ORDERS, READINGS, STOPS
from plantlake.sources.folders import Folder
from plantlake.sources.warehouse import Warehouse
from tests.support.compare import values
from tests.support.extracts import at
from tests.support.faults import SimulatedCrash, stop_at
from tests.support.workbooks import build_export
from tests.support.worked_example import ROWS, make_order_row, make_reading_row


def test_worked_example_from_bronze_to_features(spark, warehouse, load):
    for sheet, rows in ROWS.items():
        load(sheet, rows)
    check_quality(warehouse, DEFAULT_RUN)
    with stop_at(Folder, "move_to", call=8), pytest.raises(SimulatedCrash):
        refresh_gold(warehouse, RefreshMode.FULL)
    assert values(refresh_gold(warehouse, RefreshMode.FULL), "failures") == [0] * 18

    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root.path)

    def read_published(model, *columns):
        rows = values(read_model(reopened_warehouse, model), *columns)
        assert rows == values(spark.table(model), *columns)
        return rows

    assert read_published("stg_realisations", "source_id") == [2, 3]
    assert read_published("stg_arrets", "source_id") == [1, 2]
    workshops = dict(read_published("dim_machine", "machine", "atelier"))
    assert workshops == {"M1": "A1", "M2": "A1", "M9": None}
    assert read_published("dim_produit", "code", "libelle") == [("P1", "Gel")]
    assert read_published("dim_motif_arret", "est_planifie") == [True, True]
    day_keys = [*range(20251229, 20251232), *range(20260101, 20260114)]
    assert read_published("dim_temps", "temps_key") == day_keys
    assert read_published("fact_rebuts", "code_of", "temps_key") == [
        ("OF1", 20260105),
        ("OF9", None),
    ]
    feature_columns = (
        "code_of",
        "produit",
        "duree_of_min",
        "trs_pct",
        *LOSS_COLUMNS,
        "taux_rebut_pct",
    )
    assert read_published("production_features", *feature_columns) == [
        ("OF1", "Gel", 240, 70, 2, 121, 1, 1, 4, Decimal("3.33")),
        ("OF2", None, None, None, 0, 0, 0, 0, 0, None),
    ]


def test_duplicate_product_key_can_abort_refresh_before_fact_tables(warehouse, load):
    load(
        ORDERS,
        [
            make_order_row("OF1", "01-05"),
            make_order_row("OF2", "01-06", product="[P1] - New gel"),
        ],
    )
    check_quality(warehouse, DEFAULT_RUN)
    with pytest.raises(ConstraintError, match="dim_produit.produit_key"):
        refresh_gold(warehouse, stop_on_failed_check=True)
    with pytest.raises(FileNotFoundError):
        read_model(warehouse, "fact_production")

    failed_df = refresh_gold(warehouse).filter("should_error")
    assert values(failed_df, "model", "failures") == [
        ("dim_produit", 1),
        ("fact_production", 2),
    ]
    assert read_model(warehouse, "production_features").count() == 8


def test_latest_validated_reading_takes_precedence_over_higher_id(warehouse, load):
    load(ORDERS, [make_order_row("OF1", "01-05")])
    load(READINGS, [make_reading_row("OF1", 81), make_reading_row("OF1", 82)])
    second_reading_df = warehouse.bronze(READINGS).read().filter("_id = 2")
    check_quality(warehouse, DEFAULT_RUN, bronze={READINGS: second_reading_df})
    check_quality(warehouse, Run("later", at("06-02")))
    refresh_gold(warehouse)
    assert values(read_model(warehouse, "fact_production"), "trs_pct") == [81]


def test_incremental_merge_uses_high_water_mark(spark, warehouse):
    def merge_batch(load_no, mode=RefreshMode.INCREMENTAL, **start_dates):
        rows = [
            (key, start and at(start), load_no) for key, start in start_dates.items()
        ]
        schema = "production_key string, date_debut timestamp_ntz, load_no int"
        batch_df = spark.createDataFrame(rows, schema)
        stored_df = store_model(warehouse, "fact_production", batch_df, mode)
        return dict(values(stored_df, "production_key", "load_no"))

    def list_files():
        return set(read_model(warehouse, "fact_production").inputFiles())

    first_result = merge_batch(
        1, old="01-10", moved="02-10", mark="03-10", undated=None
    )
    assert first_result == {"old": 1, "moved": 1, "mark": 1, "undated": 1}
    initial_files = list_files()

    second_batch = {
        "old": "01-10",
        "moved": "04-01",
        "mark": "03-10",
        "late": "03-09",
        "blank": None,
    }
    with stop_at(Folder, "move_to"), pytest.raises(SimulatedCrash):
        merge_batch(2, **second_batch)
    assert list_files() == initial_files
    for _ in range(2):
        assert merge_batch(2, **second_batch) == {
            "old": 1,
            "moved": 2,
            "mark": 2,
            "undated": 1,
        }
    assert {file.split("/")[-2] for file in list_files() & initial_files} == {
        "month=202601",
        "month=0",
    }
    assert merge_batch(3, RefreshMode.FULL, **second_batch) == dict.fromkeys(
        second_batch, 3
    )


def test_daily_pipeline_resumes_after_crash_between_stages(warehouse, tmp_path):
    headers = ["Code OF", "Produit", "Atelier", "Machine", "Date Début"]
    cells = ["OF1", "[P1] - Gel", "A1", "M1", "5/1/2026 8:00"]
    stops = [[*headers, "Type", "Motif"], [*cells, "Panne", "Bourrage"]]
    (tmp_path / "export.xlsx").write_bytes(
        build_export({ORDERS: [headers, cells], STOPS: stops})
    )
    with stop_at(daily, "refresh_gold"), pytest.raises(SimulatedCrash):
        daily.run_daily(tmp_path, warehouse, DEFAULT_RUN)

    reports = daily.run_daily(tmp_path, warehouse, DEFAULT_RUN)
    assert reports.ingestion.isEmpty()
    assert values(reports.quality, "rows_valid") == [1, 1, 2]
    assert reports.constraints.count() == 18
    features_df = read_model(warehouse, "production_features")
    assert values(features_df, "code_of", "nb_arrets") == [("OF1", 1)]
