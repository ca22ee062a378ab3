"""Check the physical plan properties that determine job performance at scale."""

import re

import pytest

from plantlake.ingestion.queries import workbook_cells
from plantlake.models.star import build_star_schema
from plantlake.operators.merges import filter_new_rows, since_high_water_mark
from plantlake.quality import verdicts
from plantlake.quality.rules import build_standard_rules
from plantlake.reports.queries import scrap_top_reasons
from plantlake.runs import DEFAULT_RUN
from plantlake.schemas import READINGS
from plantlake.session import materialize
from plantlake.sources.extract import Extract
from tests.support.compare import assert_same_rows
from tests.support.scans import logged_events, get_plan_text

FEATURE_INPUTS = ("fact_production", "dim_machine", "dim_produit")


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_all_rules_share_one_scan_and_need_no_shuffle(spark, sample_dir, plan):
    readings_df = Extract(spark, sample_dir).bronze(READINGS)
    rules = build_standard_rules(DEFAULT_RUN.now)[READINGS]
    results = [
        verdicts.select_valid_rows(readings_df, rules, DEFAULT_RUN),
        verdicts.select_quarantined_rows(readings_df, rules, DEFAULT_RUN),
        verdicts.violations(readings_df, READINGS.table, rules, DEFAULT_RUN),
    ]
    for plan_text in map(plan, results):
        assert plan_text.count("FileScan") == 1
        assert not re.search("Exchange|Python|lambdafunction", plan_text)


def test_largest_fact_avoids_joins_and_prunes_columns(spark, sample_dir, plan):
    plan_text = plan(build_star_schema(spark, sample_dir).fact_arrets, "formatted")
    assert not re.search("Exchange|Join|produit|_source_file", plan_text)


def test_high_water_mark_filter_is_pushed_down(spark, sample_dir, plan):
    fact_df = build_star_schema(spark, sample_dir).fact_arrets
    plan_text = plan(
        fact_df.filter(since_high_water_mark(fact_df, "date_debut")), "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date_debut", plan_text)


def test_joining_orders_to_readings_adds_no_shuffle(spark, sample_dir, plan, at_scale):
    assert (
        plan(build_star_schema(spark, sample_dir).int_production_cadence).count(
            "Exchange"
        )
        == 2
    )


def test_broadcast_is_forced_only_for_bounded_hot_key_list(
    spark, sample_dir, plan, at_scale
):
    plan_text = plan(build_star_schema(spark, sample_dir).production_features)
    assert not re.search("Cartesian|NestedLoop|Window", plan_text)
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan_text)
    assert set(broadcast_inputs) == {"TakeOrderedAndProject"}


def test_feature_plans_limit_shuffles_and_salt_hot_keys(
    spark, sample_dir, plan, at_scale
):
    from_bronze_df = build_star_schema(spark, sample_dir).features_of_orders
    from_materialized_df = build_star_schema(
        spark, sample_dir, compute_once=FEATURE_INPUTS
    ).production_features
    assert_same_rows(from_bronze_df, from_materialized_df)
    for features_df, max_shuffles in ((from_bronze_df, 11), (from_materialized_df, 7)):
        features_df.collect()
        final_plan = plan(features_df).partition("\n+- == Initial Plan ==")[0]
        shuffles = set(
            re.findall(
                r" Exchange hashpartitioning\((.*), ENSURE.*id=(\d+)", final_plan
            )
        )
        assert len({plan_id for _, plan_id in shuffles}) <= max_shuffles
        for key in ("machine", "produit"):
            assert any(keys.startswith(key) and "_salt" in keys for keys, _ in shuffles)


def test_top_reasons_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(scrap_top_reasons(spark, sample_dir))
    )


def test_workbooks_are_decoded_once_and_cleaned_once(spark, sample_dir, plan):
    plan_text = plan(workbook_cells(spark, sample_dir))
    assert plan_text.count("MapInArrow") == 1
    assert plan_text.count("-1.#QNAN") == 1


@pytest.mark.parametrize("n_missing", [0, 250_000])
def test_large_key_sets_are_not_broadcast_regardless_of_compression(
    spark, tmp_path, n_missing
):
    source_df = materialize(spark.range(300_000))
    target_df = materialize(source_df.filter(f"id >= {n_missing}"))
    with logged_events(spark, tmp_path / "events") as events:
        assert filter_new_rows(source_df, target_df, "id").count() == n_missing
    assert "BroadcastExchange" not in get_plan_text(events)
