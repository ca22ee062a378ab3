"""Check that approximate results match exact results within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from plantlake.audits.queries import approx_bronze_profile
from plantlake.reports import queries
from plantlake.schemas import SHEETS
from tests.support.compare import run_reference_query, to_records, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stops(data_dir):
    return run_reference_query(data_dir, "stg_arrets")


def approx_cardinality(distinct_values: set):
    return pytest.approx(len(distinct_values), rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, stops):
    groups = defaultdict(list)
    for stop in (stop for stop in stops if stop["duree_min"] is not None):
        month = stop["date_debut"].date().replace(day=1)
        groups[stop["type_arret"], month].append(stop["duree_min"])
    result = to_records(queries.approx_stop_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        minutes = groups[row["type_arret"], row["month_start"]]
        assert (row["n_stops"], row["max_min"]) == (len(minutes), max(minutes))
        for quantile, column in ((0.5, "p50_min"), (0.9, "p90_min"), (0.99, "p99_min")):
            assert row[column] in minutes
            assert (
                sum(m <= row[column] for m in minutes)
                >= (quantile - 0.005) * len(minutes) - 1
            )
            assert (
                sum(m < row[column] for m in minutes)
                <= (quantile + 0.005) * len(minutes) + 1
            )


def test_distinct_counts_per_period(spark, data_dir, stops):
    first_day = min(stop["date_debut"] for stop in stops).date()
    periods = defaultdict(list)
    for stop in stops:
        day = stop["date_debut"].date()
        starts = [day, day - timedelta(day.weekday()), day.replace(day=1), first_day]
        for period in zip(("day", "week", "month", "all"), starts):
            periods[period].append(stop)
    result = to_records(queries.approx_active_orders(spark, data_dir))
    assert len(result) == len(periods)
    for row in result:
        period_stops = periods[row["grain"], row["period_start"]]
        assert row["n_stops"] == len(period_stops)
        assert row["n_orders"] == approx_cardinality(
            {stop["code_of"] for stop in period_stops}
        )
        assert row["n_machines"] == approx_cardinality(
            {stop["machine"] for stop in period_stops if stop["machine"]}
        )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(
    spark, data_dir, stops
):
    columns = ("code_of", "machine", "motif")
    exact_counts = Counter(
        (column, stop[column]) for stop in stops for column in columns if stop[column]
    )
    result = to_records(queries.approx_heavy_stop_keys(spark, data_dir))
    estimates = {
        (row["column_name"], row["key_value"]): row["n_estimate"] for row in result
    }
    assert {row["n_total"] for row in result} == {len(stops)}
    assert {key for key, n in exact_counts.items() if n >= 0.01 * len(stops)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * len(stops)
        assert abs(estimate - exact_counts[key]) <= 0.005 * len(stops)


def test_column_profile(spark, data_dir):
    result = to_records(approx_bronze_profile(spark, data_dir))
    profile = {(row.pop("source_table"), row.pop("column_name")): row for row in result}
    assert len(result) == len(profile) == 60
    for sheet in SHEETS:
        rows = run_sql(data_dir, f"SELECT * FROM {sheet.table}")
        for column in sheet.columns:
            cells = [row[column] for row in rows]
            texts = [cell for cell in cells if isinstance(cell, str)]
            assert profile[sheet.table, column] == {
                "n_rows": len(cells),
                "n_null": cells.count(None),
                "n_blank": sum(text.strip(" ") == "" for text in texts),
                "n_padded": sum(text.strip(" ") not in ("", text) for text in texts),
                "n_distinct": approx_cardinality(set(cells) - {None}),
            }
