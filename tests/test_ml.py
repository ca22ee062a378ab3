"""ML model tests: holdout accuracy, label leakage, determinism and edge-case inputs."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from plantlake.catalog import QUERIES
from plantlake.ml import queries
from plantlake.ml.machines import MEANS, cluster_machines
from plantlake.runs import DEFAULT_CUTOFF
from plantlake.schemas import ORDERS, READINGS, SCRAP, STOPS
from tests.support import extracts
from tests.support.compare import (
    assert_same_rows,
    run_reference_query,
    to_records,
    values,
)
from tests.support.running import run_queries
from tests.support.worked_example import make_order_row, make_reading_row, stop


def to_pandas(rows) -> pd.DataFrame:
    return pd.DataFrame(to_records(rows))


def read_shuffled_extracts(data_dir: str) -> dict:
    rng = random.Random(1)
    return {
        sheet: rng.sample(rows, len(rows))
        for sheet, rows in extracts.read(data_dir).items()
    }


@pytest.fixture(scope="module")
def split(sample_dir):
    """Return a function that filters orders and splits them into train and test sets by date."""
    features = to_pandas(
        run_reference_query(sample_dir, "production_features")
    ).drop_duplicates("code_of")
    features = features.astype({"taux_rebut_pct": float})

    def split_orders(condition: str) -> tuple[pd.DataFrame, pd.DataFrame]:
        eligible = features.query(condition)
        is_train = eligible.date_debut < DEFAULT_CUTOFF
        return eligible[is_train], eligible[~is_train]

    return split_orders


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    names = [
        name for name, query in QUERIES.items() if query.__module__ == queries.__name__
    ]
    return run_queries(spark, sample_dir, names)


@pytest.fixture(scope="module")
def scorecard(learned):
    return {row["model"]: row for row in learned["model_scorecard"].result()}


@pytest.fixture(scope="module")
def scrap_rates(learned):
    return learned["scrap_rate_regression"].result()


def test_stop_type_model_is_accurate_without_label_leakage(
    spark, sample_dir, learned, scorecard, tmp_path
):
    result = to_pandas(learned["stop_type_suggestion"].result())
    test = result[result.subset == "test"]
    accuracy = (test.suggested_type == test.actual_type).mean()
    assert accuracy >= 0.8
    assert scorecard["stop_type"]["value"] == pytest.approx(accuracy)

    stops = read_shuffled_extracts(sample_dir)[STOPS]
    test_ids = set(test.source_id)
    unlabeled_ids = {
        row["_id"] for row in stops if not (row["type_arret"] or "").strip(" ")
    }
    assert set(result.source_id[result.subset == "missing"]) == unlabeled_ids
    for row in (row for row in stops if row["_id"] in test_ids):
        row |= {"type_arret": "Hidden", "motif": f"  {row['motif']} "}
    rerun_df = queries.stop_type_suggestion(
        spark, extracts.write(tmp_path, {STOPS: stops})
    )
    suggestions = result.drop(columns="actual_type").to_dict("records")
    assert_same_rows(rerun_df.drop("actual_type"), suggestions)


def test_predictions_ignore_row_order_and_test_labels(
    spark, sample_dir, scrap_rates, tmp_path
):
    rows = read_shuffled_extracts(sample_dir)
    test_codes = set(values(scrap_rates, "code_of"))
    rows[SCRAP] = []
    for row in rows[ORDERS]:
        is_valid = (row["qte_rebut"] or 0) <= (row["qte_produite"] or 0)
        if (
            (row["code_of"] or "").strip(" ") in test_codes
            and row["qte_rebut"]
            and is_valid
        ):
            row["qte_rebut"] = 0
    rerun_df = queries.scrap_rate_regression(spark, extracts.write(tmp_path, rows))
    assert set(values(rerun_df, "taux_rebut_pct")) == {0}
    prediction_columns = ("code_of", "predicted_pct")
    assert values(rerun_df, *prediction_columns) == values(
        scrap_rates, *prediction_columns
    )


def test_planning_models_ignore_test_order_outcomes(
    spark, sample_dir, learned, tmp_path
):
    risks = learned["high_scrap_classifier"].result()
    durations = learned["order_duration_regression"].result()
    rows = read_shuffled_extracts(sample_dir)
    test_codes = set(values(risks + durations, "code_of"))
    for row in rows[ORDERS]:
        if (row["code_of"] or "").strip(" ") in test_codes:
            if row["qte_rebut"] and row["qte_rebut"] <= (row["qte_produite"] or 0):
                row["qte_rebut"] = 0
            if (
                row["date_debut"]
                and row["date_fin"]
                and row["date_debut"] < row["date_fin"]
            ):
                row["date_fin"] += timedelta(hours=1)
    changed_dir = extracts.write(tmp_path, rows | {SCRAP: [], READINGS: []})
    for query, baseline, prediction_column in (
        (queries.high_scrap_classifier, risks, "risk"),
        (queries.order_duration_regression, durations, "predicted_min"),
    ):
        rerun = to_records(query(spark, changed_dir))
        assert values(rerun, *rerun[0]) != values(baseline, *rerun[0])
        assert values(rerun, "code_of", prediction_column) == values(
            baseline, "code_of", prediction_column
        )


def test_predictions_stay_in_range_for_edge_case_and_small_inputs(
    spark, awkward_dir, tmp_path
):
    ranges = {
        "scrap_rate_regression": ("predicted_pct", 0, 100),
        "high_scrap_classifier": ("risk", 0, 1),
        "order_duration_regression": ("predicted_min", 1e-9, 1e18),
        "stop_type_suggestion": ("confidence", 0, 1),
        "order_anomaly_scores": ("anomaly_score", 0, 1e18),
    }
    unseen_order = make_order_row(
        "OF2", "05-05", "05-06", (999_999_999, 1, -7), "Never seen", "M7"
    )
    small_extract = {
        ORDERS: [make_order_row("OF1", "01-05", "01-06"), unseen_order],
        STOPS: [
            stop("OF1", "01-05"),
            stop(None, "05-05", None, None, None, None, None),
        ],
    }
    for data_dir in (awkward_dir, extracts.write(tmp_path, small_extract)):
        results = run_queries(spark, data_dir, ranges)
        for name, (column, lower_bound, upper_bound) in ranges.items():
            predictions = values(results[name].result(), column)
            assert predictions, name
            assert all(
                lower_bound <= prediction <= upper_bound for prediction in predictions
            ), name


def test_machine_clusters_are_compact_and_deterministic(
    spark, sample_dir, learned, tmp_path
):
    clustered = learned["machine_loss_clusters"].result()
    result = to_pandas(clustered).set_index("machine").sort_index()
    factors = [name.replace("_mean", "_pct") for name in MEANS]
    rated = to_pandas(run_reference_query(sample_dir, "int_production_cadence")).dropna(
        subset=factors
    )
    eligible = rated.groupby("machine").filter(lambda orders: len(orders) >= 10)
    means = (
        eligible.astype(dict.fromkeys(factors, float))
        .groupby("machine")[factors]
        .mean()
        .values
    )
    assert np.allclose(result[list(MEANS)], means)

    points = (means - means.mean(0)) / means.std(0)
    labels = result.cluster_id.values
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.5 * (points**2).sum()
    )
    shuffled_dir = extracts.write(tmp_path, read_shuffled_extracts(sample_dir))
    assert_same_rows(queries.machine_loss_clusters(spark, shuffled_dir), clustered)


def test_clustering_runs_until_convergence(spark):
    # Uniformly spaced data has no natural clusters, so the centroids converge slowly.
    uniform_df = spark.range(2_000).selectExpr(
        "id AS machine", *(f"double(id) AS {m}" for m in MEANS)
    )
    result = to_pandas(cluster_machines(uniform_df, groups=8))
    centroids = result.groupby("cluster_id").machine.mean().values
    nearest = np.abs(result.machine.values[:, None] - centroids).argmin(1)
    assert (nearest == result.cluster_id.values).mean() > 0.995


@pytest.mark.parametrize("difference", [0, 1])
def test_fewer_distinct_machines_than_clusters(spark, tmp_path, difference):
    rows = {
        ORDERS: [
            make_order_row(f"OF{n}", "01-05", machine=f"M{n // 10}") for n in range(29)
        ],
        READINGS: [
            make_reading_row(f"OF{n}", 80, 90 + n // 10 * difference, 90, 99)
            for n in range(29)
        ],
    }
    result = queries.machine_loss_clusters(spark, extracts.write(tmp_path, rows))
    assert values(result, "machine", "cluster_id") == [("M0", 0), ("M1", difference)]


def test_injected_anomalies_rank_first_with_expected_top_feature(spark, tmp_path):
    rng = random.Random(5)

    def make_random_order(code, product, minutes_per_piece, scrap_rate):
        pieces = rng.randrange(1000, 3000)
        scrapped = round(pieces * scrap_rate * rng.uniform(0.8, 1.2))
        row = make_order_row(
            code,
            "01-05",
            None,
            (pieces + rng.randrange(200), pieces, scrapped),
            product,
        )
        minutes = pieces * minutes_per_piece * rng.uniform(0.9, 1.1)
        return row | {"date_fin": row["date_debut"] + timedelta(minutes=minutes)}

    rows = [make_random_order(f"A{n}", "[A] - Quick", 0.1, 0.01) for n in range(150)]
    rows += [make_random_order(f"B{n}", "[B] - Delicate", 1, 0.1) for n in range(150)]
    # Both outlier values would be normal for product B.
    rows += [
        make_random_order("slow", "[A] - Quick", 1, 0.01),
        make_random_order("wasteful", "[A] - Quick", 0.1, 0.1),
    ]
    result = queries.order_anomaly_scores(
        spark, extracts.write(tmp_path / "two", {ORDERS: rows})
    )
    assert values(result, "anomaly_rank") == list(range(1, 303))
    assert values(result.where("anomaly_rank <= 2"), "code_of", "top_trait") == [
        ("slow", "minutes_per_piece"),
        ("wasteful", "scrap_rate"),
    ]

    def make_order_with(code, **overrides):
        return make_random_order(code, "[A] - Quick", 0.1, 0.01) | overrides

    start = rows[0]["date_debut"]
    rows[300:] = [
        make_order_with(
            "nothing",
            qte_produite=0,
            qte_rebut=0,
            date_fin=start + timedelta(minutes=5000),
        ),
        make_order_with("no time", date_fin=start),
        make_order_with("no limit", qte_prevue=999_999_999),
    ]
    result = queries.order_anomaly_scores(
        spark, extracts.write(tmp_path / "zeros", {ORDERS: rows})
    )
    ranks = dict(values(result, "code_of", "anomaly_rank"))
    assert {ranks["nothing"], ranks["no time"]} == {1, 2}
    assert ranks["no limit"] > 30
