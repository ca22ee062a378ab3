"""Tests for reports and audits using small synthetic datasets and hand-calculated results.

Each case covers a tie, a null and a boundary value, and is independent of the SQL definitions.
"""

import pytest

from plantlake.catalog import QUERIES
from plantlake.schemas import CHANGEOVERS, ORDERS, PROGRESS, READINGS, SCRAP, STOPS
from tests.support import extracts
from tests.support.compare import assert_same_rows
from tests.support.extracts import at
from tests.support.worked_example import (
    ROWS,
    make_order_row,
    make_reading_row,
    make_scrap_row,
    stop,
)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        query: str, bronze: dict, columns: str, expected: list[tuple]
    ) -> None:
        result = QUERIES[query](spark, extracts.write(tmp_path, bronze)).select(
            columns.split()
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes)
        rows = [dict(zip(result.columns, row, strict=True)) for row in expected]
        assert_same_rows(result, extracts.table(schema, rows))

    return assert_query_result


def parse_date(text: str):
    return at(text).date()


def report(code, time, *quantities) -> dict:
    columns = ("qte_produite", "qte_rebut", "cumul_prod", "cumul_rebut")
    return {
        "code_of": code,
        "date_rapport": time and at(time),
        **dict(zip(columns, quantities)),
    }


def test_weekly_oee(expect):
    orders = [
        make_order_row("A", "01-04 23:59", figures=(100, 100, 0)),
        make_order_row("B", "01-05 00:00", figures=(100, 100, 0)),
        make_order_row("C", "01-05 00:00", figures=(100, 300, 0)),
        make_order_row("D", "01-06", figures=(100, None, 0)),
        make_order_row("unrated", "01-07"),
    ]
    readings = [
        make_reading_row("A", 80),
        make_reading_row("B", 60, 70, None, 90),
        make_reading_row("C", 100, 90, 80, 100),
        make_reading_row("D", 50),
    ]
    expect(
        "oee_machine_week",
        {ORDERS: orders, READINGS: readings},
        "semaine n_orders n_rated n_below_target trs_mean performance_mean qualite_mean "
        "trs_weighted",
        [(1, 1, 1, 0, 80, None, None, 80), (2, 4, 3, 2, 70, 80, 95, 90)],
    )


def test_rolling_oee(expect):
    oee_samples = [
        ("01-01", 60),
        ("01-01", 90),
        ("01-07", 30),
        ("01-08", 50),
        ("01-09", None),
    ]
    bronze = {
        ORDERS: [
            make_order_row(f"OF{n}", start) for n, (start, _) in enumerate(oee_samples)
        ],
        READINGS: [
            make_reading_row(f"OF{n}", oee) for n, (_, oee) in enumerate(oee_samples)
        ],
    }
    expected = [
        (parse_date("01-01"), 2, 75, 2, 75),
        *((parse_date(f"01-0{n}"), 0, None, 2, 75) for n in range(2, 7)),
        (parse_date("01-07"), 1, 30, 3, 60),
        (parse_date("01-08"), 1, 50, 2, 40),
    ]
    expect(
        "oee_rolling_week", bronze, "jour n_orders trs_day n_orders_7d trs_7d", expected
    )


def test_downtime_pareto(expect):
    reasons = [("b", 30), ("a", 15), ("a", 15), ("d", None)]
    stops = [
        *(
            stop("A", "01-05", minutes=minutes, reason=reason)
            for reason, minutes in reasons
        ),
        stop("A", "01-05", minutes=40, kind="Planifié", reason="c"),
        stop("A", "01-05", minutes=0, reason="a", machine="M9"),
    ]
    expect(
        "downtime_pareto",
        {ORDERS: [make_order_row("A", "01-05")], STOPS: stops},
        "atelier motif est_planifie n_stops total_min reason_rank share_pct cumulative_pct",
        [
            ("A1", "c", True, 1, 40, 1, 40, 40),
            ("A1", "a", False, 2, 30, 2, 30, 70),
            ("A1", "b", False, 1, 30, 3, 30, 100),
            ("A1", "d", False, 1, 0, 4, 0, 100),
            ("NON_RENSEIGNE", "a", False, 1, 0, 1, None, None),
        ],
    )


def test_machine_reliability(expect):
    intervals = [
        "08:00 08:30",
        "08:00 08:30",
        "08:30 09:00",
        "10:00 10:00",
        "12:00 12:30",
    ]
    stops = [
        *(
            stop("A", *(f"01-05 {time}" for time in interval.split()))
            for interval in intervals
        ),
        stop("A", "01-05 13:00", None),
        stop("A", "01-05 14:00", "01-05 15:00", kind="Planifié"),
        stop("A", "01-05 08:00", "01-05 08:10", machine="M2"),
    ]
    expect(
        "machine_reliability",
        {STOPS: stops},
        "machine n_failures down_min longest_min mttr_min mtbf_min",
        [("M1", 3, 90, 60, 30, 90), ("M2", 1, 10, 10, 10, None)],
    )


def test_daily_downtime(expect):
    stops = [
        *[stop("A", "01-05 23:00", "01-06 01:00")] * 2,
        stop("A", "01-06 00:30", "01-06 02:00", kind="Planifié"),
        stop("A", "01-07 23:00", "01-08 00:00", kind="Planifié"),
        stop("A", "01-09 08:00", "01-09 08:00"),
        stop("A", "01-10 08:00", None),
    ]
    expected = [
        (parse_date("01-05"), 60, 60),
        (parse_date("01-06"), 120, 60),
        (parse_date("01-07"), 60, 0),
    ]
    expect(
        "machine_daily_downtime",
        {STOPS: stops},
        "jour down_min unplanned_min",
        expected,
    )


def test_plan_attainment(expect):
    orders = [
        make_order_row("A", "01-31 23:59", "02-01", (100, 100, 15)),
        make_order_row("B", "01-05", "01-06", (100, 50, None), machine="M2"),
        make_order_row("C", "02-01 00:00", "02-02", (200, 0, 0)),
        make_order_row("open", "01-05"),
        make_order_row("no plan", "01-05", "01-06", (0, 10, 0)),
    ]
    january = (2, 1, 200, 150, 75, 10)
    february = (1, 0, 200, 0, 0, None)
    expect(
        "plan_attainment_rollup",
        {ORDERS: orders},
        "grain month_start atelier machine n_orders n_met planned produced attainment_pct "
        "scrap_pct",
        [
            ("machine", parse_date("01-01"), "A1", "M1", 1, 1, 100, 100, 100, 15),
            ("machine", parse_date("01-01"), "A1", "M2", 1, 0, 100, 50, 50, 0),
            ("machine", parse_date("02-01"), "A1", "M1", *february),
            ("atelier", parse_date("01-01"), "A1", None, *january),
            ("atelier", parse_date("02-01"), "A1", None, *february),
            ("month", parse_date("01-01"), None, None, *january),
            ("month", parse_date("02-01"), None, None, *february),
            ("total", None, None, None, 3, 1, 400, 150, 37.5, 10),
        ],
    )


def test_machine_day_scorecard(expect):
    bronze = {
        ORDERS: [
            make_order_row("A", "01-05"),
            make_order_row("B", "01-05", figures=(100, None, 0)),
        ],
        STOPS: [
            *(
                stop("A", "01-05 23:59", minutes=minutes)
                for minutes in (60, 61, 61, None)
            ),
            stop("A", "01-05", machine="M9"),
        ],
        SCRAP: [
            *[make_scrap_row("A", "01-06", 4)] * 2,
            make_scrap_row("unknown", "01-06"),
            make_scrap_row("A", None),
        ],
    }
    expect(
        "machine_day_scorecard",
        bronze,
        "machine jour atelier n_orders produced n_stops n_long_stops stop_min scrap_qty",
        [
            ("M1", parse_date("01-05"), "A1", 2, 90, 4, 2, 182, 0),
            ("M1", parse_date("01-06"), "A1", 0, 0, 0, 0, 0, 8),
            ("M9", parse_date("01-05"), None, 0, 0, 1, 0, 5, 0),
        ],
    )


def test_changeover_matrix(expect):
    products = {"A": "[P1] - Gel", "B": "[P2] - Crème", "C": "Savon"}
    changeovers = [("A", " B", minutes) for minutes in (10, 10, 30, 480, None, 481)]
    changeovers += [("B", "A", None), ("A", "A", -5), ("A", "C", 7)]
    bronze = {
        ORDERS: [
            make_order_row(code, "01-05", product=product)
            for code, product in products.items()
        ],
        CHANGEOVERS: [
            {
                "machine": "M1",
                "of_precedent": prev_code,
                "of_suivant": next_code,
                "duree_min": minutes,
            }
            for prev_code, next_code, minutes in changeovers
        ],
    }
    expect(
        "changeover_matrix",
        bronze,
        "from_code to_code n_changeovers total_min median_min max_min",
        [
            ("P1", "P2", 5, 530, 20, 480),
            ("P2", "P1", 1, None, None, None),
            ("P1", "P1", 1, -5, -5, -5),
        ],
    )


def test_product_label_history(expect):
    orders = [
        make_order_row("A", "01-05"),
        make_order_row("B", "01-06"),
        make_order_row("D", "01-07"),
        make_order_row("C", "01-07", product="[P1] - Gelée"),
        make_order_row("E", "01-08", product="Savon"),
    ]
    expect(
        "product_label_history",
        {ORDERS: orders},
        "version_no produit valid_from valid_to n_orders is_current",
        [
            (1, "[P1] - Gel", at("01-05"), at("01-07"), 2, False),
            (2, "[P1] - Gelée", at("01-07"), at("01-07"), 1, False),
            (3, "[P1] - Gel", at("01-07"), None, 1, True),
        ],
    )


def test_progress_audit(expect):
    reports = [
        report("A", "01-05 08:00", 10, 1, 10, 1),
        report(" A", "01-05 08:00", 10, 1, 10, 1),
        report("A", "01-05 09:00", 5, None, 4, 1),
        report("A", "01-05 09:00", 5, 0, None, None),
        report("A", "01-05 10:00", None, 0, 3, 3),
        report("A", None, 50, 0, 70, 3),
    ]
    expect(
        "progress_total_audit",
        {PROGRESS: reports},
        "source_id expected_prod expected_rebut prod_gap rebut_gap went_backwards",
        [
            (1, 10, 1, 0, 0, False),
            (3, 15, 1, -11, 0, True),
            (4, 20, 1, None, None, False),
            (5, 20, 1, -17, 2, False),
        ],
    )


def test_order_reconciliation(expect):
    quantities_by_order = {"A": (100, 90, 4), "B": (100, None, 0), "C": (100, 90, 0)}
    bronze = {
        ORDERS: [
            make_order_row(code, "01-05", figures=quantities)
            for code, quantities in quantities_by_order.items()
        ],
        SCRAP: [
            make_scrap_row(code, "01-05", n)
            for code, n in (("A", 2), ("A", 2), ("A", None), ("B", 1))
        ],
        READINGS: [
            {"code_of": c, "qte_produite": n}
            for c, n in (("A", 80), ("A", 90), ("B", 50))
        ],
        PROGRESS: [
            report("A", "01-05 09:00", 0, 0, 90, 4),
            report("A", "01-05 09:00", 0, 0, 89, 3),
            report("A", None, 0, 0, 1, 1),
        ],
    }
    expect(
        "order_reconciliation",
        bronze,
        "code_of declared_rebut cadence_prod progress_prod progress_rebut mismatches",
        [
            ("A", 4, 90, 89, 3, ["progress_prod", "progress_rebut"]),
            ("B", 1, 50, None, None, ["declared_rebut"]),
            ("C", None, None, None, None, []),
        ],
    )


def test_orphan_orders(expect):
    stop_durations = [
        (" A ", 1),
        ("Q", 1440),
        ("Q", None),
        ("a", 7),
        ("a", 7),
        ("too long", 1441),
    ]
    bronze = {
        ORDERS: [
            make_order_row("A", "01-05"),
            make_order_row("Q ", "01-05", product=None),
        ],
        STOPS: [stop(code, "01-05", minutes=n) for code, n in stop_durations],
        SCRAP: [make_scrap_row("Q", "01-05", 2)],
        READINGS: [make_reading_row("a", 90)],
        PROGRESS: [report("Q", None)],
    }
    expect(
        "orphan_orders",
        bronze,
        "code_of cause n_stops n_scrap n_readings n_reports stop_min scrap_qty",
        [
            ("Q", "quarantined", 2, 1, 0, 1, 1440, 2),
            ("a", "never_seen", 2, 0, 1, 0, 14, 0),
        ],
    )


def test_incremental_drift(expect):
    later_load = {"_ingested_at": at("04-01")}
    bronze = {
        ORDERS: [
            make_order_row("A", "01-05"),
            make_order_row("B", "01-20"),
            make_order_row("A", "01-05", "01-06") | later_load,
        ],
        STOPS: [
            stop("B", "01-20 08:00"),
            stop("on the mark", "01-20 08:00") | later_load,
            stop("late", "01-20 07:59") | later_load,
        ],
        SCRAP: [make_scrap_row("B", None) | later_load],
    }
    expect(
        "incremental_drift",
        bronze,
        "model code_of drift rows_incremental rows_full",
        [
            ("fact_production", "A", "stale", 1, 1),
            ("fact_arrets", "late", "missing", 0, 1),
            ("fact_rebuts", "B", "missing", 0, 1),
        ],
    )


def test_load_lateness(expect):
    stops = [
        stop("A", start) for start in ("02-01 00:00", "02-03", "01-31 23:59", "01-02")
    ]
    bronze = {STOPS: [*stops, stops[0] | {"date_debut": None}]}
    expected = [(0, 2, 50), (1, 1, 75), (30, 1, 100)]
    expect("load_lateness", bronze, "days_late n_rows loaded_pct", expected)


def test_duplicate_inflation(expect):
    stop_durations = [
        ("A", 5),
        ("A", 5),
        (" A", 5),
        ("A", 5.01),
        ("B", None),
        ("B", None),
        ("C", 5),
    ]
    bronze = {
        STOPS: [stop(code, "01-05", minutes=n) for code, n in stop_durations],
        SCRAP: [make_scrap_row("A", None, 4)] * 2,
    }
    expect(
        "repeat_inflation",
        bronze,
        "code_of extra_stops extra_stop_min extra_scrap_entries extra_scrap_qty",
        [("A", 2, 10, 1, 4), ("B", 1, 0, 0, 0)],
    )


def test_double_booked_orders(expect):
    orders = [
        make_order_row("B", "01-05 08:00", "01-05 09:00"),
        make_order_row("A", "01-05 08:00", "01-05 10:00"),
        make_order_row("right after", "01-05 10:00", "01-05 11:00"),
        make_order_row("open", "01-05 10:30"),
        make_order_row("elsewhere", "01-05 08:30", "01-05 09:00", machine="M2"),
    ]
    columns = "code_of overlaps_code_of overlap_min"
    expect("double_booked_orders", {ORDERS: orders}, columns, [("B", "A", 60)])


def test_logged_verdicts(expect):
    expect(
        "logged_verdicts",
        ROWS,
        "source_table _id severity_max failed_rules info_flags",
        [
            (ORDERS.table, 5, "CRITICAL", ["QB001", "QC001"], []),
            (ORDERS.table, 6, "WARNING", ["QD003"], []),
            (STOPS.table, 3, "WARNING", ["QC007", "QD004"], []),
            (SCRAP.table, 1, "INFO", [], ["QD007"]),
            (SCRAP.table, 3, "CRITICAL", ["QA008"], ["QD007"]),
            (READINGS.table, 2, "INFO", [], ["QC003C", "QC004B"]),
            (READINGS.table, 3, "CRITICAL", ["QC003", "QC005"], []),
            (PROGRESS.table, 2, "WARNING", ["QC008"], []),
        ],
    )
