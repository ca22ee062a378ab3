from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from plantlake import definitions
from plantlake.plans.quality import check_quality, release_repaired
from plantlake.quality import queries, verdicts
from plantlake.quality.repair import build_stop_corrections
from plantlake.quality.rules import WARNING, OeeThresholds, Rule, build_standard_rules
from plantlake.quality.site_rules import apply_site_rules
from plantlake.runs import DEFAULT_RUN, Run
from plantlake.schemas import (
    CHANGEOVERS,
    ORDERS,
    PROGRESS,
    READINGS,
    SCRAP,
    SHEETS,
    STOPS,
)
from plantlake.sources.extract import Extract
from plantlake.sources.tables import AppendTable
from tests.support import extracts
from tests.support.compare import (
    assert_same_rows,
    run_reference_query,
    to_records,
    run_sql,
    values,
)
from tests.support.extracts import at
from tests.support.faults import SimulatedCrash, stop_at
from tests.support.scans import count_rows_scanned_from, rows_scanned
from tests.support.worked_example import (
    ROWS,
    make_order_row,
    make_reading_row,
    make_scrap_row,
    stop,
)

VALID_ROWS = {
    ORDERS: make_order_row("OF1", "01-05 08:00", figures=(100, 90, None)),
    STOPS: stop("OF1", "01-05 08:00"),
    SCRAP: make_scrap_row("OF1", None, component="Flacon"),
    READINGS: make_reading_row("OF1", 90, 90, 90, 99),
    PROGRESS: {"code_of": "OF1", "cumul_prod": 5},
    CHANGEOVERS: {"machine": "M1", "date_debut": at("01-05 08:00")},
}

BLANK_CASES = ([None, "", "  "], ["\t", "\u00a0"])
NEGATIVE_CASES = ([-1], [0, None])
END_BEFORE_START_CASES = ([at("01-05 07:59")], [at("01-05 08:00"), None])
ABOVE_150_CASES = ([150.01], [150, None])
BELOW_80_CASES = ([79.99, -5], [80, None])

# Rule code -> (column to override in a valid row, failing values, passing values).
RULE_CASES = {
    "QA001": ("code_of", *BLANK_CASES),
    "QA002": ("date_debut", [None], [at("01-01")]),
    "QA003": ("qte_prevue", *NEGATIVE_CASES),
    "QA004": ("qte_produite", *NEGATIVE_CASES),
    "QA005": ("code_of", *BLANK_CASES),
    "QA006": ("duree_min", *NEGATIVE_CASES),
    "QA007": ("code_of", *BLANK_CASES),
    "QA008": ("quantite", [0, -1], [1, None]),
    "QA009": ("code_of", *BLANK_CASES),
    "QA010": ("qte_produite", *NEGATIVE_CASES),
    "QA011": ("code_of", *BLANK_CASES),
    "QA012": ("qte_produite", *NEGATIVE_CASES),
    "QA013": ("machine", *BLANK_CASES),
    "QB001": ("date_fin", *END_BEFORE_START_CASES),
    "QB002": ("date_fin", *END_BEFORE_START_CASES),
    "QB003": (
        "date_debut",
        [datetime(2019, 12, 31, 23, 59), at("06-02 00:01")],
        [datetime(2020, 1, 1), at("06-02"), None],
    ),
    "QB004": ("date_fin", *END_BEFORE_START_CASES),
    "QB005": ("date_debut", [None], [at("01-01")]),
    "QC001": ("qte_prevue", [29], [30, 0, None, 999_999_999]),
    "QC002": ("qte_rebut", [91], [90, None]),
    "QC003": ("trs_pct", *ABOVE_150_CASES),
    "QC003B": ("trs_pct", *NEGATIVE_CASES),
    "QC003C": ("trs_pct", [0, 79.99], [-0.01, 80, None]),
    "QC003D": ("trs_pct", [100.01, 150], [100, 150.01, None]),
    "QC004": ("disponibilite_pct", *ABOVE_150_CASES),
    "QC004B": ("disponibilite_pct", *BELOW_80_CASES),
    "QC005": ("performance_pct", *ABOVE_150_CASES),
    "QC005B": ("performance_pct", *BELOW_80_CASES),
    "QC006": ("qualite_pct", *ABOVE_150_CASES),
    "QC006B": ("qualite_pct", [94.99], [95, None]),
    "QC007": ("duree_min", [1440.01], [1440, None]),
    "QC008": ("cumul_rebut", [6], [5, None]),
    "QC009": ("duree_min", [480.01], [480, -1, None]),
    "QD001": ("atelier", *BLANK_CASES),
    "QD002": ("machine", *BLANK_CASES),
    "QD003": ("produit", *BLANK_CASES),
    "QD004": ("motif", *BLANK_CASES),
    "QD005": ("motif", *BLANK_CASES),
    "QD006": ("type_arret", *BLANK_CASES),
    "QD007": ("composant_cible", *BLANK_CASES),
}


@pytest.mark.parametrize("sheet", SHEETS, ids=lambda sheet: sheet.table)
def test_each_rule_flags_only_failing_values(warehouse, load, sheet):
    rules = build_standard_rules(DEFAULT_RUN.now)[sheet]
    cases = []
    for rule in rules:
        column, failing, passing = RULE_CASES[rule.code]
        cases += [
            (rule.code, {column: value}, value in failing)
            for value in failing + passing
        ]
    load(sheet, [VALID_ROWS[sheet] | override for _, override, _ in cases])
    violations_df = verdicts.violations(
        warehouse.bronze(sheet).read(), sheet.table, rules, DEFAULT_RUN
    )
    flagged = set(values(violations_df, "source_row_id", "rule_code"))
    for row_id, (code, override, should_fail) in enumerate(cases, 1):
        assert ((row_id, code) in flagged) == should_fail, (code, override)


def test_all_forty_rules_have_test_cases():
    codes = [
        rule.code
        for rules in build_standard_rules(DEFAULT_RUN.now).values()
        for rule in rules
    ]
    assert sorted(codes) == list(RULE_CASES)
    assert len(codes) == 40


def test_worked_example_is_correct_and_idempotent(warehouse, load):
    for sheet, rows in ROWS.items():
        load(sheet, rows)
    for expected_additions in (18, 0):
        result = check_quality(warehouse, DEFAULT_RUN)
        assert sum(values(result.rows_added(), "rows_added")) == expected_additions
        rates = [str(row.quality_rate_pct) for row in result.summary().collect()]
        assert rates == ["50.00", *["66.67"] * 4, "100.00", "66.67"]
        assert warehouse.violations.read().count() == 13

    assert values(
        warehouse.quarantine(ORDERS).read(), "_id", "severity_max", "failed_rules"
    ) == [
        (5, "CRITICAL", ["QB001", "QC001"]),
        (6, "WARNING", ["QD003"]),
    ]
    assert values(warehouse.quarantine(SCRAP).read(), "failed_rules") == [["QA008"]]
    columns = (
        "trs_pct",
        "quality_score",
        "quality_flags",
        "validated_at",
        "validated_dag_run_id",
    )
    assert values(warehouse.validated(READINGS).read(), *columns) == [
        (70, Decimal("83.33"), "QC003C, QC004B", DEFAULT_RUN.now, "run_1"),
        (85, 100, "VALID", DEFAULT_RUN.now, "run_1"),
    ]
    assert [row.rule_code for row in result.oee_anomalies().collect()] == [
        "QC003C",
        "QC003",
    ]


def test_clean_retry_clears_previous_violations(warehouse, load):
    load(ORDERS, [make_order_row("OF1", "05-01")])
    run_id = "scheduled__2026-04-01T06:00:00+00:00"
    check_quality(warehouse, Run(run_id, at("04-01")))
    assert values(warehouse.violations.read(), "dag_run_id", "rule_code") == [
        (run_id, "QB003")
    ]

    check_quality(warehouse, Run(run_id, at("06-01")))
    assert warehouse.violations.read().isEmpty()
    assert values(warehouse.run_log.read(), "source_table", "rows_valid") == [
        (ORDERS.table, 1)
    ]
    assert values(warehouse.quarantine(ORDERS).read(), "_id") == [1]
    assert values(warehouse.validated(ORDERS).read(), "_id") == [1]


def test_thresholds_and_extra_rules_are_configurable(warehouse, load):
    load(
        READINGS,
        [
            make_reading_row("OF1", 75, 90, 90, 99),
            make_reading_row("test", 90, 90, 90, 99),
        ],
    )
    extra_rules = {
        READINGS: (Rule("XA1", WARNING, "code_of = 'test' -- a trial", "It's a trial"),)
    }
    check_quality(
        warehouse, DEFAULT_RUN, OeeThresholds(low=70, quality=99.5), extra_rules
    )
    validated_df = warehouse.validated(READINGS).read()
    assert values(validated_df, "quality_flags", "quality_score") == [
        ("QC006B", Decimal("92.31"))
    ]
    assert values(warehouse.quarantine(READINGS).read(), "failed_rules") == [["XA1"]]


def test_retry_recovers_from_crash_between_silver_writes(warehouse, load):
    load(STOPS, ROWS[STOPS][::-1])
    only_stops = {STOPS: warehouse.bronze(STOPS).read()}
    with stop_at(AppendTable, "adopt", call=2), pytest.raises(SimulatedCrash):
        check_quality(warehouse, DEFAULT_RUN, bronze=only_stops)
    check_quality(warehouse, DEFAULT_RUN, bronze=only_stops)
    assert values(warehouse.validated(STOPS).read(), "_id") == [2, 3]
    assert values(warehouse.quarantine(STOPS).read(), "_id") == [1]


def test_repaired_stops_are_released_once(warehouse, load):
    load(STOPS, [stop("OF1", "01-05 10:00", "01-05 09:00", reason=" "), *ROWS[STOPS]])
    check_quality(warehouse, DEFAULT_RUN)
    quarantined = to_records(warehouse.quarantine(STOPS).read())
    for run_id in ("repair", "repair again"):
        release_repaired(
            warehouse, STOPS, build_stop_corrections(), Run(run_id, DEFAULT_RUN.now)
        )
    released_df = (
        warehouse.validated(STOPS).read().filter("validated_dag_run_id <> 'run_1'")
    )
    corrected = (1, at("01-05 09:00"), "NON_RENSEIGNE")
    assert values(released_df, "_id", "date_debut", "motif") == [corrected]
    assert_same_rows(warehouse.quarantine(STOPS).read(), quarantined)


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_violation_log_and_oee_report(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    violations_df = queries.violation_log(spark, data_dir)
    assert_same_rows(
        violations_df.drop("description"), run_reference_query(data_dir, "broken_rules")
    )
    descriptions = values(
        violations_df.select("rule_code", "description").distinct(),
        "rule_code",
        "description",
    )
    assert len(dict(descriptions)) == len(descriptions)
    assert all(description for _, description in descriptions)

    reference_sql = f"""
        SELECT source_row_id, rule_code, severity, trs_pct
        FROM ({definitions.build_statement("broken_rules")})
        JOIN raw_excel_cadences ON _id = source_row_id
        WHERE rule_code LIKE 'QC003%'
        ORDER BY severity = 'CRITICAL', source_row_id"""
    report_df = queries.oee_anomaly_report(spark, data_dir).drop("description")
    assert to_records(report_df) == run_sql(data_dir, reference_sql)


def test_rule_violation_counts_match_reference(spark, awkward_dir):
    violation_counts = Counter(
        values(run_reference_query(awkward_dir, "broken_rules"), "rule_code")
    )
    failures = [
        row["failed_rules"] for row in run_reference_query(awkward_dir, "row_verdicts")
    ]
    result = queries.rule_violation_counts(spark, awkward_dir)
    expected = [
        (code, violation_counts[code], failures.count([code])) for code in RULE_CASES
    ]
    assert values(result, "rule_code", "n_violations", "n_sole_cause") == expected


def test_site_rules_flag_rows_matching_their_conditions(spark, sample_dir):
    expected = []
    for rule in run_sql(sample_dir, "SELECT * FROM site_rules"):
        condition = rule.pop("violated_when")
        for row in run_sql(
            sample_dir, f"SELECT _id FROM {rule['source_table']} WHERE {condition}"
        ):
            expected.append(
                {"rule_code": rule["rule_code"], "source_row_id": row["_id"]} | rule
            )
    assert_same_rows(queries.site_rule_violations(spark, sample_dir), expected)


def test_invalid_site_rules_are_rejected_without_affecting_valid_rules(spark, tmp_path):
    invalid_conditions = {
        "syntax": "duree_min >",
        "two conditions": "true) OR (true",
        "unknown column": "colour = 'red'",
        "not a condition": "duree_min",
        "aggregate": "duree_min > avg(duree_min)",
        "window": "row_number() OVER (ORDER BY _id) = 1",
        "subquery": "_id IN (SELECT 1)",
        "random": "rand() < 2",
        "java": "reflect('java.lang.System', 'lineSeparator') IS NOT NULL",
    }
    valid_conditions = {
        "long": "duree_min > 60 -- minutes",
        "it's null": "motif <> 'Panne'",
    }
    rules = [
        {"rule_code": code, "source_table": STOPS.table, "violated_when": condition}
        for code, condition in (valid_conditions | invalid_conditions).items()
    ]
    rules.append(
        {"rule_code": "no table", "source_table": "arrets", "violated_when": "true"}
    )
    extract = Extract(spark, extracts.write(tmp_path, ROWS, rules=rules))
    result = apply_site_rules(extract.site_rules(), extract.bronze_tables())
    actual = values(result.violations, "rule_code", "source_row_id")
    assert actual == [("it's null", 1), ("long", 2), ("long", 3)]
    assert set(result.rejected) == {*invalid_conditions, "no table"}


def test_rule_evaluation_error_on_one_row_does_not_affect_other_rows(spark, tmp_path):
    order_quantities = [
        (100, 0, 0),
        (100, 50, 10),
        (999_999_999, 400, 0),
        (100, 400, None),
    ]
    orders = [
        make_order_row(code, "01-05", figures=quantities)
        for code, quantities in zip("1x3x", order_quantities)
    ]
    expected = {
        "qte_rebut / qte_produite > 0.1": [2],
        "qte_rebut / qte_produite < 0.1": [3],
        "qte_prevue > 0 AND qte_produite > qte_prevue * 3": [4],
        "qte_prevue * 3 > 2000000000": [3],
        "qte_prevue * qte_prevue * qte_prevue < 0": [],
        "CAST(code_of AS int) > 0": [1, 3],
        "date_add(date(date_debut), raw_excel_realisations.qte_rebut) > DATE '2026-01-05'": [
            2
        ],
        "if(_id = 2, raise_error('never'), true)": [1, 3, 4],
        "qte_produite > 1 / 0": [],
    }
    rules = [
        {"rule_code": c, "source_table": ORDERS.table, "violated_when": c}
        for c in expected
    ]
    extract = Extract(spark, extracts.write(tmp_path, {ORDERS: orders}, rules=rules))
    with rows_scanned(spark, tmp_path / "events") as scanned:
        result = apply_site_rules(extract.site_rules(), extract.bronze_tables())
        actual = values(result.violations, "rule_code", "source_row_id")
    assert actual == sorted(
        (rule, row_id) for rule, ids in expected.items() for row_id in ids
    )
    assert result.rejected == {}
    assert count_rows_scanned_from(scanned, ORDERS.table) == len(orders)


def test_quality_job_scans_bronze_at_most_twice(spark, sample_dir, tmp_path):
    warehouse = Extract(spark, sample_dir).new_warehouse()
    n_rows = sum(map(len, extracts.read(sample_dir).values()))
    for attempt in ("first", "repeated"):
        with rows_scanned(spark, tmp_path / attempt) as scanned:
            check_quality(warehouse, DEFAULT_RUN)
        assert n_rows <= count_rows_scanned_from(scanned, sample_dir) <= 2 * n_rows


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_oee_anomalies_are_retained_per_run(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    anomalies_df = queries.run_oee_anomalies(spark, data_dir)
    assert_same_rows(
        anomalies_df.drop("description"),
        run_reference_query(data_dir, "oee_anomalies_of_two_runs"),
    )
    sort_keys = [
        (r.dag_run_id, r.severity != "INFO", r.source_row_id)
        for r in anomalies_df.collect()
    ]
    assert sort_keys == sorted(sort_keys)
    assert all(values(anomalies_df, "description"))


def test_reading_one_run_skips_files_of_other_runs(spark, warehouse):
    for run_id in ("a", "b/é", "c"):
        entry = {"dag_run_id": run_id, "source_table": STOPS.table}
        entries_df = spark.createDataFrame(
            extracts.table(warehouse.violations.schema, [entry])
        )
        warehouse.violations.record(run_id, [STOPS.table], entries_df.coalesce(1))
    assert values(warehouse.violations.of_run("b/é"), "dag_run_id") == ["b/é"]
    assert len(warehouse.violations.of_run("b/é").inputFiles()) == 1
    assert warehouse.violations.of_run("unknown").isEmpty()
