"""The quality job: validate Bronze, route each row to validated or quarantine, and log the run.

Silver is append-only, and the first write wins. Quarantine therefore keeps history: a row whose
validation result changes later is added to the other table and also stays in the original one.
The logs are upserted instead: a rerun replaces the entries for the same run id and table.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plantlake.operators.merges import delete_insert, filter_new_rows
from plantlake.operators.sets import union_all
from plantlake.quality import repair, reports, verdicts
from plantlake.quality.rules import (
    DEFAULT_THRESHOLDS,
    OeeThresholds,
    Rule,
    RulesBySheet,
    build_standard_rules,
)
from plantlake.quality.verdicts import QUARANTINE, VALIDATED
from plantlake.runs import Run
from plantlake.schemas import SHEETS, Sheet
from plantlake.session import run_concurrently, materialize
from plantlake.sources.tables import AppendTable
from plantlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityResult:
    """The reports of a completed quality run. Each is read from the warehouse on demand."""

    warehouse: Warehouse
    run: Run
    written: Sequence[DataFrame]

    def summary(self) -> DataFrame:
        """Return each table's quality rate, from worst to best, followed by the total."""
        return reports.summarize_run(self.warehouse.run_log.read(), self.run.id)

    def rows_added(self) -> DataFrame:
        """Count the rows this attempt appended per table and destination, omitting zero counts."""
        grouped = union_all(self.written).groupBy("source_table", "destination")
        return grouped.agg(F.count("*").alias("rows_added"))

    def oee_anomalies(self) -> DataFrame:
        """Return the readings whose OEE this run flagged as low, high or impossible."""
        return read_logged_oee_anomalies(self.warehouse, self.run.id)


@dataclass(frozen=True)
class TableScanResult:
    """The result of one table scan: the rows that violate any rule, and counts over all rows."""

    faulty: DataFrame
    tallies: DataFrame


def check_quality(
    warehouse: Warehouse,
    run: Run,
    thresholds: OeeThresholds = DEFAULT_THRESHOLDS,
    extra_rules: RulesBySheet | None = None,
    bronze: Mapping[Sheet, DataFrame] | None = None,
) -> QualityResult:
    """Run the quality job on the warehouse's Bronze tables, or on the subset passed as ``bronze``.

    Bronze is read twice: once for the valid rows, and once for the few rows with violations, from
    which quarantine and both logs are derived.
    """
    rules = build_standard_rules(run.now, thresholds)
    for sheet, sheet_rules in (extra_rules or {}).items():
        rules[sheet] += tuple(sheet_rules)
    bronze = bronze or {sheet: warehouse.bronze(sheet).read() for sheet in SHEETS}

    def quarantine_and_log() -> list[DataFrame]:
        findings = scan_for_violations(bronze, rules)
        writes = [
            partial(_write_quarantined, findings[s].faulty, s, rules[s], warehouse, run)
            for s in findings
        ]
        write_logs = partial(log_findings, findings, rules, warehouse, run)
        return run_concurrently(warehouse.spark, [write_logs, *writes])[1:]

    writes = [
        partial(_write_validated, bronze[s], s, rules[s], warehouse, run)
        for s in bronze
    ]
    failed, *passed = run_concurrently(warehouse.spark, [quarantine_and_log, *writes])
    return QualityResult(
        warehouse, run, list(map(_union_validation_results, bronze, passed, failed))
    )


def scan_for_violations(
    bronze: Mapping[Sheet, DataFrame], rules: RulesBySheet
) -> dict[Sheet, TableScanResult]:
    """Scan each table once for rule violations, collecting row counts in the same pass."""

    def scan_table(rows: DataFrame, sheet_rules: Sequence[Rule]) -> TableScanResult:
        observation = Observation()
        observed_df = rows.observe(observation, *reports.tallies(sheet_rules))
        violating_df = materialize(
            observed_df.filter(verdicts.has_violations(sheet_rules))
        )
        counts_sql = ", ".join(
            f"{count}L AS {name}" for name, count in observation.get.items()
        )
        return TableScanResult(
            violating_df, rows.sparkSession.sql(f"SELECT {counts_sql}")
        )

    spark = next(iter(bronze.values())).sparkSession
    scans = [partial(scan_table, rows, rules[sheet]) for sheet, rows in bronze.items()]
    return dict(zip(bronze, run_concurrently(spark, scans)))


def log_findings(
    findings: Mapping[Sheet, TableScanResult],
    rules: RulesBySheet,
    warehouse: Warehouse,
    run: Run,
) -> None:
    """Write a run's violations and statistics, replacing those of an earlier attempt.

    Empty tables are not logged. The statistics are written last, to mark the log as complete.
    """
    statistics = reports.compute_run_statistics(
        {s: result.tallies for s, result in findings.items()}, run
    )
    table_stats = statistics.collect()
    for row in table_stats:
        if row.quality_rate_pct < reports.ALERT_THRESHOLD_PCT:
            log.warning(
                "only %s%% of %s is valid", row.quality_rate_pct, row.source_table
            )
    violations_df = union_all(
        verdicts.violations(result.faulty, sheet.table, rules[sheet], run)
        for sheet, result in findings.items()
    )
    warehouse.violations.record(
        run.id, [row.source_table for row in table_stats], violations_df
    )
    run_log = warehouse.run_log
    run_log.replace(
        delete_insert(run_log.read(), statistics, ["dag_run_id", "source_table"])
    )


def read_logged_oee_anomalies(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Read the OEE anomalies that a run logged, unaffected by later loads or changes."""
    return reports.oee_anomalies(warehouse.violations.of_run(run_id))


def route(
    rows: DataFrame, sheet: Sheet, rules: Sequence[Rule], warehouse: Warehouse, run: Run
) -> DataFrame:
    """Append each row to validated or quarantine, unless its ``_id`` already exists there.

    Each table uses a separate filtered scan, because a single write partitioned by destination
    would first sort all rows. Returns the validation results of the appended rows.
    """
    writes = [
        partial(write, rows, sheet, rules, warehouse, run)
        for write in (_write_validated, _write_quarantined)
    ]
    return _union_validation_results(sheet, *run_concurrently(warehouse.spark, writes))


def release_repaired(
    warehouse: Warehouse, sheet: Sheet, corrections: Mapping[str, Column], run: Run
) -> DataFrame:
    """Correct a table's quarantined rows, and append those that now pass to its validated table.

    Bronze and quarantine are unchanged. Returns all quarantined rows, corrected and revalidated.
    """
    rules = build_standard_rules(run.now)[sheet]
    revalidated = repair.correct_and_revalidate(
        warehouse.quarantine(sheet).read(), corrections, rules
    )
    released = revalidated.filter("released").select(*sheet.bronze_columns)
    route(released, sheet, rules, warehouse, run)
    return revalidated


def read_validation_results(warehouse: Warehouse, sheet: Sheet) -> DataFrame:
    """Return the union of a table's validated and quarantined rows, without business columns."""
    return _union_validation_results(
        sheet, warehouse.validated(sheet).read(), warehouse.quarantine(sheet).read()
    )


def _write_validated(
    rows: DataFrame, sheet: Sheet, rules: Sequence[Rule], warehouse: Warehouse, run: Run
) -> DataFrame:
    return _append_new_rows(
        warehouse.validated(sheet), verdicts.select_valid_rows(rows, rules, run)
    )


def _write_quarantined(
    rows: DataFrame, sheet: Sheet, rules: Sequence[Rule], warehouse: Warehouse, run: Run
) -> DataFrame:
    return _append_new_rows(
        warehouse.quarantine(sheet), verdicts.select_quarantined_rows(rows, rules, run)
    )


def _append_new_rows(table: AppendTable, rows: DataFrame) -> DataFrame:
    if table.batches():
        rows = filter_new_rows(
            rows, table.read().select("_id"), "_id", table.highest("_id")
        )
        if rows.isEmpty():
            return table.scan([])
    return table.append(rows)


def _union_validation_results(
    sheet: Sheet, passed: DataFrame, failed: DataFrame
) -> DataFrame:
    return union_all(
        rows.selectExpr(
            f"'{sheet.table}' AS source_table",
            f"'{destination}' AS destination",
            f"* EXCEPT ({', '.join(sheet.columns)})",
        )
        for destination, rows in ((VALIDATED, passed), (QUARANTINE, failed))
    )
