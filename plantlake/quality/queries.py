"""Named data quality queries over an extract. Queries that write use a scratch warehouse."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantlake.operators.sets import union_all
from plantlake.plans import quality as job
from plantlake.quality import repair, reports, site_rules
from plantlake.quality.rules import (
    DEFAULT_THRESHOLDS,
    OeeThresholds,
    build_standard_rules,
)
from plantlake.quality.verdicts import VERDICT_COLUMNS, select_valid_rows, violations
from plantlake.runs import DEFAULT_CUTOFF, DEFAULT_RUN, Run
from plantlake.schemas import (
    CHANGEOVERS,
    ORDERS,
    PROGRESS,
    READINGS,
    SCRAP,
    SHEETS,
    STOPS,
    Sheet,
)
from plantlake.sources.extract import Extract
from plantlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def silver_realisations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Route work-order snapshots to validated or quarantine, and return their validation results."""
    return _validate_and_route(spark, data_dir, ORDERS, run)


def silver_arrets(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Route machine stops to validated or quarantine, and return their validation results."""
    return _validate_and_route(spark, data_dir, STOPS, run)


def silver_rebuts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Route scrap entries to validated or quarantine, and return their validation results."""
    return _validate_and_route(spark, data_dir, SCRAP, run)


def silver_cadences(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Route OEE readings: impossible values to quarantine, low values to validated with flags."""
    return _validate_and_route(spark, data_dir, READINGS, run)


def silver_progressions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Route progress reports to validated or quarantine, and return their validation results."""
    return _validate_and_route(spark, data_dir, PROGRESS, run)


def silver_changements(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Route changeovers to validated or quarantine, and return their validation results."""
    return _validate_and_route(spark, data_dir, CHANGEOVERS, run)


def quality_run(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the full quality job, and return its run log."""
    warehouse = Extract(spark, data_dir).new_warehouse()
    job.check_quality(warehouse, run)
    return warehouse.run_log.read().drop("run_at")


def violation_log(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Log every rule violation in Bronze, and return the stored log."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    _scan_and_log(extract.bronze_tables(), warehouse, run)
    return warehouse.violations.of_run(run.id).drop("checked_at")


def logged_verdicts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each violating row's highest severity, failed rules and flags from the stored log."""
    bronze = Extract(spark, data_dir).bronze_tables()
    return reports.get_logged_validation_results(
        bronze, violation_log(spark, data_dir, run), run.id
    )


def rule_violation_counts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """For each of the 40 rules, count the rows that violate it and those quarantined by it alone."""
    bronze = Extract(spark, data_dir).bronze_tables()
    return reports.count_violations_per_rule(bronze, build_standard_rules(run.now))


def quality_rerun_history(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_RUN.now,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run the quality job at ``cutoff`` on the rows loaded by then, and at ``now`` on all rows.

    Returns every stored Silver row with its rule codes and the run that wrote it.
    """
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    for run, loaded_before in (
        (Run("run_1", cutoff), cutoff),
        (Run("run_2", now), None),
    ):
        result = job.check_quality(
            warehouse, run, bronze=extract.bronze_tables(loaded_before)
        )
        for table, destination, n_added in result.rows_added().collect():
            log.info(
                "%s added %d rows of %s to %s", run.id, n_added, table, destination
            )
    return union_all(
        job.read_validation_results(warehouse, sheet) for sheet in SHEETS
    ).selectExpr(
        "source_table",
        "destination",
        "_id",
        "coalesce(validated_dag_run_id, quarantine_dag_run_id) AS dag_run_id",
        "coalesce(quality_flags, array_join(failed_rules, ', ')) AS rule_codes",
    )


def run_log_upsert(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_RUN.now,
    cutoffs: tuple[datetime, datetime] = (DEFAULT_CUTOFF, datetime(2026, 5, 1)),
) -> DataFrame:
    """Log one run on Bronze as of each cutoff, then retry the second run on all of Bronze.

    Returns the final run log, with the number of violations stored for each entry.
    """
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    for run_id, loaded_before in zip(("run_1", "run_2", "run_2"), (*cutoffs, None)):
        _scan_and_log(extract.bronze_tables(loaded_before), warehouse, Run(run_id, now))
    join_keys = ["dag_run_id", "source_table"]
    violation_counts = (
        warehouse.violations.read()
        .groupBy(join_keys)
        .count()
        .toDF(*join_keys, "violations_logged")
    )
    run_log = warehouse.run_log.read().drop("run_at")
    return run_log.join(violation_counts, join_keys, "left").fillna(
        {"violations_logged": 0}
    )


def quality_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each table's quality rate from worst to best, then the total, with an alert below 90%."""
    bronze = Extract(spark, data_dir).bronze_tables()
    rules = build_standard_rules(run.now)
    counts_by_sheet = {
        sheet: df.agg(*reports.tallies(rules[sheet])) for sheet, df in bronze.items()
    }
    return reports.summarize_run(
        reports.compute_run_statistics(counts_by_sheet, run), run.id
    )


def quality_by_source_file(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each source file's quality rate and most frequently violated rule."""
    return reports.summarize_by_source_file(
        Extract(spark, data_dir).bronze_tables(), build_standard_rules(run.now)
    )


def oee_anomaly_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the readings whose OEE is low, unusually high or impossible."""
    readings = Extract(spark, data_dir).bronze(READINGS)
    rules = build_standard_rules(run.now)[READINGS]
    violations_df = violations(readings, READINGS.table, rules, run, "trs_pct")
    output_cols = ("source_row_id", "rule_code", "severity", "trs_pct", "description")
    return reports.oee_anomalies(violations_df).select(*output_cols)


def run_oee_anomalies(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_RUN.now,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the OEE anomalies of two runs: up to the cutoff, then all data with wider thresholds."""
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    runs = {
        "run_1": (cutoff, DEFAULT_THRESHOLDS),
        "run_2": (None, OeeThresholds(70, 110)),
    }
    for run_id, (loaded_before, thresholds) in runs.items():
        readings = {READINGS: extract.bronze(READINGS, loaded_before)}
        job.check_quality(warehouse, Run(run_id, now), thresholds, bronze=readings)
    return union_all(
        job.read_logged_oee_anomalies(warehouse, run_id) for run_id in runs
    )


def oee_threshold_sweep(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report how looser and stricter OEE thresholds would affect flags and scores."""
    readings = Extract(spark, data_dir).bronze(READINGS)
    valid_readings = select_valid_rows(
        readings, build_standard_rules(run.now)[READINGS], run
    )
    return reports.sweep_thresholds(valid_readings, run)


def site_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that violate site rules. Rules that cannot be applied are logged."""
    extract = Extract(spark, data_dir)
    return site_rules.apply_site_rules(
        extract.site_rules(), extract.bronze_tables()
    ).violations


def quarantine_repair_replay(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Quarantine invalid stops, correct them and release those that pass.

    Returns all quarantined stops, whether released or not.
    """
    extract = Extract(spark, data_dir)
    warehouse = extract.new_warehouse()
    job.route(
        extract.bronze(STOPS),
        STOPS,
        build_standard_rules(run.now)[STOPS],
        warehouse,
        run,
    )
    corrections = repair.build_stop_corrections()
    revalidated = job.release_repaired(warehouse, STOPS, corrections, run)
    return revalidated.select(
        "_id", *corrections, "rules_before", "rules_after", "released"
    )


def _scan_and_log(
    bronze: Mapping[Sheet, DataFrame], warehouse: Warehouse, run: Run
) -> None:
    rules = build_standard_rules(run.now)
    job.log_findings(job.scan_for_violations(bronze, rules), rules, warehouse, run)


def _validate_and_route(
    spark: SparkSession, data_dir: str, sheet: Sheet, run: Run
) -> DataFrame:
    extract = Extract(spark, data_dir)
    rules = build_standard_rules(run.now)[sheet]
    results = job.route(
        extract.bronze(sheet), sheet, rules, extract.new_warehouse(), run
    )
    return results.select("_id", *VERDICT_COLUMNS)
