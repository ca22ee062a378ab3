"""Data quality metrics per table, source file and OEE threshold setting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    posexplode_outer,
    row_number,
    struct,
)

from plantlake.functions.literals import quoted
from plantlake.functions.numbers import rounded_percent, total
from plantlake.operators.sets import union_all
from plantlake.quality import verdicts
from plantlake.quality.rules import (
    CRITICAL,
    DEFAULT_THRESHOLDS,
    INFO,
    WARNING,
    OeeThresholds,
    Rule,
    RulesBySheet,
    build_standard_rules,
)
from plantlake.runs import Run
from plantlake.schemas import READINGS, Sheet

ALERT_THRESHOLD_PCT = 90

# Code prefix of the rules that check the OEE value itself.
OEE_RULE_FAMILY = "QC003"

SWEEP_THRESHOLDS = {
    "loose": OeeThresholds(70, 110, 90),
    "default": DEFAULT_THRESHOLDS,
    "strict": OeeThresholds(85, 95, 98),
}

# Maps sweep output columns to the rules with configurable thresholds.
_SWEEP_RULES = {
    "n_trs_low": "QC003C",
    "n_trs_high": "QC003D",
    "n_availability_low": "QC004B",
    "n_performance_low": "QC005B",
    "n_quality_low": "QC006B",
}


def tallies(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregates for the total row count and the row counts by maximum severity."""
    max_severity = verdicts.max_severity(rules)
    return [
        count("*").alias("rows_checked"),
        count_if(max_severity == WARNING).alias("rows_warning"),
        count_if(max_severity == CRITICAL).alias("rows_critical"),
    ]


def compute_run_statistics(
    counts_by_sheet: Mapping[Sheet, DataFrame], run: Run
) -> DataFrame:
    """Build run log entries from each table's :func:`tallies`, skipping empty tables."""
    table_counts = union_all(
        counts.withColumn("source_table", lit(sheet.table))
        for sheet, counts in counts_by_sheet.items()
    )
    valid_count_sql = "rows_checked - rows_warning - rows_critical"
    return table_counts.filter("rows_checked > 0").select(
        lit(run.id).alias("dag_run_id"),
        "source_table",
        "rows_checked",
        expr(f"{valid_count_sql} AS rows_valid"),
        "rows_warning",
        "rows_critical",
        expr("rows_warning + rows_critical AS rows_quarantined"),
        rounded_percent(valid_count_sql, "rows_checked").alias("quality_rate_pct"),
        run.wall_clock.alias("run_at"),
    )


def summarize_run(run_log: DataFrame, run_id: str) -> DataFrame:
    """List a run's tables by ascending quality rate, then a ``TOTAL`` row, all with alert flags."""
    count_columns = ["rows_checked", "rows_valid", "rows_quarantined"]
    table_counts = run_log.filter(col("dag_run_id") == run_id).select(
        expr("explode(array(source_table, 'TOTAL')) AS source_table"), *count_columns
    )
    total_placeholder = run_log.sparkSession.sql("SELECT 'TOTAL' AS source_table")
    rate = coalesce(rounded_percent("rows_valid", "rows_checked"), expr("0.00"))
    # One row per table, so the unpartitioned window is tiny at any scale.
    rank_window = Window.orderBy(expr("source_table = 'TOTAL'"), rate, "source_table")
    return (
        union_all([table_counts, total_placeholder])
        .groupBy("source_table")
        .agg(*(total(name).alias(name) for name in count_columns))
        .select(
            "source_table",
            row_number().over(rank_window).alias("line_no"),
            *count_columns,
            rate.alias("quality_rate_pct"),
            (rate < ALERT_THRESHOLD_PCT).alias("below_threshold"),
        )
        .orderBy("line_no")
    )


def oee_anomalies(violation_log: DataFrame) -> DataFrame:
    """Return OEE violations: low or high values (INFO), then impossible values (CRITICAL)."""
    oee_filter = f"source_table = '{READINGS.table}' AND startswith(rule_code, '{OEE_RULE_FAMILY}')"
    return (
        violation_log.filter(oee_filter)
        .drop("source_table", "rule_family", "is_violated", "checked_at")
        .orderBy(desc("severity"), "source_row_id")
    )


def summarize_by_source_file(
    bronze: Mapping[Sheet, DataFrame], rules: RulesBySheet
) -> DataFrame:
    """Return each file's quality rate across all sheets and the rule that rejects the most rows."""
    failures = union_all(
        df.select(
            "_source_file",
            posexplode_outer(verdicts.failed_rules(rules[sheet])).alias(
                "nth", "rule_code"
            ),
        )
        for sheet, df in bronze.items()
    )
    # A row counts toward every rule it violates, but only its first violation adds to the row count.
    per_rule = failures.groupBy("_source_file", "rule_code").agg(
        expr("count(rule_code) AS n_broken"),
        expr("count_if(coalesce(nth, 0) = 0) AS n_rows"),
    )
    per_file = per_rule.groupBy("_source_file").agg(
        expr("sum(n_rows) AS rows_checked"),
        expr("sum(if(rule_code IS NULL, 0, n_rows)) AS rows_quarantined"),
        expr("min(struct(-n_broken, rule_code)).rule_code AS top_rule"),
    )
    rate = rounded_percent("rows_checked - rows_quarantined", "rows_checked")
    return per_file.select(
        "_source_file",
        "rows_checked",
        "rows_quarantined",
        rate.alias("quality_rate_pct"),
        (rate < ALERT_THRESHOLD_PCT).alias("below_threshold"),
        "top_rule",
    )


def sweep_thresholds(
    valid_readings: DataFrame,
    run: Run,
    settings: Mapping[str, OeeThresholds] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute flagged reading counts and the mean quality score per setting in a single scan."""

    def build_metrics(name: str, thresholds: OeeThresholds) -> Column:
        rules = build_standard_rules(run.now, thresholds)[READINGS]
        violation_flags = {
            rule.code: verdicts.is_violated(rule) for rule in rules if not rule.rejects
        }
        score_sum = F.sum(verdicts.quality_score(rules)).cast("double")
        return struct(
            lit(name).alias("setting"),
            count("*").alias("n_valid"),
            *(
                count_if(violation_flags[code]).alias(column)
                for column, code in _SWEEP_RULES.items()
            ),
            count_if(greatest(*violation_flags.values())).alias("n_flagged"),
            (score_sum / count("*")).alias("mean_score"),
        )

    per_setting = array(
        *(build_metrics(name, thresholds) for name, thresholds in settings.items())
    )
    return valid_readings.agg(per_setting.alias("settings")).select(inline("settings"))


def count_violations_per_rule(
    bronze: Mapping[Sheet, DataFrame], rules: RulesBySheet
) -> DataFrame:
    """Count each rule's violations and the rows rejected only by that rule, including zero counts."""

    def count_table_violations(sheet: Sheet, df: DataFrame) -> DataFrame:
        counts = [
            struct(
                expr(f"{quoted(sheet.table)} AS source_table"),
                expr(f"{quoted(rule.code)} AS rule_code"),
                expr(f"{quoted(rule.severity)} AS severity"),
                expr("count(*) AS rows_checked"),
                count_if(verdicts.is_violated(rule)).alias("n_violations"),
                expr(f"count_if(failed = array({quoted(rule.code)})) AS n_sole_cause"),
            )
            for rule in rules[sheet]
        ]
        checked_df = df.withColumn("failed", verdicts.failed_rules(rules[sheet]))
        return checked_df.agg(array(*counts).alias("rules")).select(inline("rules"))

    return union_all(count_table_violations(sheet, df) for sheet, df in bronze.items())


def get_logged_validation_results(
    bronze: Mapping[Sheet, DataFrame], violation_log: DataFrame, run_id: str
) -> DataFrame:
    """Return the validation result and source file of each row logged by a past run.

    Silver stores only a row's first result. The log has the results of every run, based on the
    rules in effect at the time.
    """
    # A row has at most one entry per rule of its table, which bounds these lists.
    codes_template = (
        "sort_array(collect_list(rule_code) FILTER (WHERE severity {} 'INFO'))"
    )
    severity_rank = (
        f"array_position(array('{CRITICAL}', '{WARNING}', '{INFO}'), severity)"
    )
    logged_results = (
        violation_log.filter(col("dag_run_id") == run_id)
        .groupBy("source_table", col("source_row_id").alias("_id"))
        .agg(
            expr(f"min_by(severity, {severity_rank}) AS severity_max"),
            expr(codes_template.format("<>")).alias("failed_rules"),
            expr(codes_template.format("=")).alias("info_flags"),
        )
    )
    source_files = union_all(
        df.selectExpr(f"'{sheet.table}' AS source_table", "_id", "_source_file")
        for sheet, df in bronze.items()
    )
    return source_files.join(logged_results, ["source_table", "_id"])
