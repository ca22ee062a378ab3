"""Row-level validation against a set of quality rules.

All rules of a table are evaluated in one projection, so validation takes one scan and no shuffle,
regardless of the number of rules.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    size,
    when,
)

from plantlake.functions.literals import names_where, string_map
from plantlake.functions.numbers import rounded_percent
from plantlake.quality.rules import CRITICAL, WARNING, Rule
from plantlake.runs import Run

VALIDATED = "validated"
QUARANTINE = "quarantine"
NO_FLAGS = "VALID"

VERDICT_COLUMNS = (
    "destination",
    "quality_score",
    "quality_flags",
    "failed_rules",
    "severity_max",
)


def is_violated(rule: Rule) -> Column:
    """Return whether the row violates the rule; never null."""
    return expr(_violation_sql(rule))


def is_rejected(rules: Iterable[Rule]) -> Column:
    """Return whether the row should be quarantined."""
    return _any_violated(rule for rule in rules if rule.rejects)


def has_violations(rules: Iterable[Rule]) -> Column:
    """Return whether the row violates any rule, including INFO rules."""
    return _any_violated(rules)


def violated_rule_codes(rules: Iterable[Rule]) -> Column:
    """Return the sorted codes of the rules that the row violates."""
    return expr(names_where({rule.code: _violation_sql(rule) for rule in rules}))


def failed_rules(rules: Iterable[Rule]) -> Column:
    """Return the sorted codes of the rules that quarantine the row; empty for a valid row."""
    return violated_rule_codes(rule for rule in rules if rule.rejects)


def info_flags(rules: Iterable[Rule]) -> Column:
    """Return the sorted codes of the rules that flag the row without quarantining it."""
    return violated_rule_codes(rule for rule in rules if not rule.rejects)


def max_severity(rules: Sequence[Rule]) -> Column:
    """Return the row's highest violation severity: CRITICAL, WARNING, or null if neither applies."""
    has_critical = _any_violated(rule for rule in rules if rule.severity == CRITICAL)
    has_warning = _any_violated(rule for rule in rules if rule.severity == WARNING)
    return when(has_critical, CRITICAL).when(has_warning, WARNING)


def quality_score(rules: Sequence[Rule]) -> Column:
    """Return the percentage of the table's rules that a valid row passes."""
    flag_counts = range(1 + sum(not rule.rejects for rule in rules))
    scores = array(
        *(rounded_percent(f"{len(rules) - n}", f"{len(rules)}") for n in flag_counts)
    )
    return scores[size(info_flags(rules))]


def select_valid_rows(df: DataFrame, rules: Sequence[Rule], run: Run) -> DataFrame:
    """Return the rows that no rule rejects, with quality score, flags and audit columns."""
    flags = nullif(array_join(info_flags(rules), ", "), lit(""))
    return df.filter(~is_rejected(rules)).withColumns(
        {
            "quality_score": quality_score(rules),
            "quality_flags": coalesce(flags, lit(NO_FLAGS)),
            "validated_at": run.instant,
            "validated_dag_run_id": lit(run.id),
        }
    )


def select_quarantined_rows(
    df: DataFrame, rules: Sequence[Rule], run: Run
) -> DataFrame:
    """Return the rejected rows, with failed rules, maximum severity and audit columns."""
    return df.filter(is_rejected(rules)).withColumns(
        {
            "failed_rules": failed_rules(rules),
            "severity_max": max_severity(rules),
            "quarantined_at": run.instant,
            "quarantine_dag_run_id": lit(run.id),
        }
    )


def violations(
    df: DataFrame, table: str, rules: Sequence[Rule], run: Run, *extra_columns: str
) -> DataFrame:
    """Build a table's violation log: one entry per row and violated rule, plus ``extra_columns``."""
    rule_metadata = {
        "rule_family": {rule.code: rule.family for rule in rules},
        "severity": {rule.code: rule.severity for rule in rules},
        "description": {rule.code: rule.description for rule in rules},
    }
    return df.withColumn("rule_code", explode(violated_rule_codes(rules))).select(
        lit(run.id).alias("dag_run_id"),
        lit(table).alias("source_table"),
        col("_id").alias("source_row_id"),
        "rule_code",
        *(
            expr(f"{string_map(by_code)}[rule_code] AS {name}")
            for name, by_code in rule_metadata.items()
        ),
        lit(True).alias("is_violated"),
        run.wall_clock.alias("checked_at"),
        *extra_columns,
    )


def _any_violated(rules: Iterable[Rule]) -> Column:
    return expr(" OR ".join(map(_violation_sql, rules)) or "false")


def _violation_sql(rule: Rule) -> str:
    # The line break ends a trailing SQL comment.
    return f"(({rule.violated_when}\n) IS TRUE)"
