"""User-defined rules supplied as data. Invalid rules are reported without affecting the others."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    exists,
    explode,
    expr,
    first,
    lit,
    transform,
    try_to_binary,
    when,
)
from pyspark.sql.types import BooleanType

from plantlake.operators.sets import union_all
from plantlake.schemas import Sheet
from plantlake.sources.tables import empty_frame

log = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "rule_code string, source_row_id bigint, source_table string, rule_family string, "
    "severity string, rule_label string"
)


@dataclass(frozen=True)
class SiteRuleResult:
    """Violations (one per rule and Bronze row) and the error message for each rejected rule."""

    violations: DataFrame
    rejected: dict[str, str]


def apply_site_rules(
    site_rules: DataFrame, bronze: Mapping[Sheet, DataFrame]
) -> SiteRuleResult:
    """Evaluate every valid rule, with one scan per table.

    If a condition raises an error on a row (e.g. division by zero), that row is not a violation
    and the other rows are still evaluated. Integer arithmetic uses 64 bits.

    The rules become part of the query plan, so their table is collected to the driver. It is
    maintained by hand and does not grow with the data.
    """
    tables = {sheet.table: df.alias(sheet.table) for sheet, df in bronze.items()}
    rules = site_rules.collect()
    errors = {
        rule.rule_code: _get_rule_error(rule, tables.get(rule.source_table))
        for rule in rules
    }
    rejected = {code: error for code, error in sorted(errors.items()) if error}
    for code, error in rejected.items():
        log.warning("site rule %s was not applied: %s", code, error)

    violation_dfs = [empty_frame(site_rules.sparkSession, RESULT_SCHEMA)]
    for table, df in tables.items():
        if valid_rules := [
            r for r in rules if r.source_table == table and r.rule_code not in rejected
        ]:
            violation_dfs.append(_find_violations(df, table, valid_rules))
    return SiteRuleResult(union_all(violation_dfs), rejected)


def _find_violations(df: DataFrame, table: str, rules: Sequence[Row]) -> DataFrame:
    bigint_casts = {
        name: col(name).cast("bigint") for name, dtype in df.dtypes if dtype == "int"
    }
    widened_df = df.withColumns(bigint_casts).alias(table)
    rule_indices = [
        when(_evaluate_condition(rule), i).otherwise(-1) for i, rule in enumerate(rules)
    ]
    # Some functions, such as date_add, reject bigint. Evaluate those rules on the original types.
    for i, rule in enumerate(rules):
        if _get_rule_error(rule, widened_df):
            df, rule_indices[i] = df.withColumn(f"_hit_{i}", rule_indices[i]), col(
                f"_hit_{i}"
            )
    df = df.withColumns(bigint_casts).alias(table)
    violations = df.select(
        "_id", explode(array_remove(array(*rule_indices), -1)).alias("rule_no")
    )
    metadata_columns = [
        lit([rule[name] for rule in rules])[col("rule_no")].cast("string").alias(name)
        for name in (
            "rule_code",
            "source_table",
            "rule_family",
            "severity",
            "rule_label",
        )
    ]
    return violations.select(col("_id").alias("source_row_id"), *metadata_columns)


def _evaluate_condition(rule: Row) -> Column:
    """Evaluate the rule's condition per row, returning false where it raises an error."""

    # Spark SQL has no general TRY, but try_to_binary turns any error in its argument into null.
    def try_evaluate(_: Column) -> Column:
        return try_to_binary(
            when(expr(rule.violated_when), ""), lit("utf-8")
        ).isNotNull()

    # The lambda stops subexpression elimination from hoisting shared expressions out of the try.
    return exists(array(lit(0)), try_evaluate)


def _get_rule_error(rule: Row, df: DataFrame | None) -> str | None:
    if df is None:
        return f"{rule.source_table} is not a Bronze table"
    try:
        # In a lambda nested in an aggregate, Spark accepts only deterministic row-level
        # expressions. That rules out subqueries, aggregates, windows and calls into Java.
        per_row = transform(array(lit(0)), lambda _: expr(rule.violated_when))
        result_type = df.agg(first(per_row[0])).schema[0].dataType
    except PySparkException as error:
        return str(error).strip().splitlines()[0]
    return (
        None
        if result_type == BooleanType()
        else f"gives {result_type.simpleString()}, not true or false"
    )
