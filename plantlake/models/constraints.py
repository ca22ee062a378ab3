"""Uniqueness and not-null checks on the built models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from plantlake.functions.literals import quoted_list
from plantlake.models.star import StarSchema
from plantlake.operators.sets import union_all
from plantlake.schemas import ORDERS

UNIQUE = "unique"
NOT_NULL = "not_null"


@dataclass(frozen=True)
class Check:
    """A constraint on one column of a model, or of the validated order snapshots."""

    model: str
    column: str
    kind: str

    def rows(self, star: StarSchema) -> DataFrame:
        return (
            star.validated(ORDERS) if self.model == ORDERS.table else star[self.model]
        )

    @property
    def labels(self) -> list[str]:
        """SQL expressions for the columns that identify the check in a report."""
        return [
            f"'{self.model}' AS model",
            f"'{self.column}' AS column_name",
            f"'{self.kind}' AS check_kind",
        ]


def _primary_key_checks(model: str, column: str) -> tuple[Check, Check]:
    return Check(model, column, UNIQUE), Check(model, column, NOT_NULL)


# Checks on the inputs of the fact tables. A failure here explains most downstream failures.
INPUT_CHECKS = (
    *_primary_key_checks(ORDERS.table, "_id"),
    Check(ORDERS.table, "code_of", NOT_NULL),
    *_primary_key_checks("dim_machine", "machine_key"),
    *_primary_key_checks("dim_produit", "produit_key"),
    *_primary_key_checks("dim_motif_arret", "motif_key"),
    *_primary_key_checks("dim_temps", "temps_key"),
)
FACT_CHECKS = (
    *_primary_key_checks("fact_production", "production_key"),
    Check("fact_production", "code_of", NOT_NULL),
    *_primary_key_checks("fact_arrets", "arret_key"),
    *_primary_key_checks("fact_rebuts", "rebut_key"),
)
CHECKS = INPUT_CHECKS + FACT_CHECKS


def find_duplicate_values(
    star: StarSchema, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return the non-null values that fail a uniqueness check, with their row counts.

    All checks share one shuffle that includes every key. To reduce its size, checks are encoded
    by index, and lowercase hex strings such as surrogate keys are decoded to bytes.
    """
    unique_checks = [check for check in checks if check.kind == UNIQUE]
    values = union_all(
        check.rows(star).selectExpr(
            f"{i} AS check_no", f"string({check.column}) AS text"
        )
        for i, check in enumerate(unique_checks)
    )
    return (
        values.filter("text IS NOT NULL")
        .withColumn("is_hex", expr("lower(hex(unhex(text))) <=> text"))
        .groupBy(
            "check_no",
            "is_hex",
            expr("if(is_hex, unhex(text), binary(text)) AS packed"),
        )
        .agg(count("*").alias("n_records"))
        .filter("n_records > 1")
        .selectExpr(
            f"array({quoted_list(check.model for check in unique_checks)})[check_no] AS model",
            f"array({quoted_list(check.column for check in unique_checks)})[check_no] AS column_name",
            "if(is_hex, lower(hex(packed)), string(packed)) AS unique_field",
            "n_records",
        )
    )


def find_null_rows(star: StarSchema, check: Check) -> DataFrame:
    """Return rows that fail a not-null check. On stored models, file statistics prune most reads."""
    return check.rows(star).filter(f"{check.column} IS NULL")


def report(star: StarSchema, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check, with ``failures`` counting duplicate values or null rows."""
    spark = checks[0].rows(star).sparkSession
    check_structs = ", ".join(
        f"struct({', '.join(check.labels)}, 0L AS failures)" for check in checks
    )
    results = [spark.sql(f"SELECT inline(array({check_structs}))")]
    for check in checks:
        if check.kind == NOT_NULL:
            results.append(
                find_null_rows(star, check).selectExpr(*check.labels, "1L AS failures")
            )
    if any(check.kind == UNIQUE for check in checks):
        labels = ["model", "column_name", f"'{UNIQUE}' AS check_kind"]
        results.append(
            find_duplicate_values(star, checks).selectExpr(*labels, "1L AS failures")
        )
    return (
        union_all(results)
        .groupBy("model", "column_name", "check_kind")
        .agg(F.sum("failures").alias("failures"))
        .selectExpr(
            "*", "failures <> 0 AS should_warn", "failures <> 0 AS should_error"
        )
    )
