"""Fact table completeness audits: unresolved dimension keys and incremental load drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plantlake.functions.keys import row_fingerprint
from plantlake.functions.literals import names_where
from plantlake.operators.sets import union_all


def find_unresolved_keys(fact_df: DataFrame, model: str, key: str) -> DataFrame:
    """Return one row per fact key and null dimension key. These facts drop out of reports."""
    dimension_keys = [
        name for name in fact_df.columns if name.endswith("_key") and name != key
    ]
    null_columns = names_where({name: f"{name} IS NULL" for name in dimension_keys})
    return fact_df.selectExpr(
        f"'{model}' AS model",
        f"{key} AS fact_key",
        f"explode({null_columns}) AS column_name",
        "code_of",
    ).distinct()


def find_incremental_drift(
    incremental_df: DataFrame, full_df: DataFrame, model: str, key: str
) -> DataFrame:
    """Return the fact keys whose rows differ between an incremental load and a full refresh.

    A key's rows match when their signed fingerprints sum to zero, so the comparison needs only one
    shuffle of a few columns.
    """
    fingerprint = row_fingerprint(*full_df.columns).alias("content")
    signed_fingerprints = union_all(
        df.select(key, "code_of", fingerprint, expr(f"{sign}BD AS side"))
        for df, sign in ((incremental_df, -1), (full_df, 1))
    )
    per_key = signed_fingerprints.groupBy(key, "code_of").agg(
        expr("count_if(side < 0) AS rows_incremental"),
        expr("count_if(side > 0) AS rows_full"),
        expr(
            "sum(side * content.high) <> 0 OR sum(side * content.low) <> 0 AS differs"
        ),
    )
    return per_key.filter("differs").selectExpr(
        f"'{model}' AS model",
        f"{key} AS fact_key",
        "code_of",
        "if(rows_incremental = 0, 'missing', 'stale') AS drift",
        "rows_incremental",
        "rows_full",
    )
