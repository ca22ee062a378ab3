"""Correct and revalidate quarantined rows, so that passing rows can be released."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, when

from plantlake.functions.text import MISSING_PLACEHOLDER, is_not_blank
from plantlake.quality.rules import Rule
from plantlake.quality.verdicts import failed_rules


def build_stop_corrections() -> dict[str, Column]:
    """Build expressions that swap reversed start and end times, and fill a blank type or reason."""
    return {
        "date_debut": expr("if(date_fin < date_debut, date_fin, date_debut)"),
        "date_fin": expr("if(date_fin < date_debut, date_debut, date_fin)"),
        "type_arret": when(is_not_blank("type_arret"), col("type_arret")).otherwise(
            MISSING_PLACEHOLDER
        ),
        "motif": when(is_not_blank("motif"), col("motif")).otherwise(
            MISSING_PLACEHOLDER
        ),
    }


def correct_and_revalidate(
    quarantined_df: DataFrame, corrections: Mapping[str, Column], rules: Sequence[Rule]
) -> DataFrame:
    """Apply all corrections at once, and add ``rules_before``, ``rules_after`` and ``released``."""
    return (
        quarantined_df.withColumnRenamed("failed_rules", "rules_before")
        .withColumns(dict(corrections))
        .withColumn("rules_after", failed_rules(rules))
        .withColumn("released", size("rules_after") == 0)
    )
