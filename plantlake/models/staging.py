"""Staging models: validated rows with trimmed text, and the current state of each work order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from plantlake.functions.text import product_code, trim_columns
from plantlake.operators.sets import latest_per_key

OEE_COLUMNS = ("trs_pct", "disponibilite_pct", "performance_pct", "qualite_pct")
ORDER_VALUE_COLUMNS = (
    "date_debut",
    "date_fin",
    "qte_prevue",
    "qte_produite",
    "qte_rebut",
)


def _build_select_exprs(
    text_columns: Sequence[str], other_exprs: Sequence[str]
) -> tuple[str, ...]:
    return (
        "_id AS source_id",
        *(f"trim({name}) AS {name}" for name in text_columns),
        *other_exprs,
    )


# These three models are also published as SQL views, so their columns are SQL expressions.
STOP_COLUMNS = _build_select_exprs(
    ["code_of", "machine", "motif", "type_arret"],
    ["date_debut", "date_fin", "duree_min", "validated_at"],
)
READING_COLUMNS = _build_select_exprs(
    ["code_of"], ["qte_produite", *OEE_COLUMNS, "validated_at"]
)
SCRAP_COLUMNS = _build_select_exprs(
    ["code_of", "motif", "composant_cible"],
    ["quantite", "date_saisie", "validated_at AS date_validation"],
)


def get_current_orders(snapshots: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate batch or streaming snapshots to the current state of each order.

    Snapshots are ranked by latest end time, then highest produced quantity, then last loaded.
    Null end times rank last, but null quantities rank first.
    """
    cleaned_df = snapshots.select(
        _source_id(),
        *trim_columns("code_of", "atelier", "machine", "produit"),
        *ORDER_VALUE_COLUMNS,
        *trim_columns("statut"),
        "quality_score",
        "validated_at",
    ).filter("code_of <> ''")
    sort_keys = ["date_fin", isnull("qte_produite"), "qte_produite", "source_id"]
    return latest_per_key(cleaned_df, ["code_of"], sort_keys, **aggregates)


def stage_stops(valid_df: DataFrame) -> DataFrame:
    """Stage machine stops, keeping duplicates from overlapping exports."""
    return valid_df.selectExpr(*STOP_COLUMNS)


def stage_readings(valid_df: DataFrame) -> DataFrame:
    """Stage OEE readings, keeping the percentages as reported by the terminal."""
    return valid_df.selectExpr(*READING_COLUMNS)


def stage_scrap(valid_df: DataFrame) -> DataFrame:
    """Stage scrap entries, dropping machine and product because the order's values are used."""
    return valid_df.selectExpr(*SCRAP_COLUMNS)


def progress_reports(valid_df: DataFrame) -> DataFrame:
    """Stage progress reports: quantities since the last report and the terminal's running totals."""
    quantity_columns = ("qte_produite", "qte_rebut", "cumul_prod", "cumul_rebut")
    return valid_df.select(
        _source_id(), *trim_columns("code_of"), "date_rapport", *quantity_columns
    )


def changeovers(valid_df: DataFrame) -> DataFrame:
    """Stage changeovers between consecutive orders."""
    code_columns = trim_columns("machine", "of_precedent", "of_suivant")
    return valid_df.select(
        _source_id(), *code_columns, "date_debut", "date_fin", "duree_min"
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each order's most recently validated reading, breaking ties by last loaded."""
    return latest_per_key(readings, ["code_of"], ["validated_at", "source_id"])


def enrich_orders_with_oee(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the product code and the latest reading's OEE percentages to each current order."""
    latest_readings = get_latest_readings(readings.drop("qte_produite")).select(
        "code_of", *OEE_COLUMNS
    )
    return orders.join(latest_readings, "code_of", "left").select(
        "code_of",
        "atelier",
        "machine",
        "produit",
        product_code("produit").alias("produit_code"),
        *ORDER_VALUE_COLUMNS,
        "statut",
        *OEE_COLUMNS,
    )


def _source_id() -> Column:
    return expr("_id AS source_id")
