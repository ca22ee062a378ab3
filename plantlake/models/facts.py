"""The three fact tables.

Surrogate keys are derived from natural keys, and the dimensions are built from the same rows as
the facts. Where a lookup is guaranteed to match, the key is therefore computed inline, so the
largest fact table needs no joins. Joins are used only for lookups that can miss or fan out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, when

from plantlake.functions.keys import day_key, surrogate_key
from plantlake.functions.text import is_not_blank, product_code
from plantlake.models.dimensions import with_stop_reason
from plantlake.models.staging import OEE_COLUMNS, ORDER_VALUE_COLUMNS
from plantlake.operators.joins import join_lookups


def build_production_fact(orders_with_oee: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order and matching product row. ``produit_key`` is null without a code."""
    return join_lookups(
        orders_with_oee, "code_of", produit_code=_select_product_keys(products)
    ).select(
        surrogate_key("code_of").alias("production_key"),
        "code_of",
        _machine_key(),
        "produit_key",
        day_key("date_debut").alias("temps_key"),
        *ORDER_VALUE_COLUMNS,
        "statut",
        *OEE_COLUMNS,
    )


def build_stop_fact(stops: DataFrame) -> DataFrame:
    """Return one row per stop, dated by its start time, including stops with no matching order."""
    return with_stop_reason(stops).select(
        surrogate_key("source_id").alias("arret_key"),
        "code_of",
        _machine_key(),
        "motif_key",
        day_key("date_debut").alias("temps_key"),
        "date_debut",
        "date_fin",
        "duree_min",
    )


def build_scrap_fact(
    scrap: DataFrame, orders: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per scrap entry and matching product row, using its order's machine and product.

    Foreign keys are null where the order is unknown or the date falls outside the date dimension.
    """
    order_lookup = orders.select(
        "code_of", _machine_key(), product_code("produit").alias("produit_code")
    )
    scrap_with_date = scrap.withColumn("date", to_date("date_saisie"))
    enriched_df = join_lookups(
        join_lookups(scrap_with_date, "source_id", code_of=order_lookup),
        "source_id",
        produit_code=_select_product_keys(products),
        date=calendar.select("date", "temps_key"),
    )
    return enriched_df.select(
        surrogate_key("source_id").alias("rebut_key"),
        "code_of",
        "machine_key",
        "produit_key",
        "composant_cible",
        "motif",
        "temps_key",
        "quantite",
        "date_saisie",
    )


def _machine_key() -> Column:
    return when(is_not_blank("machine"), surrogate_key("machine")).alias("machine_key")


def _select_product_keys(products: DataFrame) -> DataFrame:
    return products.selectExpr("code AS produit_code", "produit_key")
