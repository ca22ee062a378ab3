"""The denormalized feature table of work order attributes and metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, explode, expr, lit, sequence, struct

from plantlake.functions.keys import surrogate_key
from plantlake.functions.numbers import rounded_percent, total, total_minutes
from plantlake.functions.times import minutes_between
from plantlake.models.staging import OEE_COLUMNS
from plantlake.operators.joins import join_lookups
from plantlake.operators.sets import union_all

# Stops that exceed this duration count as long stops.
LONG_STOP_MINUTES = 60

LOSS_COLUMNS = (
    "nb_arrets",
    "duree_arrets_totale_min",
    "nb_arrets_longs",
    "nb_lignes_rebut",
    "qte_rebut_declaree",
)


def count_long_stops() -> Column:
    return expr(f"count_if(duree_min > {LONG_STOP_MINUTES})")


def aggregate_order_losses(stops: DataFrame, scrap: DataFrame) -> DataFrame:
    """Aggregate downtime and scrap for each order code in either input, batch or streaming.

    Aggregating the union of both inputs takes a single shuffle and avoids a join.
    """
    events = union_all(
        [
            stops.selectExpr("code_of", "true AS is_stop", "duree_min"),
            scrap.selectExpr("code_of", "false AS is_stop", "quantite"),
        ]
    )
    return events.groupBy("code_of").agg(
        expr("count_if(is_stop) AS nb_arrets"),
        total_minutes().alias("duree_arrets_totale_min"),
        count_long_stops().alias("nb_arrets_longs"),
        expr("count_if(NOT is_stop) AS nb_lignes_rebut"),
        total("quantite").alias("qte_rebut_declaree"),
    )


def production_features(
    production: DataFrame, machines: DataFrame, products: DataFrame, losses: DataFrame
) -> DataFrame:
    """Return one row per production fact row and matching product row, with keys resolved to names.

    The scrap rate uses the order's own scrap quantity, not the sum of its scrap entries. Losses
    are joined last so that the lookups neither shuffle them nor compute them to detect hot keys.
    """
    enriched_df = join_lookups(
        production,
        "code_of",
        machine_key=machines.select("machine_key", "machine", "atelier"),
        produit_key=products.selectExpr("produit_key", "libelle AS produit"),
    )
    return _select_features(enriched_df.join(losses, "code_of", "left"))


def features_of_orders(
    orders_with_oee: DataFrame,
    machines: DataFrame,
    products: DataFrame,
    losses: DataFrame,
) -> DataFrame:
    """Build the full-refresh feature table directly from orders, bypassing the production fact.

    Orders and losses are joined while both are partitioned by order. Products are joined only once.
    """
    # Reproduce the fan-out of the fact path, where a product with n labels yields each label n times.
    products_with_counts = products.withColumn(
        "n_labels", count("*").over(Window.partitionBy("code"))
    )
    replicated_products = products_with_counts.withColumn(
        "repeat", explode(sequence(lit(1), "n_labels"))
    )
    enriched_df = join_lookups(
        orders_with_oee.drop("atelier", "produit").join(losses, "code_of", "left"),
        # With code_of alone, hot key detection would rescan and reshuffle the snapshots.
        struct("code_of", "date_debut"),
        machine=machines.select("machine", "atelier"),
        produit_code=replicated_products.selectExpr(
            "code AS produit_code", "libelle AS produit"
        ),
    )
    return _select_features(
        enriched_df.withColumn("production_key", surrogate_key("code_of"))
    )


def _select_features(enriched_df: DataFrame) -> DataFrame:
    scrap_rate = rounded_percent(
        "qte_rebut", "if(qte_produite > 0, qte_produite, NULL)", 18
    )
    return enriched_df.fillna(0, list(LOSS_COLUMNS)).select(
        "production_key",
        "code_of",
        "machine",
        "atelier",
        "produit",
        "date_debut",
        "date_fin",
        minutes_between("date_debut", "date_fin").alias("duree_of_min"),
        "qte_prevue",
        "qte_produite",
        "qte_rebut",
        *OEE_COLUMNS,
        *LOSS_COLUMNS,
        scrap_rate.alias("taux_rebut_pct"),
    )
