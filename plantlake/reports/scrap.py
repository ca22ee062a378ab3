"""Scrap root cause reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from plantlake.functions.numbers import percent, total
from plantlake.functions.text import product_code
from plantlake.functions.times import minutes_between
from plantlake.operators.joins import join_lookups
from plantlake.operators.ordered import as_of_join


def get_top_reasons(scrap: DataFrame, orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each product's top scrap reasons by quantity, with their share of its total scrap."""
    product_lookup = orders.select(
        "code_of", product_code("produit").alias("produit_code")
    )
    per_reason = (
        join_lookups(scrap, "source_id", code_of=product_lookup)
        .filter("produit_code IS NOT NULL")
        .groupBy("produit_code", "motif")
        .agg(count("*").alias("n_entries"), total("quantite").alias("scrap_qty"))
    )
    product_totals = per_reason.groupBy("produit_code").agg(
        F.sum("scrap_qty").alias("product_qty")
    )
    # Filtering on rank lets Spark keep only each task's top N rows per product before the shuffle.
    rank_window = Window.partitionBy("produit_code").orderBy(desc("scrap_qty"), "motif")
    return (
        per_reason.withColumn("reason_rank", row_number().over(rank_window))
        .filter(col("reason_rank") <= top_n)
        .join(product_totals, "produit_code")
        .withColumn("share_pct", percent("scrap_qty", "product_qty"))
        .select(
            "produit_code",
            "reason_rank",
            "motif",
            "n_entries",
            "scrap_qty",
            "share_pct",
        )
    )


def with_last_stop(scrap: DataFrame, stops: DataFrame) -> DataFrame:
    """As-of join each scrap entry to its order's most recently ended stop, with no lookback limit."""
    scrap_entries = scrap.selectExpr(
        "source_id AS scrap_id", "code_of", "date_saisie", "quantite"
    )
    stop_ends = stops.selectExpr(
        "code_of",
        "date_fin",
        "source_id AS stop_id",
        "type_arret",
        "motif AS stop_motif",
    )
    joined_df = as_of_join(
        scrap_entries,
        stop_ends,
        "code_of",
        at="date_saisie",
        row_id="scrap_id",
        since="date_fin",
        tie_break="stop_id",
    )
    minutes_since_stop = minutes_between("date_fin", "date_saisie")
    return joined_df.withColumn("minutes_since", minutes_since_stop).drop("date_fin")
