"""Overall equipment effectiveness over time. Each order counts once, with its latest reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_sub,
    expr,
    lead,
    to_date,
    weekofyear,
)

from plantlake.functions.numbers import mean
from plantlake.functions.times import explode_date_range, iso_year
from plantlake.models.staging import OEE_COLUMNS
from plantlake.quality.rules import DEFAULT_THRESHOLDS

TRAILING_DAYS = 7


def summarize_by_machine_and_week(
    orders: DataFrame, target: float = DEFAULT_THRESHOLDS.low
) -> DataFrame:
    """Average OEE and its three factors per machine and ISO week, and add output-weighted OEE."""
    weight = "if(trs_pct IS NOT NULL AND qte_produite > 0, qte_produite, NULL)"
    day = to_date("date_debut")
    week_keys = [iso_year(day).alias("annee"), weekofyear(day).alias("semaine")]
    return orders.groupBy("machine", *week_keys).agg(
        expr("count(*) AS n_orders"),
        expr("count(trs_pct) AS n_rated"),
        expr(f"count_if(trs_pct < {target}) AS n_below_target"),
        *(mean(name).alias(name.replace("_pct", "_mean")) for name in OEE_COLUMNS),
        expr(f"double(sum(trs_pct * {weight})) / sum({weight}) AS trs_weighted"),
    )


def compute_rolling_oee_by_workshop(orders: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day OEE for each day from a workshop's first order to its last."""
    daily = (
        orders.filter("trs_pct IS NOT NULL")
        .groupBy("atelier", to_date("date_debut").alias("active_day"))
        .agg(count("*").alias("n_orders"), F.sum("trs_pct").alias("points"))
    )
    # The windows process one row per workshop and day, regardless of the number of orders.
    workshop_window = Window.partitionBy("atelier")
    next_active_day = lead("active_day").over(workshop_window.orderBy("active_day"))
    gap_filled_df = (
        daily.withColumn("until", coalesce(date_sub(next_active_day, 1), "active_day"))
        .withColumn("jour", explode_date_range("active_day", "until"))
        .withColumn("n_orders", expr("if(jour = active_day, n_orders, 0)"))
        .withColumn("points", expr("if(jour = active_day, points, 0)"))
    )
    rolling_window = workshop_window.orderBy("jour").rowsBetween(1 - TRAILING_DAYS, 0)
    return gap_filled_df.withColumns(
        {
            "n_orders_7d": F.sum("n_orders").over(rolling_window),
            "points_7d": F.sum("points").over(rolling_window),
        }
    ).selectExpr(
        "atelier",
        "jour",
        "n_orders",
        "try_divide(double(points), n_orders) AS trs_day",
        "n_orders_7d",
        "try_divide(double(points_7d), n_orders_7d) AS trs_7d",
    )
