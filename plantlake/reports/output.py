"""Production output reports: plan attainment and daily production, stops and scrap per machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date

from plantlake.functions.numbers import percent, total, total_minutes
from plantlake.functions.text import is_not_blank
from plantlake.functions.times import month_start
from plantlake.models.dimensions import get_machine_workshops
from plantlake.models.features import count_long_stops
from plantlake.operators.sets import union_all


def compute_plan_attainment(orders: DataFrame) -> DataFrame:
    """Compute plan attainment of finished orders by month, workshop and machine, with subtotals."""
    rollup_keys = ["month_start", "atelier", "machine"]
    metrics = {
        "n_orders": count("*"),
        "n_met": expr("count_if(qte_produite >= qte_prevue)"),
        "planned": total("qte_prevue"),
        "produced": total("qte_produite"),
        "scrapped": total("qte_rebut"),
    }
    # Pre-aggregate to the finest grain so the rollup does not expand every order into four rows.
    preaggregated_df = (
        orders.filter(
            "date_fin IS NOT NULL AND qte_prevue > 0 AND qte_produite IS NOT NULL"
        )
        .withColumn("month_start", month_start("date_debut"))
        .groupBy(*rollup_keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    grain = "decode(grouping_id(), 0, 'machine', 1, 'atelier', 3, 'month', 'total') AS grain"
    return (
        preaggregated_df.rollup(*rollup_keys)
        .agg(expr(grain), *(F.sum(name).alias(name) for name in metrics))
        .select(
            "grain",
            *rollup_keys,
            *metrics,
            percent("produced", "planned").alias("attainment_pct"),
            percent("scrapped", "produced").alias("scrap_pct"),
        )
    )


def summarize_by_machine_and_day(
    orders: DataFrame, stops: DataFrame, scrap: DataFrame
) -> DataFrame:
    """Aggregate production, stops and scrap per machine and day.

    Scrap is attributed to its order's machine. The three inputs are unioned to avoid join fan-out.
    Both joins follow a daily aggregation, which limits a skewed order or machine to one row per day.
    """
    daily_scrap = (
        scrap.filter("date_saisie IS NOT NULL")
        .groupBy("code_of", to_date("date_saisie").alias("jour"))
        .agg(F.sum("quantite").alias("quantite"))
        .join(orders.select("code_of", "machine"), "code_of")
    )
    key_exprs = ["machine", "to_date(date_debut) AS jour"]
    events = union_all(
        [
            orders.selectExpr(*key_exprs, "1 AS is_order", "qte_produite"),
            stops.selectExpr(*key_exprs, "1 AS is_stop", "duree_min"),
            daily_scrap.select("machine", "jour", "quantite"),
        ]
    )
    metrics = {
        "n_orders": count("is_order"),
        "produced": total("qte_produite"),
        "n_stops": count("is_stop"),
        "n_long_stops": count_long_stops(),
        "stop_min": total_minutes(),
        "scrap_qty": total("quantite"),
    }
    return (
        events.filter(is_not_blank("machine"))
        .groupBy("machine", "jour")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(get_machine_workshops(orders), "machine", "left")
        .select("machine", "jour", "atelier", *metrics)
    )
