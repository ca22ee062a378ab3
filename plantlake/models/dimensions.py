"""The four dimension tables, derived from the staging models and rebuilt on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from plantlake.functions import text
from plantlake.functions.keys import day_key, surrogate_key
from plantlake.functions.times import calendar_attributes, explode_date_range
from plantlake.operators.sets import union_all

CALENDAR_MARGIN_DAYS = 7


def build_dim_machine(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each machine in orders or stops. Line and capacity are null pending master data."""
    machine_refs = union_all(
        [orders.select("machine", "atelier"), stops.select("machine")]
    )
    return get_machine_workshops(machine_refs).select(
        surrogate_key("machine").alias("machine_key"),
        "machine",
        "atelier",
        expr("CAST(NULL AS string) AS ligne"),
        expr("CAST(NULL AS decimal(18,2)) AS capacite"),
    )


def get_machine_workshops(orders: DataFrame) -> DataFrame:
    """Return one workshop per machine, taking the maximum by code point across its orders."""
    orders_with_machine = orders.filter(text.is_not_blank("machine"))
    return orders_with_machine.groupBy("machine").agg(F.max("atelier").alias("atelier"))


def build_dim_product(orders: DataFrame) -> DataFrame:
    """Return one row per distinct product string that contains a code.

    Family and range are null pending product master data. The surrogate key is derived from the
    code alone, so a code with two product strings produces duplicate keys and fans out fact
    joins. The uniqueness checks report these cases.
    """
    return (
        orders.select("produit")
        .distinct()
        .withColumn("code", text.product_code("produit"))
        .filter("code IS NOT NULL")
        .select(
            surrogate_key("code").alias("produit_key"),
            "code",
            text.product_label("produit").alias("libelle"),
            expr("CAST(NULL AS string) AS famille"),
            expr("CAST(NULL AS string) AS gamme"),
        )
    )


def build_dim_stop_reason(
    stops: DataFrame, planned_keywords: Sequence[str] = text.PLANNED_STOP_KEYWORDS
) -> DataFrame:
    """Return each distinct pair of stop type and reason, flagged as planned or unplanned."""
    reasons = (
        stops.select("type_arret", "motif").fillna(text.MISSING_PLACEHOLDER).distinct()
    )
    enriched_df = with_stop_reason(reasons, planned_keywords)
    return enriched_df.select("motif_key", "type_arret", "motif", "est_planifie")


def with_stop_reason(
    stops: DataFrame, planned_keywords: Sequence[str] = text.PLANNED_STOP_KEYWORDS
) -> DataFrame:
    """Fill null types and reasons with a placeholder, then add ``motif_key`` and ``est_planifie``.

    Both are derived from the stop's own columns, which avoids an equivalent dimension join.
    """
    return stops.fillna(text.MISSING_PLACEHOLDER, ["type_arret", "motif"]).withColumns(
        {
            "motif_key": surrogate_key("type_arret", "motif"),
            "est_planifie": text.is_planned_stop("type_arret", planned_keywords),
        }
    )


def build_dim_date(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per day in the date range of orders and stops, padded at both ends."""
    intervals = union_all(df.select("date_debut", "date_fin") for df in (orders, stops))
    bounds = intervals.selectExpr(
        f"to_date(min(date_debut)) - {CALENDAR_MARGIN_DAYS} AS first_day",
        f"to_date(max(coalesce(date_fin, date_debut))) + {CALENDAR_MARGIN_DAYS} AS last_day",
    )
    days = bounds.select(explode_date_range("first_day", "last_day").alias("date"))
    return days.select(
        day_key("date").alias("temps_key"), "date", *calendar_attributes("date")
    )
