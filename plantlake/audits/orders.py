"""Consistency audits of work orders across the six sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct

from plantlake.functions.literals import names_where
from plantlake.functions.numbers import total, total_minutes
from plantlake.functions.text import product_code
from plantlake.functions.times import minutes_between
from plantlake.models.staging import get_latest_readings
from plantlake.operators.intervals import build_open_interval_timeline
from plantlake.operators.joins import join_lookups
from plantlake.operators.ordered import (
    as_of_join,
    sort_for_running_aggregates,
    last_before,
    max_before,
    with_running_aggregates,
    sum_before,
)
from plantlake.operators.sets import latest_per_key, union_all

# Maps each quantity reported by another sheet to the order column it should equal.
_RECONCILED_COLUMNS = {
    "cadence_prod": "qte_produite",
    "declared_rebut": "qte_rebut",
    "progress_prod": "qte_produite",
    "progress_rebut": "qte_rebut",
}


def find_orphan_orders(
    snapshots: DataFrame,
    stops: DataFrame,
    scrap: DataFrame,
    readings: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Return order codes that other sheets reference but that have no valid snapshot, with totals.

    ``snapshots`` has the trimmed ``code_of`` and ``is_valid`` of every Bronze order snapshot.
    """
    references = union_all(
        [
            snapshots.select("code_of", "is_valid"),
            stops.selectExpr("code_of", "1 AS stops", "duree_min"),
            scrap.selectExpr("code_of", "1 AS scrap", "quantite"),
            readings.selectExpr("code_of", "1 AS readings"),
            reports.selectExpr("code_of", "1 AS reports"),
        ]
    )
    per_code = references.groupBy("code_of").agg(
        expr("if(count(is_valid) > 0, 'quarantined', 'never_seen') AS cause"),
        *(
            count(source).alias(f"n_{source}")
            for source in ("stops", "scrap", "readings", "reports")
        ),
        total_minutes().alias("stop_min"),
        total("quantite").alias("scrap_qty"),
        count_if("is_valid").alias("n_valid_snapshots"),
    )
    is_referenced = "n_stops + n_scrap + n_readings + n_reports > 0"
    return per_code.filter(f"n_valid_snapshots = 0 AND {is_referenced}").drop(
        "n_valid_snapshots"
    )


def reconcile_quantities(
    orders: DataFrame, scrap: DataFrame, readings: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compare each order's quantities with its scrap entries, latest reading and latest report.

    Each input is first reduced to one row per order, so the joins add no shuffle or skew.
    """
    scrap_totals = scrap.groupBy("code_of").agg(
        F.sum("quantite").alias("declared_rebut")
    )
    latest_readings = get_latest_readings(
        readings.select("code_of", "validated_at", "source_id", "qte_produite")
    )
    latest_reports = latest_per_key(
        reports.drop("qte_produite", "qte_rebut"),
        ["code_of"],
        ["date_rapport", "source_id"],
    )
    mismatches = names_where(
        {
            actual: f"{actual} <> {expected}"
            for actual, expected in _RECONCILED_COLUMNS.items()
        }
    )
    return (
        orders.select("code_of", "qte_produite", "qte_rebut")
        .join(scrap_totals, "code_of", "left")
        .join(
            latest_readings.selectExpr("code_of", "qte_produite AS cadence_prod"),
            "code_of",
            "left",
        )
        .join(
            latest_reports.select("code_of", "cumul_prod", "cumul_rebut"),
            "code_of",
            "left",
        )
        .withColumnsRenamed(
            {"cumul_prod": "progress_prod", "cumul_rebut": "progress_rebut"}
        )
        .withColumn("mismatches", expr(mismatches))
    )


def audit_counters(reports: DataFrame) -> DataFrame:
    """Recompute each order's running totals and measure the drift of the terminal's counters.

    Undated reports are excluded, and reports exported more than once are deduplicated.
    """
    dedup_columns = [name for name in reports.columns if name != "source_id"]
    deduplicated = (
        reports.filter("date_rapport IS NOT NULL")
        .groupBy(*dedup_columns)
        .agg(F.min("source_id").alias("source_id"))
    )
    return with_running_aggregates(
        sort_for_running_aggregates(
            deduplicated, "code_of", "date_rapport", "source_id"
        ),
        ["code_of"],
        produced_before=sum_before("qte_produite"),
        scrapped_before=sum_before("qte_rebut"),
        previous_counter=last_before("cumul_prod"),
    ).selectExpr(
        "source_id",
        "code_of",
        "date_rapport",
        "produced_before + coalesce(qte_produite, 0) AS expected_prod",
        "scrapped_before + coalesce(qte_rebut, 0) AS expected_rebut",
        "cumul_prod - expected_prod AS prod_gap",
        "cumul_rebut - expected_rebut AS rebut_gap",
        "coalesce(cumul_prod < previous_counter, false) AS went_backwards",
    )


def build_label_history(orders: DataFrame) -> DataFrame:
    """Build the label history of each product code as a type 2 slowly changing dimension."""
    labels = orders.select(
        product_code("produit").alias("code"), "produit", "date_debut", "code_of"
    )
    sorted_labels = sort_for_running_aggregates(
        labels.filter("code IS NOT NULL"), "code", "date_debut", "code_of"
    )
    with_change_flag = with_running_aggregates(
        sorted_labels, ["code"], previous=last_before("produit")
    ).withColumn("relabelled", expr("int(produit IS DISTINCT FROM previous)"))
    # Emit each order twice: for its own version, and as a candidate valid_to for the previous one.
    version_rows = with_running_aggregates(
        with_change_flag, ["code"], earlier_versions=sum_before("relabelled")
    ).selectExpr(
        "code",
        "produit",
        "date_debut",
        "earlier_versions + relabelled AS own_version",
        "explode(array(true, false)) AS is_own",
    )
    return (
        version_rows.groupBy(
            "code", expr("int(own_version - int(NOT is_own)) AS version_no")
        )
        .agg(
            expr("min(produit) FILTER (WHERE is_own) AS produit"),
            expr("min(date_debut) FILTER (WHERE is_own) AS valid_from"),
            expr("min(date_debut) FILTER (WHERE NOT is_own) AS valid_to"),
            expr("count_if(is_own) AS n_orders"),
        )
        .filter("version_no > 0")
        .withColumn("is_current", isnull("valid_to"))
    )


def attribute_stops(stops: DataFrame, orders: DataFrame) -> DataFrame:
    """Check each stop's booked order against the orders running on its machine when it began."""
    timeline = build_open_interval_timeline(
        orders, "machine", "date_debut", "date_fin", "code_of"
    )
    order_lookup = orders.selectExpr(
        "code_of", "struct(machine, date_debut, date_fin) AS booked"
    )
    flagged_stops = join_lookups(stops, "source_id", code_of=order_lookup).selectExpr(
        "source_id",
        "code_of",
        "machine",
        "date_debut",
        """booked.machine = machine AND booked.date_debut <= date_debut
           AND date_debut < booked.date_fin AS booked_was_running""",
    )
    return as_of_join(
        flagged_stops,
        timeline,
        "machine",
        at="date_debut",
        row_id="source_id",
        since="changed_at",
        tie_break="step",
    ).selectExpr(
        "source_id",
        "code_of",
        "machine",
        "coalesce(n_open, 0) AS n_running",
        "newest AS running_code_of",
        """CASE WHEN n_running = 0 THEN 'no_order'
                WHEN booked_was_running THEN 'match'
                ELSE 'other_order' END AS verdict""",
    )


def find_overlapping_orders(orders: DataFrame) -> DataFrame:
    """Return finished orders that started while an earlier order was running on the same machine.

    If several earlier orders overlap, the one with the latest end time is reported.
    """
    finished_orders = orders.filter("date_debut < date_fin")
    sorted_orders = sort_for_running_aggregates(
        finished_orders.select("code_of", "machine", "date_debut", "date_fin"),
        "machine",
        "date_debut",
        "code_of",
    )
    overlap_minutes = minutes_between("date_debut", "least(date_fin, blocker.date_fin)")
    return (
        with_running_aggregates(
            sorted_orders,
            ["machine"],
            blocker=max_before(struct("date_fin", "code_of")),
        )
        .filter("blocker.date_fin > date_debut")
        .select(
            "code_of",
            "machine",
            "date_debut",
            col("blocker.code_of").alias("overlaps_code_of"),
            overlap_minutes.alias("overlap_min"),
        )
    )


def repeat_inflation(stops: DataFrame, scrap: DataFrame) -> DataFrame:
    """Measure how much duplicate rows add to each order code's downtime and scrap features."""

    def count_duplicates(df: DataFrame, validation_time_column: str) -> DataFrame:
        dedup_columns = df.drop("source_id", validation_time_column).columns
        return (
            df.groupBy(*dedup_columns)
            .agg(expr("count(*) - 1 AS extra"))
            .filter("extra > 0")
        )

    duplicates = union_all(
        [
            count_duplicates(stops, "validated_at").selectExpr(
                "code_of", "extra AS stops", "duree_min"
            ),
            count_duplicates(scrap, "date_validation").selectExpr(
                "code_of", "extra AS scrap", "quantite"
            ),
        ]
    )
    return duplicates.groupBy("code_of").agg(
        total("stops").alias("extra_stops"),
        total_minutes("stops * duree_min").alias("extra_stop_min"),
        total("scrap").alias("extra_scrap_entries"),
        total("scrap * quantite").alias("extra_scrap_qty"),
    )
