"""The streaming pipeline: ingest workbooks as they arrive, and update Silver and the live tables."""

from functools import partial
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from plantlake.functions.numbers import total, total_minutes
from plantlake.operators.sets import union_all
from plantlake.plans.quality import read_validation_results
from plantlake.quality.verdicts import VALIDATED
from plantlake.runs import Run
from plantlake.schemas import SHEETS
from plantlake.session import run_concurrently
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming import intake, orders, stops

LIVE_TABLES = {
    "silver": intake.route_arrivals,
    "order-state": orders.update_order_state,
    "order-losses": orders.update_order_losses,
    "distinct-stops": stops.update_distinct_stops,
    "shift-downtime": stops.update_shift_downtime,
    "bursts": stops.update_bursts,
}


def run_live(folder: str | PathLike[str], warehouse: Warehouse, run: Run) -> None:
    """Ingest new files from the drop folder into Bronze, then update all live tables.

    The first call also backfills the warehouse's history. Each table streams from Bronze with its
    own checkpoint, so the pipeline can be rerun after any interruption.
    """
    intake.load_arrivals(folder, warehouse, run)
    updates = [partial(update, warehouse, run) for update in LIVE_TABLES.values()]
    run_concurrently(warehouse.spark, updates)


def compute_live_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals per live table: row count, Bronze rows counted and downtime minutes."""

    def compute_totals(
        name: str, df: DataFrame, count_expr: str, minutes_expr: str = "0"
    ) -> DataFrame:
        return df.selectExpr(
            f"{count_expr} AS counted", f"{minutes_expr} AS minutes"
        ).select(
            lit(name).alias("live_table"),
            count("*").alias("row_count"),
            total("counted").alias("n_counted"),
            total_minutes("minutes").alias("stop_min"),
        )

    silver = union_all(read_validation_results(warehouse, sheet) for sheet in SHEETS)
    losses = orders.get_order_losses_table(warehouse).read()
    shifts = stops.get_shift_downtime_table(warehouse).read()
    return union_all(
        [
            compute_totals(
                "stream_quality_routing", silver, f"int(destination = '{VALIDATED}')"
            ),
            compute_totals(
                "stream_order_state",
                orders.get_order_state_table(warehouse).read(),
                "n_snapshots",
            ),
            compute_totals(
                "stream_order_losses",
                losses,
                "nb_arrets + nb_lignes_rebut",
                "duree_arrets_totale_min",
            ),
            compute_totals(
                "stream_stop_dedup",
                stops.get_distinct_stops_table(warehouse).read(),
                "1",
                "duree_min",
            ),
            compute_totals("stream_downtime_windows", shifts, "n_stops", "stop_min"),
            compute_totals(
                "stream_stop_bursts", stops.bursts(warehouse), "n_stops", "stop_min"
            ),
        ]
    )
