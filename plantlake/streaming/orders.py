"""Live tables keyed by work order, built by applying the batch models' aggregations to streams."""

from pyspark.sql.functions import count

from plantlake.models import features, staging
from plantlake.runs import Run
from plantlake.schemas import ORDERS
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming.intake import valid_arrivals
from plantlake.streaming.sinks import KeyedTable


def get_order_state_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each order's most advanced snapshot and snapshot count."""
    schema = (
        "code_of string, source_id bigint, machine string, produit string, "
        "date_debut timestamp_ntz, date_fin timestamp_ntz, qte_prevue int, qte_produite int, "
        "qte_rebut int, statut string, n_snapshots bigint"
    )
    return KeyedTable(warehouse.root / "live/order_state", schema, ["code_of"])


def update_order_state(warehouse: Warehouse, run: Run) -> None:
    """Upsert new snapshots. An order's state never regresses, even if they arrive out of order."""
    table = get_order_state_table(warehouse)
    with valid_arrivals(warehouse, run, table.checkpoint) as streams:
        state_df = staging.get_current_orders(
            streams.validated(ORDERS), n_snapshots=count("*")
        )
        table.follow(state_df.drop("atelier", "quality_score", "validated_at"))


def get_order_losses_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of cumulative downtime and scrap features per order code."""
    schema = (
        "code_of string, nb_arrets bigint, duree_arrets_totale_min decimal(20,2), "
        "nb_arrets_longs bigint, nb_lignes_rebut bigint, qte_rebut_declaree bigint"
    )
    return KeyedTable(warehouse.root / "live/order_losses", schema, ["code_of"])


def update_order_losses(warehouse: Warehouse, run: Run) -> None:
    """Add new stops and scrap entries to their orders' totals."""
    table = get_order_losses_table(warehouse)
    with valid_arrivals(warehouse, run, table.checkpoint) as streams:
        table.follow(
            features.aggregate_order_losses(streams.stg_arrets, streams.stg_rebuts)
        )
