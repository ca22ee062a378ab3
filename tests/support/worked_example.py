"""Synthetic plant data, small enough to trace by hand from Bronze to the feature table."""

from plantlake.schemas import CHANGEOVERS, ORDERS, PROGRESS, READINGS, SCRAP, STOPS
from tests.support.extracts import at


def make_order_row(
    order_code,
    start,
    end=None,
    figures=(100, 90, 0),
    product="[P1] - Gel",
    machine="M1",
) -> dict:
    """Build an order snapshot. ``figures`` holds the planned, produced and scrapped quantities."""
    return {
        "code_of": order_code,
        "produit": product,
        "atelier": "A1",
        "machine": machine,
        "date_debut": at(start),
        "date_fin": end and at(end),
        **dict(zip(("qte_prevue", "qte_produite", "qte_rebut"), figures)),
    }


def stop(
    order_code,
    start,
    end=None,
    minutes=5,
    kind="Panne",
    reason="Bourrage",
    machine="M1",
) -> dict:
    return {
        "code_of": order_code,
        "machine": machine,
        "date_debut": at(start),
        "date_fin": end and at(end),
        "duree_min": minutes,
        "type_arret": kind,
        "motif": reason,
    }


def make_scrap_row(
    order_code, entered_at, quantity=1, reason="Fuite", component=None
) -> dict:
    return {
        "code_of": order_code,
        "date_saisie": entered_at and at(entered_at),
        "quantite": quantity,
        "motif": reason,
        "composant_cible": component,
    }


def make_reading_row(order_code, *percentages) -> dict:
    columns = ("trs_pct", "disponibilite_pct", "performance_pct", "qualite_pct")
    return {"code_of": order_code, **dict(zip(columns, percentages))}


ROWS = {
    ORDERS: [
        make_order_row("OF1", "01-05 08:00", "01-05 09:00", (100, 0, 0)),
        make_order_row(" OF1 ", "01-05 08:00", "01-05 12:00", (100, 90, 3)),
        make_order_row("OF2", "01-06 08:00", None, (50, None, 0), "Savon", "M2"),
        make_order_row("OF2", "01-06 08:00", None, (50, 40, 0), "Savon", "M2"),
        make_order_row("OF3", "01-07 08:00", "01-07 07:00", (10, 31, 0)),
        make_order_row("OF4", "01-07 08:00", "01-07 09:00", (10, 30, 0), product=None),
    ],
    STOPS: [
        stop("OF1", "01-05 09:00", "01-05 10:00", 60, "Planifié", "Nettoyage"),
        stop("OF1", "01-05 10:00", "01-05 11:01", 61, "Non planifié", "Panne", "M9"),
        stop("OF2", "01-06 09:00", "01-07 09:01", 1441, "Panne", None, "M2"),
    ],
    SCRAP: [
        make_scrap_row("OF1", "01-05 11:00", 4),
        make_scrap_row("OF9", "03-01", 2, "Casse", "Flacon"),
        make_scrap_row("OF1", "01-05 11:30", 0),
    ],
    READINGS: [
        make_reading_row("OF1", 85, 90, 95, 99),
        make_reading_row("OF1", 70, 75, 96, 97),
        make_reading_row("OF2", 151, 100, 151, 100),
    ],
    PROGRESS: [{"code_of": "OF1", "cumul_prod": 5, "cumul_rebut": n} for n in (5, 6)],
    CHANGEOVERS: [{"machine": "M1", "duree_min": 480}],
}
