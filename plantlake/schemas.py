"""Schemas for the six sheets of a shop-floor export and their data and metadata tables.

Table and column names are French, as on the terminals: ``code_of`` is a work order, ``arret`` a
stop, ``rebut`` scrap, ``atelier`` a workshop and ``trs`` overall equipment effectiveness (OEE).
"""

from dataclasses import dataclass, field

TEXT = "string"
COUNT = "int"
TIME = "timestamp_ntz"
AMOUNT = "decimal(10,2)"
SPEED = "decimal(10,4)"

LINEAGE_COLUMNS = {
    "_id": "bigint",
    "_source_file": TEXT,
    "_ingested_at": TIME,
    "_dag_run_id": TEXT,
}


@dataclass(frozen=True)
class Sheet:
    """A sheet of the export, its Bronze table and the type of each business column."""

    name: str
    table: str
    columns: dict[str, str] = field(compare=False, repr=False)

    @property
    def bronze_columns(self) -> dict[str, str]:
        return LINEAGE_COLUMNS | self.columns

    @property
    def bronze_schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.bronze_columns.items()
        )

    @property
    def validated_schema(self) -> str:
        return (
            f"{self.bronze_schema}, quality_score decimal(5,2), quality_flags string, "
            "validated_at timestamp_ltz, validated_dag_run_id string"
        )

    @property
    def quarantine_schema(self) -> str:
        return (
            f"{self.bronze_schema}, failed_rules array<string>, severity_max string, "
            "quarantined_at timestamp_ltz, quarantine_dag_run_id string"
        )


# The export format: sheet names, Bronze table names and business columns, in order.
_ORDER_CONTEXT = {"code_of": TEXT, "produit": TEXT, "atelier": TEXT, "machine": TEXT}

ORDERS = Sheet(
    "Realisations",
    "raw_excel_realisations",
    {
        "code_of": TEXT,
        "produit": TEXT,
        "atelier": TEXT,
        "ligne": TEXT,
        "machine": TEXT,
        "operateur": TEXT,
        "effectif_journalier": COUNT,
        "date_debut": TIME,
        "date_fin": TIME,
        "qte_prevue": COUNT,
        "qte_produite": COUNT,
        "qte_rebut": COUNT,
        "statut": TEXT,
    },
)
STOPS = Sheet(
    "Détails Arrêts",
    "raw_excel_arrets",
    {
        **_ORDER_CONTEXT,
        "date_debut": TIME,
        "date_fin": TIME,
        "duree_min": AMOUNT,
        "type_arret": TEXT,
        "motif": TEXT,
    },
)
SCRAP = Sheet(
    "Détails Rebuts",
    "raw_excel_rebuts",
    {
        **_ORDER_CONTEXT,
        "date_saisie": TIME,
        "quantite": COUNT,
        "motif": TEXT,
        "composant_cible": TEXT,
    },
)
READINGS = Sheet(
    "Détails Cadences",
    "raw_excel_cadences",
    {
        **_ORDER_CONTEXT,
        "qte_produite": COUNT,
        "duree_totale_min": AMOUNT,
        "duree_arrets_min": AMOUNT,
        "temps_net_min": AMOUNT,
        "cadence_reelle": SPEED,
        "cadence_theorique": SPEED,
        "ecart_pct": AMOUNT,
        "disponibilite_pct": AMOUNT,
        "performance_pct": AMOUNT,
        "qualite_pct": AMOUNT,
        "trs_pct": AMOUNT,
    },
)
PROGRESS = Sheet(
    "Détails Progressions",
    "raw_excel_progressions",
    {
        **_ORDER_CONTEXT,
        "date_rapport": TIME,
        "qte_produite": COUNT,
        "qte_rebut": COUNT,
        "cumul_prod": COUNT,
        "cumul_rebut": COUNT,
    },
)
CHANGEOVERS = Sheet(
    "Détails Changements",
    "raw_excel_changements",
    {
        "machine": TEXT,
        "of_precedent": TEXT,
        "of_suivant": TEXT,
        "date_debut": TIME,
        "date_fin": TIME,
        "duree_min": AMOUNT,
    },
)

# In load order: if a sheet fails, the remaining sheets of its workbook are not loaded.
SHEETS = (ORDERS, STOPS, SCRAP, READINGS, PROGRESS, CHANGEOVERS)

LEDGER_TABLE = "ingestion_log"
LEDGER_SCHEMA = (
    "log_id bigint, filename string, file_hash string, sheet_name string, rows_ingested int, "
    "ingested_at timestamp_ntz, dag_run_id string"
)
INGESTION_REPORT_SCHEMA = (
    "filename string, sheet_name string, file_hash string, status string, rows_ingested bigint, "
    "cause string, dag_run_id string, reported_at timestamp_ntz"
)
VIOLATION_SCHEMA = (
    "dag_run_id string, source_table string, source_row_id bigint, rule_code string, "
    "rule_family string, severity string, description string, is_violated boolean, "
    "checked_at timestamp_ntz"
)
RUN_LOG_SCHEMA = (
    "dag_run_id string, source_table string, rows_checked bigint, rows_valid bigint, "
    "rows_warning bigint, rows_critical bigint, rows_quarantined bigint, "
    "quality_rate_pct decimal(5,2), run_at timestamp_ntz"
)
WORKBOOKS_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
SITE_RULES_SCHEMA = (
    "rule_code string, source_table string, rule_family string, severity string, "
    "rule_label string, violated_when string"
)
