"""The 40 standard quality rules."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from plantlake.schemas import (
    CHANGEOVERS,
    ORDERS,
    PROGRESS,
    READINGS,
    SCRAP,
    STOPS,
    Sheet,
)

CRITICAL = "CRITICAL"
WARNING = "WARNING"
INFO = "INFO"


@dataclass(frozen=True)
class Rule:
    """A row-level SQL predicate that is true on a violation. A null result is not a violation.

    CRITICAL and WARNING rules send the row to quarantine; INFO rules only flag it.
    """

    code: str
    severity: str
    violated_when: str
    description: str | None

    @property
    def family(self) -> str:
        """The code's second letter: A structure, B time, C business, D completeness."""
        return self.code[1:2]

    @property
    def rejects(self) -> bool:
        return self.severity in (CRITICAL, WARNING)


@dataclass(frozen=True)
class OeeThresholds:
    """Percentage thresholds for flagging plausible readings. They never quarantine a row."""

    low: float = 80
    high: float = 100
    quality: float = 95


DEFAULT_THRESHOLDS = OeeThresholds()

RulesBySheet = dict[Sheet, tuple[Rule, ...]]


def _required_rule(code: str, severity: str, column: str, label: str) -> Rule:
    return Rule(
        code, severity, f"coalesce(trim({column}), '') = ''", f"{label} is missing"
    )


def _non_negative_rule(code: str, severity: str, column: str, label: str) -> Rule:
    return Rule(code, severity, f"{column} < 0", f"{label} is negative")


def _date_order_rule(code: str) -> Rule:
    return Rule(code, CRITICAL, "date_fin < date_debut", "Ends before it starts")


def _max_percentage_rule(code: str, column: str, label: str) -> Rule:
    return Rule(code, CRITICAL, f"{column} > 150", f"{label} above 150% cannot be real")


def _min_target_rule(code: str, column: str, label: str, target: float) -> Rule:
    return Rule(code, INFO, f"{column} < {target}", f"{label} is under {target:g}%")


def build_standard_rules(
    now: datetime, thresholds: OeeThresholds = DEFAULT_THRESHOLDS
) -> RulesBySheet:
    """Build each Bronze table's rules for a run at ``now``."""
    low, high = thresholds.low, thresholds.high
    valid_start_range = (
        f"TIMESTAMP_NTZ '2020-01-01' AND TIMESTAMP_NTZ '{now + timedelta(days=1)}'"
    )

    # The plant's rule codes, severities and limits. Stored flags and logs refer to these codes.
    return {
        ORDERS: (
            _required_rule("QA001", CRITICAL, "code_of", "Order code"),
            Rule("QA002", CRITICAL, "date_debut IS NULL", "Start is missing"),
            _non_negative_rule("QA003", CRITICAL, "qte_prevue", "Planned quantity"),
            _non_negative_rule("QA004", CRITICAL, "qte_produite", "Produced quantity"),
            _date_order_rule("QB001"),
            Rule(
                "QB003",
                WARNING,
                f"date_debut NOT BETWEEN {valid_start_range}",
                "Starts before 2020 or more than a day from now",
            ),
            Rule(
                "QC001",
                WARNING,
                "qte_prevue > 0 AND qte_produite > 3 * bigint(qte_prevue)",
                "Produced more than three times the plan",
            ),
            Rule(
                "QC002",
                CRITICAL,
                "qte_rebut > qte_produite",
                "Scrapped more than was produced",
            ),
            _required_rule("QD001", CRITICAL, "atelier", "Workshop"),
            _required_rule("QD002", CRITICAL, "machine", "Machine"),
            _required_rule("QD003", WARNING, "produit", "Product"),
        ),
        STOPS: (
            _required_rule("QA005", CRITICAL, "code_of", "Order code"),
            _non_negative_rule("QA006", WARNING, "duree_min", "Duration"),
            _date_order_rule("QB002"),
            Rule("QB005", WARNING, "date_debut IS NULL", "Start is missing"),
            Rule("QC007", WARNING, "duree_min > 1440", "Lasts more than a day"),
            _required_rule("QD004", WARNING, "motif", "Reason"),
            _required_rule("QD006", WARNING, "type_arret", "Stop type"),
        ),
        SCRAP: (
            _required_rule("QA007", CRITICAL, "code_of", "Order code"),
            Rule("QA008", CRITICAL, "quantite <= 0", "Quantity is not positive"),
            _required_rule("QD005", WARNING, "motif", "Reason"),
            _required_rule("QD007", INFO, "composant_cible", "Component at fault"),
        ),
        READINGS: (
            _required_rule("QA009", CRITICAL, "code_of", "Order code"),
            _non_negative_rule("QA010", WARNING, "qte_produite", "Produced quantity"),
            _max_percentage_rule("QC003", "trs_pct", "OEE"),
            _non_negative_rule("QC003B", CRITICAL, "trs_pct", "OEE"),
            Rule(
                "QC003C",
                INFO,
                f"trs_pct >= 0 AND trs_pct < {low}",
                f"OEE is under {low:g}%",
            ),
            Rule(
                "QC003D",
                INFO,
                f"trs_pct > {high} AND trs_pct <= 150",
                f"OEE is over {high:g}%",
            ),
            _max_percentage_rule("QC004", "disponibilite_pct", "Availability"),
            _min_target_rule("QC004B", "disponibilite_pct", "Availability", low),
            _max_percentage_rule("QC005", "performance_pct", "Performance"),
            _min_target_rule("QC005B", "performance_pct", "Performance", low),
            _max_percentage_rule("QC006", "qualite_pct", "Quality"),
            _min_target_rule("QC006B", "qualite_pct", "Quality", thresholds.quality),
        ),
        PROGRESS: (
            _required_rule("QA011", CRITICAL, "code_of", "Order code"),
            _non_negative_rule("QA012", WARNING, "qte_produite", "Produced quantity"),
            Rule(
                "QC008",
                WARNING,
                "cumul_rebut > cumul_prod",
                "Scrap counter exceeds production",
            ),
        ),
        CHANGEOVERS: (
            _required_rule("QA013", WARNING, "machine", "Machine"),
            _date_order_rule("QB004"),
            Rule("QC009", WARNING, "duree_min > 480", "Lasts more than a shift"),
        ),
    }
