"""Parse spreadsheet text into column names and typed values.

These functions take and return SQL expressions, so they also work inside SQL lambdas.
"""

from collections.abc import Mapping, Sequence

from plantlake.functions.literals import quoted, quoted_list, string_map
from plantlake.schemas import AMOUNT, COUNT, SPEED, TEXT, TIME

# Cell values treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "#N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accented characters to fold in headers, and their ASCII replacements.
ACCENTED = "éèêàâùûîïôö"
UNACCENTED = "eeeaauuiioo"

# Maps normalized headers to Bronze column names where the two differ.
HEADER_ALIASES = {
    "type": "type_arret",
    "duree__min": "duree_min",
    "duree_totale__min": "duree_totale_min",
    "duree_arrets__min": "duree_arrets_min",
    "temps_net__min": "temps_net_min",
    "cadence_reelle__pcs_min": "cadence_reelle",
    "cadence_theorique__pcs_min": "cadence_theorique",
    "ecart": "ecart_pct",
    "disponibilite": "disponibilite_pct",
    "performance": "performance_pct",
    "qualite": "qualite_pct",
    "trs": "trs_pct",
}

_SEPARATOR = quoted(r"(?U)\s+|[^\p{L}\p{N}_]")
_NUMBER = quoted(r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z")
_DAY_FIRST = quoted(r"(\d+)/(\d+)/(\d+)")
_TIMESTAMP = quoted(
    r"\A *(\d\d?/\d\d?/(?!0000)\d{4}|(?!0000)\d{4}-\d\d-\d\d)( \d\d?:[0-5]\d(:[0-5]\d)?)? *\z"
)


def nullify_null_tokens(text: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace the text with null if it exactly matches a null token, without trimming."""
    return f"if({text} IN ({quoted_list(tokens)}), NULL, {text})"


def normalize_header(header: str) -> str:
    """Normalize a header to an identifier: ``Durée (min)`` becomes ``duree__min``."""
    folded = f"translate(lower({header}), '{ACCENTED}', '{UNACCENTED}')"
    return f"btrim(regexp_replace({folded}, {_SEPARATOR}, '_'), '_')"


def resolve_alias(name: str, aliases: Mapping[str, str] = HEADER_ALIASES) -> str:
    """Map a normalized header to its Bronze column name."""
    return f"coalesce({string_map(aliases)}[{name}], {name})"


def parse_timestamp(text: str) -> str:
    """Parse ``d/M/yyyy`` or ``yyyy-MM-dd``, with an optional time; anything else is null.

    The format is validated first because a cast alone would parse ``46115`` as a year.
    """
    year_first = f"regexp_replace({text}, {_DAY_FIRST}, '$3-$2-$1')"
    return f"if({text} RLIKE {_TIMESTAMP}, try_cast({year_first} AS {TIME}), NULL)"


def is_number(text: str) -> str:
    """Check for a number in decimal or scientific notation. ``12,5`` and ``85%`` do not match."""
    return f"({text} RLIKE {_NUMBER})"


def parse_number(text: str, sql_type: str) -> str:
    """Parse a number, rounding half away from zero; null if it is invalid or overflows the type."""
    magnitude = f"abs(try_cast({text} AS double))"
    rounded = (
        f"try_cast({text} AS {'decimal(10,0)' if sql_type == COUNT else sql_type})"
    )
    # Handle extreme exponents first, as a decimal cast would expand all their digits.
    return f"""CASE WHEN NOT {is_number(text)} OR {magnitude} > 1e20 THEN NULL
                    WHEN {magnitude} < 1e-20 THEN CAST(0 AS {sql_type})
                    ELSE try_cast({rounded} AS {sql_type}) END"""


def parse_as(text: str, sql_type: str) -> str:
    """Parse cell text as the given Bronze column type."""
    if sql_type == TEXT:
        return text
    return parse_timestamp(text) if sql_type == TIME else parse_number(text, sql_type)


def is_unparseable(text: str, column_type: str) -> str:
    """Check whether the text is malformed for a date or numeric column and silently becomes null."""
    return f"""CASE {column_type} WHEN '{TEXT}' THEN false
                                  WHEN '{TIME}' THEN {parse_timestamp(text)} IS NULL
                                  ELSE NOT {is_number(text)} END"""


def is_overflow(text: str, column_type: str) -> str:
    """Check whether the text is a number that overflows its column type."""
    when_clauses = " ".join(
        f"WHEN '{numeric_type}' THEN {parse_number(text, numeric_type)} IS NULL"
        for numeric_type in (COUNT, AMOUNT, SPEED)
    )
    return f"(CASE {column_type} {when_clauses} ELSE false END AND {is_number(text)})"
