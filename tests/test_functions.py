import hashlib
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, expr, lit

from plantlake.functions import cells, keys, literals, numbers, text, times
from plantlake.runs import Run
from plantlake.schemas import AMOUNT, COUNT, SPEED
from tests.support.compare import to_records
from tests.support.extracts import at


@pytest.fixture
def check(spark):
    """Assert that an expression on the column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict) -> None:
        column = expr(expression) if isinstance(expression, str) else expression
        df = spark.createDataFrame(pa.table({"x": list(cases)})).select(
            "x", column.alias("y")
        )
        assert {row["x"]: row["y"] for row in to_records(df)} == cases

    return assert_cases


def test_normalizes_headers_to_column_names(check):
    cases = {
        "Date Début": "date_debut",
        "  DATE\u00a0\t DÉBUT\n": "date_debut",
        "Durée (min)": "duree_min",
        "Cadence Réelle (pcs/min)": "cadence_reelle",
        "Écart (%)": "ecart_pct",
        "Type": "type_arret",
        "Façon (Noël)": "façon__noël",
        "  ": "",
    }
    check(cells.resolve_alias(cells.normalize_header("x")), cases)


def test_null_tokens_require_exact_match(check):
    cases = {
        "N/A": None,
        "nan": None,
        "": None,
        " N/A": " N/A",
        "Null": "Null",
        " ": " ",
    }
    check(cells.nullify_null_tokens("x"), cases)


def test_parses_only_day_first_or_iso_timestamps(check):
    invalid = [
        "31/02/2026",
        "46115",
        "3/4/26",
        "2026-4-3",
        "2026-04-03T08:05",
        "3/4/2026 24:00",
    ]
    invalid += [
        "3/4/2026 8:05:60",
        "3/4/2026 8:05:00.5",
        "3/4/2026\n",
        "1/1/0000",
        "now",
    ]
    cases = {
        "3/4/2026 8:05": at("04-03 08:05"),
        " 03/04/2026 ": at("04-03"),
        "2026-04-03 08:05:09": datetime(2026, 4, 3, 8, 5, 9),
        "29/3/2026 2:30": at("03-29 02:30"),
    }
    check(cells.parse_timestamp("x"), cases | dict.fromkeys(invalid))


def test_integers_are_rounded_half_away_from_zero(check):
    cases = {
        "12.0": 12,
        "12.5": 13,
        "-12.5": -13,
        " +1e3 ": 1000,
        ".5": 1,
        "7.": 7,
        "0e999": 0,
    }
    cases |= {
        "0.4999999999999999999999": 0,
        "1e-999999999": 0,
        "2147483647.4": 2**31 - 1,
    }
    invalid = ["12,5", "85%", "1d", "Infinity", "1\t", "2147483647.5", "1e999999999"]
    check(cells.parse_number("x", COUNT), cases | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("kind", "largest", "too_large"),
    [
        (COUNT, "-2147483648", "-2147483649"),
        (AMOUNT, "99999999.994", "99999999.995"),
        (SPEED, "999999.9999", "1e6"),
    ],
)
def test_distinguishes_overflow_from_unparseable_values(
    check, kind, largest, too_large
):
    check(
        cells.is_overflow("x", f"'{kind}'"),
        {largest: False, too_large: True, "12,5": False},
    )
    check(
        cells.is_unparseable("x", f"'{kind}'"),
        {largest: False, too_large: False, "12,5": True},
    )


def test_extracts_product_code_and_label(check):
    parts = array(text.product_code("x"), text.product_label("x"))
    cases = {
        "[ P2 ] - X": ["P2", "X"],
        "[P3] X": ["P3", "[P3] X"],
        "[ ] - X": ["", "X"],
        "X [] [P4]": ["P4", "X [] [P4]"],
        "X": [None, "X"],
    }
    check(parts, cases)


def test_detects_planned_stops_by_keyword(check):
    cases = {
        "Non planifié": True,
        "MAINTENANCE PREVENTIVE": True,
        "Maintenance préventive": False,
    }
    check(text.is_planned_stop("x"), cases | {None: False})
    check(text.is_planned_stop("x", ["préventive"]), {"Maintenance PRÉVENTIVE": True})


def test_quoted_literal_escapes_special_characters(check):
    raw_text = "it's \\n ${not.a.setting} %_"
    check(f"x = {literals.quoted(raw_text)}", {raw_text: True})


def test_surrogate_key_preserves_separator_for_nulls(spark):
    key = (
        spark.sql("SELECT NULL AS a, 12 AS b")
        .select(keys.surrogate_key("a", "b"))
        .first()[0]
    )
    assert key == hashlib.md5(b"||12").hexdigest()


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.sql(
        "VALUES ('x', NULL), (NULL, 'x'), ('x', ''), ('x', NULL) AS t (a, b)"
    )
    assert df.select(keys.row_fingerprint("a", "b")).distinct().count() == 3


def test_percentages_round_ties_away_from_zero(check):
    check(
        numbers.rounded_percent("x", "32"),
        {29: Decimal("90.63"), -29: Decimal("-90.63")},
    )
    check(numbers.rounded_percent("201", "x"), {20_000: Decimal("1.01"), 0: None})


def test_durations_ignore_daylight_saving(spark):
    start, end = map(
        times.timestamp_literal, ("2026-03-29 02:30", "2026-03-29 04:00:30")
    )
    df = spark.range(1).select(start.alias("a"), end.alias("b"))
    assert df.select(times.minutes_between("a", "b")).first()[0] == 90.5


def test_calendar_attributes_use_iso_week_year(spark):
    df = spark.range(1).select(lit(date(2025, 12, 29)).alias("day"))
    calendar_row = df.select(
        keys.day_key("day"), *times.calendar_attributes("day")
    ).first()
    assert tuple(calendar_row) == (
        20251229,
        2026,
        12,
        "December ",
        1,
        1,
        "Monday   ",
        False,
    )


def test_run_context_rejects_timezone_aware_timestamp():
    with pytest.raises(ValueError, match="UTC"):
        Run("run", datetime.fromisoformat("2026-06-01T00:00+02:00"))
