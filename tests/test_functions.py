"""Edge case tests for the cleaning, scoring and display expressions."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyboard.functions import dates, display, numbers, scoring, text
from tallyboard.plans.bonus.targets import NETWORK_TARGETS


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input in `cases` to its expected value."""

    def assert_cases(expression, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = spark.createDataFrame(inputs, schema).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_strip_removes_only_leading_and_trailing_whitespace(check):
    padded = f"{text.WHITE_SPACE}a\t b{text.WHITE_SPACE}"
    check(
        text.strip("x"), "x STRING", {padded: "a\t b", text.WHITE_SPACE: "", None: None}
    )


def test_matches_pattern_allows_same_whitespace_as_strip(spark):
    df = spark.createDataFrame(
        [(f"{chr(code_point)}1",) for code_point in range(0x3100)], "x STRING"
    )
    assert df.filter(
        text.matches_pattern("x", "1") != (text.strip("x") == "1")
    ).isEmpty()


def test_full_name_trims_only_outer_spaces(check):
    cases = {
        ("A", "B"): "A B",
        (None, "B"): "B",
        (" A ", ""): "A",
        ("\tA", None): "\tA",
    }
    check(text.full_name("a", "b"), "a STRING, b STRING", {**cases, (None, None): ""})


def test_parse_plain_number_is_stricter_than_cast(check):
    valid = {" 12.5\t": 12.5, "-.5": -0.5, "5.": 5.0, "248050e-2": 2480.5, "+7": 7.0}
    invalid = dict.fromkeys(
        ["12d", "6f", "NaN", "inf", "1e999", "1,234", "1_000", "", ".", None]
    )
    check(numbers.parse_plain_number("x"), "x STRING", {**valid, **invalid})


def test_parse_formatted_number_strips_commas_and_dollar_signs(check):
    cases = {
        "1,110,809.90": 1110809.9,
        "$2,341,500": 2341500.0,
        "$-3": -3.0,
        "(12.00)": None,
    }
    check(numbers.parse_formatted_number("x"), "x STRING", cases)


def test_parse_strict_integer(check):
    valid = {" 12 ": 12, "+41": 41, "041": 41, "-3": -3, "999999999": 999999999}
    invalid = dict.fromkeys(["12.0", "1,024", "abc", "", "1000000000", "+-1", None])
    check(numbers.parse_strict_integer("x"), "x STRING", {**valid, **invalid})


def test_truncate_to_long_rounds_toward_zero_and_returns_null_on_overflow(check):
    cases = {-1.9: -1, 2480.5: 2480, -(2.0**63): -(2**63), 2.0**63: None, 1e300: None}
    check(numbers.truncate_to_long("x"), "x DOUBLE", cases)


def test_parse_iso_date_is_strict(check):
    invalid = ["2026-5-5", "2026-05-05\n", " 2026-05-05", "2026-05-05 00:00"]
    invalid += ["2026-02-30", "0000-01-01"]
    check(
        dates.parse_iso_date("x"),
        "x STRING",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize(
    "as_of, cases",
    [
        (
            date(2026, 5, 21),
            {"5/21": date(2026, 5, 21), "05/22": date(2025, 5, 22), "2/29": None},
        ),
        (date(2026, 1, 1), {"12/31": date(2025, 12, 31), "2/9/2030": date(2030, 2, 9)}),
        (
            date(2024, 3, 1),
            {"2/29": date(2024, 2, 29), "13/01": None, "0/5": None, "5/5/26": None},
        ),
        (date(2024, 2, 1), {"2/29": None}),
        (date(2025, 2, 1), {"2/29": None, "2/29/2024": date(2024, 2, 29)}),
    ],
)
def test_date_without_year_resolves_to_latest_occurrence(check, as_of, cases):
    check(dates.typed_date("x", as_of), "x STRING", cases)


def test_change_indicators(check):
    change = scoring.change_pct("now", "before")
    state = scoring.change_state(change, "lower", F.lit(False))
    indicator = F.concat_ws(
        " ",
        display.format_change(change, state),
        scoring.change_strength(change),
        state,
    )
    cases = {
        (1_160_000.0, 1_080_000.0, False): "▲ +7.4% med improving",
        (142.0, 128.0, False): "▲ +10.9% deep improving",
        (184_000.0, 195_000.0, False): "▼ -5.6% med worsening",
        (12.0, 14.0, False): "▼ -14.3% deep worsening",
        (47.0, 53.0, True): "▼ -11.3% deep improving",
        (68.2, 64.1, False): "▲ +6.4% med improving",
        (2.11, 2.30, True): "▼ -8.3% med improving",
        (2.09, 2.34, True): "▼ -10.7% deep improving",
        (21.0, 14.2, False): "▲ +47.9% deep improving",
        (28.0, 26.4, True): "▲ +6.1% med worsening",
        (103.0, 100.0, False): "▲ +3.0% med improving",
        (90.0, 100.0, False): "▼ -10.0% deep worsening",
        (99.99, 100.0, False): "▼ -0.0% light worsening",
        (5.0, 5.0, True): "▲ +0.0% light worsening",
        (-5.0, -5.0, False): "▲ +0.0% light improving",
        (50.0, -100.0, False): "▼ -150.0% deep worsening",
        (5.0, 0.0, False): "no prior data no_prior",
        (None, 5.0, False): "no prior data no_prior",
    }
    check(indicator, "now DOUBLE, before DOUBLE, lower BOOLEAN", cases)


def test_insufficient_data_takes_precedence_over_missing_prior(check):
    state = scoring.change_state("x", F.lit(True), F.lit(True))
    cases = dict.fromkeys([None, 4.0], "not enough data yet")
    check(display.format_change("x", state), "x DOUBLE", cases)


def test_change_pct_on_cents_is_exact_at_threshold(check):
    change = scoring.change_pct(numbers.to_cents("a"), numbers.to_cents("b"))
    cases = {
        (Decimal(n * 11) / 100, Decimal(n * 10) / 100): 10.0 for n in range(1, 400)
    }
    check(change, "a DECIMAL(18,2), b DECIMAL(18,2)", cases)


def test_pace_before_during_and_after_period(check):
    pace = scoring.straight_line_pace(
        "x", "day", F.lit(date(2026, 1, 1)), F.lit(date(2026, 6, 30))
    )
    cases = {
        (10.0, date(2025, 12, 31)): None,
        (10.0, date(2026, 1, 1)): 1810.0,
        (5_330_000.0, date(2026, 5, 21)): 6_842_056.74,
        (770_000.0, date(2026, 5, 21)): 988_439.72,
        (362.0, date(2026, 6, 30)): 362.0,
        (362.0, date(2026, 9, 1)): 362.0,
        (None, date(2026, 5, 21)): None,
    }
    check(F.round(pace, 2), "x DOUBLE, day DATE", cases)


@pytest.mark.parametrize(
    "metric, cases",
    [
        ("system_sales", {8e6: "beating", 6_842_056.74: "ontrack", 6.5e6: "ontrack"}),
        (
            "system_sales",
            {5.5e6: "behind", 5_499_999.99: "offtrack", math.nan: None, None: None},
        ),
        ("refacing_revenue", {988_439.72: "ontrack", 0.0: "offtrack"}),
        ("claim_pct", {2.11: "beating", 3.0: "beating", 4.0: "ontrack", 5.0: "behind"}),
        ("tat_days", {0.0: "beating", 25.0: "behind", 25.01: "offtrack"}),
    ],
)
def test_value_at_threshold_gets_better_tier(check, metric, cases):
    check(NETWORK_TARGETS[metric].tier("x"), "x DOUBLE", cases)


def test_currency_formatting(check):
    whole_dollar_cases = {1160000.0: "$1,160,000", -4321.0: "$-4,321", 2.5: "$2"}
    check(display.dollars("x"), "x DOUBLE", whole_dollar_cases)
    check(
        display.dollars("x", 2),
        "x DOUBLE",
        {1001.75: "$1,001.75", 0.125: "$0.12", None: None},
    )
    cases = {999.4: "$999", 184e3: "$184K", 999_600.0: "$1000K"}
    cases |= {3.4e9: "$3400.00M", -5e3: "$-5,000"}
    check(display.short_dollars("x"), "x DOUBLE", cases)


def test_percent_formatting_matches_python_near_rounding_ties(check):
    values = [step / 200 for step in range(-300, 3000)]
    check(
        display.percent_text("x", 2),
        "x DOUBLE",
        {value: f"{value:.2f}%" for value in values},
    )
    check(
        display.percent_text("x"),
        "x DOUBLE",
        {value: f"{value:.1f}%" for value in values},
    )


def test_durations_round_up_partial_days(check):
    cases = {0.0: "0d", 4.0: "4d", 20.5: "3w", 47.0: "6w 5d", 47.5: "6w 6d", None: "—"}
    check(display.or_dash(display.weeks_and_days("x")), "x DOUBLE", cases)


def test_format_ship_date_range(check):
    start_date = date(2026, 4, 23)
    end_date = date(2026, 5, 7)
    cases = {(start_date, end_date): "Ships 4/23–5/7", (None, end_date): None}
    check(display.format_ship_date_range("a", "b"), "a DATE, b DATE", cases)
