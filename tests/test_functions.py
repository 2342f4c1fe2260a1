"""Unit tests for column expressions."""

import re
from collections.abc import Callable
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lossbook.functions import dates, entities, incidents, money, parsing, text
from lossbook.functions.rules import BUILT_IN_RULES, Rule, RuleSet
from lossbook.taxonomy import CATEGORIES
from tests.support import create_df, collect_values


@pytest.fixture
def check(spark) -> Callable:
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(
        func: Callable[[Column], Column], cases: dict, input_type: str = "string"
    ) -> None:
        input_df = create_df(
            spark, f"given {input_type}", [(value,) for value in cases]
        )
        result_df = input_df.withColumn("result", func(F.col("given")))
        assert dict(collect_values(result_df, "given", "result")) == cases

    return assert_cases


def test_null_if_missing_requires_exact_match(check):
    check(
        text.null_if_missing,
        {"NA": None, "": None, " NA": " NA", "na": "na", None: None},
    )


def test_strip_trims_ascii_and_unicode_whitespace(check):
    check(
        text.strip, {"\t a b\xa0\N{EM SPACE}\r\n": "a b", " ": "", "€": "€", None: None}
    )


def test_title_case_capitalizes_each_letter_sequence(check):
    cases = {
        "HR": "Hr",
        "back-office": "Back-Office",
        "people's  b2b": "People'S  B2B",
        "ÉCLAIR crédit": "Éclair Crédit",
        "": "",
    }
    check(text.title_case, cases)


def test_canonicalize_preserves_unknown_labels(check):
    cases = {"EXTERNAL FRAUD": "External Fraud", "Model risk": "Model risk", None: None}
    check(lambda label: text.canonicalize(label, CATEGORIES), cases)


def test_normalize_code_trims_spaces_but_not_tabs(check):
    check(text.normalize_code, {" at ": "AT", "\tat": "\tAT"})


def test_parse_date_requires_exact_format_and_valid_date(check):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-1-01",
        "2025-01-01 ",
        "2025-01-01\n",
        "2025",
        None,
    ]
    check(parsing.parse_date, {**valid, **dict.fromkeys(invalid)})


def test_date_formats_are_tried_in_order(check):
    cases = {
        "03/02/2025": date(2025, 2, 3),
        "02/13/2025": date(2025, 2, 13),
        "31/02/2025": None,
    }
    check(lambda col: parsing.parse_date(col, ["dd/MM/yyyy", "MM/dd/yyyy"]), cases)


def test_timestamp_parsing_validates_time_part(check):
    valid = {
        "0001-01-01": datetime.min,
        "2025-03-09 02:30:59": datetime(2025, 3, 9, 2, 30, 59),
    }
    times = [
        " 24:00:00",
        " 10:00:60",
        " 10:00",
        "T10:00:00",
        " 1:00:00",
        " 10:00:00.5",
        " ",
    ]
    invalid = dict.fromkeys(f"2025-03-01{time}" for time in times)
    formats = [parsing.ISO_TIMESTAMP, parsing.ISO_DATE]
    check(lambda col: parsing.parse_date(col, formats), valid | invalid)


def test_timestamp_parsing_validates_date_part(check):
    valid = {
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2025-02-29",
        "2025-02-29 10:00:00",
        "0000-01-01",
        " 2025-01-01",
        "2025",
        "",
        None,
    ]
    formats = [parsing.ISO_TIMESTAMP, parsing.ISO_DATE]
    check(lambda col: parsing.parse_date(col, formats), valid | dict.fromkeys(invalid))


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "unsupported", ["d MMM yy", "yyyy-MM-dd mm", "yyyy-MM-dd HH:mm:ssZ", ""]
)
def test_parse_date_raises_on_unsupported_format(unsupported):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parsing.parse_date(lit(""), [unsupported])


def test_parse_number_accepts_only_finite_decimal_or_scientific_notation(check):
    valid = {"12": 12.0, " -1.5e+02 ": -150.0, ".5": 0.5, "+8.": 8.0}
    invalid = [
        "12,50",
        "7d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "\t7",
        ".",
        "",
        None,
    ]
    check(parsing.parse_number, {**valid, **dict.fromkeys(invalid)})


def test_parse_flag_never_returns_null(check):
    check(
        parsing.parse_flag,
        {"TRUE": True, "1": True, "yes": False, " true": False, None: False},
    )


def test_round_to_cents_rounds_half_to_even(check):
    cases = {0.125: 0.12, 0.375: 0.38, -0.125: -0.12, 1.7e308: 1.7e308, None: None}
    check(money.round_to_cents, cases, "double")


def test_periods_use_four_digit_years(check):
    check(
        dates.month_of,
        {date(2025, 3, 31): "2025-03", date(987, 1, 1): "0987-01"},
        "date",
    )
    check(
        dates.quarter_of,
        {date(2025, 3, 31): "2025Q1", date(987, 10, 1): "0987Q4"},
        "date",
    )
    assert dates.month_range("2024-11", "2025-01") == ("2024-11", "2024-12", "2025-01")


def test_business_days_skip_weekends_and_ignore_dst(check):
    next_friday = datetime(2025, 3, 14, 2, 30)
    cases = {datetime(2025, 3, day, 2, 30): next_friday for day in (7, 8, 9)}
    cases[datetime(2025, 3, 10)] = datetime(2025, 3, 17)
    check(dates.five_business_days_after, cases, "timestamp_ntz")


def test_unknown_severity_gets_default_score(check):
    check(incidents.severity_score, {"Low": 1, "Critical": 4, "high": None, None: None})
    check(
        lambda severity: incidents.severity_score(severity, 4),
        {"High": 3, "high": 4, None: 4},
    )


def test_aging_bucket_upper_bounds_are_inclusive(check):
    cases = {
        **dict.fromkeys([-1.0, 10_001.0]),
        **dict.fromkeys([None, -0.5, 7.0], "0-7 days"),
        **dict.fromkeys([7.5, 30.0], "8-30 days"),
        **dict.fromkeys([31.0, 90.0], "31-90 days"),
        **dict.fromkeys([91.0, 10_000.0], "90+ days"),
    }
    check(incidents.aging_bucket, cases, "double")


def test_first_match_respects_rule_order_and_word_boundaries(check):
    cases = {
        "unauthorized transfers by an insider": 1,
        "an insider made unauthorized transfers": 0,
        "fraud\nby staff": 0,
        "fraud\rby staff": 1,
        "viewed records without any permission": 2,
        "an outage followed the phishing wave": 3,
        "a harassment claim": 4,
        "a bond was mis-sold": 5,
        "vandals came": 6,
        "system unavailable": 7,
        "a double-debit": 8,
        "skimming, embezzlement and a network failure": 0,
        "éfire fire_door 𝐀fire": 0,
        "padding " * 5000 + "earthquake": 6,
    }
    check(BUILT_IN_RULES.first_match, cases)


def test_repeated_partial_matches_are_searched_in_linear_time(check):
    partial_matches = "fraud access without " * 20_000
    late_match = partial_matches + "x " * 50_000 + "permission"
    check(BUILT_IN_RULES.first_match, {partial_matches: 0, late_match: 2})


@pytest.mark.parametrize(
    "pattern",
    [
        *[rule.pattern for rule in BUILT_IN_RULES.rules],
        r"(big|small)? ?fire",
        r"(big|small) fire|leak",
        r"fire{1,2}|[a-z]+leak",
        r"big\b.*\bbig|leaks?\w*",
    ],
)
def test_optimized_rule_matching_agrees_with_python_regex(check, pattern):
    rng = Random(pattern)
    tokens = [*re.findall(r"(?<!\\)[a-z][a-z ]+", pattern), "é", "\n", "-", *[" "] * 9]
    samples = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(2000)]
    cases = {
        sample: bool(re.search(rf"(?<!\w)({pattern})(?!\w)", sample))
        for sample in samples
    }
    assert set(cases.values()) == {True, False}
    check(Rule(pattern, "any", "any").is_found_in, cases)


def test_supports_custom_rule_set(check):
    rules = RuleSet(
        (Rule(r"model\w* drift", "Model Risk", "Critical"),), default_category="Other"
    )
    cases = {"models drift": "Model Risk", "fire": "Other"}
    check(lambda col: rules.category_of(rules.first_match(col)), cases)


def test_key_entities_limits_terms_before_deduplicating(check):
    cases = {
        "Linz, Linz, Graz, Brno, Cluj, Split: EUR 50.": [
            "Linz",
            "Graz",
            "Brno",
            "Cluj",
            "EUR 50.",
        ],
        "The Café paid EUR50 to Al": ["The", "EUR50"],
        None: [],
    }
    check(entities.key_entities, cases)


def test_euro_amount_parses_comma_and_period_separators(check):
    cases = {
        **dict.fromkeys(["EUR 7,300.", "€7.300", "EUR 7300,,"], 7300.0),
        **dict.fromkeys(["EUR 7.300,25", "EUR 7,300.25."], 7300.25),
        **dict.fromkeys(["EUR .", "EUR 1234567890123456", "€١٢"]),
        "€,5": 0.5,
    }
    check(entities.euro_amount, cases)
