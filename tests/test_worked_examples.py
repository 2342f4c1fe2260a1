"""Test queries on small inputs against hand-computed results. Replies and texts are synthetic."""

import math
from datetime import date, datetime

import pytest

from lossbook.catalog import get_all_queries
from lossbook.schemas import IMPACT, INPUT_SCHEMAS
from lossbook.sources.tables import table_path
from lossbook.taxonomy import PROCESS_MANAGEMENT
from tests.support import settings, collect_values, write_input

LONG_INTEGER = "1234567890" * 4 + "12"


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that writes input tables, runs a query and collects the sorted rows.

    Each table is a list: a string of space-separated column names, followed by the rows.
    The first column of its schema defaults to the 1-based row number.
    """

    def run_query(query_name: str, **tables: list) -> list[tuple]:
        for name, (columns, *rows) in tables.items():
            id_column = INPUT_SCHEMAS[name].names[0]
            records = [
                {id_column: row_number, **dict(zip(columns.split(), row, strict=True))}
                for row_number, row in enumerate(rows, 1)
            ]
            write_input(table_path(str(tmp_path), name), name, records)
        result_df = get_all_queries()[query_name](spark, str(tmp_path))
        return collect_values(result_df.orderBy(*result_df.columns), *result_df.columns)

    return run_query


def january(day: int) -> datetime:
    return datetime(2025, 1, day)


def test_parse_model_replies(result_of):
    def ok_row(impact=0.0, category="Unknown", severity="Unknown", entities=()):
        return (
            "ok",
            category,
            severity,
            impact,
            "",
            None if entities is None else [*entities],
            "",
        )

    def failed_row(outcome):
        return outcome, *[None] * 6

    impact_template = '{"estimated_financial_impact_eur": %s}'
    expected = {
        None: failed_row("call_failed"),
        "no braces": failed_row("bad_json"),
        "{} {}": failed_row("bad_json"),
        '{"severity": "Low",}': failed_row("bad_json"),
        impact_template % '"12,50"': failed_row("bad_impact"),
        impact_template % "[1]": failed_row("bad_impact"),
        impact_template % '" 1.5e3 "': ok_row(1500.0),
        impact_template % "true": ok_row(1.0),
        impact_template % '""': ok_row(),
        'Sure!\n```json\n{"risk_category": " x ", "severity": null}\n```': ok_row(
            0.0, " x ", None
        ),
        '{"Severity": "High", "inner": {"severity": "High"}}': ok_row(),
        '{"severity": 3, "key_entities": [1, true, null]}': ok_row(
            severity="3", entities=["1", "true", None]
        ),
        '{"key_entities": "one"}': ok_row(entities=None),
        f'{{"severity": {LONG_INTEGER}, "key_entities": [-{LONG_INTEGER}]}}': ok_row(
            severity=LONG_INTEGER, entities=[f"-{LONG_INTEGER}"]
        ),
        f'{{"key_entities": {{"a": 1}}, "severity": {LONG_INTEGER}}}': ok_row(
            severity=LONG_INTEGER, entities=None
        ),
    }
    replies = [
        "reply_text call_error",
        *[(text, None) for text in expected],
        ("{}", "timeout"),
    ]
    parsed = result_of("parse_model_replies", model_replies=replies)
    assert [row[2:] for row in parsed] == [
        *expected.values(),
        failed_row("call_failed"),
    ]


@pytest.mark.usefixtures("either_join")
def test_classify_by_custom_rules(result_of):
    rules = [
        "phrase severity",
        ("C++", "a"),
        ("card fraud", "b"),
        ("CARD", "c"),
        ("", "d"),
    ]
    rules += [("a.b", "e"), ("++", "f")]
    texts = ["Card fraud in c++ code", "card  fraud", "discard axb card_", "(++)", None]
    reports = ["incident_text", *[(text,) for text in texts]]
    rows = result_of(
        "classify_by_custom_rules", triage_rules=rules, incident_reports=reports
    )
    assert [(row[1], row[3], row[4]) for row in rows] == [
        (1, "a", 3),
        (3, "c", 1),
        (None, "Low", 0),
        (6, "f", 1),
        (None, "Low", 0),
    ]
    assert rows[-1][2] == PROCESS_MANAGEMENT


def test_analyst_agreement(result_of):
    # Analysts 1 and 2: observed agreement is 3/4, chance agreement is 1/2 * 1/4 + 1/2 * 3/4 = 1/2.
    categories_by_analyst = {1: "AABB", 2: "ABBB", 3: "A"}
    labels = [
        (report_id, analyst_id, january(2), category)
        for analyst_id, categories in categories_by_analyst.items()
        for report_id, category in enumerate(categories)
    ]
    superseded = (0, 1, january(1), "B")
    null_label = (0, 1, january(3), None)
    labels = [
        "report_id analyst_id labeled_at risk_category",
        *labels,
        superseded,
        null_label,
    ]
    assert result_of("analyst_agreement", analyst_labels=labels) == [
        (1, 2, 4, 0.75, 0.5),
        (1, 3, 1, 1.0, None),
        (2, 3, 1, 1.0, None),
    ]


UPDATES = [
    f"incident_id change_type changed_at status {IMPACT}",
    ("A", "amend", january(9), "Closed", None),
    ("A", "amend", january(2), "Open", 5.0),
    ("A", "amend", january(4), "Open", None),
    ("A", "amend", january(6), None, 7.0),
    ("A", "withdraw", january(7), "Gone", 9.0),
    ("A", "amend", january(9), "closed", None),
]


def test_incident_status_history(result_of):
    assert result_of("incident_status_history", incident_updates=UPDATES) == [
        ("A", 1, "Open", january(2), january(9), False),
        ("A", 2, "Closed", january(9), january(9), False),
        ("A", 3, "closed", january(9), None, True),
    ]


def test_status_at_report_time(result_of):
    reports = [
        "incident_id received_at",
        *[("A", january(day)) for day in (1, 2, 8, 9)],
    ]
    reports += [("a", january(9)), (None, january(9))]
    rows = result_of(
        "status_at_report_time", incident_updates=UPDATES, incident_reports=reports
    )
    assert rows == [
        (1, "A", None, None, None),
        (2, "A", "Open", january(2), 5.0),
        (3, "A", "Open", january(4), 7.0),
        (4, "A", "closed", january(9), 7.0),
        (5, "a", None, None, None),
    ]


def test_suspected_double_bookings(result_of):
    landed = [
        f"incident_id date_occurred region sub_category {IMPACT} source_system",
        ("B", "2025-01-01", "AT", "x", 5.0, "one"),
        ("A", "2025-01-01", " at", "x", 5.0, "one"),
        ("C", "2025-01-04", "AT", "x", 5.0, "two"),
        ("D", "2025-01-08", "AT", "x", 5.0, "two"),
        ("D", "2025-01-05", "AT", "x", 5.0, "two"),
        ("E", "2025-01-01", "AT", "x", 5.01, "one"),
        *[(incident_id, "2025-01-01", "AT", "x", 0.0, "one") for incident_id in "FG"],
    ]
    rows = result_of("suspected_double_bookings", landed_incidents=landed)
    assert rows == [("B", "A", 0, 5.0, True), ("C", "B", 3, 5.0, False)]


def test_time_to_close_curve(result_of):
    raw = [
        "incident_id date_occurred status resolution_days",
        ("A", "2026-01-01", "Closed", "1.2"),
        ("B", "2026-08-29", "Open", None),
        ("C", "2026-01-01", "Closed", "5"),
        ("D", "2026-01-01", "Closed", "9"),
        ("E", "2026-01-01", "Closed", "-1"),
    ]
    assert result_of("time_to_close_curve", raw_incidents=raw) == [
        (None, 2, 4, 1, pytest.approx(3 / 4)),
        (None, 5, 2, 1, pytest.approx(3 / 8)),
        (None, 9, 1, 1, 0.0),
    ]


def test_daily_incident_spikes(result_of):
    # A single incident is not a spike while the seven on March 1 are in its trailing 28-day window.
    days = ["2024-01-28"] + ["2024-03-01"] * 7 + ["2024-03-29", "2024-03-30"]
    landed = ["incident_id risk_category date_occurred"]
    landed += [(str(i), "x", day) for i, day in enumerate(days)]
    assert result_of("daily_incident_spikes", landed_incidents=landed) == [
        ("x", date(2024, 3, 1), 7, 0.0, 0.0),
        (
            "x",
            date(2024, 3, 30),
            1,
            pytest.approx(1 / 28),
            pytest.approx(math.sqrt(1 / 28)),
        ),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_loss_concentration(spark, result_of, ansi):
    losses = {
        "even": [0.1] * 10 + [0.004, -5.0],
        "huge": [1e22, 5.0, 7.0],
        "rounded": [1.005, 1.0],
        "vast": [1e300, 1e300, 5.0],
    }
    landed = [f"incident_id risk_category {IMPACT}"]
    landed += [
        (f"{k}{i}", k, loss)
        for k, vals in losses.items()
        for i, loss in enumerate(vals)
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert result_of("loss_concentration", landed_incidents=landed) == [
            ("even", 10, 1.0, 5, 8, 0.1),
            ("huge", 3, pytest.approx(1e22 + 12, rel=1e-15), 1, 1, 1.0),
            ("rounded", 2, 2.01, 1, 2, 101 / 201),
            ("vast", 3, pytest.approx(2e300, rel=1e-15), 2, 2, 0.5),
        ]


def test_month_end_backlog(result_of):
    raw = [
        "incident_id date_occurred status resolution_days",
        ("old", "1998-05-05", "closed", "1"),
        ("rounded up", "2024-01-31", "Closed", "0.1"),
        ("at once", "2024-02-10", "Closed", "-4"),
    ]
    rows = result_of("month_end_backlog", raw_incidents=raw)
    assert rows[:2] == [(None, "2024-01", 1, 0, 2), (None, "2024-02", 1, 2, 1)]
    assert [row[2:] for row in rows[2:]] == [(0, 0, 1)] * 30


def test_quarterly_loss_report(result_of):
    raw = [
        f"incident_id date_occurred {IMPACT}",
        ("A", "2024-01-01", "100"),
        ("B", "2024-03-31", "-30"),
        ("C", "2024-12-31", "5"),
        ("D", "2025-01-01", "1"),
    ]
    assert result_of("quarterly_loss_report", raw_incidents=raw) == [
        ("2024Q1", None, None, 2, 70.0, 100.0, 70.0),
        ("2024Q4", None, None, 1, 5.0, 5.0, 75.0),
        ("2025Q1", None, None, 1, 1.0, 1.0, 6.0),
    ]
