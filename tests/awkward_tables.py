"""Small input tables covering the edge cases of every rule. All data is synthetic."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from lossbook.schemas import EXPORT_COLUMNS
from lossbook.taxonomy import CATEGORIES, SEVERITIES
from tests.support import Rows

SKEWED_INCIDENT_ID = "HOT"
START_TIME = datetime(2025, 12, 24)

_UNITS = [
    "Retail",
    "RETAIL",
    " retail\t",
    "back-office",
    "people's b2b",
    "CRÉDIT",
    " ",
    None,
]
_REGIONS = ["QP", "QR", "QZ", "qp", " QP ", "\tQR", "XA", "", None]
_CATEGORIES = [
    *CATEGORIES[1:4] * 3,
    "EXTERNAL FRAUD",
    "\xa0internal fraud ",
    "Model risk",
    None,
]
_SUB_CATEGORIES = [
    "Cloned Cards",
    "Cloned Cards",
    "Hidden Fees",
    " Hidden Fees",
    "Other",
    None,
]
_SEVERITIES = [*SEVERITIES, *SEVERITIES, "high", " Low", None]
_STATUSES = ["Open", "In Progress", "Closed", "Closed", "Closed ", "closed", None]
_EDGE_CASE_DATES = [
    *[
        "2025-02-30",
        "31/02/2025",
        "2025-2-03",
        " 2025-02-03",
        "2025-02-03\n",
        "0000-01-01",
    ],
    *[
        "03.02.2025",
        "03/02/2025",
        "02/13/2025",
        "2025/02/03",
        "20250203",
        "2025-02-03T00:00",
    ],
    *[
        "２０２５-02-03",
        "2024-02-29",
        "1998-05-17",
        "2026-09-02",
        "2026-09-01",
        "NA",
        "",
        None,
    ],
]
_EDGE_CASE_NUMBERS = [
    *[
        "0",
        "-12.5",
        " 7 ",
        "+.5",
        "8.",
        "1.5e+03",
        "0.125",
        "10.005",
        "1e999",
        "12,50",
        "7d",
    ],
    *["inf", "NaN", "\t7", "7\n", "0x10", "1_000", ".", "N/A", "", None],
]
_SENTENCES = [
    "Unauthorized transfers were booked by an insider.",
    "Fraud was found.\nAn employee told us.",
    "Fraud was found.\rAn employee told us.",
    "A teller viewed records without any permission.",
    "She accessed it on a personal\xa0phone.",
    "A HACKER drained EUR 9,300 and €12.500,5 from two accounts.",
    "Skimming and a network failure were reported in the Café.",
    "A harassment claim was filed in Brno.",
    "A bond was missold, EUR50 or EUR ., maybe EUR 1234567890123456.",
    "Vandalé, éfire, fire_door, fire², 𝐀fire and misfire; EUR ١٢٣.",
    "\N{WARNING SIGN}\N{VARIATION SELECTOR-16}fire",
    "An outage followed the phishing wave.",
    "The system down time cost EUR\xa07.300,25.",
    "A double-debit hit Linz, Linz, Graz, Brno, Cluj and Split for EUR 50.",
    "Settlement slipped to T+2; ransom (paid) and a write-off, c:\\ +++",
    "Nothing notable happened with these ledgers.",
    "These ledgers look notable.",
]
_EDGE_CASE_REPLIES = [
    *[
        "{}",
        "[1]",
        "no idea",
        "",
        "} {",
        '{"severity": "Low"} {"severity": "High"}',
        None,
    ],
    *['{"a": 1}] {"b": 2}', '{"a": 1},{"b": 2}', '{"a": 1,}', "{'a': 1}", '{"a": NaN}'],
    *['{"a": 01}', '{"a": "two\nlines"}', '{"Severity": "High"}'],
    '{"nested": {"severity": "High"}}',
]
_ESTIMATES = [
    0,
    950,
    950,
    12.5,
    -3,
    1e9,
    "12",
    " 1.5e4",
    "lots",
    "true",
    "",
    True,
    False,
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate every input table, shuffling in duplicate rows where a table allows them."""
    rng = Random(seed)

    def with_duplicates(rows: Rows) -> Rows:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
        )
        return rng.sample(rows, len(rows))

    return {
        "raw_incidents": [
            {"ingest_seq": seq, **_make_export_row(rng)}
            for seq in rng.sample(range(2000), 700)
        ],
        "export_files": [
            _make_file_row(rng, "file_id", n, _random_csv_content(rng))
            for n in range(40)
        ],
        "landed_incidents": with_duplicates(
            [_make_landed_row(rng, seq) for seq in range(700)]
        ),
        "incident_updates": with_duplicates(
            [_make_update_row(rng, n) for n in range(600)]
        ),
        "incident_reports": with_duplicates(
            [_make_report_row(rng, n) for n in range(-5, 400)]
        ),
        "report_batches": [
            _make_file_row(rng, "batch_id", n, _random_json_content(rng))
            for n in range(60)
        ],
        "model_replies": with_duplicates([_make_reply_row(rng, n) for n in range(600)]),
        "analyst_labels": [_make_label_row(rng, n) for n in range(600)],
        "risk_taxonomy": [
            {"sub_category": "Cloned Cards", "risk_category": CATEGORIES[1]},
            {"sub_category": "Hidden Fees", "risk_category": CATEGORIES[3]},
        ],
        "triage_rules": _make_phrase_rules(rng),
    }


def _random_incident_id(rng: Random) -> str:
    return SKEWED_INCIDENT_ID if rng.random() < 0.3 else f"I-{rng.randrange(400)}"


def _random_raw_incident_id(rng: Random) -> str | None:
    edge_case_ids = [
        None,
        "",
        "NA",
        " I-1",
        "i-1",
        "É",
        "😀",
        "ﬁ",
        "RPT-7",
        "RPT-8",
        "RPT-9",
    ]
    return rng.choice(edge_case_ids) if rng.random() < 0.1 else _random_incident_id(rng)


def _random_date_string(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_EDGE_CASE_DATES)
    days_back = rng.randrange(12) if rng.random() < 0.4 else rng.randrange(1000)
    return (date(2026, 8, 31) - timedelta(days_back)).isoformat()


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp on a coarse grid so that ties and exact deadline matches are common."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return (
        START_TIME
        + timedelta(days=rng.randrange(0, 12), minutes=rng.choice([0, 0, 5, 10]))
        + jitter
    )


def _make_export_row(rng: Random) -> dict[str, str | None]:
    amount = f"{rng.lognormvariate(6, 2):.2f}"
    days = rng.choice(
        ["-1", "-0.5", "7", "7.5", "30", "31", "90", "91", "10000", "10001", "1e12"]
    )
    return {
        "incident_id": _random_raw_incident_id(rng),
        "date_occurred": _random_date_string(rng),
        "date_reported": _random_date_string(rng),
        "business_unit": rng.choice([*_UNITS, "NA", " NA "]),
        "region": rng.choice(_REGIONS),
        "risk_category": rng.choice(_CATEGORIES),
        "sub_category": rng.choice(_SUB_CATEGORIES),
        "description": rng.choice(
            ['a, "b"', "two\r\nlines", "c:\\", ' pad\n""', "#", "null", "😀"]
        ),
        "severity": rng.choice(_SEVERITIES),
        "financial_impact_eur": (
            rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.3 else amount
        ),
        "status": rng.choice(_STATUSES),
        "resolution_days": (
            rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.3 else days
        ),
        "reported_by_role": rng.choice(["Clerk", "Clerk ", "Agent", "<NA>"]),
        "control_failure": rng.choice(
            ["True", "TRUE", "1", "False", "yes", " True", None]
        ),
    }


def _make_file_row(
    rng: Random, id_column: str, file_id: int, content: str | None
) -> dict:
    return {
        id_column: file_id,
        "file_name": f"file_{file_id}",
        "delivered_at": _random_timestamp(rng),
        "content": content,
    }


def _random_csv_content(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [None, "", "\n\n", "\N{BYTE ORDER MARK}", "incident_id", '"incident_id']
        )
    header = rng.sample(EXPORT_COLUMNS, rng.choice([14, 14, 11]))
    header += rng.choice([[], ["x", "status"]])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    buffer.write(rng.choice(["", "", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\r\n"]))
    writer.writerow(header)
    for _ in range(rng.randrange(12)):
        fields = [_make_export_row(rng).get(name) for name in header]
        writer.writerow(
            rng.choice([fields] * 6 + [fields[:5], [*fields, ""], [], [""]])
        )
    return rng.choice(
        [
            buffer.getvalue(),
            buffer.getvalue().rstrip(),
            buffer.getvalue() + 'a,"cut ""\n',
        ]
    )


def _make_landed_row(rng: Random, landing_seq: int) -> dict:
    amount = round(rng.lognormvariate(6, 2), 2)
    return {
        "landing_seq": landing_seq,
        "landed_at": datetime(2026, 8, 1)
        + timedelta(days=rng.randrange(-400, 100, 10)),
        "source_system": rng.choice(["forms", "upload"]),
        "incident_id": _random_raw_incident_id(rng),
        "date_occurred": _random_date_string(rng),
        "business_unit": rng.choice(_UNITS),
        "region": rng.choice(_REGIONS),
        "risk_category": rng.choice(_CATEGORIES),
        "sub_category": rng.choice(_SUB_CATEGORIES),
        "severity": rng.choice(_SEVERITIES),
        "financial_impact_eur": rng.choice(
            [amount, amount, amount, 500.0, 500.0, 0.0, -7.5, None]
        ),
        "status": rng.choice(_STATUSES),
    }


def _make_update_row(rng: Random, update_id: int) -> dict:
    incident_id = _random_incident_id(rng)
    return {
        "update_id": update_id,
        "incident_id": incident_id,
        "changed_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
        "change_type": rng.choice(
            ["amend"] * 6 + ["merge"] * 3 + ["withdraw", "Amend"]
        ),
        "status": rng.choice([*_STATUSES, None]),
        "severity": rng.choice([*_SEVERITIES, None]),
        "financial_impact_eur": rng.choice([None, float(rng.randrange(1000))]),
        "merged_into": rng.choice(
            [_random_incident_id(rng)] * 10 + [incident_id, None]
        ),
    }


def _random_text(rng: Random) -> str:
    return " ".join(rng.sample(_SENTENCES, rng.choice([0, 1, 1, 1, 2, 3])))


def _make_report_row(rng: Random, report_id: int) -> dict:
    return {
        "report_id": report_id,
        "submitted_at": rng.choice([_random_timestamp(rng)] * 5 + [None]),
        "received_at": _random_timestamp(rng),
        "incident_id": rng.choice(
            [_random_raw_incident_id(rng), _random_incident_id(rng), None]
        ),
        "business_unit": rng.choice(_UNITS),
        "incident_text": rng.choice([_random_text(rng)] * 20 + [None]),
    }


def _random_json_content(rng: Random) -> str | None:
    texts = [_random_text(rng) for _ in range(rng.randrange(6))]
    valid = json.dumps(
        texts, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    invalid = [
        None,
        "",
        valid[:-1],
        valid * 2,
        '["a", null]',
        '["a", 1]',
        '[["a"]]',
        '["a",]',
    ]
    invalid += ['{"a": []}', '"a"', "['a']", '["two\nlines"]', '["\\x"]']
    return rng.choice(invalid) if rng.random() < 0.4 else f" {valid}\n"


def _make_reply_row(rng: Random, reply_id: int) -> dict:
    payload = {
        "risk_category": rng.choice([*_CATEGORIES, 3]),
        "severity": rng.choice([*_SEVERITIES, True]),
        "estimated_financial_impact_eur": rng.choice([*_ESTIMATES, [], {}, [1]]),
        "recommended_action": rng.choice(["Call {them}.", None]),
        "key_entities": rng.choice(
            [["Brno", 7, False, None], [], "Brno", {"a": "b"}, None]
        ),
        "rationale": rng.choice(['It says "é".', None]),
    }
    text = json.dumps(
        {key: value for key, value in payload.items() if rng.random() < 0.9}
    )
    return {
        "reply_id": reply_id,
        "report_id": 1 if rng.random() < 0.2 else rng.randrange(420),
        "replied_at": _random_timestamp(rng),
        "provider": rng.choice(["first", "second"]),
        "latency_ms": rng.choice([rng.randrange(3000), None]),
        "call_error": rng.choice([None] * 12 + ["timeout", ""]),
        "reply_text": rng.choice(
            [text, text, f"```json\n{text}\n```", rng.choice(_EDGE_CASE_REPLIES)]
        ),
    }


def _make_label_row(rng: Random, label_id: int) -> dict:
    return {
        "label_id": label_id,
        "report_id": rng.choice([1, rng.randrange(60), rng.randrange(420)]),
        "analyst_id": rng.randrange(6),
        "labeled_at": _random_timestamp(rng),
        "risk_category": rng.choice(
            [CATEGORIES[1]] * 9 + [*CATEGORIES[:3], "other", None]
        ),
        "severity": rng.choice(_SEVERITIES),
    }


def _make_phrase_rules(rng: Random) -> Rows:
    phrases = [
        "fire",
        "FIRE",
        "T+2",
        "ransom (paid)",
        "write.off",
        "",
        " ",
        "+++",
        "c:\\",
        "café",
    ]
    phrases += [
        "an outage",
        "outage followed",
        "out",
        "(paid) and",
        "vandale",
        "EUR 9",
        ". an",
    ]
    return [
        {
            "rule_id": rule_id,
            "phrase": phrase,
            "risk_category": rng.choice(CATEGORIES),
            "severity": rng.choice(SEVERITIES),
        }
        for rule_id, phrase in zip(
            rng.sample(range(100), len(phrases)), phrases, strict=True
        )
    ]
