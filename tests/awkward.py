"""Skewed test tables of mostly edge-case values, with a hot key on about a third of the rows.

All data is synthetic, and much of it is intentionally malformed.
"""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from claimsift.rulebook import (
    DECISIONS,
    INCIDENT_TYPES,
    KEY_DOCUMENTS,
    STATUS_BY_TIER,
    TIERS,
)
from claimsift.schema import CLAIM_COLUMNS, INPUT_COLUMNS
from tests.tables import CUES, answer, csv_record, upload

BLANKS = ["", " ", "\t\n", "\xa0", "\u3000\u2028", "\x85"]

TEXTS = [
    *BLANKS,
    "The car was STOLEN. It was red.",
    "Dented while parked! Then stolen?",
    "\u3000It cost $3.50 (engine OFF).\xa0Next.",
    'No full stop, but "quotes"\nand a second line',
    "Ends in a line break and a half while\r\n",
    "parked...really? ÉCRASÉE 🚗",
    'back\\slash\\", and more',
    "x" * 150,
]

DOCUMENTS = [
    "[]",
    " [ ] ",
    "",
    '[""]',
    '["", ""]',
    str(list(KEY_DOCUMENTS)).replace("'", '"'),
    str(list(KEY_DOCUMENTS[1:])).replace("'", '"'),
    '["Police_Report.pdf", 7, null, true, ["Medical_Bills.pdf"], {"a": "b"}, "7"]',
    '["Police_Report\\u002epdf", "police_report.pdf", "a, b", "Police_Report.pdf"]',
    '["Police_Report.pdf"] and more',
    '["Police_Report.pdf",]',
    "['Police_Report.pdf']",
    '{"files": ["Police_Report.pdf"]}',
    '"Police_Report.pdf"',
]

DECISION_PATHS = [
    "",
    " ",
    "7",
    "null",
    '"[1]"',
    "by hand",
    "[]",
    "{}",
    "[1",
    '[{}, 3, null, [{"rule": "nested"}]]',
    '[{"rule_name": "A", "rule": "B", "score": 0.35, "triggered": true}]',
    '[{"rule_name": 1, "rule": "B", "weight": "0.1", "score": 1e-1, "triggered": true}]',
    '[{"fired": 1, "triggered": true}]',
    '[{"Rule": "A", "weight": null, "fired": true}, {"weight": true, "fired": "true"}]',
    '{"rules_fired": [{"rule": "A", "weight": 0.7, "fired": true}, {"score": 1, "fired": true}]}',
    '{"rules_fired": {"rule": "A"}, "": null, "a.b": "\\u00e9", "n": -2.5, "t": false}',
    '{"a": 1, "a": 2}',
    '{"a": 1} trailing',
]

REPLIES = [
    answer(),
    answer(True),
    answer(notes=None),
    f"\n {answer(True)}\t",
    f"```json\n{answer(True, 'Two {braces} and a line\nbreak.')}\n```",
    f"3 issues: {answer(True)}",
    f"{answer(True)}] and so on",
    f"{answer()} {answer(True)}",
    f"[{answer(True)}]",
    '{"narrative_inconsistent": "YES", "fraud_score": 0.15, "triage_category": "High_Escalate"}',
    '{"narrative_inconsistent": -0.5, "fraud_score": "0.4", "triage_category": 3}',
    '{"narrative_inconsistent": "2", "ai_initial_notes": [1,"a"], "ai_recommended_action": false}',
    '{"narrative_inconsistent": 0, "Ai_Initial_Notes": "wrong case", "fraud_score": 1}',
    '{"narrative_inconsistent": true, "narrative_inconsistent": true}',
    '{"narrative_inconsistent": true,}',
    "{'narrative_inconsistent': true}",
    '{"fraud_score": NaN}',
    '{"narrative_inconsistent":',
    "I cannot tell.",
    "} {",
    "null",
    "42",
    "1, 2",
    "{}",
    "",
    None,
]

AMOUNTS = [
    -450.0,
    0.0,
    0.125,
    1.005,
    2.675,
    24999.99,
    25e3,
    5e4,
    50000.01,
    7e4,
    70000.01,
    1.2e9,
]
DATES = [
    date(2024, 2, 29) + timedelta(days)
    for days in (0, 1, 30, 31, 365, 366, 367, 500, 600)
]

# Timestamps around a spring-forward DST transition and around a month boundary.
TIMESTAMPS = [
    start + timedelta(minutes=minutes, microseconds=micros)
    for start in (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 31, 23))
    for minutes in (0, 30, 60, 120)
    for micros in (-1, 0, 1)
]

CLAIM_VALUES = {
    "claimant_name": ["Ann Test", "ANN TEST", "Zoë Test", "", "Test, Jr.", "N/A"],
    "age": [-3, 0, 29, 30, 999],
    "months_as_customer": [-1, 0, 14],
    "policy_bind_date": DATES,
    "policy_state": ["QA", "qa", ""],
    "insured_zip": ["01234", "1234", ""],
    "insured_sex": ["FEMALE", "MALE", "?"],
    "incident_date": DATES,
    "incident_type": [*INCIDENT_TYPES, "parked car", "Parked Car ", "All", ""],
    "incident_severity": ["Minor Damage", "Total Loss", ""],
    "authorities_contacted": ["Ambulance", "Ambulance", "ambulance", "Police"],
    "incident_state": ["QA", "QB"],
    "incident_city": ["Testford", ""],
    "incident_location": ["1 Test Road", "2 Test Road"],
    "incident_hour_of_the_day": [-1, 0, 5, 6, 23, 24],
    "bodily_injuries": [0, 0, 1],
    "witnesses": [-1, 0, 0, 2],
    "police_report_available": ["YES", "NO", "?", "no", "NO ", ""],
    "total_claim_amount_usd": AMOUNTS,
    "injury_claim_usd": [0.0, -0.0, 25e3],
    "property_claim_usd": [0.0, 0.01],
    "vehicle_claim_usd": [0.0, 25e3, 7e4],
    "auto_make": ["Testmobile", " ", "NONE"],
    "auto_year": [0, 2020],
    "fraud_reported": ["Y", "Y", "N", "N", "y", "N "],
    "processing_status": ["Pending", "Pending", "pending", *STATUS_BY_TIER.values()],
    "submitted_docs": DOCUMENTS,
    "num_docs_submitted": [0, 2, 8],
    "claim_narrative": TEXTS,
    "police_report_text": TEXTS,
    "ai_initial_notes": [
        "",
        " ",
        "🚗" * 130,
        "A VEHICLE THEFT of $25,500, or $3.50, or $25,500.",
    ],
    "ai_triage_category": [*TIERS, *TIERS, "high_escalate", "All", "Ａ", "🚩"],
    "ai_fraud_score": [*[None] * 7, 0.0, 0.125, 0.35, 0.6, 0.8, 1.0, 1.2, -0.25],
    "ai_recommended_action": [
        "",
        "APPROVE it",
        "Escalate_to senior adjuster",
        "🚗" * 50,
    ],
    "ai_decision_path": DECISION_PATHS,
    "ai_model_used": ["old-model", ""],
    "ai_prompt_version": ["v0.9", "v1.0", "V1.0"],
    "ai_processed_at": TIMESTAMPS,
    "adjuster_id": ["A1", " A1", ""],
    "adjuster_final_decision": [*DECISIONS, "approve"],
    "adjuster_overrode_ai": ["Yes", "No", "yes"],
    "adjuster_override_reason": [*BLANKS, "New evidence"],
    "adjuster_reviewed_at": TIMESTAMPS,
}

EDGE_CASE_FIELD_VALUES = {
    "age": [
        "+7",
        "007",
        " 7",
        "7.0",
        "٧",
        "9223372036854775807",
        "9223372036854775808",
        "None",
    ],
    "total_claim_amount_usd": [
        "1e3",
        ".5",
        "5.",
        "1e999",
        "NaN",
        "1d",
        "1,000",
        "7\n",
        "NULL",
    ],
    "incident_date": [
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        "2025-01-05 ",
        "null",
        "?",
    ],
    "policy_state": ["🚗" * 5, "🚗" * 6, "ABCDE "],
    "ai_processed_at": [
        "2025-01-05T10:20:30.5",
        "2025-01-05 10:20",
        "2025-01-05T10:20:30Z",
    ],
}


def generate_edge_case_tables(seed: int = 1, size: int = 600) -> dict[str, list[dict]]:
    rng = Random(seed)

    def choose_or_null(values: list):
        return None if rng.random() < 0.1 else rng.choice(values)

    def generate_claim_id() -> str | None:
        regular_id = f"C{rng.randrange(size // 2)}"
        return choose_or_null(
            ["HOT"] * 4
            + [regular_id] * 6
            + [rng.choice(["", "hot", "HOT ", "é", "🚗"])]
        )

    def generate_claim() -> dict:
        policy_number = choose_or_null(["FLEET", "", f"P{rng.randrange(size)}"])
        values = {
            column: choose_or_null(choices) for column, choices in CLAIM_VALUES.items()
        }
        return {
            "claim_id": generate_claim_id(),
            "policy_number": policy_number,
            **values,
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    # Deduplicate on the sample's sort keys: ties between distinct rows make it nondeterministic.
    sort_keys = (
        "claim_id",
        "ai_triage_category",
        "ai_fraud_score",
        "total_claim_amount_usd",
    )
    generated_claims = (generate_claim() for _ in range(size))
    claims = list(
        {tuple(row[key] for key in sort_keys): row for row in generated_claims}.values()
    )

    def generate_csv_record() -> str:
        values = dict(rng.choice([generate_claim(), rng.choice(claims)]))
        if rng.random() < 0.4:
            column = rng.choice(list(EDGE_CASE_FIELD_VALUES))
            values[column] = rng.choice(EDGE_CASE_FIELD_VALUES[column])
        invalid_columns = (*CLAIM_COLUMNS, "extra", "more")[
            : rng.choice([1, 45, 47, 59, 61, 62])
        ]
        columns = rng.choices(
            [INPUT_COLUMNS, CLAIM_COLUMNS, invalid_columns], [6, 3, 1]
        )[0]
        return csv_record(
            values, columns, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )

    large = [generate_csv_record() for _ in range(size // 2)]
    small = [generate_csv_record() for _ in range(20)]
    files = {
        "large.csv": large,
        "small b.csv": small,
        "small a.csv": small,
        "_resent+again.csv": small,
        "reversed.csv": small[::-1],
        "shorter.csv": small[:-1],
        "header only.csv": [],
        "header/too.gz": [],
    }
    uploads = [
        row
        for i, (file_name, records) in enumerate(files.items())
        for row in upload(records, file_name, i * size, TIMESTAMPS[(i + 1) // 2])
    ]

    replies = [
        {
            "reply_id": i - 5,
            "claim_id": generate_claim_id(),
            "model_name": rng.choice(["model-a", "Model-A"]),
            "replied_at": rng.choice(TIMESTAMPS),
            "ai_raw": rng.choice(REPLIES),
        }
        for i in range(size)
    ]
    decisions = [
        {
            "decision_id": i,
            "claim_id": generate_claim_id(),
            "adjuster_id": choose_or_null(
                ["A1", "A1", "\xa0A1\u3000", "a 1\n", rng.choice(BLANKS)]
            ),
            "decision": choose_or_null([*DECISIONS, *DECISIONS, "approve", "Hold"]),
            "remarks": choose_or_null(
                ["Fine.", "Fine.", " it's fine ", "\u200b", rng.choice(BLANKS)]
            ),
            "override_ai": choose_or_null(["Yes", "Yes", "No", "yes"]),
            "override_reason": choose_or_null(["New evidence", *BLANKS[:3]]),
            "submitted_at": rng.choice(TIMESTAMPS),
        }
        for i in range(size // 2)
    ]
    requests = [
        {
            "request_id": i,
            "requested_at": rng.choice(TIMESTAMPS),
            "screen": rng.choice(["queue", "detail", "decision", "decision", "Queue"]),
            "claim_id": generate_claim_id(),
            "tier_filter": choose_or_null(["All", "all", "", *TIERS]),
            "incident_filter": choose_or_null(
                ["All", "", "Parked Car", "Vehicle Theft"]
            ),
        }
        for i in range(size // 2)
    ]
    edge_case_cues = [
        ("Vehicle Theft", "STOLEN"),
        ("Weather Damage", ""),
        ("", "écrasée"),
        ("X", "\n"),
    ]
    cues = CUES + [
        {"cue_id": 10 + i, "incident_type": incident_type, "cue": cue}
        for i, (incident_type, cue) in enumerate(edge_case_cues)
    ]

    def generate_decimal() -> Decimal:
        return Decimal(rng.choice([-10, 0, 5, 15, 30, 45, 100, 150])) / 100

    scenarios = [
        {
            "scenario_id": i,
            "scenario_name": f'the "{i}" plan',
            **{f"weight_r{rule}": generate_decimal() for rule in range(1, 7)},
            **{
                f"{tier}_score": generate_decimal()
                for tier in ("critical", "high", "medium")
            },
            "high_amount": rng.choice(AMOUNTS),
            "medium_amount": rng.choice(AMOUNTS),
        }
        for i in range(12)
    ]
    return {
        "claims": add_duplicates(claims) + [{}],
        "upload_records": rng.sample(uploads, len(uploads)),
        "model_replies": add_duplicates(replies),
        "adjuster_decisions": add_duplicates(decisions),
        "portal_requests": add_duplicates(requests),
        "narrative_cues": cues,
        "rule_scenarios": scenarios,
    }
