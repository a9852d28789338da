"""Tests for PII detection and redaction. All addresses, numbers and codes are synthetic."""

import re
from hashlib import sha256

from pyspark.sql.functions import col, inline

from claimsift.llm import queries
from claimsift.llm.mentions import mentions
from claimsift.llm.personal_data import (
    BootstrapConfig,
    bootstrap,
    find_personal_data,
    redact,
)
from tests.llm.corpus import assert_rows, documents, read_rows, table


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    values = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_scan(doc: dict) -> dict:
    text = doc["text"] or ""
    spans = sorted(
        (match.start(), priority, match.end(), pii_type)
        for priority, (pii_type, (pattern, is_valid)) in enumerate(PII_PATTERNS.items())
        if pii_type != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, end, pii_type in spans
    )
    return {
        "doc_id": doc["doc_id"],
        **{
            f"n_{pii_type}": sum(span[3] == pii_type for span in spans)
            for pii_type in PII_PATTERNS
        },
        "base_sha256": sha256(serialized_spans.encode()).hexdigest(),
    }


def make_bootstrap_corpus() -> list[str]:
    """Build a corpus that takes two bootstrap iterations to learn its context patterns.

    Seed emails yield the 'reach me at' context, and the codes it matches then yield
    'member'. The order references should yield no pattern.
    """
    return [
        "Member ZZ-99999",
        "Reach me at 2024-01-31, room 12, or see order AB-777777.",
        *(f"Reach me at person{n}@mail.test" for n in range(90)),
        *(f"Reach me at KX-{10_000 + n}" for n in range(20)),
        *(f"Member KX-{10_000 + n}" for n in range(20)),
        *(f"See order AB-{500_000 + n}" for n in range(50)),
        *["See order same@mail.test"] * 200,
    ]


def test_seed_spans_match_reference_scan(spark, corpus_dir):
    expected = [reference_pii_scan(doc) for doc in read_rows(corpus_dir, "documents")]
    assert_rows(queries.personal_data_spans(spark, corpus_dir), expected)


def test_bootstrap_learns_patterns_from_previous_iteration_matches(spark):
    mentions_df = documents(spark, make_bootstrap_corpus()).select(
        inline(mentions(col("text")))
    )
    patterns, _ = bootstrap(mentions_df)
    iteration_by_pattern = dict(patterns.select("pattern", "turn").collect())
    assert iteration_by_pattern == {"at _": 1, "me at _": 1, "member _": 2}


def test_detects_unseen_identifiers_and_ignores_other_numbers(spark):
    docs = documents(spark, make_bootstrap_corpus())
    spans = dict(find_personal_data(docs).select("doc_id", "spans").collect())
    assert [span[:3] for span in spans[0]] == [(7, 15, "identifier")]
    assert (
        0.5
        <= spans[0][0].confidence
        < spans[100][0].confidence
        < spans[2][0].confidence
        == 1
    )
    assert spans[1] == spans[140] == []
    assert (
        find_personal_data(docs, BootstrapConfig(turns=1))
        .filter("doc_id = 0")
        .first()
        .spans
        == []
    )


def test_redaction_changes_only_detected_spans(spark):
    cases = {
        "🚗 a@b.test, é 10.0.0.1 or 10.0.0.256": "🚗 [EMAIL], é [IP] or 10.0.0.256",
        "+1 (555) 010-0000; 4111-1111-1111-1111!": "[PHONE]; [CARD]!",
        "x4111111111111111@1.2.3.4.test ends": "[EMAIL] ends",
        "clean": "clean",
        "": "",
        None: None,
    }
    rows = [(doc_id, text, "en", "s", -1) for doc_id in (1, 1, None) for text in cases]
    docs = table(spark, "documents", rows)
    redacted = redact(docs, find_personal_data(docs))
    assert redacted.dtypes == docs.dtypes
    assert_rows(
        redacted,
        [
            {
                "text": expected,
                "n_chars": -1 if expected == original else len(expected),
                "spans": "mine",
            }
            for original, expected in list(cases.items()) * 3
        ],
    )
