import json
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

from claimsift.operators.narrative import with_narrative_check
from claimsift.operators.scoring import NO_MODEL, score_without_model, triage_by_cues
from claimsift.rulebook import (
    CRITICAL,
    HIGH,
    KEY_DOCUMENTS,
    LOW,
    MEDIUM,
    MISSING_DOCUMENTS_PLACEHOLDER,
    TIERS,
    Rulebook,
)
from claimsift.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import CUES, BASE_TIMESTAMP, claim, make_df

SCORING_COLUMNS = (
    "police_report_available",
    "witnesses",
    "total_claim_amount_usd",
    "bodily_injuries",
    "authorities_contacted",
    "incident_hour_of_the_day",
    "claim_narrative",
)
FITS = "Hit while parked."
CONTRADICTS = "It was stolen."

SCORING_CASES = {
    "clean": (("YES", 1, 24999.99, 1, "Police", 12, FITS), 0.00, LOW),
    "lower amount edge": (("YES", 1, 25000, 1, "Police", 12, FITS), 0.00, MEDIUM),
    "upper amount edge": (("YES", 1, 70000, 1, "Police", 12, FITS), 0.00, MEDIUM),
    "just above it": (("YES", 1, 70000.01, 1, "Police", 12, FITS), 0.20, HIGH),
    "unknown report": (("?", 1, 1000, 1, "Police", 6, FITS), 0.25, LOW),
    "hour five counts": (("NO", 1, 1000, 1, "Police", 5, FITS), 0.35, MEDIUM),
    "exactly 0.30": (("YES", 0, 1000, 1, "Police", 12, CONTRADICTS), 0.30, MEDIUM),
    "just under high": (("NO", 0, 1000, 1, "Ambulance", 12, CONTRADICTS), 0.55, MEDIUM),
    "exactly 0.60": (("NO", 0, 80000, 1, "Police", 12, FITS), 0.60, HIGH),
    "high by score alone": (("NO", 0, 1000, 0, "Ambulance", 0, FITS), 0.65, HIGH),
    "just under critical": (("NO", 0, 80000, 0, "Ambulance", 12, FITS), 0.75, HIGH),
    "exactly 0.80": (("NO", 0, 1000, 0, "Ambulance", 0, CONTRADICTS), 0.80, CRITICAL),
    "everything": (("NO", 0, 80000, 0, "Ambulance", 3, CONTRADICTS), 1.00, CRITICAL),
    "case matters": (("no", 1, 1000, 0, "ambulance", 12, FITS), 0.00, LOW),
    "all null": ((None,) * 7, 0.00, LOW),
}


def score(spark, claims, **options):
    cues = make_df(spark, "narrative_cues", CUES)
    rows = score_without_model(
        make_df(spark, "claims", claims), cues, **options
    ).collect()
    return {row.claim_id: row for row in rows}


def test_scores_and_tiers_match_hand_computed_values(spark):
    rows = score(
        spark,
        [
            claim(name, **dict(zip(SCORING_COLUMNS, case[0])))
            for name, case in SCORING_CASES.items()
        ],
    )
    results = {
        name: (row.ai_fraud_score, row.ai_triage_category) for name, row in rows.items()
    }
    assert results == {name: case[1:] for name, case in SCORING_CASES.items()}


@pytest.fixture(scope="module")
def by_pattern(spark):
    """Return a scored claim for each of the 64 fired-rule combinations, keyed by bit pattern."""
    triggers = [
        {"police_report_available": "NO"},
        {"witnesses": 0},
        {"total_claim_amount_usd": 90000.0},
        {"bodily_injuries": 0, "authorities_contacted": "Ambulance"},
        {"incident_hour_of_the_day": 3},
        {"claim_narrative": CONTRADICTS},
    ]
    claims = []
    for bits in product("01", repeat=6):
        claims.append(claim("".join(bits)))
        for bit, trigger in zip(bits, triggers):
            claims[-1] |= trigger if bit == "1" else {}
    return score(spark, claims, now=BASE_TIMESTAMP)


def test_scores_are_exact_to_two_decimal_places(by_pattern):
    score_counts = Counter(row.ai_fraud_score for row in by_pattern.values())
    assert len(score_counts) == 19
    assert all(value == round(value, 2) for value in score_counts)
    assert sum(count for value, count in score_counts.items() if value >= 0.8) == 6


def test_firing_another_rule_never_lowers_the_tier(by_pattern):
    ranks = {
        pattern: TIERS.index(row.ai_triage_category)
        for pattern, row in by_pattern.items()
    }
    for pattern, rule_index in product(ranks, range(6)):
        assert (
            ranks[f"{pattern[:rule_index]}1{pattern[rule_index + 1 :]}"]
            >= ranks[pattern]
        )


def test_audit_trail_is_consistent_with_each_score(by_pattern):
    for pattern, row in by_pattern.items():
        decision_path = json.loads(row.ai_decision_path)
        assert (
            "".join(str(int(rule["fired"])) for rule in decision_path["rules_fired"])
            == pattern
        )
        fired_weight = sum(
            rule["weight"] for rule in decision_path["rules_fired"] if rule["fired"]
        )
        assert (
            decision_path["fraud_score"]
            == row.ai_fraud_score
            == pytest.approx(fired_weight)
        )
        assert decision_path["triage_category"] == row.ai_triage_category
        assert decision_path["model_used"] == row.ai_model_used == NO_MODEL
        assert (row.ai_prompt_version, row.ai_processed_at) == ("v1.0", BASE_TIMESTAMP)


def test_custom_rulebook_changes_flags_capped_score_and_version(spark):
    custom_rulebook = Rulebook(
        (Decimal("0.604"),) * 6, high_amount=500.0, odd_hours=(22, 23), version="v2"
    )
    rows = score(
        spark,
        [claim("one"), claim("two", incident_hour_of_the_day=23)],
        rulebook=custom_rulebook,
    )
    assert (rows["one"].ai_fraud_score, rows["one"].ai_triage_category) == (0.6, HIGH)
    assert (rows["two"].ai_fraud_score, rows["two"].ai_prompt_version) == (1.0, "v2")


def test_key_documents_and_action_templates_load_from_json(spark):
    template = {
        "opening": "Hi.",
        "if_complete": "Done.",
        "if_incomplete": f"Get {MISSING_DOCUMENTS_PLACEHOLDER}.",
    }
    actions = [{"tier": tier, **template} for tier in TIERS]
    settings = json.dumps(
        {"version": "v2", "key_documents": ["a", "b"], "actions": actions}
    )
    row = score(
        spark, [claim(submitted_docs='["a"]')], rulebook=Rulebook.from_json(settings)
    )["C1"]
    assert row.ai_recommended_action == "Hi. Documents submitted: a. Get b."


@pytest.mark.parametrize(
    "changes",
    [{"weights": (Decimal(1),) * 5}, {"weights": (Decimal(-1),) * 6}, {"actions": ()}],
)
def test_invalid_rulebook_is_rejected(changes):
    with pytest.raises(ValueError):
        Rulebook(**changes)


def test_recommended_actions_list_submitted_and_missing_documents(spark):
    all_docs = json.dumps(KEY_DOCUMENTS)
    partial_docs = json.dumps(KEY_DOCUMENTS[1:])
    critical_fields = dict(zip(SCORING_COLUMNS, SCORING_CASES["everything"][0]))
    rows = score(
        spark,
        [
            claim("low", submitted_docs=all_docs),
            claim("low, short", submitted_docs=partial_docs),
            claim("medium", submitted_docs=all_docs, total_claim_amount_usd=3e4),
            claim(
                "high, short", submitted_docs=partial_docs, total_claim_amount_usd=8e4
            ),
            claim("critical", **critical_fields),
        ],
    )
    all_docs_text, partial_docs_text = (
        f"Documents submitted: {', '.join(KEY_DOCUMENTS[offset:])}."
        for offset in (0, 1)
    )
    assert {name: row.ai_recommended_action for name, row in rows.items()} == {
        "low": f"Claim looks good for processing. {all_docs_text} All key documents are present. "
        "Recommend approval subject to adjuster review.",
        "low, short": f"Claim looks good for processing. {partial_docs_text} However the following documents "
        "are missing: Police_Report.pdf. Request from claimant before approving.",
        "medium": f"Additional review needed. {all_docs_text} Schedule adjuster review call with claimant.",
        "high, short": f"Escalation required. {partial_docs_text} Missing documents: Police_Report.pdf. "
        "Escalate to senior adjuster. Do not process until fully reviewed.",
        "critical": "Fraud suspected. Documents submitted: None. Flag for Special Investigations "
        "Unit immediately. Suspend all claim processing.",
    }


def test_cue_match_does_not_span_narrative_and_police_report(spark):
    split_cue_claim = claim(claim_narrative="while", police_report_text="parked")
    cues = make_df(spark, "narrative_cues", CUES)
    assert (
        triage_by_cues(make_df(spark, "claims", [split_cue_claim]), cues)
        .first()
        .own_cues
        == 0
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_large_and_small_cue_lists_produce_same_results(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    claims = read_table(spark, data_dir, "claims")
    claims = claims.select("incident_type", "claim_narrative", "police_report_text")
    cues = read_table(spark, data_dir, "narrative_cues")
    unused_cues = [
        {"incident_type": "Parked Car", "cue": f"unused {n}"} for n in range(1000)
    ]
    actual = with_narrative_check(
        claims, cues.union(make_df(spark, "narrative_cues", unused_cues))
    )
    expected = with_narrative_check(claims, cues)
    assert_same_rows(actual.toArrow().to_pylist(), expected.toArrow().to_pylist())
