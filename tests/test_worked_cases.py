"""Boundary tests that compare reports with hand-calculated results. All data is synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal
from uuid import uuid4

import pytest

from claimsift.queries import catalog
from claimsift.rulebook import CRITICAL, HIGH, KEY_DOCUMENTS, LOW, MEDIUM
from tests.tables import (
    CUES,
    BASE_TIMESTAMP,
    answer,
    claim,
    make_reply,
    make_submission,
    write_tables,
)

THEFT, PARKED = "Vehicle Theft", "Parked Car"
ESCALATE = "Escalate_To_Senior_Adjuster"


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query runner with sorted output."""

    def make_query_runner(**tables):
        data_dir = write_tables(tmp_path / uuid4().hex, narrative_cues=CUES, **tables)

        def run_query(
            name: str, columns: str = "*", where: str = "true"
        ) -> list[tuple]:
            result_df = (
                catalog()[name](spark, data_dir).filter(where).select(*columns.split())
            )
            return [
                tuple(
                    round(value, 4) if isinstance(value, float) else value
                    for value in row
                )
                for row in result_df.orderBy(*result_df.columns).collect()
            ]

        return run_query

    return make_query_runner


def scored(claim_id, score=0.5, tier=MEDIUM, **changes) -> dict:
    defaults = {
        "ai_initial_notes": "",
        "ai_recommended_action": "",
        "ai_processed_at": BASE_TIMESTAMP,
    }
    return claim(
        claim_id, ai_fraud_score=score, ai_triage_category=tier, **(defaults | changes)
    )


def request(request_id, screen, claim_id=None, **changes) -> dict:
    defaults = dict(
        request_id=request_id,
        requested_at=BASE_TIMESTAMP,
        screen=screen,
        claim_id=claim_id,
    )
    return defaults | changes


def timestamp_after(hours: float):
    return BASE_TIMESTAMP + timedelta(hours=hours)


def test_profile_counts_code_points_and_distinguishes_empty_from_null(given):
    run_query = given(
        claims=[claim(claim_id) for claim_id in ("🚗🚗", "a", "A", "a", "", None)]
    )
    assert run_query("describe_claims", where="column_no IN (1, 4)") == [
        ("age", 4, "bigint", 6, 6, 0, None),
        ("claim_id", 1, "string", 6, 1, 4, 2),
    ]


def test_consistency_checks_flag_values_just_past_thresholds(given):
    common_fields = dict(
        injury_claim_usd=500.0, property_claim_usd=500.0, submitted_docs='["a", 1]'
    )
    valid_fields = dict(
        vehicle_claim_usd=0.004, incident_hour_of_the_day=23, num_docs_submitted=1
    )
    invalid_fields = dict(
        vehicle_claim_usd=0.006, incident_hour_of_the_day=24, num_docs_submitted=2
    )
    claims = [
        claim(
            "fine", policy_bind_date=date(2025, 1, 15), **common_fields, **valid_fields
        ),
        claim(
            "off", policy_bind_date=date(2025, 1, 16), **common_fields, **invalid_fields
        ),
        claim("lower", police_report_available="yes"),
        {"claim_id": "nulls"},
    ]
    assert given(claims=claims)("claim_consistency_checks", "claim_id problem") == [
        ("lower", "police_flag"),
        *(
            ("off", problem)
            for problem in ("amount_sum", "before_cover", "doc_count", "hour_range")
        ),
    ]


def test_document_is_sole_gap_when_other_seven_are_submitted(given):
    doc_lists = [KEY_DOCUMENTS, KEY_DOCUMENTS[1:], KEY_DOCUMENTS[2:], KEY_DOCUMENTS]
    run_query = given(
        claims=[claim(submitted_docs=json.dumps(docs)) for docs in doc_lists]
    )
    assert run_query("document_gap_report", where="missing_count > 0") == [
        ("Pending", "Police_Report.pdf", 4, 2, 1, 0.5, 2000.0),
        ("Pending", "Repair_Estimate.pdf", 4, 1, 0, 0.25, 1000.0),
    ]


def test_duplicate_json_keys_do_not_drop_documents_or_rules(given):
    decision_path = '{"x": 1, "x": 2, "rules_fired": [{"rule": "s\\"1", "score": 2, "triggered": true}, 7]}'
    wrong_types = '[{"rule_name": 1, "rule": "R", "weight": "0.5", "fired": "true"}]'
    claims = [
        claim(
            "a",
            submitted_docs='["s", {"a": 1, "a": 2}, "1", 1]',
            ai_decision_path=decision_path,
        ),
        claim("b", ai_decision_path=wrong_types),
        claim("c", ai_decision_path=" "),
    ]
    run_query = given(
        claims=claims,
        portal_requests=[request(ord(char), "detail", char) for char in "aac"],
    )
    assert run_query("missing_documents", "docs_list", "claim_id = 'a'") == [("s, 1",)]
    assert run_query("decision_path_rules") == [
        ("a", 1, 's"1', 2.0, True),
        ("a", 2, "Unknown", None, False),
        ("b", 1, "R", None, False),
    ]
    explanations = run_query(
        "explain_claims", "claim_id fired_count fired_weight path_text"
    )
    assert explanations == [("a", 1, 2.0, None), ("c", 0, 0.0, " ")]


def test_model_reply_reports(given):
    replies = [
        make_reply(1, "a", "?"),
        make_reply(2, "a", '{"fraud_score": 0.006, "triage_category": "Mine"}'),
        make_reply(3, "b", 'So: {"fraud_score": 0.004, "triage_category": "Mine"}'),
        make_reply(4, "mute", "no"),
        make_reply(5, "mute", " never "),
        make_reply(6, None, answer()),
    ]
    run_query = given(
        claims=[*map(claim, ("a", "b", "mute", "new", None))], model_replies=replies * 2
    )
    assert run_query("split_unparsed") == [
        ("mute", "unparsed", 2, 5, " never "),
        ("new", "never_answered", 0, None, None),
    ]
    assert run_query("model_reply_quality") == [
        ("test-model", date(2025, 3, 1), 6, 2, 1, 3, 2, 2, 0.5)
    ]
    assert run_query("model_score_disagreement") == [(LOW, "Mine", 2, 2, 1, 0.005)]


def test_recently_processed_breaks_ties_by_id_with_nulls_last(given):
    claims = [scored(claim_id) for claim_id in (None, *"aBCDEFGHIJ")]
    claims.append(
        scored(
            "z", None, ai_processed_at=timestamp_after(1), ai_initial_notes="é" * 121
        )
    )
    assert given(claims=claims)("recently_processed", "claim_id notes_preview") == [
        *((claim_id, "") for claim_id in "BCDEFGHIJ"),
        ("z", "é" * 120),
    ]


def test_queue_filters_match_exactly_and_all_option_includes_nulls(given):
    claims = [
        scored("a", tier=CRITICAL, incident_type=None),
        scored("b", tier=None, incident_type=THEFT),
        scored("c", tier=CRITICAL, incident_type="vehicle theft"),
        claim("unscored", ai_triage_category=CRITICAL),
    ]
    filters = [
        (None, "All"),
        (CRITICAL, None),
        ("All", THEFT),
        (CRITICAL, THEFT),
        ("all", None),
    ]
    requests = [
        request(request_id, "queue", tier_filter=tier, incident_filter=incident_type)
        for request_id, (tier, incident_type) in enumerate(filters)
    ]
    run_query = given(claims=claims, portal_requests=requests * 2)
    assert run_query("queue_facets") == [
        ("incident_type", THEFT, 1),
        ("incident_type", "vehicle theft", 2),
        ("tier", CRITICAL, 1),
    ]
    filtered_rows = run_query("filter_queue", "tier_filter claim_id")
    assert filtered_rows == [("All", "b"), (CRITICAL, "a"), (CRITICAL, "c")]
    assert run_query("filtered_count", "request_id claim_count") == [
        *enumerate([3, 2, 1, 0, 0])
    ]


def test_lookups_keep_duplicate_claims_and_report_unknown_ids(given):
    claims = [
        claim("a", ai_recommended_action="x" * 41),
        scored("a"),
        claim("b"),
        claim(None),
    ]
    requests = [
        request(1, "detail", "a"),
        request(2, "detail", "a"),
        request(3, "decision", "a"),
    ]
    requests += [request(4, "detail", "B"), request(5, "detail")]
    decisions = [make_submission(1, "B", remarks="", submitted_at=timestamp_after(2))]
    run_query = given(
        claims=claims, portal_requests=requests * 2, adjuster_decisions=decisions
    )
    assert run_query("claim_lookup", "claim_id ai_fraud_score") == [
        ("a", None),
        ("a", 0.5),
    ]
    context = run_query("decision_context", "request_id fraud_score action_preview")
    assert context == [(3, 0.0, "x" * 40), (3, 0.5, "N/A")]
    assert run_query("unknown_claims") == [
        ("B", 1, 1, BASE_TIMESTAMP, timestamp_after(2))
    ]


def test_review_samples_break_ties_by_id_and_varied_sample_prioritizes_diversity(given):
    claims = [scored(claim_id, 0.9, CRITICAL) for claim_id in "kjihgfedcba"]
    claims += [scored("theft", 0.8, CRITICAL, incident_type=THEFT)]
    claims += [scored("no notes", 1.0, CRITICAL, ai_initial_notes=None)]
    claims += [scored("y", 0.1, LOW), scored("x", 0.15, LOW)]
    run_query = given(claims=claims)
    critical_filter, low_filter = (
        f"ai_triage_category = '{tier}'" for tier in (CRITICAL, LOW)
    )
    assert run_query("write_review_sample", "tier_rank claim_id", low_filter) == [
        (1, "y"),
        (2, "x"),
    ]
    standard_sample = run_query(
        "write_review_sample", "tier_rank claim_id", critical_filter
    )
    assert standard_sample == [*enumerate("abcdefghij", 1)]
    varied_sample = run_query(
        "varied_review_sample", "tier_rank claim_id", critical_filter
    )
    assert varied_sample == [*enumerate(["a", "theft", *"bcdefghi"], 1)]
    assert run_query("triage_distribution", "scope claim_count avg_fraud_score") == [
        ("all", 2, 0.13),
        ("all", 13, 0.9),
        ("sample", 2, 0.13),
        ("sample", 10, 0.9),
    ]


def test_reports_preserve_extreme_values(given):
    run_query = given(
        claims=[
            scored("a", 3e12, total_claim_amount_usd=float("nan")),
            scored("b", 1e12),
        ]
    )
    assert run_query("triage_distribution", "avg_fraud_score") == [(2e12,)] * 2
    assert (
        repr(run_query("amount_quantiles_approx", "p50_usd p99_usd"))
        == "[(1000.0, nan)]"
    )


def test_adjuster_decision_reports(given):
    claims = [
        scored("a", tier=HIGH, ai_recommended_action="ESCALATE to senior adjuster."),
        scored(
            "b",
            tier=LOW,
            ai_recommended_action="Recommend approval.",
            fraud_reported="Y",
        ),
        scored("c", tier=LOW),
    ]
    decisions = [
        make_submission(
            2, "a", decision=ESCALATE, override_ai="Yes", override_reason="Unneeded."
        ),
        make_submission(1, "a", override_ai="Yes", override_reason=" Mine. "),
        make_submission(3, "b", adjuster_id=" A1\n", override_ai="Yes"),
    ]
    requests = [
        request(1, "detail", "a"),
        request(2, "detail", "b", requested_at=timestamp_after(0.001)),
    ]
    run_query = given(
        claims=claims, adjuster_decisions=decisions * 2, portal_requests=requests
    )
    agreement = run_query(
        "decision_agreement", "decision_id agrees_by_text agrees_by_tier"
    )
    assert agreement == [(1, False, False), (2, True, True), (3, False, True)]
    expected_overrides = [
        (1, "a", "Yes", " Mine. "),
        (2, "a", "No", ""),
        (3, "b", "Yes", ""),
    ]
    assert run_query("resolve_override") == expected_overrides
    assert run_query("decision_history", where="claim_id = 'a'") == [
        (1, "a", 1, "A1", "Approve", None, BASE_TIMESTAMP, BASE_TIMESTAMP, False),
        (2, "a", 2, "A1", ESCALATE, "Approve", BASE_TIMESTAMP, None, True),
    ]
    assert run_query("adjuster_override_report") == [("A1", 2, 1, 0, 1000.0, 1, 1, 0.5)]
    assert run_query("tier_decision_matrix") == [
        (HIGH, ESCALATE, 1, 1.0, 0, 0, 1000.0),
        (LOW, None, 1, 0.5, 0, 0, 1000.0),
        (LOW, "Approve", 1, 0.5, 1, 1, 1000.0),
    ]
    assert run_query("unseen_decisions", "decision_id") == [(3,)]
    timeline_columns = "event_no event_kind gap_seconds decision_in_force"
    assert run_query("claim_timeline", timeline_columns, "claim_id = 'b'") == [
        (1, "scored", None, None),
        (2, "decided", 0, "Approve"),
        (3, "opened", 3, "Approve"),
    ]


def test_turnaround_ends_at_first_decision_at_or_after_scoring(given):
    decision_offsets = [("a", 0), ("b", -1), ("b", 48), ("b", 50), ("c", -1)]
    run_query = given(
        claims=[*map(scored, "abc")],
        adjuster_decisions=[
            make_submission(decision_id, claim_id, submitted_at=timestamp_after(hours))
            for decision_id, (claim_id, hours) in enumerate(decision_offsets)
        ],
    )
    assert run_query("review_turnaround") == [(MEDIUM, 3, 2, 24.0, 0.0, 48.0)]
    assert run_query("daily_review_backlog") == [
        (MEDIUM, date(2025, 3, 1), 3, 1, 2),
        (MEDIUM, date(2025, 3, 2), 0, 0, 2),
        (MEDIUM, date(2025, 3, 3), 0, 1, 1),
    ]


def test_notes_fact_check_allows_rounding_and_flags_mismatches(given):
    notes = "A parked car, for $1,100 or $1,101, or else a vehicle theft."
    mismatches = given(claims=[claim(ai_initial_notes=notes)])(
        "notes_fact_check", "fact statement"
    )
    assert mismatches == [("amount", "1,101"), ("incident_type", "vehicle theft")]


def test_policy_history_uses_365_day_lookback_and_excludes_same_day(given):
    day_offsets = {"first": 0, "twin": 0, "in": 365, "out": 366}
    claims = [
        claim(
            claim_id,
            policy_number="P",
            incident_date=date(2024, 1, 1) + timedelta(offset),
        )
        for claim_id, offset in day_offsets.items()
    ]
    columns = "claim_id prior_claims prior_amount_usd days_since_previous"
    assert given(claims=claims)("policy_claim_history", columns) == [
        ("first", 0, 0.0, None),
        ("in", 2, 2000.0, 365),
        ("out", 1, 1000.0, 1),
        ("twin", 0, 0.0, None),
    ]


def test_backtest_reports(given):
    three_rule_fields = dict(
        witnesses=0, police_report_available="NO", total_claim_amount_usd=8e4
    )
    claims = [
        scored("0.00", 0.004, LOW, fraud_reported="Y", age=39),
        scored("0.15", 0.2, LOW, witnesses=0, fraud_reported="N", age=40),
        claim(
            "0.60",
            fraud_reported="Y",
            incident_date=date(2025, 2, 1),
            age=49,
            **three_rule_fields,
        ),
        claim("0.00", incident_date=date(2025, 4, 1)),
    ]
    thresholds = dict(
        critical_score=Decimal(1),
        high_score=Decimal("0.4"),
        medium_score=Decimal("0.1"),
    )
    scenario = {
        f"weight_r{rule_no}": Decimal("0.4") for rule_no in range(1, 7)
    } | thresholds
    scenario |= dict(
        scenario_id=1, scenario_name="even", high_amount=8e4, medium_amount=1000.0
    )
    run_query = given(claims=claims, rule_scenarios=[scenario])

    assert run_query("rule_firing_rates", where="rule_no = 2") == [
        (date(2025, 1, 1), 2, 2, 1, 1, 0.5, None),
        (date(2025, 2, 1), 2, 1, 1, 0, 1.0, 0.5),
        (date(2025, 4, 1), 2, 1, 0, 0, 0.0, None),
    ]
    combinations = run_query(
        "rule_combinations", "ai_fraud_score claim_count labelled_count lift"
    )
    assert combinations == [(0.0, 2, 1, 1.5), (0.15, 1, 1, 0.0), (0.6, 1, 1, 1.5)]
    assert run_query(
        "score_threshold_sweep", where="threshold_pct IN (15, 20, 65)"
    ) == [
        (15, 1, 1, 1, 0, 0.5, 0.5, 8e4),
        (20, 1, 0, 1, 1, 1.0, 0.5, 8e4),
        (65, 0, 0, 2, 1, None, 0.0, 0.0),
    ]
    assert run_query("calibrate_fraud_score") == [
        (0, 1, 1, 0.5),
        (15, 1, 0, 0.5),
        (60, 1, 1, 1.0),
    ]
    tier_transitions = run_query(
        "rule_scenario_impact", "current_tier scenario_tier claim_count"
    )
    assert tier_transitions == [(HIGH, HIGH, 1), (LOW, HIGH, 1), (LOW, MEDIUM, 2)]
    assert run_query("rescore_history") == [(None, LOW, LOW, 2, 0, 1, 0.102, 0.075, 0)]
    assert run_query("triage_rates_by_group", where="attribute = 'age_band'") == [
        ("age_band", None, 1, 0.0, 0.0, None),
        ("age_band", "30", 1, 0.0, 0.0, None),
        ("age_band", "40", 2, 0.5, 2.0, 0.0),
    ]
