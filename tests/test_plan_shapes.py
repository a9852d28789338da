"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from claimsift.operators.backtests import scenario_impact
from claimsift.operators.models import REQUEST_COLUMNS, LoggedModel, attempt_scoring
from claimsift.operators.records import accepted, validate_records
from claimsift.operators.scoring import score_without_model, triage_by_cues
from claimsift.queries import backtests_sql, catalog
from claimsift.queries.model import STUB_MODEL
from claimsift.rulebook import DEFAULT_RULEBOOK
from claimsift.sources.scratch import materialize
from claimsift.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.tables import make_df


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    """Return a function that gets the physical plan of a DataFrame or a named catalog query."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    configure("spark.sql.debug.maxToStringFields", 1000)

    def get_plan(query) -> str:
        (
            catalog()[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def table(spark, sample_dir):
    return lambda name: read_table(spark, sample_dir, name)


@pytest.mark.parametrize("cue_count", [20, 1000])
def test_scoring_without_model_uses_single_jvm_only_scan(
    spark, plan_of, table, cue_count
):
    cues = [
        {"incident_type": "Parked Car", "cue": f"cue {n}"} for n in range(cue_count)
    ]
    plan = plan_of(
        score_without_model(table("claims"), make_df(spark, "narrative_cues", cues))
    )
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python", plan)


def test_live_scoring_evaluates_udf_once_and_builds_prompt_after_shuffle(
    plan_of, table
):
    requests = STUB_MODEL.with_request(table("claims"), DEFAULT_RULEBOOK).select(
        *REQUEST_COLUMNS
    )
    plan = plan_of(attempt_scoring(requests, STUB_MODEL).filter("parsed"))
    assert plan.count("EvalPython") == 1
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "Do five things" in after_shuffle and "Do five things" not in before_shuffle


def test_logged_model_attempt_avoids_log_rescan_and_shuffle(plan_of, table):
    model = LoggedModel(table("model_replies"))
    requests = model.with_request(table("claims"), DEFAULT_RULEBOOK).select(
        *REQUEST_COLUMNS
    )
    assert plan_of(requests).count("model_replies") == 1
    assert re.search("WindowGroupLimit .*Partial", plan_of(requests))
    attempt = attempt_scoring(materialize(requests, "requests"), model)
    assert not re.search("Exchange|model_replies", plan_of(attempt))


def test_review_queue_is_ranked_without_rescanning_claims(plan_of):
    assert "claims.parquet" not in plan_of("review_queue")


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("high_value_pending")
    assert "EqualTo(processing_status,Pending)" in plan
    assert "GreaterThan(total_claim_amount_usd,50000.0)" in plan
    assert "ReadSchema: struct<ai_fraud_score:double>" in plan_of("backlog_count")
    assert "claim_narrative" not in plan_of("score_claims")


@pytest.mark.parametrize(
    ("name", "ways"),
    [
        ("score_claims", ["whole text", "between braces"]),
        ("missing_documents", ["validity", "elements"]),
        (
            "audit_trail_check",
            ["validity", "rule list", "elements", "members of a rule"],
        ),
    ],
)
def test_json_is_parsed_once_per_access_pattern(plan_of, name, ways):
    assert len(re.findall("parseJson|from_json", plan_of(name))) == len(ways)


def test_filtering_on_validation_result_does_not_reparse_records(plan_of, table):
    plan = plan_of(accepted(validate_records(table("upload_records"))))
    assert (plan.count("regexp_extract_all"), plan.count("age: bad_bigint")) == (1, 1)


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("recently_processed")
    assert re.search(r"WindowGroupLimit .*_lane.*Partial", plan_of("top_per_tier"))


@pytest.mark.parametrize(
    "name",
    [
        "filtered_count",
        "rule_scenario_impact",
        "score_threshold_sweep",
        "review_turnaround",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("per_scan", [3, 4])
def test_scenarios_batched_across_scans_match_reference_sql(
    table, sample_dir, per_scan
):
    triaged = triage_by_cues(table("claims"), table("narrative_cues"))
    impact = scenario_impact(triaged, table("rule_scenarios"), per_scan)
    assert_matches_sql(impact.toArrow(), sample_dir, backtests_sql.RULE_SCENARIO_IMPACT)
