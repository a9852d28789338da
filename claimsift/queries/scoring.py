"""Queries for individual scoring steps and end-to-end backlog scoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from claimsift.functions.rules import rule_pattern
from claimsift.operators import scoring
from claimsift.operators.narrative import with_narrative_check
from claimsift.queries.context import RUN_TIME, read_claims
from claimsift.rulebook import COLUMN_RULE_FLAGS
from claimsift.schema import AMOUNT, SCORE, TIER
from claimsift.sources.tables import read_table


def unprocessed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scoring input columns from unscored claims."""
    return scoring.unscored(read_claims(spark, data_dir)).selectExpr(
        *scoring.SCORING_INPUT_COLUMNS
    )


def _select_rule_flags(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    backlog_df = unprocessed_claims(spark, data_dir)
    return scoring.with_column_rules(backlog_df).select("claim_id", *columns)


def _triage_backlog_by_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    cues_df = read_table(spark, data_dir, "narrative_cues")
    return scoring.triage_by_cues(unprocessed_claims(spark, data_dir), cues_df)


def _triage_backlog_by_replies(
    spark: SparkSession, data_dir: str, *text_columns: str
) -> DataFrame:
    return scoring.triage_by_replies(
        unprocessed_claims(spark, data_dir),
        read_table(spark, data_dir, "model_replies"),
        reply_columns=("narrative_inconsistent", *text_columns),
    )


def rule_police_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag backlog claims whose police report is missing or unknown."""
    return _select_rule_flags(
        spark, data_dir, "police_report_available", "r1_police_missing"
    )


def rule_zero_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag backlog claims with zero witnesses."""
    return _select_rule_flags(spark, data_dir, "witnesses", "r2_zero_witnesses")


def rule_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag backlog claims whose amount exceeds the threshold."""
    return _select_rule_flags(spark, data_dir, AMOUNT, "r3_high_amount")


def rule_no_injury_ambulance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag backlog claims where an ambulance was called despite zero injuries."""
    input_columns = ("bodily_injuries", "authorities_contacted")
    return _select_rule_flags(spark, data_dir, *input_columns, "r4_no_injury_ambulance")


def rule_odd_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag backlog claims with an incident hour between 0 and 5, inclusive."""
    return _select_rule_flags(
        spark, data_dir, "incident_hour_of_the_day", "r5_odd_hour"
    )


def partial_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five column rule flags and their weighted sum for each backlog claim."""
    return _select_rule_flags(spark, data_dir, *COLUMN_RULE_FLAGS, "partial_score")


def narrative_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag any claim whose text describes a different incident type than the one reported."""
    cues_df = read_table(spark, data_dir, "narrative_cues")
    return with_narrative_check(read_claims(spark, data_dir), cues_df).select(
        "claim_id", "incident_type", "own_cues", "other_cues", "narrative_inconsistent"
    )


def final_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backlog claim's score before and after the cue-based narrative rule."""
    triaged_df = _triage_backlog_by_cues(spark, data_dir)
    return triaged_df.select(
        "claim_id", "partial_score", "narrative_inconsistent", SCORE
    )


def triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each scored claim's tier using current thresholds, alongside the stored tier."""
    scored_df = scoring.scored(read_claims(spark, data_dir)).withColumn(
        "stored_tier", col(TIER)
    )
    return scoring.with_tier(scored_df).select(
        "claim_id", SCORE, AMOUNT, TIER, "stored_tier"
    )


def processing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each scored claim's status from its stored tier, alongside the stored status."""
    scored_df = scoring.scored(read_claims(spark, data_dir))
    status_df = scoring.with_status(
        scored_df.withColumnRenamed("processing_status", "stored_status")
    )
    return status_df.select("claim_id", TIER, "processing_status", "stored_status")


def score_claims_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and triage the whole backlog without a model."""
    return _triage_backlog_by_cues(spark, data_dir).select(
        "claim_id",
        AMOUNT,
        rule_pattern().alias("rule_pattern"),
        SCORE,
        TIER,
        "processing_status",
        "ai_model_used",
    )


def initial_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate initial notes for each backlog claim from its structured and free-text fields."""
    return scoring.with_initial_notes(unprocessed_claims(spark, data_dir)).select(
        "claim_id",
        "incident_type",
        "incident_severity",
        "amount_text",
        "narrative_lead",
        "police_lead",
        "ai_initial_notes",
    )


def recommended_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each backlog claim's recommended action from its tier and submitted documents."""
    actions_df = scoring.with_recommended_action(
        _triage_backlog_by_cues(spark, data_dir)
    )
    return actions_df.select("claim_id", TIER, "ai_recommended_action")


def score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score backlog claims using their first parseable model reply, skipping those without one."""
    text_columns = ("ai_initial_notes", "ai_recommended_action")
    return _triage_backlog_by_replies(spark, data_dir, *text_columns).select(
        "claim_id",
        AMOUNT,
        "narrative_inconsistent",
        SCORE,
        TIER,
        "processing_status",
        *text_columns,
        "ai_model_used",
    )


def decision_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record for each new score, as a struct and in its stored JSON format."""
    paths_df = _triage_backlog_by_replies(spark, data_dir).select(
        "claim_id", scoring.decision_path().alias("decision_path")
    )
    return paths_df.withColumn("decision_path_json", to_json("decision_path"))


def stamp_audit(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the model, rulebook version and processing timestamp for each new score."""
    audit_df = scoring.with_audit_trail(
        _triage_backlog_by_replies(spark, data_dir), now=now
    )
    return audit_df.select(
        "claim_id", "ai_model_used", "ai_prompt_version", "ai_processed_at"
    )
