"""Score claims with six weighted rules and assign a tier based on score and amount.

The sixth rule, the notes and the recommended action come from a language model or, when no model is
used, from cue phrases and templates. In both cases, only this module computes the score and tier.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, struct, to_json

from claimsift.functions import rules, wording
from claimsift.functions.numbers import differs
from claimsift.functions.text import map_lookup
from claimsift.functions.times import timestamp_or_now
from claimsift.operators.documents import with_documents
from claimsift.operators.keyed import join_on, without_broadcast
from claimsift.operators.narrative import with_narrative_check
from claimsift.operators.replies import VERDICT_COLUMNS, first_parsed_replies
from claimsift.rulebook import (
    COLUMN_RULE_FLAGS,
    RULE_LABELS,
    DEFAULT_RULEBOOK,
    STATUS_BY_TIER,
    Rulebook,
)
from claimsift.schema import AMOUNT, SCORE, TIER

# Value of ``ai_model_used`` for claims scored without a model.
NO_MODEL = "none (rules only)"

# Claim columns used as scoring input.
SCORING_INPUT_COLUMNS = (
    "claim_id",
    "claimant_name",
    "policy_number",
    "incident_date",
    "incident_type",
    "collision_type",
    "incident_severity",
    "authorities_contacted",
    "incident_hour_of_the_day",
    "number_of_vehicles_involved",
    "bodily_injuries",
    "witnesses",
    "police_report_available",
    AMOUNT,
    "injury_claim_usd",
    "property_claim_usd",
    "vehicle_claim_usd",
    "auto_make",
    "auto_model",
    "auto_year",
    "submitted_docs",
    "claim_narrative",
    "police_report_text",
)


def unscored(claims: DataFrame) -> DataFrame:
    """Return claims without a score (the scoring backlog)."""
    return claims.filter(col(SCORE).isNull())


def scored(claims: DataFrame) -> DataFrame:
    """Return claims that have a score."""
    return claims.filter(col(SCORE).isNotNull())


def with_column_rules(
    claims: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK
) -> DataFrame:
    """Add the five column rule flags and their weighted sum, ``partial_score``."""
    weight = rules.fired_weight(COLUMN_RULE_FLAGS, rulebook.weights)
    flagged = claims.withColumns(rules.column_rules(rulebook))
    return flagged.withColumn("partial_score", weight.cast("double"))


def with_score(flagged: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK) -> DataFrame:
    """Compute the score from all six rule flags."""
    return flagged.withColumn(SCORE, rules.fraud_score(rulebook.weights))


def with_tier(claims: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK) -> DataFrame:
    """Assign the tier based on score and amount."""
    return claims.withColumn(TIER, rules.assign_tier(col(SCORE), rulebook))


def with_status(claims: DataFrame) -> DataFrame:
    """Set the workflow status from the tier; unknown tiers map to null."""
    return claims.withColumn("processing_status", map_lookup(col(TIER), STATUS_BY_TIER))


def with_triage(flagged: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK) -> DataFrame:
    """Compute the score, tier and status from all six rule flags."""
    return with_status(with_tier(with_score(flagged, rulebook), rulebook))


def decision_path(rulebook: Rulebook = DEFAULT_RULEBOOK) -> Column:
    """Build the audit struct for a newly scored claim, listing every rule and whether it fired."""
    rule_results = (
        struct(
            lit(label).alias("rule"),
            lit(float(weight)).alias("weight"),
            col(flag).alias("fired"),
        )
        for (flag, label), weight in zip(RULE_LABELS.items(), rulebook.weights)
    )
    return struct(
        col(SCORE).alias("fraud_score"),
        col(TIER).alias("triage_category"),
        array(*rule_results).alias("rules_fired"),
        col("ai_model_used").alias("model_used"),
        lit(rulebook.version).alias("prompt_version"),
    )


def with_audit_trail(
    triaged: DataFrame,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataFrame:
    """Set the JSON decision path, rulebook version and processing timestamp."""
    return triaged.withColumns(
        {
            "ai_decision_path": to_json(decision_path(rulebook)),
            "ai_prompt_version": lit(rulebook.version),
            "ai_processed_at": timestamp_or_now(now),
        }
    )


def with_initial_notes(claims: DataFrame) -> DataFrame:
    """Render the initial notes from a template and keep their component columns."""
    with_note_parts = claims.withColumns(wording.note_parts())
    return with_note_parts.withColumn("ai_initial_notes", wording.initial_notes())


def with_recommended_action(
    triaged: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK
) -> DataFrame:
    """Render the recommended action from the tier's template and the claim's documents."""
    action = wording.recommended_action(
        col(TIER), col("docs_list"), col("missing_docs"), rulebook.actions
    )
    claims_with_docs = with_documents(triaged, rulebook.key_documents)
    return claims_with_docs.withColumn("ai_recommended_action", action)


def triage_by_cues(
    claims: DataFrame, cues: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK
) -> DataFrame:
    """Compute each claim's flags, score, tier and status, using cue phrases for the sixth rule."""
    flagged = with_narrative_check(with_column_rules(claims, rulebook), cues)
    return with_triage(flagged, rulebook).withColumn("ai_model_used", lit(NO_MODEL))


def score_without_model(
    claims: DataFrame,
    cues: DataFrame,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataFrame:
    """Populate all scoring columns for each claim using cue phrases and templates."""
    claims_with_notes = with_initial_notes(triage_by_cues(claims, cues, rulebook))
    return with_audit_trail(
        with_recommended_action(claims_with_notes, rulebook), rulebook, now
    )


def triage_by_replies(
    claims: DataFrame,
    replies: DataFrame,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    reply_columns: Sequence[str] = VERDICT_COLUMNS,
) -> DataFrame:
    """Score each claim using its earliest parseable reply, dropping claims that have none.

    ``reply_columns`` are copied from the reply and must include ``narrative_inconsistent``.
    """
    verdicts = first_parsed_replies(
        replies, "model_name", *reply_columns
    ).withColumnRenamed("model_name", "ai_model_used")
    flagged = with_column_rules(claims.drop("ai_model_used", *reply_columns), rulebook)
    return with_triage(
        join_on(flagged, without_broadcast(verdicts), ["claim_id"]), rulebook
    )


def score_by_replies(
    claims: DataFrame,
    replies: DataFrame,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataFrame:
    """Return claims that have a parseable reply, with all scoring columns populated."""
    return with_audit_trail(triage_by_replies(claims, replies, rulebook), rulebook, now)


def summarize_model_disagreement(
    claims: DataFrame, replies: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK
) -> DataFrame:
    """Compare model scores with rule-based scores, grouped by computed tier and model tier."""
    reply_columns = ("narrative_inconsistent", "model_score", "model_tier")
    model_score = col("model_score")
    score = col(SCORE)
    return (
        triage_by_replies(claims, replies, rulebook, reply_columns)
        .groupBy(TIER, "model_tier")
        .agg(
            count("*").alias("claim_count"),
            count(model_score).alias("compared_count"),
            count_if(differs(model_score, score)).alias("mismatch_count"),
            avg(F.abs(model_score - score)).alias("mean_abs_gap"),
        )
    )
