"""Queries that build LLM prompts, call the model, and parse and evaluate its replies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct

from claimsift.operators import replies, scoring
from claimsift.operators.models import LIVE_BATCH_SIZE, LiveModel
from claimsift.operators.prompts import (
    PROMPT_PARTS,
    prompt_from,
    with_prompt,
    with_prompt_parts,
)
from claimsift.plans.backlog import score_single_pass
from claimsift.queries.context import RUN_TIME, read_claims, create_working_table
from claimsift.rulebook import COLUMN_RULE_FLAGS
from claimsift.schema import AMOUNT, SCORE, TIER
from claimsift.sources.backends import dry_run
from claimsift.sources.tables import read_table

STUB_MODEL = LiveModel(dry_run, "stand-in")


def _read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.unscored(read_claims(spark, data_dir)).filter(
        col("claim_id").isNotNull()
    )


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def build_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompt and its component parts for each backlog claim."""
    prompts = with_prompt(_read_backlog(spark, data_dir))
    return prompts.select("claim_id", "facts", "narrative", "police_report", "prompt")


def complete(
    spark: SparkSession, data_dir: str, model: LiveModel = STUB_MODEL
) -> DataFrame:
    """Return each backlog claim's full prompt and raw model reply, without saving them."""
    prompt_parts = with_prompt_parts(_read_backlog(spark, data_dir))
    prompt_parts = prompt_parts.select("claim_id", *PROMPT_PARTS, *COLUMN_RULE_FLAGS)
    raw_replies = model.ask(prompt_parts, prompt_from(struct(*PROMPT_PARTS)))
    return raw_replies.select("claim_id", "prompt", "ai_model_used", "ai_raw")


def model_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: LiveModel = STUB_MODEL,
) -> DataFrame:
    """Send each backlog claim's facts and narrative to the model once and save the replies."""
    prompt_parts = with_prompt_parts(_read_backlog(spark, data_dir)).select(
        "claim_id", "facts", "narrative"
    )
    raw_replies = model.ask(prompt_parts, concat_ws("\n", "facts", "narrative"))
    raw_replies = raw_replies.select("claim_id", "ai_model_used", "ai_raw")
    return (
        create_working_table(spark, data_dir, out_dir)
        .side_table("answers")
        .commit(raw_replies)
    )


def score_claims_live_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: LiveModel,
    batch_size: int = LIVE_BATCH_SIZE,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Score the backlog with one model call per claim for a verdict, notes and recommended action.

    Replies and results are committed per batch, so a failure does not lose batches already paid for.
    Result columns are null for claims whose reply could not be parsed.
    """
    attempts = create_working_table(spark, data_dir, out_dir).side_table("attempts")
    return score_single_pass(
        _read_backlog(spark, data_dir), model, attempts, batch_size, now=now
    ).select(
        "claim_id",
        AMOUNT,
        "parsed",
        "narrative_inconsistent",
        SCORE,
        TIER,
        "processing_status",
        "ai_initial_notes",
        "ai_recommended_action",
        "ai_model_used",
    )


def parse_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply's verdict, notes and action, along with the JSON extraction method."""
    parsed_replies = replies.parse_replies(_read_replies(spark, data_dir))
    return parsed_replies.select(
        "reply_id", "claim_id", "parsed_by", *replies.VERDICT_COLUMNS
    ).distinct()


def extract_reply_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all five fields from each parseable reply, including the model's score and tier."""
    parsed_replies = replies.parse_replies(_read_replies(spark, data_dir)).filter(
        "parsed"
    )
    return parsed_replies.select(
        "reply_id", *replies.VERDICT_COLUMNS, "model_score", "model_tier"
    ).distinct()


def split_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backlog claims with no parseable reply, for retry or manual review."""
    return replies.unanswered_claims(
        read_claims(spark, data_dir), _read_replies(spark, data_dir)
    )


def model_reply_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of parseable replies, incomplete replies and retries by model and month."""
    return replies.reply_quality(_read_replies(spark, data_dir))


def model_score_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the model's score and tier differ from the rule-based score and tier."""
    return scoring.summarize_model_disagreement(
        _read_backlog(spark, data_dir), _read_replies(spark, data_dir)
    )
