"""Backlog processing queries that replay logged replies instead of calling the model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.operators import dashboards, merge, scoring
from claimsift.operators.models import LoggedModel
from claimsift.plans import backlog
from claimsift.plans.cycle import run_cycle
from claimsift.queries.context import (
    RUN_TIME,
    UPLOAD_ARRIVAL_ORDER,
    read_claims,
    create_working_table,
)
from claimsift.schema import AMOUNT, SCORE, TIER
from claimsift.sources.tables import read_table

_INJECTED_FAILURE_MESSAGE = "stopped by the recovery drill"


def _load_logged_model(spark: SparkSession, data_dir: str) -> LoggedModel:
    return LoggedModel(read_table(spark, data_dir, "model_replies"))


def _score_from_logged_replies(
    claims: DataFrame, data_dir: str, now: datetime
) -> DataFrame:
    replies = read_table(claims.sparkSession, data_dir, "model_replies")
    return scoring.score_by_replies(scoring.unscored(claims), replies, now=now)


def backlog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of claims that still wait for a score."""
    return dashboards.backlog_count(read_claims(spark, data_dir))


def next_batch(spark: SparkSession, data_dir: str, batch_size: int = 10) -> DataFrame:
    """Return the scoring input columns for the claims in the next batch."""
    batch = merge.next_batch(read_claims(spark, data_dir), batch_size)
    return batch.select(*scoring.SCORING_INPUT_COLUMNS)


def merged_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that ``merge_scores`` would update, without writing anything."""
    claims = read_claims(spark, data_dir)
    results = merge.results_by_id(
        _score_from_logged_replies(claims, data_dir, RUN_TIME)
    )
    return merge.merged_row_count(claims, results.filter(merge.is_unambiguous()))


def merge_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Score the backlog from logged replies and write the table with the results merged in."""
    table = create_working_table(spark, data_dir, out_dir)
    return backlog.merge_scores(
        _score_from_logged_replies(table.read(), data_dir, now), table
    ).claims.select(
        "claim_id",
        AMOUNT,
        "updated",
        SCORE,
        TIER,
        "processing_status",
        "ai_initial_notes",
        "ai_recommended_action",
        "ai_model_used",
        "ai_prompt_version",
        "ai_processed_at",
        "adjuster_final_decision",
    )


def process_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = 10,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Score and commit the next batch, and return the resulting state of its claims."""
    table = create_working_table(spark, data_dir, out_dir)
    unscored_before = scoring.unscored(table.read())
    summary = backlog.process_batch(
        table, _load_logged_model(spark, data_dir), batch_size, now=now
    )
    summary.raise_on_error()
    attempts = table.batches().latest()
    batch = unscored_before.join(attempts, "claim_id", "left_semi")
    return merge.merge_results(batch, attempts.filter("parsed")).select(
        "claim_id",
        col("updated").alias("committed"),
        SCORE,
        TIER,
        "processing_status",
        "ai_processed_at",
        lit(summary.total_processed).cast("bigint").alias("rows_processed"),
    )


def process_all_claims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Score and commit the backlog in batches, and return the run summary as one row."""
    table = create_working_table(spark, data_dir, out_dir)
    backlog.process_backlog(
        table, _load_logged_model(spark, data_dir), batch_size, now=now
    )
    summary = table.side_table("runs").latest()
    return summary.select("status", "total_processed", "batches_run", "remaining")


def resume_failed_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    failing_batch: int = 2,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Test recovery by failing one batch just before its commit, then resuming from stored state.

    Returns each scored claim with the run, batch and reply that scored it.
    """

    def inject_failure(batch_no: int, _attempts: DataFrame) -> None:
        if batch_no == failing_batch:
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    model = _load_logged_model(spark, data_dir)
    table = create_working_table(spark, data_dir, out_dir)
    summary = backlog.process_backlog(
        table, model, None, now=now, before_commit=inject_failure
    )
    if summary.message == _INJECTED_FAILURE_MESSAGE:
        table = create_working_table(spark, data_dir, table.path)
        summary = backlog.process_backlog(table, model, None, now=now)
    summary.raise_on_error()
    committed = table.batches().read_all().filter("parsed")
    return committed.select(
        "claim_id", "run_no", "batch_no", "reply_id", SCORE, TIER, "processing_status"
    )


def claims_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest uploads, score claims, record decisions and sample; return each row's outcome."""
    claims = run_cycle(
        create_working_table(spark, data_dir, out_dir),
        read_table(spark, data_dir, "upload_records"),
        _load_logged_model(spark, data_dir),
        read_table(spark, data_dir, "adjuster_decisions"),
        arrival=UPLOAD_ARRIVAL_ORDER,
        now=now,
    )
    return claims.select(
        "claim_id",
        "outcome",
        "scored_now",
        "decided_now",
        "in_review",
        AMOUNT,
        SCORE,
        TIER,
        "processing_status",
        "ai_prompt_version",
        "adjuster_final_decision",
        "adjuster_overrode_ai",
    )
