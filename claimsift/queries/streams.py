"""Queries that run the streaming jobs over all currently available input files.

Each query returns the contents of its output tables after the run. Rerunning with the same
``out_dir`` resumes from the checkpoint and processes only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsift.operators.decisions import record_decisions
from claimsift.operators.models import LoggedModel
from claimsift.queries.context import RUN_TIME, read_claims
from claimsift.schema import ADJUSTER_COLUMNS, AMOUNT, SCORE, TIER
from claimsift.sources.commits import CommittedTable
from claimsift.sources.scratch import new_folder
from claimsift.sources.tables import read_table, stream_table
from claimsift.streaming import claims, decisions, run_available_now, replies


def ingest_claims_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest uploads incrementally and return each record with an ``accepted`` flag."""
    out_dir = out_dir or new_folder(spark, "stream")
    ingested_table = CommittedTable(spark, f"{out_dir}/ingested_claims")
    quarantine_table = CommittedTable(spark, f"{out_dir}/ingest_quarantine")
    job = claims.ingest_uploads(
        stream_table(spark, data_dir, "upload_records"),
        ingested_table,
        quarantine_table,
    )
    run_available_now(spark, job, f"{out_dir}/checkpoints/ingest")

    lineage_columns = ("record_id", "file_name")
    claim_columns = (
        "claim_id",
        "insured_zip",
        "incident_date",
        AMOUNT,
        "claim_narrative",
    )
    accepted_df = ingested_table.read_all().select(
        *lineage_columns, lit(True).alias("accepted"), *claim_columns
    )
    rejected_df = quarantine_table.read_all().select(
        *lineage_columns, lit(False).alias("accepted")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def score_claims_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Score each incoming claim using its first logged model reply."""
    out_dir = out_dir or new_folder(spark, "stream")
    scores_table = CommittedTable(spark, f"{out_dir}/arrival_scores")
    model = LoggedModel(read_table(spark, data_dir, "model_replies"))
    job = claims.score_arrivals(
        stream_table(spark, data_dir, "claims"), model, scores_table, now=now
    )
    run_available_now(spark, job, f"{out_dir}/checkpoints/score_arrivals")
    return scores_table.read_all().select(
        "claim_id",
        "reply_id",
        SCORE,
        TIER,
        "processing_status",
        "ai_initial_notes",
        "ai_recommended_action",
    )


def claims_dashboard_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the dashboard from the claims stream and return the latest snapshot."""
    out_dir = out_dir or new_folder(spark, "stream")
    dashboard_table = CommittedTable(spark, f"{out_dir}/dashboard")
    job = claims.maintain_dashboard(
        stream_table(spark, data_dir, "claims"), dashboard_table
    )
    run_available_now(spark, job, f"{out_dir}/checkpoints/dashboard")
    return dashboard_table.latest()


def score_replies_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Score backlog claims from the model reply stream, handling late and repeated replies."""
    out_dir = out_dir or new_folder(spark, "stream")
    replies_stream = stream_table(spark, data_dir, "model_replies")
    job = replies.score_replies(
        replies_stream, read_claims(spark, data_dir), out_dir, now=now
    )
    run_available_now(spark, job, f"{out_dir}/checkpoints/score_replies")
    return replies.read_scores(spark, out_dir).select(
        "claim_id",
        "reply_id",
        SCORE,
        TIER,
        "processing_status",
        "ai_model_used",
        "failed_before",
    )


def reply_failures_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the reply parse failure rate over sliding 24-hour windows."""
    out_dir = out_dir or new_folder(spark, "stream")
    job = replies.monitor_failures(
        stream_table(spark, data_dir, "model_replies"), out_dir
    )
    run_available_now(spark, job, f"{out_dir}/checkpoints/reply_failures")
    return replies.get_failure_table(spark, out_dir).read()


def apply_decisions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the latest decision for each claim and return the updated claim rows."""
    out_dir = out_dir or new_folder(spark, "stream")
    claims_df = read_claims(spark, data_dir)
    decisions_stream = stream_table(spark, data_dir, "adjuster_decisions")
    job = decisions.track_decisions(decisions_stream, claims_df, out_dir)
    run_available_now(spark, job, f"{out_dir}/checkpoints/decisions")
    merged_df = record_decisions(
        claims_df, decisions.get_decision_table(spark, out_dir).read()
    )
    return merged_df.filter("updated").select(
        "claim_id", "decision_id", *ADJUSTER_COLUMNS
    )


def decision_handling_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each decision to its form requests in the preceding hour to measure handling time."""
    out_dir = out_dir or new_folder(spark, "stream")
    decisions_stream = stream_table(spark, data_dir, "adjuster_decisions")
    requests_stream = stream_table(spark, data_dir, "portal_requests")
    job = decisions.join_form_opens(
        decisions_stream, requests_stream, f"{out_dir}/handling"
    )
    run_available_now(spark, job, f"{out_dir}/checkpoints/handling")
    return spark.read.parquet(f"{out_dir}/handling")
