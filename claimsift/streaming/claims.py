"""Streaming jobs for incoming uploads and claims."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import DataStreamWriter

from claimsift.operators.dashboards import dashboard_totals
from claimsift.operators.models import REQUEST_COLUMNS, Model, attempt_scoring
from claimsift.operators.records import accepted, validate_records, rejected
from claimsift.operators.scoring import unscored
from claimsift.rulebook import DEFAULT_RULEBOOK, Rulebook
from claimsift.sources.commits import CommittedTable


def ingest_uploads(
    records: DataFrame, claims: CommittedTable, quarantine: CommittedTable
) -> DataStreamWriter:
    """Append records that pass schema validation to ``claims``, and the rest to ``quarantine``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            claims.commit(accepted(batch_df), batch_id)
            quarantine.commit(rejected(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return validate_records(records).writeStream.foreachBatch(append_batch)


def score_arrivals(
    claims: DataFrame,
    model: Model,
    results: CommittedTable,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataStreamWriter:
    """Call the model once per incoming unscored claim, and append the result to ``results``.

    If the response cannot be parsed, the claim is written with a null score and its previous
    status, because the stream will not redeliver it and a later backlog run must pick it up.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if results.has(batch_id):
            return
        pending_ids = batch_df.selectExpr(
            "claim_id", "bigint(NULL) AS last_reply_id"
        ).distinct()
        requests = model.with_request(batch_df, rulebook, pending_ids).select(
            *REQUEST_COLUMNS, col("processing_status").alias("old_status")
        )
        attempts = attempt_scoring(requests, model, rulebook, now).withColumn(
            "processing_status", coalesce("processing_status", "old_status")
        )
        results.commit(attempts.drop("old_status"), batch_id)

    return (
        unscored(claims)
        .filter(col("claim_id").isNotNull())
        .writeStream.foreachBatch(score_batch)
    )


def maintain_dashboard(
    claims: DataFrame, dashboard: CommittedTable
) -> DataStreamWriter:
    """Commit a ``dashboard`` snapshot after each batch. State is one row per type and severity."""

    def write_snapshot(totals: DataFrame, batch_id: int) -> None:
        dashboard.commit(totals, batch_id)

    return (
        dashboard_totals(claims)
        .writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
    )
