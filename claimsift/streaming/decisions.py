"""Streaming jobs for adjuster decision submissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, floor, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from claimsift.functions.times import SECONDS_PER_HOUR, seconds_between
from claimsift.operators.decisions import (
    DECISION_ORDER_COLUMNS,
    latest_valid_decisions,
    refused_decisions,
)
from claimsift.sources.commits import CommittedTable
from claimsift.sources.scratch import materialize
from claimsift.streaming.logs import each_once
from claimsift.streaming.upserts import UpsertTable


def get_decision_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the table of each claim's current decision, maintained by ``track_decisions``."""
    return UpsertTable(
        spark, f"{out_dir}/decisions", ["claim_id"], DECISION_ORDER_COLUMNS
    )


def get_rejection_table(spark: SparkSession, out_dir: str) -> CommittedTable:
    """Return the table to which ``track_decisions`` appends rejected submissions."""
    return CommittedTable(spark, f"{out_dir}/refused_submissions")


def track_decisions(
    submissions: DataFrame, claims: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Upsert each claim's latest valid decision; ``record_decisions`` applies them to claims.

    Decisions are ordered by submission time, so a late-arriving older one never overwrites a
    newer one.
    """
    decision_table = get_decision_table(claims.sparkSession, out_dir)
    rejection_table = get_rejection_table(claims.sparkSession, out_dir)
    claim_ids = materialize(claims.select("claim_id").distinct(), "claim-ids")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Filter to this batch's claim IDs first, so a small batch does not shuffle every ID.
        known_ids = claim_ids.join(
            batch_df.select("claim_id").distinct(), "claim_id", "left_semi"
        )
        rejection_table.commit(refused_decisions(batch_df, known_ids), batch_id)
        decision_table.upsert(
            latest_valid_decisions(batch_df).join(known_ids, "claim_id"), batch_id
        )

    return submissions.writeStream.foreachBatch(upsert_batch)


def join_form_opens(
    submissions: DataFrame,
    requests: DataFrame,
    path: str,
    lookback_seconds: int = SECONDS_PER_HOUR,
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Join submissions to their form-open events in the lookback window, and append to ``path``.

    The join key includes a time bucket as wide as the lookback, and each submission is matched
    against its own bucket and the previous one. This spreads a frequently opened claim across many
    keys to reduce skew, and avoids comparing its submissions with its entire history.
    """

    def to_time_bucket(timestamp: Column) -> Column:
        return floor(unix_seconds(timestamp) / lookback_seconds)

    has_claim_id = col("claim_id").isNotNull()
    opened_at = col("requested_at_instant")
    submitted_at = col("submitted_at_instant")
    open_events = (
        requests.filter(has_claim_id & (col("screen") == "decision"))
        .select("request_id", "claim_id", "requested_at")
        .transform(each_once, "request_id", "requested_at", max_lateness)
        .withColumn("slot", to_time_bucket(opened_at))
    )
    submit_events = (
        submissions.filter(has_claim_id)
        .select("decision_id", "claim_id", "submitted_at")
        .transform(each_once, "decision_id", "submitted_at", max_lateness)
        .withColumn(
            "slot",
            explode(
                array(to_time_bucket(submitted_at) - 1, to_time_bucket(submitted_at))
            ),
        )
    )
    lookback = expr(f"INTERVAL {lookback_seconds:d} SECONDS")
    seconds_open = seconds_between(col("requested_at"), col("submitted_at"))
    joined_events = (
        submit_events.join(open_events, ["claim_id", "slot"])
        .filter(opened_at.between(submitted_at - lookback, submitted_at))
        .select(
            "decision_id",
            "request_id",
            "claim_id",
            "requested_at",
            "submitted_at",
            seconds_open.cast("bigint").alias("seconds_open"),
        )
    )
    return joined_events.writeStream.format("parquet").option("path", path)
