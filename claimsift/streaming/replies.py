"""Streaming queries over LLM replies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from claimsift.functions.times import as_timestamp_ntz
from claimsift.operators.keyed import first_per_key, join_on
from claimsift.operators.merge import eligible_claims
from claimsift.operators.replies import VERDICT_COLUMNS, parse_replies
from claimsift.operators.scoring import with_audit_trail, with_column_rules, with_triage
from claimsift.rulebook import COLUMN_RULE_FLAGS, DEFAULT_RULEBOOK, Rulebook
from claimsift.schema import AMOUNT, RESULT_COLUMNS
from claimsift.sources.scratch import materialize
from claimsift.streaming.logs import each_once
from claimsift.streaming.upserts import UpsertTable

# Each claim's state is bucketed into ranges of this many reply IDs to bound the state per key.
REPLY_IDS_PER_RANGE = 1 << 20


def _get_score_changes_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{out_dir}/scores", ["claim_id", "id_range"])


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the results written by ``score_replies``, returning one row per claim."""
    ranges = _get_score_changes_table(spark, out_dir).read()
    scores = first_per_key(
        ranges.filter(col("reply_id").isNotNull()), ["claim_id"], ["reply_id"]
    )
    unparsed_ranges = ranges.filter(col("reply_id").isNull()).select(
        "claim_id",
        col("id_range").alias("failed_range"),
        col("failed_before").alias("failed"),
    )
    prior_failures = (
        join_on(unparsed_ranges, scores, ["claim_id"])
        .filter(col("failed_range") < col("id_range"))
        .groupBy("claim_id")
        .agg(F.sum("failed").alias("failed"))
    )
    failed_before = col("failed_before") + zeroifnull("failed")
    return scores.join(prior_failures, "claim_id", "left").select(
        "claim_id", "reply_id", *RESULT_COLUMNS, failed_before.alias("failed_before")
    )


def score_replies(
    replies: DataFrame,
    claims: DataFrame,
    out_dir: str,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataStreamWriter:
    """Score each eligible claim from its earliest parseable reply, regardless of arrival order.

    A late reply can change a claim's result at any time, so the streaming state tracks each claim's
    earliest parsed reply and its failed reply IDs. A micro-batch updates only the claims in it.
    """
    changes_table = _get_score_changes_table(claims.sparkSession, out_dir)
    flagged = with_column_rules(eligible_claims(claims), rulebook)
    pending_claims = materialize(
        flagged.select("claim_id", AMOUNT, *COLUMN_RULE_FLAGS), "waiting"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch first to update all state and give the join planner its actual size.
        try:
            batch_df.persist().count()
            triaged = with_triage(pending_claims.join(batch_df, "claim_id"), rulebook)
            results = with_audit_trail(triaged, rulebook, now)
            columns = (
                *changes_table.keys,
                "reply_id",
                *RESULT_COLUMNS,
                "failed_before",
            )
            changes_table.upsert(results.select(*columns), batch_id)
        finally:
            batch_df.unpersist()

    is_parsed = col("parsed")
    reply_id = col("reply_id")
    earliest_id = col("best.reply_id")
    verdict = struct(
        "reply_id", col("model_name").alias("ai_model_used"), *VERDICT_COLUMNS
    )
    id_range = call_function("div", reply_id, lit(REPLY_IDS_PER_RANGE)).alias(
        "id_range"
    )
    failed_ids = F.filter(
        "failures", lambda x: earliest_id.isNull() | (x < earliest_id)
    )
    range_states = (
        parse_replies(replies.filter(col("claim_id").isNotNull()))
        .groupBy("claim_id", id_range)
        .agg(
            F.min(when(is_parsed, verdict)).alias("best"),
            collect_set(when(~is_parsed, reply_id)).alias("failures"),
        )
        .select(
            *changes_table.keys,
            "best.*",
            size(failed_ids).cast("bigint").alias("failed_before"),
        )
    )
    return range_states.writeStream.outputMode("update").foreachBatch(score_batch)


def get_failure_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the table written by ``monitor_failures``, with one row per window and model."""
    return UpsertTable(
        spark, f"{out_dir}/reply_failures", ["window_start", "model_name"]
    )


def monitor_failures(
    replies: DataFrame,
    out_dir: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Track the parse failure rate per model over sliding windows of ``replied_at``.

    Late replies update the windows they fall in.
    """
    unparsed_count = count_if(~col("parsed"))
    failure_rates = (
        parse_replies(replies)
        .select("reply_id", "model_name", "replied_at", "parsed")
        .transform(each_once, "reply_id", "replied_at", max_lateness)
        .groupBy(
            window("replied_at_instant", window_duration, slide_duration), "model_name"
        )
        .agg(count("*").alias("reply_count"), unparsed_count.alias("unparsed_count"))
        .select(
            as_timestamp_ntz(col("window.start")).alias("window_start"),
            "model_name",
            as_timestamp_ntz(col("window.end")).alias("window_end"),
            "reply_count",
            "unparsed_count",
            (col("unparsed_count") / col("reply_count")).alias("unparsed_rate"),
        )
    )
    table = get_failure_table(replies.sparkSession, out_dir)
    return failure_rates.writeStream.outputMode("update").foreachBatch(table.upsert)
