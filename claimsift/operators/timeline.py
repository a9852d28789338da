"""Combine events from all logs into a chronological timeline for each claim."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, struct, when

from claimsift.functions.times import seconds_between
from claimsift.operators.decisions import valid_decisions
from claimsift.operators.ordered import max_before, sum_before, with_running_aggregates
from claimsift.operators.records import accepted, validate_records
from claimsift.schema import TIER

# Event kinds, in tie-break order for equal timestamps.
EVENT_KINDS = ("uploaded", "answered", "scored", "opened", "reviewed", "decided")
_EVENT_SORT_COLUMNS = ("event_at", "kind_no", "source_id", "lacks_detail", "detail")


def _build_events(
    df: DataFrame, kind: str, time_col: str, detail_col: str, id_col: str | None
) -> DataFrame:
    return df.dropna(subset=["claim_id", time_col]).select(
        "claim_id",
        lit(kind).alias("event_kind"),
        lit(EVENT_KINDS.index(kind)).alias("kind_no"),
        col(time_col).alias("event_at"),
        (col(id_col) if id_col else lit(None).cast("bigint")).alias("source_id"),
        col(detail_col).isNull().alias("lacks_detail"),
        col(detail_col).alias("detail"),
    )


def claim_timeline(
    claims: DataFrame,
    records: DataFrame,
    replies: DataFrame,
    requests: DataFrame,
    submissions: DataFrame,
) -> DataFrame:
    """Return deduplicated events, numbered chronologically per claim id.

    Each event includes the seconds since the previous event and the decision in effect. Rejected
    records and invalid submissions are excluded. Ids missing from ``claims`` are still included.
    """
    uploads = accepted(validate_records(records))
    event_dfs = [
        _build_events(uploads, "uploaded", "uploaded_at", "file_name", "record_id"),
        _build_events(replies, "answered", "replied_at", "model_name", "reply_id"),
        _build_events(claims, "scored", "ai_processed_at", TIER, None),
        _build_events(requests, "opened", "requested_at", "screen", "request_id"),
        _build_events(
            claims, "reviewed", "adjuster_reviewed_at", "adjuster_final_decision", None
        ),
        _build_events(
            valid_decisions(submissions),
            "decided",
            "submitted_at",
            "decision",
            "decision_id",
        ),
    ]
    decision = when(
        col("event_kind").isin("reviewed", "decided"), struct(*_EVENT_SORT_COLUMNS)
    )
    timeline = with_running_aggregates(
        reduce(DataFrame.union, event_dfs).distinct(),
        "claim_id",
        _EVENT_SORT_COLUMNS,
        earlier=sum_before(lit(1)),
        previous_at=max_before(col("event_at")),
        earlier_decision=max_before(decision),
    )
    gap = floor(seconds_between(col("previous_at"), col("event_at")))
    return timeline.select(
        "claim_id",
        (col("earlier") + 1).alias("event_no"),
        "event_kind",
        "event_at",
        "source_id",
        "detail",
        gap.cast("bigint").alias("gap_seconds"),
        coalesce(decision, "earlier_decision")["detail"].alias("decision_in_force"),
    )
