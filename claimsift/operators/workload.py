"""Reports on adjuster decisions, review turnaround times and the review backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from claimsift.functions.numbers import sum_or_zero
from claimsift.functions.rules import reported_fraud
from claimsift.functions.text import is_blank
from claimsift.functions.times import SECONDS_PER_HOUR, seconds_between
from claimsift.operators.decisions import valid_decisions
from claimsift.operators.keyed import join_on
from claimsift.operators.ordered import (
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from claimsift.operators.scoring import scored
from claimsift.rulebook import APPROVE, REJECT
from claimsift.schema import AMOUNT, TIER
from claimsift.sources.scratch import materialize


def is_override() -> Column:
    """Return a predicate that matches claims where the adjuster overrode the recommendation."""
    return col("adjuster_overrode_ai") == "Yes"


def is_override_without_reason() -> Column:
    """Return a predicate that matches overrides with a blank reason."""
    return is_override() & is_blank(col("adjuster_override_reason"))


def adjuster_override_report(claims: DataFrame) -> DataFrame:
    """Summarize approvals, rejections, overrides and unexplained overrides per adjuster."""
    decision = col("adjuster_final_decision")
    return (
        claims.filter(col("adjuster_id").isNotNull())
        .groupBy("adjuster_id")
        .agg(
            F.count("*").alias("claim_count"),
            count_if(decision == APPROVE).alias("approved_count"),
            count_if(decision == REJECT).alias("rejected_count"),
            sum_or_zero(when(decision == APPROVE, col(AMOUNT))).alias(
                "approved_amount_usd"
            ),
            count_if(is_override()).alias("override_count"),
            count_if(is_override_without_reason()).alias("unexplained_count"),
        )
        .withColumn("override_rate", col("override_count") / col("claim_count"))
    )


def tier_decision_matrix(claims: DataFrame) -> DataFrame:
    """Aggregate scored claims by tier and decision, with overrides, reported fraud and value."""
    count = F.count("*")
    return (
        scored(claims)
        .groupBy(TIER, "adjuster_final_decision")
        .agg(
            count.alias("claim_count"),
            (count / F.sum(count).over(Window.partitionBy(TIER))).alias(
                "share_of_tier"
            ),
            count_if(is_override()).alias("override_count"),
            count_if(reported_fraud()).alias("fraud_count"),
            sum_or_zero(AMOUNT).alias("total_value_usd"),
        )
    )


def build_review_cases(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build review cases from scored claims, with their tier, ``opened_at`` and ``closed_at``.

    A case opens when the claim is scored and closes on its first valid submission at or after that
    time. Both event types are unioned into one timeline per claim, and each open event looks ahead
    to the next close event, avoiding a many-to-many join between claims and submissions. Identical
    cases are grouped into one row and counted in ``cases``.
    """
    open_events = scored(claims).select(
        "claim_id", col("ai_processed_at").alias("at"), lit(False).alias("closes"), TIER
    )
    close_events = valid_decisions(submissions).select(
        "claim_id", col("submitted_at").alias("at"), lit(True).alias("closes")
    )
    timeline = (
        open_events.filter(col("at").isNotNull())
        .unionByName(close_events, allowMissingColumns=True)
        .groupBy("claim_id", "at", "closes", TIER)
        .agg(F.count("*").alias("cases"))
    )
    next_close_at = min_after(when(col("closes"), col("at")))
    return (
        with_running_aggregates(
            timeline, "claim_id", ["at", "closes", TIER], closed_at=next_close_at
        )
        .filter(~col("closes"))
        .select(TIER, col("at").alias("opened_at"), "closed_at", "cases")
    )


def review_turnaround(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 turnaround time per tier, in hours."""
    wait_seconds = col("wait")
    wait_counts = (
        build_review_cases(claims, submissions)
        .groupBy(
            TIER, seconds_between(col("opened_at"), col("closed_at")).alias("wait")
        )
        .agg(F.sum("cases").alias("cases"))
        .withColumn(
            "decided", when(wait_seconds.isNotNull(), col("cases")).otherwise(0)
        )
    )
    decided_count = col("decided")
    running_counts = with_running_aggregates(
        wait_counts,
        TIER,
        ["wait"],
        shorter=sum_before(decided_count),
        longer=sum_after(decided_count),
    )
    hours = wait_seconds.cast("double") / SECONDS_PER_HOUR

    def percentile(percent: int) -> Column:
        cumulative = col("shorter") + decided_count
        return F.min(
            when(cumulative * 100 >= (cumulative + col("longer")) * percent, hours)
        )

    return running_counts.groupBy(TIER).agg(
        F.sum("cases").alias("case_count"),
        F.sum(decided_count).alias("decided_count"),
        try_divide(F.sum(hours * decided_count), F.sum(decided_count)).alias(
            "mean_hours"
        ),
        percentile(50).alias("median_hours"),
        percentile(90).alias("p90_hours"),
    )


def daily_review_backlog(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count opened, closed and end-of-day open cases per tier and day, including inactive days."""

    def build_event(time_col: str, opened: Column, closed: Column) -> Column:
        day = col(time_col).cast("date")
        return struct(
            day.alias("calendar_day"), opened.alias("opened"), closed.alias("closed")
        )

    cases, zero = col("cases"), lit(0)
    events = array(
        build_event("opened_at", cases, zero), build_event("closed_at", zero, cases)
    )
    daily_counts = materialize(
        build_review_cases(claims, submissions)
        .select(TIER, inline(events))
        .filter(col("calendar_day").isNotNull())
        .groupBy(TIER, "calendar_day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")),
        "busy-days",
    )
    calendar = daily_counts.agg(
        sequence(F.min("calendar_day"), F.max("calendar_day"))
    ).scalar()
    date_spine = (
        daily_counts.select(TIER)
        .distinct()
        .withColumn("calendar", calendar)
        .select(TIER, explode("calendar").alias("calendar_day"))
    )
    running_window = Window.partitionBy(TIER).orderBy("calendar_day")
    return (
        join_on(
            date_spine, daily_counts, [TIER, "calendar_day"], "left", nulls_match=True
        )
        .fillna({"opened": 0, "closed": 0})
        .withColumn(
            "open_at_end", F.sum(col("opened") - col("closed")).over(running_window)
        )
    )
