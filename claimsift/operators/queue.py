"""Queries for the adjuster portal: the review queue, claim details and request lookups.

A request log has ``request_id``, ``requested_at``, ``screen``, ``claim_id`` and the two queue
filters. Redelivered requests appear as exact duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    count_if,
    desc,
    explode,
    isnan,
    least,
    lit,
    nullif,
    row_number,
    substring,
    zeroifnull,
)

from claimsift.functions.text import dollars, or_default, two_decimals
from claimsift.operators.keyed import exact_semi_join, join_on
from claimsift.operators.ordered import with_global_rank, sort_with_salt
from claimsift.operators.scoring import scored
from claimsift.rulebook import CRITICAL, HIGH, LOW, STATUS_BY_TIER
from claimsift.schema import AMOUNT, SCORE, TIER
from claimsift.sources.scratch import materialize

QUEUE_COLUMNS = (
    "claim_id",
    "claimant_name",
    "incident_type",
    "incident_severity",
    AMOUNT,
    SCORE,
    TIER,
    "processing_status",
)

# Sentinel value that disables a filter.
ALL = "All"

# Placeholders the portal displays for missing notes, action, narrative and police report.
NO_NOTES = "No initial notes available"
NO_ACTION = "N/A"
NO_NARRATIVE = "No narrative available."
NO_POLICE_REPORT = "No police report available."

ACTION_PREVIEW_LENGTH = 40


def review_queue(claims: DataFrame) -> DataFrame:
    """Rank scored claims by score descending, then by id, adding ``queue_position``."""
    score, claim_id = col(SCORE), col("claim_id")
    # Sorting these keys ascending orders by score descending (NaN first), with null ids last.
    sort_keys = [~isnan(score), -score, claim_id.isNull(), claim_id]
    queue = materialize(scored(claims).select(*QUEUE_COLUMNS), "queue")
    return with_global_rank(queue, sort_keys, "queue_position")


def filter_queue(
    claims: DataFrame, tier: str | None = None, incident_type: str | None = None
) -> DataFrame:
    """Filter scored claims and sort by score descending. None or 'All' disables a filter."""
    queue = scored(claims).select(*QUEUE_COLUMNS)
    for name, filter_value in ((TIER, tier), ("incident_type", incident_type)):
        if filter_value not in (None, ALL):
            queue = queue.filter(col(name) == filter_value)
    return sort_with_salt(queue, desc(SCORE))


def queue_kpis(claims: DataFrame) -> DataFrame:
    """Return a single row of total, critical, high and pending-approval counts for the queue."""
    is_pending_approval = col("processing_status") == STATUS_BY_TIER[LOW]
    return scored(claims).agg(
        count("*").alias("total_claims"),
        count_if(col(TIER) == CRITICAL).alias("critical_count"),
        count_if(col(TIER) == HIGH).alias("high_count"),
        count_if(is_pending_approval).alias("pending_approval_count"),
    )


def queue_facets(claims: DataFrame) -> DataFrame:
    """Return the queue's distinct tiers and incident types, numbered in ascending order."""
    facets = scored(claims).select(col(TIER).alias("tier"), "incident_type")
    options = (
        facets.unpivot([], facets.columns, "facet", "facet_value").dropna().distinct()
    )
    position = row_number().over(Window.partitionBy("facet").orderBy("facet_value"))
    return options.withColumn("option_no", position.cast("bigint"))


def filtered_counts(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each queue request with the number of claims matching its filters.

    Counts are pre-aggregated for every filter combination, with null representing a disabled
    filter, and then joined to the requests.
    """

    def explode_filter_values(name: str) -> Column:
        return explode(array_union(array(name), array(lit(None))))

    counts = (
        scored(claims)
        .groupBy(TIER, "incident_type")
        .count()
        .withColumn("tier", explode_filter_values(TIER))
        .withColumn("type", explode_filter_values("incident_type"))
        .groupBy("tier", "type")
        .agg(F.sum("count").alias("claim_count"))
    )
    filters = {"tier": "tier_filter", "type": "incident_filter"}
    queue_requests = (
        requests.filter(col("screen") == "queue")
        .select("request_id", *filters.values())
        .distinct()
        .withColumns(
            {key: nullif(col(name), lit(ALL)) for key, name in filters.items()}
        )
    )
    joined = join_on(queue_requests, counts, list(filters), "left", nulls_match=True)
    return joined.drop(*filters).fillna({"claim_count": 0})


def claim_detail(claims: DataFrame, *extra_columns: str) -> DataFrame:
    """Format claims for the detail screen, using placeholders for missing text.

    ``extra_columns`` are appended unchanged.
    """
    score = zeroifnull(SCORE)
    return claims.select(
        "claim_id",
        "claimant_name",
        "incident_type",
        "collision_type",
        "incident_severity",
        "incident_date",
        "incident_state",
        "incident_city",
        "auto_make",
        "auto_model",
        "auto_year",
        dollars(col(AMOUNT)).alias("amount_text"),
        "police_report_available",
        "witnesses",
        "bodily_injuries",
        two_decimals(score).alias("score_text"),
        least(score, lit(1.0)).alias("score_bar"),
        TIER,
        or_default(col("ai_initial_notes"), NO_NOTES).alias("notes_text"),
        or_default(col("ai_recommended_action"), NO_ACTION).alias("action_text"),
        or_default(col("claim_narrative"), NO_NARRATIVE).alias("narrative"),
        or_default(col("police_report_text"), NO_POLICE_REPORT).alias("police_report"),
        *extra_columns,
    )


def find_claim(claims: DataFrame, claim_id: str) -> DataFrame:
    """Return all rows with the given ``claim_id``."""
    return claims.filter(col("claim_id") == claim_id)


def opened_claims(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Return all rows for claims whose detail screen was opened."""
    opened_ids = (
        requests.filter(col("screen") == "detail").select("claim_id").distinct()
    )
    return exact_semi_join(
        claims, opened_ids.filter(col("claim_id").isNotNull()), "claim_id"
    )


def decision_context(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Join each decision form request to a summary of its claim."""
    form_requests = requests.filter(col("screen") == "decision").select(
        "request_id", "claim_id"
    )
    preview = substring("ai_recommended_action", 1, ACTION_PREVIEW_LENGTH)
    summaries = claims.select(
        "claim_id",
        "claimant_name",
        zeroifnull(SCORE).alias("fraud_score"),
        TIER,
        or_default(preview, NO_ACTION).alias("action_preview"),
    )
    return join_on(form_requests.distinct(), summaries, ["claim_id"])


def unknown_claims(
    requests: DataFrame, decisions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return logged claim ids missing from ``claims``, with counts and first/last seen times."""

    def select_references(
        log: DataFrame, id_col: str, time_col: str, is_request: bool
    ) -> DataFrame:
        return log.filter(col("claim_id").isNotNull()).select(
            "claim_id",
            lit(is_request).alias("is_request"),
            col(id_col).alias("entry_id"),
            col(time_col).alias("seen"),
        )

    reference_stats = (
        select_references(requests, "request_id", "requested_at", True)
        .unionByName(select_references(decisions, "decision_id", "submitted_at", False))
        .distinct()
        .groupBy("claim_id")
        .agg(
            count_if("is_request").alias("request_count"),
            count_if(~col("is_request")).alias("decision_count"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    return reference_stats.join(
        claims.select("claim_id").distinct(), "claim_id", "left_anti"
    )
