"""Queries for the adjuster portal."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from claimsift.operators import queue
from claimsift.operators.audit import EXPLANATION_COLUMNS, with_explanation
from claimsift.queries.context import read_claims
from claimsift.rulebook import CRITICAL, HIGH
from claimsift.schema import SCORE, TIER
from claimsift.sources.tables import read_table

# Pairs of tier and incident type that adjusters commonly filter by.
SAVED_FILTERS = (
    (CRITICAL, queue.ALL),
    (queue.ALL, "Vehicle Theft"),
    (HIGH, "Multi-vehicle Collision"),
)


def _read_portal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portal_requests")


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored claims with their queue positions, ordered by descending score."""
    return queue.review_queue(read_claims(spark, data_dir))


def queue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI counts for the review queue."""
    return queue.queue_kpis(read_claims(spark, data_dir))


def queue_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tiers and incident types available as queue filters."""
    return queue.queue_facets(read_claims(spark, data_dir))


def filter_queue(
    spark: SparkSession,
    data_dir: str,
    tier: str | None = None,
    incident_type: str | None = None,
) -> DataFrame:
    """Filter the queue by tier and incident type, or by each saved filter if neither is given."""
    filters = SAVED_FILTERS
    if tier is not None or incident_type is not None:
        filters = [
            [queue.ALL if value is None else value for value in (tier, incident_type)]
        ]
    claims_df = read_claims(spark, data_dir)
    filtered_dfs = (
        queue.filter_queue(claims_df, tier_filter, incident_filter).select(
            lit(tier_filter).alias("tier_filter"),
            lit(incident_filter).alias("incident_filter"),
            "*",
        )
        for tier_filter, incident_filter in filters
    )
    return reduce(DataFrame.unionByName, filtered_dfs)


def filtered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims matching each queue request's filters."""
    return queue.filtered_counts(
        _read_portal_requests(spark, data_dir), read_claims(spark, data_dir)
    )


def claim_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every claim for the detail screen."""
    return queue.claim_detail(read_claims(spark, data_dir))


def claim_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stored rows for claims opened on the detail screen."""
    return queue.opened_claims(
        _read_portal_requests(spark, data_dir), read_claims(spark, data_dir)
    )


def explain_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each opened claim's score by rule, falling back to the raw decision path."""
    return with_explanation(claim_lookup(spark, data_dir)).select(
        "claim_id", zeroifnull(SCORE).alias("fraud_score"), TIER, *EXPLANATION_COLUMNS
    )


def decision_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each decision form request to its claim summary."""
    return queue.decision_context(
        _read_portal_requests(spark, data_dir), read_claims(spark, data_dir)
    )


def unknown_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim IDs in portal requests or decisions that are missing from the claims table."""
    decisions_df = read_table(spark, data_dir, "adjuster_decisions")
    return queue.unknown_claims(
        _read_portal_requests(spark, data_dir),
        decisions_df,
        read_claims(spark, data_dir),
    )
