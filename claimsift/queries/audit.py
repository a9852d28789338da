"""Audit trail and fraud investigation queries."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import audit, investigation, oversight, timeline
from claimsift.queries.context import read_claims
from claimsift.sources.tables import read_table


def decision_path_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode decision paths, in legacy or current format, into one row per claim and rule."""
    return audit.decision_path_rules(read_claims(spark, data_dir))


def decision_path_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level fields of decision paths; unparseable paths pass through as text."""
    return audit.decision_path_entries(read_claims(spark, data_dir))


def audit_trail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scored claims whose audit trail is incomplete or contradicts their score."""
    return audit.audit_trail_problems(read_claims(spark, data_dir))


def claim_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each claim's uploads, model replies, scoring, portal views and decisions in time order."""
    table_names = (
        "upload_records",
        "model_replies",
        "portal_requests",
        "adjuster_decisions",
    )
    logs = (read_table(spark, data_dir, name) for name in table_names)
    return timeline.claim_timeline(read_claims(spark, data_dir), *logs)


def notes_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts and incident types in stored notes that the claim data does not support."""
    return oversight.unsupported_statements(read_claims(spark, data_dir))


def unseen_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions submitted before anyone had opened the claim's details."""
    submissions = read_table(spark, data_dir, "adjuster_decisions")
    return oversight.unseen_decisions(
        submissions, read_table(spark, data_dir, "portal_requests")
    )


def policy_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, summarize claims on the same policy in the year before the incident."""
    return investigation.policy_claim_history(read_claims(spark, data_dir))


def linked_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of claims linked by a shared policy, person or incident scene."""
    return investigation.linked_claim_groups(read_claims(spark, data_dir))
