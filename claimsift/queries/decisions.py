"""Queries for adjuster decisions and workload reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.functions.times import month_start
from claimsift.operators import decisions, workload
from claimsift.plans import review
from claimsift.queries.context import read_claims, create_working_table
from claimsift.schema import ADJUSTER_COLUMNS
from claimsift.sources.scratch import materialize
from claimsift.sources.tables import read_table


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adjuster_decisions")


def _read_claims_with_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.apply_decisions(
        read_claims(spark, data_dir), _read_submissions(spark, data_dir)
    )


def validate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated submissions, each with its first rejection reason, if any."""
    validated = decisions.validate_decisions(_read_submissions(spark, data_dir))
    return validated.select(
        "decision_id", "claim_id", "adjuster_id", "decision", "remarks", "reject_reason"
    ).distinct()


def decision_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid decision matches the recommendation and whether it is an override."""
    return decisions.decision_agreement(
        _read_submissions(spark, data_dir), read_claims(spark, data_dir)
    )


def resolve_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the override flag and reason that each valid decision would set on its claim."""
    return decision_agreement(spark, data_dir).select(
        "decision_id", "claim_id", "adjuster_overrode_ai", "adjuster_override_reason"
    )


def apply_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the claims table with each claim's latest valid decision applied."""
    table = create_working_table(spark, data_dir, out_dir)
    merged_claims = review.store_decisions(_read_submissions(spark, data_dir), table)
    return merged_claims.select(
        "claim_id", "updated", "processing_status", *ADJUSTER_COLUMNS
    )


def record_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write submissions in one incremental commit per month and return each commit's changes."""
    table = create_working_table(spark, data_dir, out_dir)
    submissions = _read_submissions(spark, data_dir).withColumn(
        "month", month_start(col("submitted_at"))
    )
    # Sort by month before materializing so that each commit can skip other months' data pages.
    submissions = materialize(submissions.sortWithinPartitions("month"), "submissions")
    months = sorted(
        month for (month,) in submissions.select("month").distinct().collect()
    )
    first_commit_no = table.decisions().next_number()
    for month in months or [None]:
        review.commit_decisions(
            submissions.filter(col("month") == month).drop("month"), table
        )
    committed = table.decisions().read_all().filter(col("commit_no") >= first_commit_no)
    return committed.filter(col("reject_reason").isNull()).select(
        month_start(col("adjuster_reviewed_at")).alias("commit_month"),
        "claim_id",
        "decision_id",
        "replaced_decision",
        "replaced_reviewed_at",
        *ADJUSTER_COLUMNS,
    )


def decision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each claim's decision with its validity interval (SCD Type 2)."""
    table = create_working_table(spark, data_dir, out_dir)
    return review.write_decision_history(_read_submissions(spark, data_dir), table)


def adjuster_override_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize decisions, overrides and unexplained overrides per adjuster."""
    return workload.adjuster_override_report(
        _read_claims_with_decisions(spark, data_dir)
    )


def tier_decision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate triage tier and final adjuster decision, with reported fraud counts."""
    return workload.tier_decision_matrix(_read_claims_with_decisions(spark, data_dir))


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from scoring to first decision for each tier."""
    return workload.review_turnaround(
        read_claims(spark, data_dir), _read_submissions(spark, data_dir)
    )


def daily_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored claims awaiting adjuster review by day and tier."""
    claims = read_claims(spark, data_dir)
    return workload.daily_review_backlog(claims, _read_submissions(spark, data_dir))
