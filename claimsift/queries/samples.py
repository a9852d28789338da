"""Queries that sample scored claims for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from claimsift.operators import samples
from claimsift.operators.scoring import scored
from claimsift.plans import review
from claimsift.queries.context import read_claims, create_working_table
from claimsift.schema import AMOUNT, SCORE, TIER

_RANKING_COLUMNS = (TIER, "tier_rank", "claim_id", SCORE, AMOUNT)


def fully_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims eligible for sampling: those with a score, notes and a recommended action."""
    candidates_df = samples.filter_fully_scored(read_claims(spark, data_dir))
    return candidates_df.select(
        "claim_id", SCORE, TIER, "ai_initial_notes", "ai_recommended_action"
    )


def top_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top claims and their ranks in each tier, up to the tier's quota."""
    return samples.top_per_tier(read_claims(spark, data_dir)).select(*_RANKING_COLUMNS)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full rows for the top claims in each tier, up to the tier's quota."""
    return samples.review_sample(read_claims(spark, data_dir)).drop("tier_rank")


def write_review_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create or replace the review table and return its ranked claims."""
    return review.write_review_sample(
        create_working_table(spark, data_dir, out_dir)
    ).select(*_RANKING_COLUMNS)


def varied_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a review sample stratified by incident type within each tier."""
    sample_df = samples.varied_review_sample(read_claims(spark, data_dir))
    return sample_df.select(
        TIER, "tier_rank", "incident_type", "type_rank", "claim_id", SCORE, AMOUNT
    )


def triage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim count, average score and amount range per tier, for the sample and overall."""

    def summarize_scope(scope: str, df: DataFrame) -> DataFrame:
        return samples.summarize_by_tier(df).select(lit(scope).alias("scope"), "*")

    claims_df = read_claims(spark, data_dir)
    summary_df = summarize_scope("sample", samples.top_per_tier(claims_df)).union(
        summarize_scope("all", scored(claims_df))
    )
    return summary_df.orderBy(desc("scope"), desc("avg_fraud_score"))
