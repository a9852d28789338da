"""Select review samples of fully scored claims using per-tier quotas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, when

from claimsift.functions.numbers import divide_half_up
from claimsift.functions.text import map_lookup
from claimsift.operators.keyed import top_per_key
from claimsift.rulebook import CRITICAL, HIGH, LOW, MEDIUM
from claimsift.schema import AMOUNT, SCORE, TIER


@dataclass(frozen=True)
class Quota:
    """Sampling quota for a tier: the first ``size`` claims sorted on the ``by`` column."""

    tier: str
    size: int
    by: str
    descending: bool = True


DEFAULT_QUOTAS = (
    Quota(CRITICAL, 10, SCORE),
    Quota(HIGH, 15, AMOUNT),
    Quota(MEDIUM, 15, SCORE),
    Quota(LOW, 10, SCORE, descending=False),
)


def filter_fully_scored(claims: DataFrame) -> DataFrame:
    """Return claims that have a score, notes and a recommended action."""
    has_text = (
        col("ai_initial_notes").isNotNull() & col("ai_recommended_action").isNotNull()
    )
    return claims.filter(col(SCORE).isNotNull() & has_text)


def _filter_candidates(claims: DataFrame, quotas: Sequence[Quota]) -> DataFrame:
    return filter_fully_scored(claims).filter(
        col(TIER).isin([quota.tier for quota in quotas])
    )


def _build_tier_sort_order(quotas: Sequence[Quota]) -> list[Column]:
    """Build a single sort order in which each quota's column applies only to its own tier."""
    tier_keys = []
    for quota in quotas:
        value = when(col(TIER) == quota.tier, col(quota.by))
        tier_keys.append(
            value.desc_nulls_last() if quota.descending else value.asc_nulls_last()
        )
    return [*tier_keys, asc_nulls_last("claim_id"), desc(SCORE), desc(AMOUNT)]


def _apply_quotas(
    candidates: DataFrame, quotas: Sequence[Quota], order: list[Column]
) -> DataFrame:
    sizes = {quota.tier: quota.size for quota in quotas}
    ranked = top_per_key(candidates, [TIER], order, max(sizes.values()), "tier_rank")
    return ranked.filter(col("tier_rank") <= map_lookup(col(TIER), sizes))


def top_per_tier(
    claims: DataFrame, quotas: Sequence[Quota] = DEFAULT_QUOTAS
) -> DataFrame:
    """Return each tier's quota of claims with ``tier_rank``. Unused quota is not reallocated."""
    return _apply_quotas(
        _filter_candidates(claims, quotas), quotas, _build_tier_sort_order(quotas)
    )


def review_sample(
    claims: DataFrame, quotas: Sequence[Quota] = DEFAULT_QUOTAS
) -> DataFrame:
    """Return the same rows as ``top_per_tier``, optimized for reading all columns.

    The ids are selected using only the sort columns, and the quotas bound how many are collected.
    Pushing the id filter down to Parquet skips nearly all wide rows and avoids sorting them.
    """
    ids = {
        row.claim_id
        for row in top_per_tier(claims, quotas).select("claim_id").collect()
    }
    is_sampled = col("claim_id").isin(sorted(ids - {None}))
    if None in ids:
        is_sampled |= col("claim_id").isNull()
    return top_per_tier(claims.filter(is_sampled), quotas)


def varied_review_sample(
    claims: DataFrame, quotas: Sequence[Quota] = DEFAULT_QUOTAS
) -> DataFrame:
    """Fill each tier's quota by selecting claims round-robin across incident types."""
    order = _build_tier_sort_order(quotas)
    max_quota = max(quota.size for quota in quotas)
    top_per_type = top_per_key(
        _filter_candidates(claims, quotas),
        [TIER, "incident_type"],
        order,
        max_quota,
        "type_rank",
    )
    round_robin_order = [asc("type_rank"), *order, asc_nulls_last("incident_type")]
    return _apply_quotas(top_per_type, quotas, round_robin_order)


def summarize_by_tier(scored_claims: DataFrame) -> DataFrame:
    """Return the claim count, mean score (to two decimals) and amount range per tier."""
    scaled_score = (col(SCORE).try_cast("decimal(26,2)") * 100).cast("decimal(26,0)")
    return scored_claims.groupBy(TIER).agg(
        count("*").alias("claim_count"),
        (divide_half_up(F.sum(scaled_score), count(scaled_score)) / 100).alias(
            "avg_fraud_score"
        ),
        F.min(AMOUNT).alias("min_amount"),
        F.max(AMOUNT).alias("max_amount"),
    )
