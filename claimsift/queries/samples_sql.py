"""DuckDB reference SQL for the sampling queries."""

from claimsift.queries import shared_sql
from claimsift.queries.shared_sql import QUEUE, SAMPLE_ORDER, SAMPLE_QUOTA_MAP, sampled

FULLY_SCORED = f"""
    SELECT claim_id, ai_fraud_score, ai_triage_category, ai_initial_notes, ai_recommended_action
    FROM claims WHERE {shared_sql.IS_FULLY_SCORED}"""

TOP_PER_TIER = f"""
    SELECT ai_triage_category, tier_rank, claim_id, ai_fraud_score, total_claim_amount_usd
    FROM {sampled("claims")}"""

REVIEW_SAMPLE = f"SELECT * EXCLUDE (tier_rank) FROM {sampled('claims')}"

WRITE_REVIEW_SAMPLE = TOP_PER_TIER

VARIED_REVIEW_SAMPLE = f"""
    SELECT ai_triage_category,
        row_number() OVER (
            PARTITION BY ai_triage_category
            ORDER BY type_rank, {SAMPLE_ORDER}, incident_type NULLS LAST) AS tier_rank,
        incident_type, type_rank, claim_id, ai_fraud_score, total_claim_amount_usd
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ai_triage_category, incident_type ORDER BY {SAMPLE_ORDER}) AS type_rank
        FROM claims WHERE {shared_sql.IS_FULLY_SCORED})
    QUALIFY tier_rank <= {SAMPLE_QUOTA_MAP}"""

TRIAGE_DISTRIBUTION = f"""
    SELECT scope, ai_triage_category, count(*) AS claim_count,
        round(sum(ai_fraud_score::VARCHAR::DECIMAL(18, 2) * 100) / count(*)) / 100
            AS avg_fraud_score,
        min(total_claim_amount_usd) AS min_amount, max(total_claim_amount_usd) AS max_amount
    FROM (
        SELECT 'sample' AS scope, * FROM {sampled("claims")}
        UNION ALL BY NAME SELECT 'all' AS scope, * FROM {QUEUE})
    GROUP BY scope, ai_triage_category ORDER BY scope DESC, avg_fraud_score DESC"""
