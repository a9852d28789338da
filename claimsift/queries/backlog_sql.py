"""DuckDB SQL equivalents of the backlog queries."""

from claimsift.operators.scoring import SCORING_INPUT_COLUMNS
from claimsift.queries.shared_sql import (
    BACKLOG,
    TRIAGED_BY_REPLIES,
    DECIDED_CLAIMS,
    FIRST_PARSED_REPLIES,
    UPSERTED_CLAIMS,
    filter_eligible,
    over,
    sampled,
    with_triage,
)

_ELIGIBLE_CLAIMS = filter_eligible("claims")
_BATCH_CLAIMS = f"(FROM {_ELIGIBLE_CLAIMS} ORDER BY claim_id LIMIT 10)"
_SCORING_RESULTS = (
    f"(FROM {TRIAGED_BY_REPLIES} QUALIFY count(*) OVER (PARTITION BY claim_id) = 1)"
)

BACKLOG_COUNT = "SELECT count(*) - count(ai_fraud_score) AS unscored_count FROM claims"

NEXT_BATCH = f"SELECT {', '.join(SCORING_INPUT_COLUMNS)} FROM {_BATCH_CLAIMS}"

MERGED_ROW_COUNT = f"SELECT count(*) AS rows_updated FROM claims JOIN {_SCORING_RESULTS} USING (claim_id)"

MERGE_SCORES = f"""
    WITH results AS MATERIALIZED {_SCORING_RESULTS}
    SELECT claim_id, total_claim_amount_usd, false AS updated, ai_fraud_score, ai_triage_category,
        processing_status, ai_initial_notes, ai_recommended_action, ai_model_used,
        ai_prompt_version, ai_processed_at, adjuster_final_decision
    FROM claims ANTI JOIN results USING (claim_id)
    UNION ALL
    SELECT claim_id, claims.total_claim_amount_usd, true, new_score, new_tier, new_status, notes,
        advice, model_name, 'v1.0', TIMESTAMP '2026-02-01', claims.adjuster_final_decision
    FROM claims JOIN results USING (claim_id)"""

PROCESS_BATCH = f"""
    WITH results AS MATERIALIZED
        {with_triage(f"(FROM {_BATCH_CLAIMS} JOIN {FIRST_PARSED_REPLIES} USING (claim_id) WHERE attempt = 1)")}
    SELECT claim_id, new_score IS NOT NULL AS committed, new_score AS ai_fraud_score,
        coalesce(new_tier, batch.ai_triage_category) AS ai_triage_category,
        coalesce(new_status, batch.processing_status) AS processing_status,
        if(committed, TIMESTAMP '2026-02-01', batch.ai_processed_at) AS ai_processed_at,
        (SELECT count(*) FROM claims JOIN results USING (claim_id)) AS rows_processed
    FROM {_BATCH_CLAIMS} batch LEFT JOIN results USING (claim_id)"""

# A claim whose first parseable reply is attempt k is scored in batch k, unless the run has already
# stopped because an earlier batch scored no claims.
_FULL_RUN_CTES = f"""
    WITH results AS MATERIALIZED {_SCORING_RESULTS},
    idle AS (
        SELECT min(attempt) AS idle_batch
        FROM (SELECT 1 AS attempt UNION SELECT attempt + 1 FROM results
            EXCEPT SELECT attempt FROM results)),
    scored AS (FROM results, idle WHERE attempt < idle_batch)"""

PROCESS_ALL_CLAIMS = f"""{_FULL_RUN_CTES}
    SELECT if(waiting = 0, 'NO_WORK', 'SUCCESS') AS status,
        (SELECT count(*) FROM claims JOIN scored USING (claim_id)) AS total_processed,
        if(waiting = done, idle_batch - 1, idle_batch) AS batches_run,
        waiting - done AS remaining
    FROM idle, (SELECT count(*) AS waiting FROM {BACKLOG}), (SELECT count(*) AS done FROM scored)"""

RESUME_FAILED_RUN = f"""{_FULL_RUN_CTES}
    SELECT claim_id, least(attempt, 2) AS run_no, greatest(attempt - 1, 1) AS batch_no, reply_id,
        new_score AS ai_fraud_score, new_tier AS ai_triage_category, new_status AS processing_status
    FROM scored"""


def _build_merge_sql(results_sql: str) -> str:
    """Build SQL that merges results into claims, returning all columns plus ``scored_now``."""
    return f"""
        WITH merging AS MATERIALIZED ({results_sql})
        SELECT *, false AS scored_now FROM claims ANTI JOIN merging USING (claim_id)
        UNION ALL
        SELECT claims.* REPLACE (
            new_score AS ai_fraud_score, new_tier AS ai_triage_category,
            new_status AS processing_status, notes AS ai_initial_notes,
            advice AS ai_recommended_action, 'v1.0' AS ai_prompt_version), true
        FROM claims JOIN merging USING (claim_id)"""


MERGED_CLAIMS = _build_merge_sql(f"FROM {_SCORING_RESULTS}")

CLAIMS_CYCLE = "FROM " + over(
    over(UPSERTED_CLAIMS, _build_merge_sql(f"{_FULL_RUN_CTES} FROM scored")),
    f"""
    SELECT claim_id, stored.outcome, stored.scored_now, updated AS decided_now,
        claim_id IN (SELECT claim_id FROM {sampled("claims")}) IS TRUE AS in_review,
        total_claim_amount_usd, ai_fraud_score, ai_triage_category, processing_status,
        stored.ai_prompt_version, adjuster_final_decision, adjuster_overrode_ai
    FROM {DECIDED_CLAIMS}""",
)
