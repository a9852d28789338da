"""DuckDB reference SQL for the expected streaming results once all input is processed."""

from claimsift.queries.dashboards_sql import CLAIMS_DASHBOARD
from claimsift.queries.shared_sql import (
    BACKLOG,
    TRIAGED_BY_REPLIES,
    DECIDED_CLAIMS,
    LOADED_RECORDS,
    PARSED_REPLIES,
    with_triage,
)

INGEST_CLAIMS_STREAM = f"""
    SELECT record_id, sent.file_name, loaded.file_name IS NOT NULL AS accepted, claim_id,
        insured_zip, incident_date, total_claim_amount_usd, claim_narrative
    FROM upload_records sent LEFT JOIN {LOADED_RECORDS} loaded USING (record_id) WHERE record_no <> 1"""

_ANSWERED_ONCE = f"(FROM {BACKLOG} LEFT JOIN (FROM {PARSED_REPLIES} WHERE attempt = 1) USING (claim_id))"

SCORE_CLAIMS_STREAM = f"""
    SELECT claim_id, reply_id, if(parsed, new_score, NULL) AS ai_fraud_score,
        if(parsed, new_tier, NULL) AS ai_triage_category,
        if(parsed, new_status, processing_status) AS processing_status,
        notes AS ai_initial_notes, advice AS ai_recommended_action
    FROM {with_triage(_ANSWERED_ONCE)} WHERE claim_id IS NOT NULL"""

CLAIMS_DASHBOARD_STREAM = CLAIMS_DASHBOARD

SCORE_REPLIES_STREAM = f"""
    SELECT claim_id, reply_id, new_score AS ai_fraud_score, new_tier AS ai_triage_category,
        new_status AS processing_status, model_name AS ai_model_used, attempt - 1 AS failed_before
    FROM {TRIAGED_BY_REPLIES} QUALIFY count(*) OVER (PARTITION BY claim_id) = 1"""

REPLY_FAILURES_STREAM = f"""
    SELECT time_bucket(INTERVAL 6 HOURS, replied_at) - to_hours(earlier) AS window_start,
        model_name, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS reply_count,
        count(*) FILTER (NOT parsed) AS unparsed_count,
        unparsed_count / reply_count AS unparsed_rate
    FROM {PARSED_REPLIES}, range(0, 24, 6) AS offsets(earlier) GROUP BY window_start, model_name"""

APPLY_DECISIONS_STREAM = f"""
    SELECT claim_id, decision_id, COLUMNS('^adjuster_') FROM {DECIDED_CLAIMS} WHERE updated"""

DECISION_HANDLING_STREAM = """
    SELECT DISTINCT decision_id, request_id, claim_id, requested_at, submitted_at,
        (epoch_us(submitted_at) - epoch_us(requested_at)) // 1000000 AS seconds_open
    FROM adjuster_decisions JOIN portal_requests USING (claim_id)
    WHERE screen = 'decision'
        AND requested_at BETWEEN submitted_at - INTERVAL 1 HOUR AND submitted_at"""
