"""DuckDB SQL equivalents of the adjuster decision queries."""

from claimsift.queries.shared_sql import (
    AGREES_BY_TEXT,
    DECIDED_CLAIMS,
    QUEUE,
    SUBMISSIONS,
    VALID_SUBMISSIONS,
    is_blank,
)

VALIDATE_DECISIONS = f"""
    SELECT decision_id, claim_id, adjuster_id, decision, remarks, reject_reason
    FROM {SUBMISSIONS}"""

DECISION_AGREEMENT = f"""
    SELECT decision_id, claim_id, decision, ai_triage_category,
        {AGREES_BY_TEXT} AS agrees_by_text,
        (ai_triage_category || '/' || decision IN (
            'Low_Standard_Review/Approve',
            'High_Escalate/Escalate_To_Senior_Adjuster',
            'Critical_Fraud_Suspected/Refer_To_Special_Investigations_Unit'
        )) IS TRUE AS agrees_by_tier,
        if(override_ai = 'Yes' AND NOT agrees_by_text, 'Yes', 'No') AS adjuster_overrode_ai,
        if(override_ai = 'Yes' AND NOT agrees_by_text, coalesce(override_reason, ''), '')
            AS adjuster_override_reason
    FROM {VALID_SUBMISSIONS} JOIN claims USING (claim_id)"""

RESOLVE_OVERRIDE = f"""
    SELECT decision_id, claim_id, adjuster_overrode_ai, adjuster_override_reason
    FROM ({DECISION_AGREEMENT})"""

APPLY_DECISIONS = f"""
    SELECT claim_id, updated, processing_status, COLUMNS('^adjuster_') FROM {DECIDED_CLAIMS}"""

RECORD_DECISIONS = f"""
    WITH winners AS (
        SELECT DISTINCT ON (claim_id, commit_month) *,
            date_trunc('month', submitted_at)::DATE AS commit_month
        FROM {VALID_SUBMISSIONS} ORDER BY submitted_at DESC, decision_id DESC),
    versions AS (
        SELECT *, lag(winners) OVER (PARTITION BY claim_id ORDER BY commit_month) AS earlier
        FROM winners)
    SELECT commit_month, claim_id, decision_id,
        coalesce(earlier.decision, c.adjuster_final_decision) AS replaced_decision,
        coalesce(earlier.submitted_at, c.adjuster_reviewed_at) AS replaced_reviewed_at,
        versions.adjuster_id, decision AS adjuster_final_decision, remarks AS adjuster_remarks,
        if(override_ai = 'Yes' AND NOT ({AGREES_BY_TEXT}), 'Yes', 'No') AS adjuster_overrode_ai,
        if(override_ai = 'Yes' AND NOT ({AGREES_BY_TEXT}), coalesce(override_reason, ''), '')
            AS adjuster_override_reason,
        submitted_at AS adjuster_reviewed_at
    FROM versions JOIN claims c USING (claim_id)"""

DECISION_HISTORY = f"""
    SELECT decision_id, claim_id, row_number() OVER versions AS version_no, adjuster_id, decision,
        lag(decision) OVER versions AS previous_decision, submitted_at AS valid_from,
        lead(submitted_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
    FROM {VALID_SUBMISSIONS}
    WINDOW versions AS (PARTITION BY claim_id ORDER BY submitted_at, decision_id)"""

ADJUSTER_OVERRIDE_REPORT = f"""
    SELECT adjuster_id, count(*) AS claim_count,
        count(*) FILTER (adjuster_final_decision = 'Approve') AS approved_count,
        count(*) FILTER (adjuster_final_decision = 'Reject') AS rejected_count,
        coalesce(sum(total_claim_amount_usd) FILTER (adjuster_final_decision = 'Approve'), 0)
            AS approved_amount_usd,
        count(*) FILTER (adjuster_overrode_ai = 'Yes') AS override_count,
        count(*) FILTER (adjuster_overrode_ai = 'Yes' AND {is_blank("adjuster_override_reason")})
            AS unexplained_count,
        override_count / claim_count AS override_rate
    FROM {DECIDED_CLAIMS} WHERE adjuster_id IS NOT NULL GROUP BY adjuster_id"""

TIER_DECISION_MATRIX = f"""
    SELECT ai_triage_category, adjuster_final_decision, count(*) AS claim_count,
        count(*) / sum(count(*)) OVER (PARTITION BY ai_triage_category) AS share_of_tier,
        count(*) FILTER (adjuster_overrode_ai = 'Yes') AS override_count,
        count(*) FILTER (fraud_reported = 'Y') AS fraud_count,
        coalesce(sum(total_claim_amount_usd), 0) AS total_value_usd
    FROM {DECIDED_CLAIMS} WHERE ai_fraud_score IS NOT NULL
    GROUP BY ai_triage_category, adjuster_final_decision"""

_REVIEW_CASES = f"""(
    SELECT ai_triage_category, ai_processed_at AS opened_at,
        (SELECT min(submitted_at) FROM {VALID_SUBMISSIONS} d
            WHERE d.claim_id = c.claim_id AND submitted_at >= ai_processed_at) AS closed_at
    FROM {QUEUE} c WHERE ai_processed_at IS NOT NULL)"""

REVIEW_TURNAROUND = f"""
    SELECT ai_triage_category, case_count, coalesce(len(waits), 0) AS decided_count,
        list_avg(waits) AS mean_hours, waits[(decided_count + 1) // 2] AS median_hours,
        waits[(9 * decided_count + 9) // 10] AS p90_hours
    FROM (
        SELECT ai_triage_category, count(*) AS case_count,
            list_sort(list((epoch_us(closed_at) - epoch_us(opened_at)) / 3.6e9)
                FILTER (closed_at IS NOT NULL)) AS waits
        FROM {_REVIEW_CASES} GROUP BY ai_triage_category)"""

DAILY_REVIEW_BACKLOG = f"""
    WITH cases AS MATERIALIZED (
        SELECT ai_triage_category, opened_at::DATE AS opened_on, closed_at::DATE AS closed_on
        FROM {_REVIEW_CASES}),
    calendar AS (
        SELECT unnest(generate_series(
            min(opened_on), max(greatest(opened_on, closed_on)), INTERVAL 1 DAY))::DATE
            AS calendar_day
        FROM cases)
    SELECT ai_triage_category, calendar_day,
        count(*) FILTER (opened_on = calendar_day) AS opened,
        count(*) FILTER (closed_on = calendar_day) AS closed,
        count(*) FILTER (opened_on <= calendar_day AND (closed_on <= calendar_day) IS NOT TRUE)
            AS open_at_end
    FROM cases, calendar GROUP BY ai_triage_category, calendar_day"""
