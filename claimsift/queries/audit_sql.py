"""DuckDB equivalents of the audit and investigation queries."""

from claimsift.queries.shared_sql import (
    LOADED_RECORDS,
    STATUS_BY_TIER_MAP,
    VALID_SUBMISSIONS,
    is_blank,
    with_decision_path_rules,
    json_number,
    is_standard_json,
    strict_json_or_null,
)
from claimsift.rulebook import INCIDENT_TYPES

_DECISION_PATHS = (
    f"(SELECT *, {strict_json_or_null('ai_decision_path')} AS stored FROM claims)"
)

_CLAIMS_WITH_RULES = with_decision_path_rules("claims")

DECISION_PATH_RULES = f"""
    SELECT claim_id, generate_subscripts(rules, 1) AS rule_no, unnest(rules, recursive := true)
    FROM {_CLAIMS_WITH_RULES}"""

# Decision path entries, excluding ``value_json`` because each engine serializes it differently.
DECISION_PATH_VALUES = rf"""
    WITH paths AS MATERIALIZED (FROM {_DECISION_PATHS} WHERE ai_decision_path <> '')
    SELECT claim_id, key AS entry_key,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS value_kind,
        CASE WHEN type IN ('VARCHAR', 'BOOLEAN') THEN value ->> '$' END AS text_value,
        {json_number("value")} AS number_value
    FROM paths, json_each(stored) WHERE json_type(stored) = 'OBJECT'
    UNION ALL
    SELECT claim_id, NULL, 'raw', ai_decision_path, NULL FROM paths
    WHERE json_type(stored) IS DISTINCT FROM 'OBJECT'
        AND NOT ({is_standard_json("ai_decision_path")}
            AND regexp_matches(ai_decision_path, '^\s*\['))"""

AUDIT_TRAIL_CHECK = f"""
    FROM (
        SELECT claim_id, unnest([
            CASE WHEN ai_model_used IS NULL OR ai_prompt_version IS NULL
                OR ai_processed_at IS NULL THEN 'missing_stamp' END,
            CASE WHEN (ai_initial_notes <> '' AND ai_recommended_action <> '') IS NOT TRUE
                THEN 'missing_text' END,
            CASE WHEN len(rules) = 0 THEN 'no_rules'
                WHEN abs(ai_fraud_score - least(1, coalesce(
                    list_sum([rule.weight FOR rule IN rules IF rule.fired]), 0))) > 0.005
                THEN 'score_mismatch' END,
            CASE WHEN {STATUS_BY_TIER_MAP}[ai_triage_category] IS NULL THEN 'unknown_tier' END,
            CASE WHEN adjuster_overrode_ai = 'Yes' AND {is_blank("adjuster_override_reason")}
                THEN 'unexplained_override' END
        ]) AS problem, ai_fraud_score, ai_prompt_version
        FROM {_CLAIMS_WITH_RULES} WHERE ai_fraud_score IS NOT NULL)
    WHERE problem IS NOT NULL"""

_DOLLAR_AMOUNT_PATTERN = r"'\$(-?\d+(,\d\d\d)*(\.\d+)?)'"

NOTES_FACT_CHECK = f"""
    WITH noted AS (
        SELECT *, concat_ws(chr(10), incident_type, claim_narrative, police_report_text) AS sources,
            [total_claim_amount_usd, injury_claim_usd, property_claim_usd, vehicle_claim_usd] || [
                replace(quoted, ',', '')::DOUBLE
                FOR quoted IN regexp_extract_all(sources, {_DOLLAR_AMOUNT_PATTERN}, 1)] AS amounts
        FROM claims)
    SELECT claim_id, ai_model_used, 'amount' AS fact, statement
    FROM noted,
        unnest(list_distinct(regexp_extract_all(ai_initial_notes, {_DOLLAR_AMOUNT_PATTERN}, 1))) said(statement)
    WHERE [known FOR known IN amounts
        IF abs(replace(statement, ',', '')::DOUBLE - known) <= greatest(abs(known) / 20, 100)] = []
    UNION ALL
    SELECT claim_id, ai_model_used, 'incident_type', lower(name)
    FROM noted, unnest({list(INCIDENT_TYPES)}) kinds(name)
    WHERE ai_initial_notes ILIKE '%' || name || '%' AND sources NOT ILIKE '%' || name || '%'"""

UNSEEN_DECISIONS = f"""
    SELECT decision_id, claim_id, adjuster_id, decision, submitted_at,
        (SELECT min(requested_at) FROM portal_requests r
            WHERE r.claim_id = d.claim_id AND screen = 'detail') AS first_opened_at
    FROM {VALID_SUBMISSIONS} d
    WHERE NOT EXISTS (
        FROM portal_requests r
        WHERE r.claim_id = d.claim_id AND screen = 'detail' AND requested_at <= submitted_at)"""

POLICY_CLAIM_HISTORY = """
    SELECT claim_id, policy_number, incident_date, count(*) OVER year_before AS prior_claims,
        coalesce(sum(total_claim_amount_usd) OVER year_before, 0) AS prior_amount_usd,
        count(*) FILTER (fraud_reported = 'Y') OVER year_before AS prior_fraud_claims,
        incident_date - max(incident_date) OVER ever_before AS days_since_previous
    FROM claims WHERE policy_number IS NOT NULL AND incident_date IS NOT NULL
    WINDOW
        year_before AS (PARTITION BY policy_number ORDER BY incident_date
            RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
        ever_before AS (PARTITION BY policy_number ORDER BY incident_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

CLAIM_TIMELINE = f"""
    WITH events(claim_id, kind_no, event_kind, event_at, source_id, detail) AS (
        SELECT claim_id, 1, 'uploaded', uploaded_at, record_id, file_name FROM {LOADED_RECORDS}
        UNION SELECT claim_id, 2, 'answered', replied_at, reply_id, model_name FROM model_replies
        UNION SELECT claim_id, 3, 'scored', ai_processed_at, NULL, ai_triage_category FROM claims
        UNION SELECT claim_id, 4, 'opened', requested_at, request_id, screen FROM portal_requests
        UNION SELECT claim_id, 5, 'reviewed', adjuster_reviewed_at, NULL, adjuster_final_decision
            FROM claims
        UNION SELECT claim_id, 6, 'decided', submitted_at, decision_id, decision
            FROM {VALID_SUBMISSIONS})
    SELECT claim_id, row_number() OVER trail AS event_no, event_kind, event_at, source_id, detail,
        (epoch_us(event_at) - lag(epoch_us(event_at)) OVER trail) // 1000000 AS gap_seconds,
        (last_value(if(kind_no > 4, [detail], NULL) IGNORE NULLS) OVER trail)[1]
            AS decision_in_force
    FROM events WHERE claim_id IS NOT NULL AND event_at IS NOT NULL
    WINDOW trail AS (PARTITION BY claim_id ORDER BY event_at, kind_no, source_id, detail)"""
