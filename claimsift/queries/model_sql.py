"""DuckDB reference SQL for the model prompt and reply queries."""

from claimsift.queries.shared_sql import (
    BACKLOG,
    TRIAGED_BY_REPLIES,
    PARSED_REPLIES,
    with_document_lists,
)

# Claim-specific sections of each prompt.
PROMPT_PARTS = f"""
    SELECT claim_id,
        array_to_string([line[1] || ': ' || coalesce(line[2], 'N/A') FOR line IN [
            ['Claim ID', claim_id],
            ['Claimant', claimant_name],
            ['Incident Type', incident_type],
            ['Collision Type', collision_type],
            ['Incident Severity', incident_severity],
            ['Incident Date', incident_date::VARCHAR],
            ['Incident Hour', incident_hour_of_the_day::VARCHAR],
            ['Total Claim Amount',
                '$' || coalesce(total_claim_amount_usd::VARCHAR::DECIMAL(38, 2)::VARCHAR, 'N/A')],
            ['Bodily Injuries', bodily_injuries::VARCHAR],
            ['Witnesses', witnesses::VARCHAR],
            ['Police Report Available', police_report_available],
            ['Authorities Contacted', authorities_contacted],
            ['Vehicles Involved', number_of_vehicles_involved::VARCHAR],
            ['Vehicle', concat(auto_year, ' ', auto_make, ' ', auto_model)],
            ['Documents Submitted', docs_list]
        ]], chr(10)) AS facts,
        coalesce(claim_narrative, 'No narrative provided.') AS narrative,
        coalesce(police_report_text, 'No police report text available.') AS police_report
    FROM {with_document_lists(BACKLOG)} WHERE claim_id IS NOT NULL"""

MODEL_COMPLETION = f"""
    SELECT claim_id, 'stand-in' AS ai_model_used,
        'stand-in:' || sha256(facts || chr(10) || narrative) AS ai_raw
    FROM ({PROMPT_PARTS})"""

PARSE_REPLY = f"""
    SELECT reply_id, claim_id, parsed_by, narrative_inconsistent, notes AS ai_initial_notes,
        advice AS ai_recommended_action
    FROM {PARSED_REPLIES}"""

EXTRACT_REPLY_FIELDS = f"""
    SELECT reply_id, narrative_inconsistent, notes AS ai_initial_notes,
        advice AS ai_recommended_action, model_score, model_tier
    FROM {PARSED_REPLIES} WHERE parsed"""

SPLIT_UNPARSED = f"""
    SELECT claim_id, if(count(reply_id) = 0, 'never_answered', 'unparsed') AS reason,
        count(reply_id) AS attempts, max(reply_id) AS last_reply_id,
        last(ai_raw ORDER BY reply_id) AS last_raw
    FROM (SELECT DISTINCT claim_id FROM {BACKLOG} WHERE claim_id IS NOT NULL)
    LEFT JOIN {PARSED_REPLIES} USING (claim_id)
    GROUP BY claim_id HAVING count(*) FILTER (parsed) = 0"""

MODEL_REPLY_QUALITY = f"""
    SELECT model_name, date_trunc('month', replied_at)::DATE AS reply_month,
        count(*) AS reply_count,
        count(*) FILTER (parsed_by = 'direct') AS direct_count,
        count(*) FILTER (parsed_by = 'fallback') AS fallback_count,
        count(*) FILTER (parsed_by = 'none') AS unparsed_count,
        count(*) FILTER (parsed AND (notes IS NULL OR advice IS NULL)) AS incomplete_count,
        count(*) FILTER (claim_id IS NOT NULL AND attempt > 1) AS retry_count,
        unparsed_count / reply_count AS unparsed_rate
    FROM {PARSED_REPLIES} GROUP BY model_name, reply_month"""

MODEL_SCORE_DISAGREEMENT = f"""
    SELECT new_tier AS ai_triage_category, model_tier, count(*) AS claim_count,
        count(model_score) AS compared_count,
        count(*) FILTER (abs(model_score - new_score) > 0.005) AS mismatch_count,
        avg(abs(model_score - new_score)) AS mean_abs_gap
    FROM {TRIAGED_BY_REPLIES} GROUP BY new_tier, model_tier"""
