"""DuckDB reference SQL for the portal queries."""

from claimsift.queries.shared_sql import QUEUE, with_decision_path_rules

_DISPLAY_COLUMNS = """
    claim_id, claimant_name, incident_type, incident_severity, total_claim_amount_usd,
    ai_fraud_score, ai_triage_category, processing_status"""

_FILTER_PREDICATE = """
    (coalesce(tier_filter, 'All') = 'All' OR tier_filter = ai_triage_category)
    AND (coalesce(incident_filter, 'All') = 'All' OR incident_filter = incident_type)"""

REVIEW_QUEUE = f"""
    SELECT rank() OVER (ORDER BY ai_fraud_score DESC, claim_id NULLS LAST) AS queue_position,
        {_DISPLAY_COLUMNS}
    FROM {QUEUE} ORDER BY queue_position"""

QUEUE_KPIS = f"""
    SELECT count(*) AS total_claims,
        count(*) FILTER (ai_triage_category = 'Critical_Fraud_Suspected') AS critical_count,
        count(*) FILTER (ai_triage_category = 'High_Escalate') AS high_count,
        count(*) FILTER (processing_status = 'Pending_Approval') AS pending_approval_count
    FROM {QUEUE}"""

QUEUE_FACETS = f"""
    SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS option_no
    FROM (
        SELECT 'tier' AS facet, ai_triage_category AS facet_value FROM {QUEUE}
        UNION SELECT 'incident_type', incident_type FROM {QUEUE})
    WHERE facet_value IS NOT NULL"""

FILTER_QUEUE = f"""
    SELECT tier_filter, incident_filter, {_DISPLAY_COLUMNS}
    FROM (VALUES
        ('Critical_Fraud_Suspected', 'All'),
        ('All', 'Vehicle Theft'),
        ('High_Escalate', 'Multi-vehicle Collision')) AS settings(tier_filter, incident_filter)
    JOIN {QUEUE} ON {_FILTER_PREDICATE}"""

FILTERED_COUNT = f"""
    SELECT *, (SELECT count(*) FROM {QUEUE} WHERE {_FILTER_PREDICATE}) AS claim_count
    FROM (
        SELECT DISTINCT request_id, tier_filter, incident_filter
        FROM portal_requests WHERE screen = 'queue')"""

CLAIM_DETAIL = """
    SELECT claim_id, claimant_name, incident_type, collision_type, incident_severity,
        incident_date, incident_state, incident_city, auto_make, auto_model, auto_year,
        format('${:,.2f}', total_claim_amount_usd) AS amount_text,
        police_report_available, witnesses, bodily_injuries,
        format('{:.2f}', coalesce(ai_fraud_score, 0)) AS score_text,
        least(coalesce(ai_fraud_score, 0), 1) AS score_bar, ai_triage_category,
        coalesce(nullif(ai_initial_notes, ''), 'No initial notes available') AS notes_text,
        coalesce(nullif(ai_recommended_action, ''), 'N/A') AS action_text,
        coalesce(nullif(claim_narrative, ''), 'No narrative available.') AS narrative,
        coalesce(nullif(police_report_text, ''), 'No police report available.') AS police_report
    FROM claims"""

CLAIM_LOOKUP = """
    FROM claims WHERE claim_id IN (SELECT claim_id FROM portal_requests WHERE screen = 'detail')"""

DECISION_CONTEXT = """
    SELECT request_id, claim_id, claimant_name, coalesce(ai_fraud_score, 0) AS fraud_score,
        ai_triage_category,
        coalesce(nullif(ai_recommended_action[:40], ''), 'N/A') AS action_preview
    FROM (SELECT DISTINCT request_id, claim_id FROM portal_requests WHERE screen = 'decision')
    JOIN claims USING (claim_id)"""

UNKNOWN_CLAIMS = """
    SELECT claim_id, count(DISTINCT request_id) AS request_count,
        count(DISTINCT decision_id) AS decision_count,
        min(seen) AS first_seen, max(seen) AS last_seen
    FROM (
        SELECT claim_id, request_id, requested_at AS seen FROM portal_requests
        UNION ALL BY NAME
        SELECT claim_id, decision_id, submitted_at AS seen FROM adjuster_decisions)
    ANTI JOIN claims USING (claim_id)
    WHERE claim_id IS NOT NULL GROUP BY claim_id"""

EXPLAIN_CLAIMS = f"""
    SELECT claim_id, coalesce(ai_fraud_score, 0) AS fraud_score, ai_triage_category, rules,
        len([1 FOR entry IN rules IF entry.fired]) AS fired_count,
        coalesce(list_sum([entry.weight FOR entry IN rules IF entry.fired]), 0) AS fired_weight,
        CASE WHEN len(rules) = 0
            THEN coalesce(nullif(ai_decision_path, ''), 'No AI decision path available.')
        END AS path_text
    FROM {with_decision_path_rules(f"({CLAIM_LOOKUP})")}"""
