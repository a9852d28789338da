"""DuckDB SQL equivalents of the dashboard queries, excluding the approximate ones."""

from claimsift.queries.backlog_sql import MERGED_CLAIMS
from claimsift.queries.shared_sql import UPSERTED_CLAIMS, over

CLAIMS_DASHBOARD = """
    SELECT incident_type, incident_severity, count(*) AS total_claims,
        fsum(total_claim_amount_usd) AS total_value_usd,
        total_value_usd / count(total_claim_amount_usd) AS avg_value_usd,
        count(*) FILTER (fraud_reported = 'Y') AS fraud_count,
        ((2000 * fraud_count + total_claims) // (2 * total_claims)) / 10 AS fraud_pct,
        count(*) FILTER (processing_status = 'Pending') AS pending_count
    FROM claims GROUP BY incident_type, incident_severity ORDER BY total_value_usd DESC"""

HIGH_VALUE_PENDING = """
    SELECT claim_id, claimant_name, incident_type, incident_severity, total_claim_amount_usd,
        incident_state, incident_city, fraud_reported,
        DATE '2026-02-01' - incident_date AS days_since_incident
    FROM claims WHERE processing_status = 'Pending' AND total_claim_amount_usd > 50000
    ORDER BY total_claim_amount_usd DESC"""

FRAUD_RISK = """
    SELECT claim_id, claimant_name, incident_type, total_claim_amount_usd, incident_state,
        months_as_customer, witnesses, police_report_available, bodily_injuries
    FROM claims WHERE fraud_reported = 'Y' ORDER BY total_claim_amount_usd DESC"""

REGISTER_VIEWS = f"""
    SELECT 'claims_dashboard' AS view_name, count(*) AS row_count FROM ({CLAIMS_DASHBOARD})
    UNION ALL SELECT 'high_value_pending', count(*) FROM ({HIGH_VALUE_PENDING})
    UNION ALL SELECT 'fraud_risk', count(*) FROM ({FRAUD_RISK})"""


def _build_view_totals_sql(stage: str) -> str:
    detail_views = {"high_value_pending": HIGH_VALUE_PENDING, "fraud_risk": FRAUD_RISK}
    return f"""
        SELECT '{stage}' AS stage, 'claims_dashboard' AS view_name, count(*) AS row_count,
            coalesce(sum(total_claims), 0)::BIGINT AS claim_count,
            coalesce(sum(pending_count), 0)::BIGINT AS pending_count,
            coalesce(fsum(total_value_usd), 0) AS value_usd
        FROM ({CLAIMS_DASHBOARD})""" + "".join(
        f"""
        UNION ALL SELECT '{stage}', '{name}', count(*), count(*), NULL,
            coalesce(fsum(total_claim_amount_usd), 0)
        FROM ({view_sql})""" for name, view_sql in detail_views.items()
    )


_TOTALS_AFTER_UPLOAD = f"""
    {_build_view_totals_sql("uploaded")} UNION ALL FROM {over(f"({MERGED_CLAIMS})", _build_view_totals_sql("scored"))}"""

LIVE_VIEWS = f"{_build_view_totals_sql('published')} UNION ALL FROM {over(UPSERTED_CLAIMS, _TOTALS_AFTER_UPLOAD)}"

RECENTLY_PROCESSED = """
    SELECT claim_id, ai_fraud_score, ai_triage_category, processing_status, ai_model_used,
        ai_prompt_version, ai_processed_at, ai_initial_notes[:120] AS notes_preview,
        ai_recommended_action[:120] AS action_preview, ai_decision_path
    FROM claims WHERE ai_processed_at IS NOT NULL
    ORDER BY ai_processed_at DESC, 1, 2, 3, 4, 5, 6, 8, 9, 10 LIMIT 10"""
