"""DuckDB reference SQL for the scoring queries."""

from dataclasses import astuple

from claimsift.operators.scoring import NO_MODEL, SCORING_INPUT_COLUMNS
from claimsift.queries.shared_sql import (
    BACKLOG,
    TRIAGED_BY_CUES,
    TRIAGED_BY_REPLIES,
    QUEUE,
    WHITESPACE_PATTERN,
    STATUS_BY_TIER_MAP,
    with_cue_check,
    with_document_lists,
    with_rule_flags,
    strip_whitespace,
    tier,
)
from claimsift.rulebook import (
    MISSING_DOCUMENTS_PLACEHOLDER,
    RULE_LABELS,
    DEFAULT_ACTIONS,
)

_FLAGGED_BACKLOG = with_rule_flags(BACKLOG)
_TRIAGED_BACKLOG = f"(FROM {TRIAGED_BY_CUES} WHERE ai_fraud_score IS NULL)"

UNPROCESSED_CLAIMS = f"SELECT {', '.join(SCORING_INPUT_COLUMNS)} FROM {BACKLOG}"

RULE_POLICE_MISSING = f"""
    SELECT claim_id, police_report_available, fired[1] AS r1_police_missing FROM {_FLAGGED_BACKLOG}"""

RULE_ZERO_WITNESSES = f"""
    SELECT claim_id, witnesses, fired[2] AS r2_zero_witnesses FROM {_FLAGGED_BACKLOG}"""

RULE_HIGH_AMOUNT = f"""
    SELECT claim_id, total_claim_amount_usd, fired[3] AS r3_high_amount FROM {_FLAGGED_BACKLOG}"""

RULE_NO_INJURY_AMBULANCE = f"""
    SELECT claim_id, bodily_injuries, authorities_contacted, fired[4] AS r4_no_injury_ambulance
    FROM {_FLAGGED_BACKLOG}"""

RULE_ODD_HOUR = f"""
    SELECT claim_id, incident_hour_of_the_day, fired[5] AS r5_odd_hour FROM {_FLAGGED_BACKLOG}"""

PARTIAL_SCORE = f"""
    SELECT claim_id, fired[1] AS r1_police_missing, fired[2] AS r2_zero_witnesses,
        fired[3] AS r3_high_amount, fired[4] AS r4_no_injury_ambulance, fired[5] AS r5_odd_hour,
        partial_points / 100 AS partial_score
    FROM {_FLAGGED_BACKLOG}"""

NARRATIVE_CONSISTENCY = f"""
    SELECT claim_id, incident_type, own_cues, other_cues, narrative_inconsistent
    FROM {with_cue_check("claims")}"""

FINAL_SCORE = f"""
    SELECT claim_id, partial_points / 100 AS partial_score, narrative_inconsistent,
        new_score AS ai_fraud_score
    FROM {_TRIAGED_BACKLOG}"""

TRIAGE = f"""
    SELECT claim_id, ai_fraud_score, total_claim_amount_usd,
        {tier("ai_fraud_score")} AS ai_triage_category, q.ai_triage_category AS stored_tier
    FROM {QUEUE} q"""

PROCESSING_STATUS = f"""
    SELECT claim_id, ai_triage_category, {STATUS_BY_TIER_MAP}[ai_triage_category] AS processing_status,
        q.processing_status AS stored_status
    FROM {QUEUE} q"""

SCORE_CLAIMS_OFFLINE = f"""
    SELECT claim_id, total_claim_amount_usd, array_to_string(flags::INT[], '') AS rule_pattern,
        new_score AS ai_fraud_score, new_tier AS ai_triage_category,
        new_status AS processing_status, '{NO_MODEL}' AS ai_model_used
    FROM {_TRIAGED_BACKLOG}"""


def _extract_first_sentence(text: str) -> str:
    return rf"nullif(regexp_replace({strip_whitespace(text)}, '(?s)([.!?]){WHITESPACE_PATTERN}.*', '\1'), '')"


def _ensure_end_punctuation(sentence: str) -> str:
    return f"{sentence} || if({sentence}[-1] IN ('.', '!', '?'), '', '.')"


INITIAL_NOTES = f"""
    SELECT claim_id, incident_type, incident_severity,
        format('${{:,.2f}}', total_claim_amount_usd) AS amount_text,
        {_extract_first_sentence("claim_narrative")} AS narrative_lead,
        {_extract_first_sentence("police_report_text")} AS police_lead,
        concat_ws(' ',
            coalesce('The incident is filed as ' || incident_type,
                'The incident has no stated type'),
            coalesce('and rated ' || incident_severity || '.', 'and its severity is not given.'),
            coalesce('The claim is for ' || amount_text || ' in total.', 'No amount is given.'),
            coalesce('The claimant writes: ' || {_ensure_end_punctuation("narrative_lead")},
                'There is no narrative.'),
            coalesce('The police report reads: ' || {_ensure_end_punctuation("police_lead")},
                'There is no police report text.')
        ) AS ai_initial_notes
    FROM {BACKLOG}"""

_ACTION_TEMPLATE_VALUES = ", ".join(str(astuple(action)) for action in DEFAULT_ACTIONS)

RECOMMENDED_ACTION = f"""
    SELECT claim_id, new_tier AS ai_triage_category,
        concat_ws(' ', opening, 'Documents submitted: ' || docs_list || '.',
            if(missing_docs = '', if_complete, replace(if_incomplete, '{MISSING_DOCUMENTS_PLACEHOLDER}', missing_docs))
        ) AS ai_recommended_action
    FROM {with_document_lists(_TRIAGED_BACKLOG)}
    JOIN (VALUES {_ACTION_TEMPLATE_VALUES}) AS wording(new_tier, opening, if_complete, if_incomplete)
        USING (new_tier)"""

SCORE_CLAIMS = f"""
    SELECT claim_id, total_claim_amount_usd, narrative_inconsistent, new_score AS ai_fraud_score,
        new_tier AS ai_triage_category, new_status AS processing_status,
        notes AS ai_initial_notes, advice AS ai_recommended_action, model_name AS ai_model_used
    FROM {TRIAGED_BY_REPLIES}"""

DECISION_PATH = f"""
    SELECT claim_id,
        struct_pack(
            fraud_score := new_score,
            triage_category := new_tier,
            rules_fired := [
                struct_pack(
                    rule := {list(RULE_LABELS.values())}[place],
                    weight := [25, 15, 20, 15, 10, 15][place] / 100,
                    fired := flags[place])
                FOR place IN range(1, 7)],
            model_used := model_name,
            prompt_version := 'v1.0') AS decision_path,
        to_json(decision_path)::VARCHAR AS decision_path_json
    FROM {TRIAGED_BY_REPLIES}"""

STAMP_AUDIT = f"""
    SELECT claim_id, model_name AS ai_model_used, 'v1.0' AS ai_prompt_version,
        TIMESTAMP '2026-02-01' AS ai_processed_at
    FROM {TRIAGED_BY_REPLIES}"""
