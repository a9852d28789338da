"""Shared DuckDB SQL fragments for the ``<module>_sql`` reference queries.

The queries read each table through a view of the same name. They favor obvious correctness over
performance, and hardcode weights and thresholds so that errors in the rulebook are caught.
"""

from claimsift.schema import (
    ADJUSTER_COLUMNS,
    CLAIM_FIELDS,
    INPUT_COLUMNS,
    SCORING_COLUMNS,
    Field,
)

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def is_blank(text: str) -> str:
    """Build a predicate that matches null, empty or whitespace-only strings."""
    return f"regexp_full_match(coalesce({text}, ''), '{WHITESPACE_PATTERN}*')"


def strip_whitespace(text: str) -> str:
    """Build an expression that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_standard_json(text: str) -> str:
    """Build a predicate for standard JSON. DuckDB alone also accepts NaN and trailing commas."""
    masked_json = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""coalesce(
        json_valid({text})
        AND regexp_full_match({masked_json}, '(true|false|null|[-+0-9.eE\s\[\]{{}}:,])*')
        AND NOT regexp_matches({masked_json}, ',\s*[\]}}]'), false)"""


def strict_json_or_null(text: str) -> str:
    """Build an expression for ``text`` if it is standard JSON without duplicate keys, else null."""
    valid_json = f"CASE WHEN {is_standard_json(text)} THEN {text} END"
    return f"""CASE
        WHEN (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree({valid_json}))
        THEN {valid_json} END"""


def json_string(value: str, path: str = "$") -> str:
    """Build an expression that extracts the string at a JSON path, or null."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN ({value} ->> '{path}') END"


def json_number(value: str, path: str = "$") -> str:
    """Build an expression that extracts the number at a JSON path, or null."""
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(({value} ->> '{path}') AS DOUBLE) END"""


def json_boolean(value: str, path: str = "$") -> str:
    """Build an expression that extracts the boolean at a JSON path, or null."""
    return f"""CASE WHEN json_type({value}, '{path}') = 'BOOLEAN'
        THEN ({value} ->> '{path}') = 'true' END"""


def tier(score: str) -> str:
    """Build an expression that derives the triage tier from the score and claim amount."""
    return f"""CASE
        WHEN {score} >= 0.80 THEN 'Critical_Fraud_Suspected'
        WHEN {score} >= 0.60 OR total_claim_amount_usd > 70000 THEN 'High_Escalate'
        WHEN {score} >= 0.30 OR total_claim_amount_usd >= 25000 THEN 'Medium_Needs_Review'
        ELSE 'Low_Standard_Review' END"""


# Maps each tier to its workflow status.
STATUS_BY_TIER_MAP = """MAP {
    'Low_Standard_Review': 'Pending_Approval',
    'Medium_Needs_Review': 'Under_Review',
    'High_Escalate': 'Escalated',
    'Critical_Fraud_Suspected': 'Fraud_Investigation'}"""

# Key documents expected with a claim.
DOCUMENT_CHECKLIST = """[
    'Police_Report.pdf', 'Repair_Estimate.pdf', 'Medical_Bills.pdf', 'Witness_Statement.pdf',
    'Damage_Photos.jpg', 'Vehicle_Registration.pdf', 'Drivers_License.pdf',
    'Third_Party_Statement.pdf']"""

BACKLOG = "(FROM claims WHERE ai_fraud_score IS NULL)"
QUEUE = "(FROM claims WHERE ai_fraud_score IS NOT NULL)"


def filter_eligible(claims: str) -> str:
    """Select unscored claims whose ID is non-null and unique among unscored rows."""
    return f"""(
        FROM {claims} WHERE ai_fraud_score IS NULL AND claim_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY claim_id) = 1)"""


def with_rule_flags(claims: str) -> str:
    """Add the five column rule flags as ``fired`` and their weighted sum as ``partial_points``."""
    return f"""(
        SELECT *,
            [
                police_report_available IN ('NO', '?') IS TRUE,
                (witnesses = 0) IS TRUE,
                (total_claim_amount_usd > 70000) IS TRUE,
                (bodily_injuries = 0 AND authorities_contacted = 'Ambulance') IS TRUE,
                (incident_hour_of_the_day BETWEEN 0 AND 5) IS TRUE
            ] AS fired,
            list_dot_product(fired::INT[], [25, 15, 20, 15, 10])::BIGINT AS partial_points
        FROM {claims})"""


def with_triage(claims: str) -> str:
    """Add the new score, tier and status. Requires a ``narrative_inconsistent`` column."""
    return f"""(
        SELECT *,
            list_append(fired, narrative_inconsistent) AS flags,
            partial_points + 15 * narrative_inconsistent::INT AS points,
            points / 100 AS new_score,
            {tier("new_score")} AS new_tier,
            {STATUS_BY_TIER_MAP}[new_tier] AS new_status
        FROM {with_rule_flags(claims)})"""


def with_cue_check(claims: str) -> str:
    """Add cue match counts and the ``narrative_inconsistent`` flag."""
    return f"""(
        SELECT c.*, own_cues, other_cues,
            listed > 0 AND own_cues = 0 AND other_cues > 0 AS narrative_inconsistent
        FROM {claims} c, LATERAL (
            SELECT count(*) FILTER (own) AS listed,
                count(*) FILTER (hit AND own) AS own_cues,
                count(*) FILTER (hit AND NOT own) AS other_cues
            FROM (
                SELECT n.incident_type IS NOT DISTINCT FROM c.incident_type AS own,
                    cue <> '' AND (contains(lower(c.claim_narrative), lower(cue))
                        OR contains(lower(c.police_report_text), lower(cue))) AS hit
                FROM narrative_cues n)))"""


def with_document_lists(claims: str) -> str:
    """Add submitted and missing documents, as lists and as comma-separated strings."""
    return f"""(
        SELECT *,
            CASE WHEN {is_standard_json("submitted_docs")} THEN submitted_docs ELSE '[]' END AS given,
            [(item ->> '$') FOR item IN json_extract(given, '$[*]')
                IF json_type(item) = 'VARCHAR'] AS documents,
            [name FOR name IN {DOCUMENT_CHECKLIST} IF NOT list_contains(documents, name)] AS lacking,
            coalesce(nullif(array_to_string(documents, ', '), ''), 'None') AS docs_list,
            coalesce(array_to_string(lacking, ', '), '') AS missing_docs
        FROM {claims})"""


SAMPLE_ORDER = """
    CASE ai_triage_category
        WHEN 'High_Escalate' THEN total_claim_amount_usd
        WHEN 'Low_Standard_Review' THEN -ai_fraud_score
        ELSE ai_fraud_score END DESC NULLS LAST,
    claim_id NULLS LAST, ai_fraud_score DESC, total_claim_amount_usd DESC NULLS LAST"""

SAMPLE_QUOTA_MAP = """MAP {
    'Critical_Fraud_Suspected': 10, 'High_Escalate': 15,
    'Medium_Needs_Review': 15, 'Low_Standard_Review': 10}[ai_triage_category]"""

IS_FULLY_SCORED = """
    ai_fraud_score IS NOT NULL AND ai_initial_notes || ai_recommended_action IS NOT NULL"""


def sampled(claims: str) -> str:
    """Select the top fully scored claims up to each tier's quota, adding ``tier_rank``."""
    return f"""(
        SELECT *,
            row_number() OVER (PARTITION BY ai_triage_category ORDER BY {SAMPLE_ORDER}) AS tier_rank
        FROM {claims} WHERE {IS_FULLY_SCORED} QUALIFY tier_rank <= {SAMPLE_QUOTA_MAP})"""


PARSED_REPLIES = rf"""(
    SELECT *,
        coalesce(whole, part) AS body,
        body IS NOT NULL AS parsed,
        CASE WHEN whole IS NOT NULL THEN 'direct' WHEN parsed THEN 'fallback' ELSE 'none' END
            AS parsed_by,
        CASE WHEN parsed THEN coalesce(
            {json_number("body", "$.narrative_inconsistent")} <> 0,
            lower(body ->> '$.narrative_inconsistent') IN ('true', 't', 'yes', 'y', '1'),
            false) END AS narrative_inconsistent,
        body ->> '$.ai_initial_notes' AS notes,
        body ->> '$.ai_recommended_action' AS advice,
        {json_number("body", "$.fraud_score")} AS model_score,
        {json_string("body", "$.triage_category")} AS model_tier,
        row_number() OVER (PARTITION BY claim_id ORDER BY reply_id) AS attempt
    FROM (
        SELECT *, {strict_json_or_null("ai_raw")} AS whole, {strict_json_or_null("span")} AS part
        FROM (SELECT DISTINCT *, regexp_extract(ai_raw, '(?s)\{{.*\}}') AS span FROM model_replies)
    ))"""

FIRST_PARSED_REPLIES = f"""(
    FROM {PARSED_REPLIES} WHERE parsed QUALIFY reply_id = min(reply_id) OVER (PARTITION BY claim_id))"""

TRIAGED_BY_REPLIES = with_triage(
    f"(FROM {BACKLOG} JOIN {FIRST_PARSED_REPLIES} USING (claim_id))"
)
TRIAGED_BY_CUES = with_triage(with_cue_check("claims"))

SUBMISSIONS = f"""(
    SELECT DISTINCT * REPLACE ({strip_whitespace("adjuster_id")} AS adjuster_id),
        CASE WHEN {is_blank("adjuster_id")} THEN 'blank_adjuster_id'
            WHEN {is_blank("remarks")} THEN 'blank_remarks'
            WHEN decision IN ('Approve', 'Reject', 'Escalate_To_Senior_Adjuster',
                'Refer_To_Special_Investigations_Unit') IS NOT TRUE THEN 'unknown_decision'
        END AS reject_reason
    FROM adjuster_decisions)"""

VALID_SUBMISSIONS = (
    f"(FROM {SUBMISSIONS} WHERE reject_reason IS NULL AND claim_id IS NOT NULL)"
)

AGREES_BY_TEXT = """contains(
    replace(lower(ai_recommended_action), '_', ' '), replace(lower(decision), '_', ' ')) IS TRUE"""

DECIDED_CLAIMS = f"""(
    SELECT c.claim_id, c.processing_status, c.total_claim_amount_usd, c.fraud_reported,
        c.ai_fraud_score, c.ai_triage_category, c AS stored, d.decision_id,
        d.decision_id IS NOT NULL AS updated,
        d.override_ai = 'Yes' AND NOT ({AGREES_BY_TEXT}) AS overrides,
        if(updated, d.adjuster_id, c.adjuster_id) AS adjuster_id,
        if(updated, d.decision, c.adjuster_final_decision) AS adjuster_final_decision,
        if(updated, d.remarks, c.adjuster_remarks) AS adjuster_remarks,
        if(updated, if(overrides, 'Yes', 'No'), c.adjuster_overrode_ai) AS adjuster_overrode_ai,
        if(updated, if(overrides, coalesce(d.override_reason, ''), ''), c.adjuster_override_reason)
            AS adjuster_override_reason,
        if(updated, d.submitted_at, c.adjuster_reviewed_at) AS adjuster_reviewed_at
    FROM claims c LEFT JOIN (
        SELECT DISTINCT ON (claim_id) * FROM {VALID_SUBMISSIONS}
        ORDER BY submitted_at DESC, decision_id DESC) d USING (claim_id))"""


_SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}
_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?",
}


def _cast_field(field: Field, index: int) -> str:
    return f"TRY_CAST(fields[{index}] AS {_SQL_TYPES.get(field.kind, 'VARCHAR')})"


def _validate_field(field: Field, index: int) -> str:
    raw_value = f"fields[{index}]"
    if field.kind == "text":
        return f"CASE WHEN length({raw_value}) > {field.width} THEN 'too_long' END"
    if field.kind == "json":
        is_valid = is_standard_json(raw_value)
    else:
        matches_pattern = (
            f"regexp_full_match({raw_value}, '{_TYPE_PATTERNS[field.kind]}')"
        )
        is_valid = f"{matches_pattern} AND isfinite({_cast_field(field, index)})"
    return f"CASE WHEN {raw_value} IS NOT NULL AND ({is_valid}) IS NOT TRUE THEN 'bad_{field.kind}' END"


_INDEXED_FIELDS = list(enumerate(CLAIM_FIELDS, start=1))
_QUOTE = '"'

# Uploaded records parsed into ``fields``, with a validation error or null for each field.
PARSED_RECORDS = f"""(
    SELECT *,
        len(fields) IN (46, 60) AS complete,
        [{", ".join(_validate_field(field, index) for index, field in _INDEXED_FIELDS)}] AS problems
    FROM (
        SELECT *,
            [if(text IN ('NULL', 'null', 'None', ''), NULL, text) FOR text IN [
                if(cell[1] = '"', replace(cell[2:-2], '{_QUOTE * 2}', '"'), cell)
                FOR cell IN regexp_extract_all(record_text || ',', '((?:"[^"]*")+|[^,]*),', 1)
            ]] AS fields
        FROM upload_records WHERE record_no <> 1))"""

IS_VALID_RECORD = "(complete AND list_count(problems) = 0)"

LOADED_RECORDS = f"""(
    SELECT record_id, file_name, uploaded_at,
        {", ".join(f"{_cast_field(field, index)} AS {field.name}" for index, field in _INDEXED_FIELDS)}
    FROM {PARSED_RECORDS} WHERE {IS_VALID_RECORD})"""

_HAS_CHANGED = " OR ".join(
    f"c.{name} IS DISTINCT FROM u.{name}"
    for name in INPUT_COLUMNS
    if name != "processing_status"
)

# All claims after upserting the uploads, with each row's ``outcome``.
UPSERTED_CLAIMS = f"""(
    SELECT {", ".join(f"if(changed, u.{name}, c.{name}) AS {name}" for name in INPUT_COLUMNS)},
        {", ".join(f"if(changed, NULL, c.{name}) AS {name}" for name in SCORING_COLUMNS)},
        {", ".join(f"c.{name}" for name in ADJUSTER_COLUMNS)},
        if(changed, if(c.claim_id IS NULL, 'inserted', 'updated'), 'unchanged') AS outcome
    FROM (
        SELECT c, u, u.claim_id IS NOT NULL AND ({_HAS_CHANGED}) AS changed
        FROM claims c FULL JOIN (
            SELECT DISTINCT ON (claim_id) * FROM {LOADED_RECORDS} WHERE claim_id IS NOT NULL
            ORDER BY uploaded_at DESC, record_id DESC) u ON c.claim_id = u.claim_id))"""


def over(claims: str, statement: str) -> str:
    """Wrap a statement with a CTE that shadows the ``claims`` table with the given relation."""
    return f"""(
        WITH replacement AS MATERIALIZED (FROM {claims})
        FROM (WITH claims AS (FROM replacement) FROM ({statement})))"""


def with_decision_path_rules(claims: str) -> str:
    """Add a ``rules`` list parsed from each claim's stored decision path."""
    return f"""(
        SELECT *,
            CASE WHEN {is_standard_json("ai_decision_path")} THEN ai_decision_path END AS stored,
            [
                struct_pack(
                    rule_name := coalesce({json_string("entry", "$.rule_name")},
                        {json_string("entry", "$.rule")}, 'Unknown'),
                    weight := coalesce({json_number("entry", "$.weight")},
                        {json_number("entry", "$.score")}),
                    fired := coalesce({json_boolean("entry", "$.fired")},
                        {json_boolean("entry", "$.triggered")}, false))
                FOR entry IN coalesce(
                    json_extract(stored, '$[*]') || json_extract(stored, '$.rules_fired[*]'), [])
            ] AS rules
        FROM {claims})"""
