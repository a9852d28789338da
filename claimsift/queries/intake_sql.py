"""DuckDB SQL equivalents of the intake queries."""

from claimsift.queries.shared_sql import (
    IS_VALID_RECORD,
    PARSED_RECORDS,
    with_document_lists,
    UPSERTED_CLAIMS,
)
from claimsift.schema import CLAIM_COLUMNS, CLAIM_FIELDS, INPUT_COLUMNS

SCAN_CLAIMS = "FROM claims"

CREATE_CLAIMS_TABLE = f"""
    (FROM claims LIMIT 0) UNION ALL BY NAME SELECT {", ".join(INPUT_COLUMNS)} FROM claims"""

NORMALIZE_NULLS = f"""
    SELECT record_id,
        {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(INPUT_COLUMNS, 1))}
    FROM {PARSED_RECORDS} WHERE complete"""

SCHEMA_VIOLATIONS = f"""
    WITH records AS MATERIALIZED {PARSED_RECORDS}
    SELECT file_name, record_no, {list(CLAIM_COLUMNS)}[place] AS column_name,
        fields[1] AS claim_id, problems[place] AS problem, fields[place] AS raw_value
    FROM records, range(1, 61) AS places(place) WHERE complete AND problem IS NOT NULL
    UNION ALL
    SELECT file_name, record_no, '*', fields[1], 'field_count', NULL
    FROM records WHERE NOT complete"""

UPLOAD_FILE_REPORT = f"""
    WITH files AS (
        SELECT file_name, max(uploaded_at) AS uploaded_at, count(accepted) AS record_count,
            count(*) FILTER (accepted) AS accepted_count,
            count(*) FILTER (NOT accepted) AS rejected_count,
            list(record_text ORDER BY record_no) AS content
        FROM upload_records
        LEFT JOIN (SELECT record_id, {IS_VALID_RECORD} AS accepted FROM {PARSED_RECORDS}) USING (record_id)
        GROUP BY file_name)
    SELECT * EXCLUDE (content),
        nullif(first(file_name) OVER (PARTITION BY content ORDER BY uploaded_at, file_name),
            file_name) AS copy_of
    FROM files"""

UPSERT_UPLOADED_CLAIMS = f"""
    SELECT claim_id, outcome, incident_date, total_claim_amount_usd, witnesses,
        police_report_available, processing_status, ai_fraud_score, ai_triage_category,
        adjuster_final_decision
    FROM {UPSERTED_CLAIMS}"""

DESCRIBE_CLAIMS = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position}::BIGINT AS column_no,
        '{field.spark_type}' AS data_type, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count,
        if(data_type = 'string', max(length({field.name}::VARCHAR)), NULL) AS max_length
    FROM claims""" for position, field in enumerate(CLAIM_FIELDS, start=1))

CLAIM_KEY_AUDIT = """
    SELECT claim_id,
        CASE WHEN claim_id IS NULL THEN 'null_id'
            WHEN count(DISTINCT claims) = 1 THEN 'exact_copies' ELSE 'conflicting' END AS problem,
        count(*) AS row_count, count(DISTINCT claims) AS version_count,
        count(*) - count(ai_fraud_score) AS unscored_count
    FROM claims GROUP BY claim_id HAVING claim_id IS NULL OR row_count > 1"""

CLAIM_CONSISTENCY_CHECKS = f"""
    FROM (
        SELECT claim_id, policy_number, unnest([
            CASE WHEN abs(total_claim_amount_usd
                - (injury_claim_usd + property_claim_usd + vehicle_claim_usd)) > 0.005
                THEN 'amount_sum' END,
            CASE WHEN submitted_docs IS NOT NULL AND num_docs_submitted <> len(documents)
                THEN 'doc_count' END,
            CASE WHEN incident_date < policy_bind_date THEN 'before_cover' END,
            CASE WHEN incident_hour_of_the_day NOT BETWEEN 0 AND 23 THEN 'hour_range' END,
            CASE WHEN police_report_available NOT IN ('YES', 'NO', '?') THEN 'police_flag' END
        ]) AS problem
        FROM {with_document_lists("claims")})
    WHERE problem IS NOT NULL"""
