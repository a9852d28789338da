"""DuckDB SQL equivalents of the document queries."""

from claimsift.queries.shared_sql import DOCUMENT_CHECKLIST, with_document_lists

_CLAIMS_WITH_DOCUMENTS = with_document_lists("claims")

PARSE_SUBMITTED_DOCS = f"""
    SELECT claim_id, generate_subscripts(documents, 1) AS document_no,
        unnest(documents) AS document_name
    FROM {_CLAIMS_WITH_DOCUMENTS}"""

DOCS_LIST = f"SELECT claim_id, docs_list FROM {_CLAIMS_WITH_DOCUMENTS}"

MISSING_DOCUMENTS = f"""
    SELECT claim_id, len(documents) AS doc_count, docs_list, len(lacking) AS missing_count,
        missing_docs
    FROM {_CLAIMS_WITH_DOCUMENTS}"""

DOCUMENT_GAP_REPORT = f"""
    SELECT processing_status, document_name, count(*) AS claim_count,
        count(*) FILTER (document_name IN lacking) AS missing_count,
        count(*) FILTER (lacking = [document_name]) AS only_missing_count,
        missing_count / claim_count AS missing_rate,
        coalesce(sum(total_claim_amount_usd) FILTER (document_name IN lacking), 0)
            AS waiting_amount_usd
    FROM {_CLAIMS_WITH_DOCUMENTS}, unnest({DOCUMENT_CHECKLIST}) AS checklist(document_name)
    GROUP BY processing_status, document_name"""
