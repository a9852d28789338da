"""Schema definitions for the claims table and related tables."""

from collections.abc import Collection
from dataclasses import dataclass

_SPARK_TYPE_BY_KIND = {
    "text": "string",
    "json": "string",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A column of the claims table. ``width`` is the maximum string length in code points."""

    name: str
    kind: str
    width: int | None = None

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPE_BY_KIND[self.kind]


# Fields supplied by the sender, in claim file column order.
INPUT_FIELDS = (
    Field("claim_id", "text", 30),
    Field("claimant_name", "text", 100),
    Field("months_as_customer", "bigint"),
    Field("age", "bigint"),
    Field("policy_number", "text", 20),
    Field("policy_bind_date", "date"),
    Field("policy_state", "text", 5),
    Field("policy_csl", "text", 20),
    Field("policy_deductable", "bigint"),
    Field("policy_annual_premium", "double"),
    Field("umbrella_limit", "bigint"),
    Field("insured_zip", "text", 10),
    Field("insured_sex", "text", 10),
    Field("insured_education_level", "text", 50),
    Field("insured_occupation", "text", 100),
    Field("insured_hobbies", "text", 100),
    Field("insured_relationship", "text", 50),
    Field("capital_gains", "bigint"),
    Field("capital_loss", "bigint"),
    Field("incident_date", "date"),
    Field("incident_type", "text", 50),
    Field("collision_type", "text", 50),
    Field("incident_severity", "text", 50),
    Field("authorities_contacted", "text", 50),
    Field("incident_state", "text", 5),
    Field("incident_city", "text", 100),
    Field("incident_location", "text", 200),
    Field("incident_hour_of_the_day", "bigint"),
    Field("number_of_vehicles_involved", "bigint"),
    Field("property_damage", "text", 5),
    Field("bodily_injuries", "bigint"),
    Field("witnesses", "bigint"),
    Field("police_report_available", "text", 5),
    Field("total_claim_amount_usd", "double"),
    Field("injury_claim_usd", "double"),
    Field("property_claim_usd", "double"),
    Field("vehicle_claim_usd", "double"),
    Field("auto_make", "text", 50),
    Field("auto_model", "text", 50),
    Field("auto_year", "bigint"),
    Field("fraud_reported", "text", 5),
    Field("processing_status", "text", 30),
    Field("submitted_docs", "json"),
    Field("num_docs_submitted", "bigint"),
    Field("claim_narrative", "text", 2000),
    Field("police_report_text", "text", 2000),
)

# Fields populated by scoring. A claim with a null score is unscored and remains in the backlog.
SCORING_FIELDS = (
    Field("ai_initial_notes", "text", 4000),
    Field("ai_triage_category", "text", 30),
    Field("ai_fraud_score", "double"),
    Field("ai_recommended_action", "text", 1000),
    Field("ai_decision_path", "json"),
    Field("ai_model_used", "text", 50),
    Field("ai_prompt_version", "text", 10),
    Field("ai_processed_at", "timestamp"),
)

# Fields populated from an adjuster's decision.
ADJUSTER_FIELDS = (
    Field("adjuster_id", "text", 20),
    Field("adjuster_final_decision", "text", 40),
    Field("adjuster_remarks", "text", 2000),
    Field("adjuster_overrode_ai", "text", 5),
    Field("adjuster_override_reason", "text", 1000),
    Field("adjuster_reviewed_at", "timestamp"),
)

CLAIM_FIELDS = INPUT_FIELDS + SCORING_FIELDS + ADJUSTER_FIELDS

INPUT_COLUMNS = tuple(field.name for field in INPUT_FIELDS)
SCORING_COLUMNS = tuple(field.name for field in SCORING_FIELDS)
ADJUSTER_COLUMNS = tuple(field.name for field in ADJUSTER_FIELDS)
CLAIM_COLUMNS = INPUT_COLUMNS + SCORING_COLUMNS + ADJUSTER_COLUMNS

# Scoring also updates a claim's workflow status based on its tier.
RESULT_COLUMNS = (*SCORING_COLUMNS, "processing_status")

AMOUNT = "total_claim_amount_usd"
SCORE = "ai_fraud_score"
TIER = "ai_triage_category"


def build_schema_ddl(columns: Collection[str]) -> str:
    """Return a DDL schema string for the given claims columns, in table order."""
    selected_fields = (field for field in CLAIM_FIELDS if field.name in columns)
    return ", ".join(f"{field.name} {field.spark_type}" for field in selected_fields)


TABLE_SCHEMAS = {
    "claims": build_schema_ddl(CLAIM_COLUMNS),
    "upload_records": """
        record_id bigint, file_name string, record_no bigint, uploaded_at timestamp_ntz,
        record_text string""",
    "model_replies": """
        reply_id bigint, claim_id string, model_name string, replied_at timestamp_ntz,
        ai_raw string""",
    "adjuster_decisions": """
        decision_id bigint, claim_id string, adjuster_id string, decision string, remarks string,
        override_ai string, override_reason string, submitted_at timestamp_ntz""",
    "portal_requests": """
        request_id bigint, requested_at timestamp_ntz, screen string, claim_id string,
        tier_filter string, incident_filter string""",
    "narrative_cues": "cue_id bigint, incident_type string, cue string",
    "rule_scenarios": """
        scenario_id bigint, scenario_name string,
        weight_r1 decimal(3,2), weight_r2 decimal(3,2), weight_r3 decimal(3,2),
        weight_r4 decimal(3,2), weight_r5 decimal(3,2), weight_r6 decimal(3,2),
        critical_score decimal(3,2), high_score decimal(3,2), medium_score decimal(3,2),
        high_amount double, medium_amount double""",
}
