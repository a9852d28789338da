"""Audit checks for decisions made without review and unsupported statements in AI notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
)

from claimsift.operators.decisions import valid_decisions
from claimsift.operators.keyed import join_on
from claimsift.rulebook import INCIDENT_TYPES
from claimsift.schema import AMOUNT

_DOLLAR_AMOUNT_PATTERN = r"\$(-?\d++(?:,\d{3})*+(?:\.\d+)?)"


def unseen_decisions(submissions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return valid decisions submitted before anyone had opened the claim's detail screen."""
    first_views = (
        requests.filter(col("screen") == "detail")
        .groupBy("claim_id")
        .agg(F.min("requested_at").alias("first_opened_at"))
    )
    decisions = valid_decisions(submissions).select(
        "decision_id", "claim_id", "adjuster_id", "decision", "submitted_at"
    )
    first_opened_at = col("first_opened_at")
    return (
        join_on(decisions, first_views, ["claim_id"], "left")
        .filter(first_opened_at.isNull() | (first_opened_at > col("submitted_at")))
        .distinct()
    )


def unsupported_statements(
    claims: DataFrame, rel_tolerance: float = 0.05, abs_tolerance: float = 100.0
) -> DataFrame:
    """Return one row per amount or incident type in the notes that the claim does not support.

    Notes may cite the claim's columns, narrative and police report. An amount is supported if it
    is within ``rel_tolerance`` (a fraction) or ``abs_tolerance`` (in dollars) of a known amount.
    """

    def extract_amounts(text: Column | str) -> Column:
        return array_distinct(regexp_extract_all(text, lit(_DOLLAR_AMOUNT_PATTERN)))

    def parse_amount(amount_text: Column) -> Column:
        return replace(amount_text, lit(",")).cast("double")

    def is_unsupported_amount(amount_text: Column) -> Column:
        def is_within_tolerance(known_amount: Column) -> Column:
            tolerance = greatest(
                F.abs(known_amount) * rel_tolerance, lit(abs_tolerance)
            )
            return F.abs(parse_amount(amount_text) - known_amount) <= tolerance

        return ~exists(known_amounts, is_within_tolerance)

    def is_unsupported_type(name: Column) -> Column:
        return lower("ai_initial_notes").contains(name) & ~lower(source_text).contains(
            name
        )

    source_text = concat_ws(
        "\n", "incident_type", "claim_narrative", "police_report_text"
    )
    claim_amounts = array(
        AMOUNT, "injury_claim_usd", "property_claim_usd", "vehicle_claim_usd"
    )
    known_amounts = concat(
        array_compact(claim_amounts),
        transform(extract_amounts(source_text), parse_amount),
    )
    findings = create_map(
        lit("amount"),
        F.filter(extract_amounts("ai_initial_notes"), is_unsupported_amount),
        lit("incident_type"),
        F.filter(lit([name.lower() for name in INCIDENT_TYPES]), is_unsupported_type),
    )
    return (
        claims.filter(col("ai_initial_notes").isNotNull())
        .select(
            "claim_id", "ai_model_used", explode(findings).alias("fact", "statement")
        )
        .withColumn("statement", explode("statement"))
    )
