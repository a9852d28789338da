"""Validate adjuster decision submissions and apply them to claims.

A submission has ``decision_id``, ``claim_id``, ``adjuster_id``, ``decision``, ``remarks``,
``override_ai``, ``override_reason`` and ``submitted_at``. Redelivered submissions appear as exact
duplicate rows.
"""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    replace,
    struct,
    timestamp_micros,
    when,
)

from claimsift.functions.text import map_lookup, is_blank, strip
from claimsift.operators.keyed import (
    join_on,
    last_per_key,
    without_broadcast,
    left_join_changes,
)
from claimsift.operators.ordered import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from claimsift.rulebook import DECISION_BY_TIER, DECISIONS
from claimsift.schema import TIER

# Sort order for a claim's valid submissions. The last one is the current decision.
DECISION_ORDER_COLUMNS = ("submitted_at", "decision_id")

# Claim columns required by ``decision_changes``.
DECISION_INPUTS = (
    "claim_id",
    "ai_recommended_action",
    "adjuster_final_decision",
    "adjuster_reviewed_at",
)


def create_submission(
    spark: SparkSession,
    claim_id: str,
    adjuster_id: str,
    decision: str,
    remarks: str,
    override_reason: str | None = None,
) -> DataFrame:
    """Create a submission timestamped now, using that time in epoch microseconds as its ID."""
    now_micros = time.time_ns() // 1000
    columns = {
        "decision_id": lit(now_micros),
        "claim_id": lit(claim_id),
        "adjuster_id": lit(adjuster_id),
        "decision": lit(decision),
        "remarks": lit(remarks),
        "override_ai": lit("No" if override_reason is None else "Yes"),
        "override_reason": lit(override_reason).cast("string"),
        "submitted_at": timestamp_micros(lit(now_micros)).cast("timestamp_ntz"),
    }
    return spark.range(1, numPartitions=1).withColumns(columns).drop("id")


def validate_decisions(submissions: DataFrame) -> DataFrame:
    """Trim ``adjuster_id`` and add ``reject_reason``: the first failed check, or null if valid."""
    reason = (
        when(is_blank(col("adjuster_id")), "blank_adjuster_id")
        .when(is_blank(col("remarks")), "blank_remarks")
        .when(
            col("decision").isNull() | ~col("decision").isin(*DECISIONS),
            "unknown_decision",
        )
    )
    return submissions.withColumns(
        {"reject_reason": reason, "adjuster_id": strip(col("adjuster_id"))}
    )


def valid_decisions(submissions: DataFrame) -> DataFrame:
    """Return the valid submissions with a non-null ``claim_id``."""
    validated = validate_decisions(submissions.filter(col("claim_id").isNotNull()))
    return validated.filter(col("reject_reason").isNull()).drop("reject_reason")


def latest_valid_decisions(submissions: DataFrame) -> DataFrame:
    """Return the latest valid submission for each claim."""
    return last_per_key(
        valid_decisions(submissions), ["claim_id"], DECISION_ORDER_COLUMNS
    )


def refused_decisions(submissions: DataFrame, claim_ids: DataFrame) -> DataFrame:
    """Return submissions that are invalid or reference an unknown claim, with rejection reasons.

    ``claim_ids`` must be distinct.
    """
    known_claims = claim_ids.select("claim_id", lit(True).alias("known"))
    unknown_claim_reason = when(col("known").isNull(), "unknown_claim")
    return (
        join_on(validate_decisions(submissions), known_claims, ["claim_id"], "left")
        .withColumn("reject_reason", coalesce("reject_reason", unknown_claim_reason))
        .filter(col("reject_reason").isNotNull())
        .drop("known")
        .distinct()
    )


def agrees_by_text(decision: Column) -> Column:
    """Check whether the recommended action contains the decision, ignoring case and underscores."""

    def normalise(text: Column) -> Column:
        return replace(lower(text), lit("_"), lit(" "))

    return (
        normalise(col("ai_recommended_action"))
        .contains(normalise(decision))
        .eqNullSafe(True)
    )


def agrees_by_tier(decision: Column) -> Column:
    """Check whether the decision matches the expected decision for the claim's tier."""
    return (map_lookup(col(TIER), DECISION_BY_TIER) == decision).eqNullSafe(True)


def _adjuster_values(form: Column) -> dict[str, Column]:
    """Map a submission to the claim's adjuster columns.

    A decision is an override only if it differs from the recommended action and the adjuster
    flagged it as one.
    """
    is_override = (form.override_ai == "Yes") & ~agrees_by_text(form.decision)
    return {
        "adjuster_id": form.adjuster_id,
        "adjuster_final_decision": form.decision,
        "adjuster_remarks": form.remarks,
        "adjuster_overrode_ai": when(is_override, "Yes").otherwise("No"),
        "adjuster_override_reason": coalesce(
            when(is_override, form.override_reason), lit("")
        ),
        "adjuster_reviewed_at": form.submitted_at,
    }


def _pack_forms(decisions: DataFrame) -> DataFrame:
    fields = (name for name in decisions.columns if name != "claim_id")
    return decisions.select("claim_id", struct(*fields).alias("form"))


def record_decisions(claims: DataFrame, current_decisions: DataFrame) -> DataFrame:
    """Update the claims' adjuster columns from ``current_decisions`` (one row per claim ID).

    Adds ``decision_id`` and an ``updated`` flag. The workflow status does not change.
    """
    form = col("form")
    is_updated = form.decision_id.isNotNull()
    assignments = {
        name: when(is_updated, value).otherwise(col(name))
        for name, value in _adjuster_values(form).items()
    }
    return (
        left_join_changes(claims, _pack_forms(current_decisions), ["claim_id"])
        .withColumns(
            {**assignments, "decision_id": form.decision_id, "updated": is_updated}
        )
        .drop("form")
    )


def apply_decisions(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Update each claim with its latest valid submission."""
    return record_decisions(claims, latest_valid_decisions(submissions))


def decision_changes(
    claims: DataFrame, submissions: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return only the rows that ``apply_decisions`` updates, with new and previous values."""
    form = col("form")
    forms = without_broadcast(_pack_forms(latest_valid_decisions(submissions)))
    return join_on(claims, forms, ["claim_id"]).select(
        "claim_id",
        *passthrough_cols,
        "form.decision_id",
        col("adjuster_final_decision").alias("replaced_decision"),
        col("adjuster_reviewed_at").alias("replaced_reviewed_at"),
        *(value.alias(name) for name, value in _adjuster_values(form).items()),
    )


def decision_agreement(submissions: DataFrame, claims: DataFrame) -> DataFrame:
    """Return agreement and override flags for each valid submission and matching claim row."""
    form = col("form")
    adjuster_values = _adjuster_values(form)
    deduplicated = (
        valid_decisions(submissions)
        .select("claim_id", "decision_id", "decision", "override_ai", "override_reason")
        .distinct()
    )
    return join_on(_pack_forms(deduplicated), claims, ["claim_id"]).select(
        "form.decision_id",
        "claim_id",
        "form.decision",
        TIER,
        agrees_by_text(form.decision).alias("agrees_by_text"),
        agrees_by_tier(form.decision).alias("agrees_by_tier"),
        adjuster_values["adjuster_overrode_ai"].alias("adjuster_overrode_ai"),
        adjuster_values["adjuster_override_reason"].alias("adjuster_override_reason"),
    )


def decision_history(submissions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 decision history per claim, with one version per valid submission."""
    deduplicated = (
        valid_decisions(submissions)
        .select("claim_id", *DECISION_ORDER_COLUMNS, "adjuster_id", "decision")
        .distinct()
    )
    versions = with_running_aggregates(
        deduplicated,
        "claim_id",
        DECISION_ORDER_COLUMNS,
        earlier=sum_before(lit(1)),
        previous=max_before(struct(*DECISION_ORDER_COLUMNS, "decision")),
        valid_to=min_after(col("submitted_at")),
    )
    return versions.select(
        "decision_id",
        "claim_id",
        (col("earlier") + 1).alias("version_no"),
        "adjuster_id",
        "decision",
        col("previous.decision").alias("previous_decision"),
        col("submitted_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
