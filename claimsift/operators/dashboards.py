"""Build the standard dashboard reports on the claims table and publish them as SQL views."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc, expr, substring

from claimsift.operators.ordered import sort_with_salt
from claimsift.operators.scoring import unscored
from claimsift.rulebook import PENDING
from claimsift.schema import AMOUNT, SCORE, TIER

PREVIEW_LENGTH = 120

HIGH_VALUE = 50000.0


@dataclass(frozen=True)
class _Overview:
    """A report defined by SQL expressions, used to build both a DataFrame and a catalog view."""

    columns: tuple[str, ...]
    condition: str = "true"
    groups: tuple[str, ...] = ()
    largest_first: str = AMOUNT

    def of(self, claims: DataFrame) -> DataFrame:
        filtered = claims.filter(self.condition)
        if self.groups:
            return filtered.groupBy(*self.groups).agg(*map(expr, self.columns))
        return filtered.selectExpr(*self.columns)

    def sql(self, claims: str) -> str:
        group_by_clause = f"GROUP BY {', '.join(self.groups)}" if self.groups else ""
        return f"""
            SELECT {", ".join((*self.groups, *self.columns))} FROM {claims}
            WHERE {self.condition} {group_by_clause} ORDER BY {self.largest_first} DESC"""


_IS_FRAUD = "fraud_reported = 'Y'"
_IS_PENDING = f"processing_status = '{PENDING}'"

_DASHBOARD = _Overview(
    (
        "count(*) AS total_claims",
        f"sum({AMOUNT}) AS total_value_usd",
        f"avg({AMOUNT}) AS avg_value_usd",
        f"count_if({_IS_FRAUD}) AS fraud_count",
        # Integer division gives exact half-up rounding; rounding a quotient would round twice.
        f"(count_if({_IS_FRAUD}) * 2000 + count(*)) DIV (count(*) * 2) / 10 AS fraud_pct",
        f"count_if({_IS_PENDING}) AS pending_count",
    ),
    groups=("incident_type", "incident_severity"),
    largest_first="total_value_usd",
)

_FRAUD_RISK = _Overview(
    (
        *("claim_id", "claimant_name", "incident_type", AMOUNT, "incident_state"),
        *(
            "months_as_customer",
            "witnesses",
            "police_report_available",
            "bodily_injuries",
        ),
    ),
    _IS_FRAUD,
)


def _high_value_overview(
    as_of: date | None = None, amount_threshold: float = HIGH_VALUE
) -> _Overview:
    as_of_sql = "current_date()" if as_of is None else f"date('{as_of.isoformat()}')"
    return _Overview(
        (
            *(
                "claim_id",
                "claimant_name",
                "incident_type",
                "incident_severity",
                AMOUNT,
            ),
            *("incident_state", "incident_city", "fraud_reported"),
            f"bigint(datediff({as_of_sql}, incident_date)) AS days_since_incident",
        ),
        f"{_IS_PENDING} AND {AMOUNT} > double('{float(amount_threshold)}')",
    )


def view_definitions(claims: str) -> dict[str, str]:
    """Return each report's SQL by view name, querying the table or view named by ``claims``."""
    return {
        "claims_dashboard": _DASHBOARD.sql(claims),
        "high_value_pending": _high_value_overview().sql(claims),
        "fraud_risk": _FRAUD_RISK.sql(claims),
    }


def dashboard_totals(claims: DataFrame) -> DataFrame:
    """Aggregate claim volume, value, reported fraud and pending counts by type and severity.

    Supports both batch and streaming DataFrames.
    """
    return _DASHBOARD.of(claims)


def claims_dashboard(claims: DataFrame) -> DataFrame:
    """Return the dashboard totals sorted by total value, descending."""
    return dashboard_totals(claims).orderBy(desc("total_value_usd"))


def high_value_pending(
    claims: DataFrame, as_of: date | None = None, amount_threshold: float = HIGH_VALUE
) -> DataFrame:
    """Return pending claims above the threshold, largest first, with days since the incident."""
    return sort_with_salt(
        _high_value_overview(as_of, amount_threshold).of(claims), desc(AMOUNT)
    )


def fraud_risk(claims: DataFrame) -> DataFrame:
    """Return claims reported as fraud, largest first, with key fields for investigators."""
    return sort_with_salt(_FRAUD_RISK.of(claims), desc(AMOUNT))


def publish_views(claims: DataFrame, as_of: date | None = None) -> list[str]:
    """Register the reports as session-scoped temporary views and return their names.

    For views backed by a stored table and visible to other sessions, see ``ClaimsTable.publish``.
    """
    views = {
        "claims_dashboard": claims_dashboard(claims),
        "high_value_pending": high_value_pending(claims, as_of),
        "fraud_risk": fraud_risk(claims),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def backlog_count(claims: DataFrame) -> DataFrame:
    """Return a single row with the number of unscored claims."""
    return unscored(claims).agg(count("*").alias("unscored_count"))


def recently_processed(claims: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently processed claims with their audit fields and text previews."""
    processed = claims.filter(col("ai_processed_at").isNotNull()).select(
        "claim_id",
        SCORE,
        TIER,
        "processing_status",
        "ai_model_used",
        "ai_prompt_version",
        "ai_processed_at",
        substring("ai_initial_notes", 1, PREVIEW_LENGTH).alias("notes_preview"),
        substring("ai_recommended_action", 1, PREVIEW_LENGTH).alias("action_preview"),
        "ai_decision_path",
    )
    tiebreakers = (
        asc_nulls_last(name) for name in processed.columns if name != "ai_processed_at"
    )
    return processed.orderBy(desc("ai_processed_at"), *tiebreakers).limit(limit)
