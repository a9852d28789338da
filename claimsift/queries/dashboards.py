"""Dashboard queries over the claims table."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import dashboards, estimates
from claimsift.operators.scoring import score_by_replies, unscored
from claimsift.plans.backlog import merge_scores
from claimsift.plans.intake import upsert_uploads
from claimsift.queries.context import (
    RUN_TIME,
    UPLOAD_ARRIVAL_ORDER,
    read_claims,
    create_working_table,
)
from claimsift.schema import AMOUNT
from claimsift.sources.tables import read_table

AS_OF = RUN_TIME.date()


def _publish_view(view: DataFrame, name: str) -> DataFrame:
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


def claims_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view of claim, value, fraud and pending totals by type and severity."""
    return _publish_view(
        dashboards.claims_dashboard(read_claims(spark, data_dir)), "claims_dashboard"
    )


def high_value_pending(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and return a view of pending claims above $50,000, with days since the incident."""
    view = dashboards.high_value_pending(read_claims(spark, data_dir), as_of)
    return _publish_view(view, "high_value_pending")


def fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view of claims reported as fraud, ordered by amount descending."""
    return _publish_view(
        dashboards.fraud_risk(read_claims(spark, data_dir)), "fraud_risk"
    )


def register_views(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish all three views and query their row counts with Spark SQL."""
    view_names = dashboards.publish_views(read_claims(spark, data_dir), as_of)
    queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in view_names
    )
    return spark.sql(" UNION ALL ".join(queries))


def _compute_view_totals(
    spark: SparkSession, database: str, view_names: list[str], stage: str
) -> DataFrame:
    """Compute the current totals for each view, labelled with ``stage``."""

    def build_totals_sql(name: str) -> str:
        claims_expr = "1"
        pending_expr = "bigint(NULL)"
        value_expr = AMOUNT
        if name == "claims_dashboard":
            claims_expr = "total_claims"
            value_expr = "total_value_usd"
            pending_expr = "zeroifnull(sum(pending_count))"
        return f"""
            SELECT '{stage}' AS stage, '{name}' AS view_name, count(*) AS row_count,
                zeroifnull(sum({claims_expr})) AS claim_count, {pending_expr} AS pending_count,
                zeroifnull(sum({value_expr})) AS value_usd
            FROM {database}.{name}"""

    return spark.sql(" UNION ALL ".join(map(build_totals_sql, view_names)))


def live_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the views once and track totals from another session as uploads and scores commit."""
    table = create_working_table(spark, data_dir, out_dir)
    database = database or f"claims_{uuid4().hex}"
    view_names = table.publish(database)
    reader_session = spark.newSession()
    totals_table = table.side_table("view_figures")
    first_commit_no = totals_table.next_number()

    totals_table.commit(
        _compute_view_totals(reader_session, database, view_names, "published")
    )
    upsert_uploads(
        read_table(spark, data_dir, "upload_records"), table, UPLOAD_ARRIVAL_ORDER
    )
    totals_table.commit(
        _compute_view_totals(reader_session, database, view_names, "uploaded")
    )
    replies = read_table(spark, data_dir, "model_replies")
    merge_scores(score_by_replies(unscored(table.read()), replies, now=now), table)
    totals_table.commit(
        _compute_view_totals(reader_session, database, view_names, "scored")
    )
    return totals_table.read(range(first_commit_no, totals_table.next_number()))


def recently_processed(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most recently processed claims with their audit fields, to verify a run."""
    return dashboards.recently_processed(read_claims(spark, data_dir), limit)


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by type and severity, to validate the amount thresholds."""
    return estimates.amount_quantiles(read_claims(spark, data_dir))


def distinct_policies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct policy counts by state and month, by state, and overall."""
    return estimates.distinct_policies(read_claims(spark, data_dir))


def fraud_hotspots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies, postal codes and cities that account for at least 0.5% of reported fraud."""
    return estimates.fraud_hotspots(read_claims(spark, data_dir))
