"""Queries that create the claims table, ingest uploads and check data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import quality, records, uploads
from claimsift.plans.intake import upsert_uploads
from claimsift.queries.context import (
    UPLOAD_ARRIVAL_ORDER,
    read_claims,
    create_working_table,
)
from claimsift.schema import AMOUNT, CLAIM_COLUMNS, INPUT_COLUMNS, SCORE, TIER
from claimsift.sources.tables import conform_to_claims_schema, read_table


def scan_claims(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLAIM_COLUMNS
) -> DataFrame:
    """Read the claims table, optionally selecting a subset of columns."""
    return read_claims(spark, data_dir).select(*columns)


def create_claims_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a new claims table from the input columns, with no scores or decisions."""
    initial_claims = conform_to_claims_schema(
        scan_claims(spark, data_dir, INPUT_COLUMNS)
    )
    return create_working_table(spark, data_dir, out_dir).replace(initial_claims)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input fields of uploaded records as strings, converting null tokens to nulls.

    Records with the wrong field count are dropped because their fields cannot be mapped to columns.
    """
    parsed_records = records.split_fields(read_table(spark, data_dir, "upload_records"))
    field_exprs = (
        f"fields[{index}] AS {name}" for index, name in enumerate(INPUT_COLUMNS)
    )
    return parsed_records.filter("complete").selectExpr("record_id", *field_exprs)


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type and length violations by file, record and column, for senders to correct."""
    return records.schema_violations(read_table(spark, data_dir, "upload_records"))


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record counts for each uploaded file and flag duplicate files."""
    return uploads.build_upload_file_report(
        read_table(spark, data_dir, "upload_records")
    )


def upsert_uploaded_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected claims into the table and return the outcome for each row."""
    table = create_working_table(spark, data_dir, out_dir)
    upload_records = read_table(spark, data_dir, "upload_records")
    return upsert_uploads(upload_records, table, UPLOAD_ARRIVAL_ORDER).select(
        "claim_id",
        "outcome",
        "incident_date",
        AMOUNT,
        "witnesses",
        "police_report_available",
        "processing_status",
        SCORE,
        TIER,
        "adjuster_final_decision",
    )


def describe_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the claims table, to verify a load."""
    return quality.profile_table(read_claims(spark, data_dir))


def claim_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate claim IDs, which block merges and make lookups ambiguous."""
    return quality.claim_key_audit(read_claims(spark, data_dir))


def claim_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose values are inconsistent or would silently bypass a fraud rule."""
    return quality.consistency_problems(read_claims(spark, data_dir))
