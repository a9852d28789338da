"""Queries for submitted and missing claim documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from claimsift.operators import documents
from claimsift.queries.context import read_claims


def parse_submitted_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim and submitted document, numbered from 1 in list order."""
    exploded = documents.with_documents(read_claims(spark, data_dir)).select(
        "claim_id", posexplode("documents").alias("document_no", "document_name")
    )
    return exploded.withColumn("document_no", col("document_no").cast("bigint") + 1)


def docs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's documents as one string, as used in prompts and recommended actions."""
    return documents.with_documents(read_claims(spark, data_dir)).select(
        "claim_id", "docs_list"
    )


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count each claim's submitted documents and missing required documents."""
    return documents.with_documents(read_claims(spark, data_dir)).select(
        "claim_id",
        size("documents").cast("bigint").alias("doc_count"),
        "docs_list",
        size("missing").cast("bigint").alias("missing_count"),
        "missing_docs",
    )


def document_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each required document's missing rate and affected claim amount by workflow status."""
    return documents.document_gap_report(read_claims(spark, data_dir))
