"""Claims table helpers and default dates shared by the built-in queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimsift.plans.claims_table import ClaimsTable
from claimsift.sources.scratch import new_folder

# Default current time for queries. Fixed so that results are reproducible across runs.
RUN_TIME = datetime(2026, 2, 1)

# Columns that sort upload_records in arrival order.
UPLOAD_ARRIVAL_ORDER = ("uploaded_at", "record_id")

# Models are trained on incidents before this date and applied to the rest.
TRAINING_CUTOFF = date(2025, 7, 1)


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims table in ``data_dir``, including all committed changes."""
    return ClaimsTable(spark, data_dir).read()


def create_working_table(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ClaimsTable:
    """Create a writable claims table at ``out_dir``, seeded with the claims in ``data_dir``."""
    return ClaimsTable(
        spark, out_dir or new_folder(spark, "table"), read_claims(spark, data_dir)
    )
