"""Jobs that ingest uploaded claim files into the claims table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimsift.operators.records import accepted, validate_records, rejected
from claimsift.operators.uploads import get_latest_uploads, upsert_claims
from claimsift.plans.claims_table import ClaimsTable
from claimsift.sources.landing import read_records
from claimsift.sources.scratch import materialize

# Sort keys that put a landing folder's records in arrival order.
FILE_ARRIVAL_ORDER = ("uploaded_at", "file_name", "record_no")


def validate_and_quarantine(
    records: DataFrame, table: ClaimsTable, require_id: bool = False
) -> DataFrame:
    """Return records that match the schema as claims, and overwrite the quarantine with the rest."""
    validated = materialize(validate_records(records, require_id), "records")
    table.side_table("quarantine").commit(rejected(validated))
    return accepted(validated)


def load_records(records: DataFrame, table: ClaimsTable) -> DataFrame:
    """Create or replace the table and its quarantine from CSV records; return the stored claims.

    Records are validated and written once, then the few rejected rows are copied to the quarantine.
    """
    with table.replacing(validate_records(records)) as validated:
        table.side_table("quarantine").commit(rejected(validated))
    return accepted(validated)


def load_claims(landing_dir: str, table: ClaimsTable) -> DataFrame:
    """Create or replace the table from the CSV files in a folder; return the stored claims."""
    return load_records(read_records(table.spark, landing_dir), table)


def upsert_uploads(
    records: DataFrame,
    table: ClaimsTable,
    arrival_order: Sequence[str] = FILE_ARRIVAL_ORDER,
) -> DataFrame:
    """Upsert uploaded claims and return the table with each row's ``outcome``.

    Records are deduplicated per claim, keeping the latest by the ``arrival_order`` columns.
    """
    uploads = get_latest_uploads(
        validate_and_quarantine(records, table, require_id=True), arrival_order
    )
    return table.replace(upsert_claims(table.read(), uploads))
