"""Helpers for building small test tables. All names, IDs and texts are synthetic."""

import csv
import io
import json
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimsift.schema import INPUT_COLUMNS, TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,2)": pa.decimal128(3, 2),
}

CUES = [
    {"cue_id": 1, "incident_type": "Vehicle Theft", "cue": "stolen"},
    {"cue_id": 2, "incident_type": "Parked Car", "cue": "while parked"},
    {"cue_id": 3, "incident_type": "Parked Car", "cue": "(Engine off)"},
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = re.findall(r"(\w+) (\w+(?:\(.*?\))?)", TABLE_SCHEMAS[table_name])
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), "a row has an unknown column"
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the table's declared schema, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def columns(spark: SparkSession, **values: list) -> DataFrame:
    """Build a DataFrame from the given columns, adding a ``place`` row index."""
    num_rows = len(next(iter(values.values())))
    return spark.createDataFrame(pa.table({"place": range(num_rows), **values}))


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect one column of a DataFrame built by ``columns``, in the original row order."""
    return [row[1] for row in sorted(df.select("place", column).collect())]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each declared table missing from ``data_dir`` as Parquet, empty if no rows are given."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        path = data_dir / f"{table_name}.parquet"
        if not path.exists():
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])),
                path,
                row_group_size=100,
            )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet file to the table's directory to simulate newly arrived data."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def claim(claim_id: str | None = "C1", **changes) -> dict:
    """Build an unscored claim that triggers no rules by default."""
    return {
        "claim_id": claim_id,
        "claimant_name": "Test Person",
        "incident_date": date(2025, 1, 15),
        "incident_type": "Parked Car",
        "incident_severity": "Minor Damage",
        "authorities_contacted": "Police",
        "incident_hour_of_the_day": 12,
        "bodily_injuries": 1,
        "witnesses": 1,
        "police_report_available": "YES",
        "total_claim_amount_usd": 1000.0,
        "processing_status": "Pending",
        "claim_narrative": "It was hit while parked.",
        **changes,
    }


def answer(
    inconsistent: bool = False, notes: str | None = "Notes.", action: str = "Act."
) -> str:
    """Build a well-formed JSON model reply."""
    keys = ("narrative_inconsistent", "ai_initial_notes", "ai_recommended_action")
    return json.dumps(dict(zip(keys, (inconsistent, notes, action))))


def make_reply(reply_id: int, claim_id: str | None, text: str | None) -> dict:
    return {
        "reply_id": reply_id,
        "claim_id": claim_id,
        "model_name": "test-model",
        "replied_at": BASE_TIMESTAMP + timedelta(minutes=reply_id),
        "ai_raw": text,
    }


def make_submission(decision_id: int, claim_id: str | None = "C1", **changes) -> dict:
    return {
        "decision_id": decision_id,
        "claim_id": claim_id,
        "adjuster_id": "A1",
        "decision": "Approve",
        "remarks": "Checked.",
        "override_ai": "No",
        "submitted_at": BASE_TIMESTAMP,
        **changes,
    }


def csv_record(
    values: dict, names=INPUT_COLUMNS, quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Serialize a claim as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow([values.get(name) for name in names])
    return buffer.getvalue().removesuffix("\r\n")


def upload(
    records: list[str],
    file_name: str = "a.csv",
    first_id: int = 1,
    uploaded_at: datetime = BASE_TIMESTAMP,
) -> list:
    """Build the rows for one uploaded file: a header followed by the given records."""
    return [
        {
            "record_id": first_id + index,
            "file_name": file_name,
            "record_no": index + 1,
            "uploaded_at": uploaded_at,
            "record_text": text,
        }
        for index, text in enumerate([",".join(INPUT_COLUMNS), *records])
    ]


def write_csv(path: Path, claims: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(INPUT_COLUMNS), *map(csv_record, claims)]) + "\n"
    )
