"""Test claim file ingestion. The malformed files and records are synthetic."""

import csv
import gzip
from datetime import date, datetime
from random import Random

import pytest

from claimsift.operators.records import validate_records
from claimsift.operators.uploads import build_upload_file_report
from claimsift.plans.claims_table import ClaimsTable
from claimsift.plans.intake import load_claims
from claimsift.plans.triage import triage_files
from claimsift.queries.intake import upsert_uploaded_claims
from claimsift.rulebook import HIGH, LOW
from claimsift.schema import CLAIM_COLUMNS
from claimsift.sources import landing
from tests.tables import (
    CUES,
    claim,
    csv_record,
    make_df,
    upload,
    write_csv,
    write_tables,
)

BAD = object()


@pytest.fixture(params=[23, 2**27])
def any_split_size(request, configure):
    configure("spark.sql.files.maxPartitionBytes", request.param)


def read_files_by_name(spark, landing_dir, file_name_fn=None) -> dict[str, list[str]]:
    files = {}
    for row in sorted(
        landing.read_records(spark, str(landing_dir), file_name_fn).collect()
    ):
        files.setdefault(row.file_name, []).append(row.record_text)
        assert row.record_no == len(files[row.file_name])
    return files


def validate_csv_records(spark, records: list[str]):
    return validate_records(make_df(spark, "upload_records", upload(records))).orderBy(
        "record_no"
    )


def random_text(rng: Random) -> str:
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "#",
        "é",
        "word",
        "🚗",
    ]
    tokens += ["\0", "\ufeff", "\uffff"]
    return "".join(rng.choices(tokens, k=rng.randrange(1, 12)))


@pytest.mark.parametrize(
    ("block_bytes", "line_end"), [(97, "\n"), (2**27, "\n"), (400, "\r\n")]
)
def test_records_are_preserved_across_input_splits(
    spark, configure, tmp_path, block_bytes, line_end
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    rng = Random(block_bytes)

    def make_record() -> str:
        fields = {key: rng.choice(["", "1", random_text(rng)]) for key in "abc"}
        return csv_record(fields, "abc")

    files = {
        "a.csv": [make_record() for _ in range(150)],
        "b c+%41é.csv": [make_record() for _ in range(50)],
    }
    files["a.csv"][70] = 'longer,than a block,"' + "line\n" * 100 + '"'
    for name, records in files.items():
        records.insert(0, "head")
        (tmp_path / name).write_bytes(
            "".join(text + line_end for text in records).encode()
        )
    assert read_files_by_name(spark, tmp_path) == files


def test_compressed_and_nested_files_are_read(spark, tmp_path, any_split_size):
    (tmp_path / "march").mkdir()
    records = ["head", '1,"two\nlines"', "", "2,end"]
    (tmp_path / "march" / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(records).encode())
    )
    assert read_files_by_name(spark, tmp_path) == {"march/a.csv.gz": records}


def test_unbalanced_quote_does_not_corrupt_other_records(
    spark, tmp_path, any_split_size
):
    records = ["head", '1,"cut off', '2,"fine"', "3,fine", '4,"two\nlines"', "5,fine"]
    records += ['6,a 5" dent', "7,fine"]
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert read_files_by_name(spark, tmp_path) == {"a.csv": records}


@pytest.mark.parametrize("block_bytes", [30_000, 2**27])
def test_records_are_preserved_with_bom_long_field_or_unclosed_quote(
    spark, configure, tmp_path, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    unquoted_records = [f"{number},plain" for number in range(20_005)]
    files = {
        "marked.csv": ['"claim_id","age"', *unquoted_records[:5]],
        "long.csv": ["head", '1,"[' + "\n    " * 20_001 + ']"', "2,end"],
        "open.csv": ["head", '0,"never closed', *unquoted_records],
        "open until the next.csv": [
            "head",
            '0,"never closed',
            *unquoted_records,
            '1,"two\nlines"',
        ],
    }
    for name, records in files.items():
        (tmp_path / name).write_text("\n".join(records), "utf-8-sig")
    assert read_files_by_name(spark, tmp_path) == files


def test_multipart_upload_is_read_as_one_file(spark, tmp_path):
    for name, text in {
        "a.csv.1": 'head\n1,"two\n',
        "a.csv.2": 'lines"\n2,end\n',
    }.items():
        (tmp_path / name).write_text(text)
    files = read_files_by_name(spark, tmp_path, lambda path: path.substr(1, 5))
    assert files == {"a.csv": ["head", '1,"two\nlines"', "2,end"]}


def test_skipped_files_are_reported(spark, tmp_path, caplog):
    hidden_files = ["_x.csv", "may/.y.csv", "z.csv._COPYING_"]
    for name in (*hidden_files, "_SUCCESS", "may/a.csv"):
        write_csv(tmp_path / name, [claim()])
    assert landing.skipped_files(spark, str(tmp_path)) == hidden_files
    assert list(read_files_by_name(spark, tmp_path)) == ["may/a.csv"]
    assert "_x.csv is not read" in caplog.text


def test_arbitrary_text_round_trips_through_csv(spark):
    rng = Random(0)
    text_columns = ("claim_id", "claim_narrative", "police_report_text")
    expected = [{name: random_text(rng) for name in text_columns} for _ in range(1500)]
    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    records = [
        csv_record(values, quoting=rng.choice(quoting_modes)) for values in expected
    ]
    assert (
        validate_csv_records(spark, records).select(*text_columns).toArrow().to_pylist()
        == expected
    )


def test_records_with_wrong_field_count_or_malformed_quotes_are_rejected(spark):
    records = ["," * num_commas for num_commas in (0, 44, 46, 58, 60, 30_000)]
    records += ["," * 45 + '"cut off', "," * 46 + '"cut off', '"a"b' + "," * 45]
    assert {
        row.reject_reason for row in validate_csv_records(spark, records).collect()
    } == {"*: field_count"}


def test_values_are_validated_against_schema(spark):
    cases = [
        ("age", "+07", 7),
        ("age", "-9223372036854775808", -(2**63)),
        *(
            ("age", text, BAD)
            for text in ("9223372036854775808", "7.0", " 7", "7\n", "٧", "?")
        ),
        *(("age", text, None) for text in ("NULL", "null", "None", "")),
        ("injury_claim_usd", "-.5E+2", -50.0),
        *(
            ("injury_claim_usd", text, BAD)
            for text in ("NaN", "Infinity", "1e999", "1f", "$5")
        ),
        ("incident_date", "2024-02-29", date(2024, 2, 29)),
        *(
            ("incident_date", text, BAD)
            for text in ("2025-02-29", "2025-1-1", "0000-01-01")
        ),
        (
            "ai_processed_at",
            "2025-03-09T02:30:00.25",
            datetime(2025, 3, 9, 2, 30, 0, 250000),
        ),
        *(
            ("ai_processed_at", f"2025-01-01T{t}", BAD)
            for t in ("10:00:00Z", "25:00:00", "")
        ),
        ("submitted_docs", '{"a": 1, "a": 2}', '{"a": 1, "a": 2}'),
        ("submitted_docs", '["a"] b', BAD),
        *(("policy_state", text, text) for text in ("NONE", "N/A", "?", " ", "🚗" * 5)),
        ("policy_state", "ABCDE ", BAD),
        ("insured_zip", "00123", "00123"),
    ]
    records = [csv_record({name: text}, CLAIM_COLUMNS) for name, text, _ in cases]
    rows = validate_csv_records(spark, records).collect()
    for (name, text, expected), row in zip(cases, rows, strict=True):
        if expected is BAD:
            assert row.reject_reason.startswith(f"{name}: "), text
        else:
            assert (row.reject_reason, row[name]) == (None, expected), text


def test_duplicate_file_detection_uses_record_order_not_numbering(spark):
    original = upload(["x", "y"], "a.csv")
    renumbered = upload(["x", "y"], "b.csv", first_id=10)
    renumbered[2]["record_no"] = 9
    reordered = upload(["y", "x"], "c.csv", first_id=20)
    report_df = build_upload_file_report(
        make_df(spark, "upload_records", original + renumbered + reordered)
    )
    duplicate_of = dict(report_df.select("file_name", "copy_of").collect())
    assert duplicate_of == {"a.csv": None, "b.csv": "a.csv", "c.csv": None}


def test_load_quarantines_invalid_records(spark, tmp_path):
    invalid_claim = claim("bad", age="old", policy_state="too long")
    write_csv(tmp_path / "landing" / "a.csv", [claim("good"), invalid_claim])
    table = ClaimsTable(spark, str(tmp_path / "table"))
    load_claims(str(tmp_path / "landing"), table)
    (loaded,) = table.read().collect()
    assert loaded.asDict() == dict.fromkeys(CLAIM_COLUMNS) | claim("good")
    (rejected,) = table.side_table("quarantine").latest().collect()
    assert (rejected.file_name, rejected.record_no, rejected.record_text) == (
        "a.csv",
        3,
        csv_record(invalid_claim),
    )
    assert rejected.reject_reason == "age: bad_bigint, policy_state: too_long"


def test_upsert_is_idempotent(spark, tmp_path):
    processed_fields = {
        "ai_fraud_score": 0.5,
        "processing_status": "Escalated",
        "adjuster_id": "A1",
    }
    uploaded = [claim("same"), claim("changed", witnesses=3), claim("new"), claim(None)]
    data_dir = write_tables(
        tmp_path,
        claims=[
            claim("same", **processed_fields),
            claim("changed", **processed_fields),
        ],
        upload_records=upload([csv_record(row) for row in uploaded]),
    )
    first_run_df = upsert_uploaded_claims(spark, data_dir, out_dir=data_dir)
    outcomes = {
        row.claim_id: (row.outcome, row.ai_fraud_score)
        for row in first_run_df.collect()
    }
    assert outcomes == {
        "same": ("unchanged", 0.5),
        "changed": ("updated", None),
        "new": ("inserted", None),
    }
    table = ClaimsTable(spark, data_dir)
    rows_after_first_run = sorted(table.read().collect())
    assert [row.adjuster_id for row in rows_after_first_run] == ["A1", None, "A1"]
    assert (
        table.side_table("quarantine").latest().first().reject_reason
        == "claim_id: missing"
    )

    second_run_df = upsert_uploaded_claims(spark, data_dir, out_dir=data_dir)
    assert {row.outcome for row in second_run_df.collect()} == {"unchanged"}
    assert sorted(table.read().collect()) == rows_after_first_run


def test_triage_files_is_idempotent(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "a.csv", [claim("a"), claim("twice"), claim("x", age="?")]
    )
    high_value_claim = claim("b", total_claim_amount_usd=9e4, fraud_reported="Y")
    write_csv(
        tmp_path / "in" / "b.csv", [high_value_claim, claim("twice"), claim(None)]
    )
    cues_df = make_df(spark, "narrative_cues", CUES)
    for _ in range(2):
        run = triage_files(str(tmp_path / "in"), cues_df, str(tmp_path / "out"))
        assert {row[0]: tuple(row[1:]) for row in run.summary().collect()} == {
            LOW: (1, 0, 0.0, 1000.0, 1000.0, 1),
            HIGH: (1, 0, 0.2, 9e4, 9e4, 1),
            None: (3, 3, None, 1000.0, 1000.0, 0),
        }
    problems = dict(run.id_problems.select("claim_id", "problem").collect())
    assert problems == {None: "null_id", "twice": "exact_copies"}
    assert set(CLAIM_COLUMNS) <= set(run.review_sample.columns)
    assert [
        row.claim_id for row in spark.sql("SELECT * FROM fraud_risk").collect()
    ] == ["b"]
