"""Test that streams match batch results despite out-of-order or duplicate input, restarts and a crash."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from claimsift.operators.models import LiveModel
from claimsift.plans.backlog import merge_scores
from claimsift.plans.claims_table import ClaimsTable
from claimsift.queries import streams, streams_sql
from claimsift.queries.decisions import apply_decisions
from claimsift.schema import CLAIM_COLUMNS
from claimsift.sources.commits import CommittedTable
from claimsift.sources.tables import stream_table
from claimsift.streaming import run_available_now, start
from claimsift.streaming.claims import score_arrivals
from claimsift.streaming.decisions import join_form_opens, get_rejection_table
from claimsift.streaming.replies import (
    REPLY_IDS_PER_RANGE,
    get_failure_table,
    monitor_failures,
)
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql
from tests.tables import (
    BASE_TIMESTAMP,
    append_table_file,
    answer,
    claim,
    csv_record,
    make_reply,
    make_submission,
    upload,
    write_tables,
)

STREAMED_TABLES = {
    "ingest_claims_stream": ["upload_records"],
    "score_claims_stream": ["claims"],
    "claims_dashboard_stream": ["claims"],
    "score_replies_stream": ["model_replies"],
    "reply_failures_stream": ["model_replies"],
    "apply_decisions_stream": ["adjuster_decisions"],
    "decision_handling_stream": ["adjuster_decisions", "portal_requests"],
}


def simulate_crash_before_commit(folder: Path) -> None:
    """Delete the checkpoint commit log to simulate a crash just after writing the first batch."""
    commit_files = list(folder.glob("**/commits/*"))
    assert commit_files
    for file in commit_files:
        file.unlink()


def run_with_interruptions(spark, name: str, folder: Path):
    """Process half the input, crash before the checkpoint commit, then restart with the rest."""
    tables = generate_edge_case_tables()
    query = getattr(streams, name)

    def append_half(offset: int) -> None:
        for table in STREAMED_TABLES[name]:
            append_table_file(folder, table, tables[table][offset::2])

    append_half(0)
    data_dir = write_tables(folder, **tables)
    query(spark, data_dir, str(folder / "out"))
    simulate_crash_before_commit(folder)
    append_half(1)
    query(spark, data_dir, str(folder / "out"))
    return query(spark, data_dir, str(folder / "out")).toArrow()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_with_interruptions, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_interruptions_do_not_change_the_result(results, awkward_dir, name):
    assert_matches_sql(
        results[name].result(), awkward_dir, getattr(streams_sql, name.upper())
    )


def test_watermark_drops_only_events_beyond_max_lateness(spark, tmp_path):
    data_dir = str(tmp_path)

    def append_and_process(days: list[int]) -> None:
        event_times = {day: BASE_TIMESTAMP + timedelta(days=day) for day in days}
        form_open = {"screen": "decision", "claim_id": "C1"}
        logs = {
            "model_replies": [
                make_reply(day, "C1", "?") | {"replied_at": event_times[day]}
                for day in days
            ],
            "adjuster_decisions": [
                make_submission(day, submitted_at=event_times[day]) for day in days
            ],
            "portal_requests": [
                {"request_id": day, "requested_at": event_times[day], **form_open}
                for day in days
            ],
        }
        for table, rows in logs.items():
            append_table_file(tmp_path, table, rows)
        replies, submissions, requests = (
            stream_table(spark, data_dir, table) for table in logs
        )
        monitor_job = monitor_failures(replies, data_dir, max_lateness="14 days")
        run_available_now(spark, monitor_job, f"{data_dir}/first")
        join_job = join_form_opens(
            submissions, requests, f"{data_dir}/pairs", max_lateness="14 days"
        )
        run_available_now(spark, join_job, f"{data_dir}/second")

    append_and_process([0, 100])
    append_and_process([50, 90, 100])
    pairs = spark.read.parquet(f"{data_dir}/pairs").collect()
    assert sorted(pair.decision_id for pair in pairs) == [0, 90, 100]
    windows = get_failure_table(spark, data_dir).read().collect()
    assert [window.reply_count for window in windows] == [1] * 12


def test_replaying_committed_batch_does_not_call_live_model_again(spark, tmp_path):
    call_log = tmp_path / "calls"
    valid_reply = answer()

    def backend(_model_name, _prompt):
        with call_log.open("a") as log:
            log.write("call\n")
        return valid_reply

    data_dir = write_tables(tmp_path, claims=[claim("a"), claim("b")])
    results = CommittedTable(spark, f"{data_dir}/results")
    job = score_arrivals(
        stream_table(spark, data_dir, "claims"), LiveModel(backend, "m"), results
    )
    run_available_now(spark, job, f"{data_dir}/checkpoint")
    simulate_crash_before_commit(tmp_path)
    run_available_now(spark, job, f"{data_dir}/checkpoint")
    assert (
        results.read_all().filter("parsed").count()
        == len(call_log.read_text().split())
        == 2
    )


@pytest.mark.parametrize("named", [True, False])
def test_state_partitions_use_default_parallelism_unless_configured(
    spark, configure, tmp_path, named
):
    conf_key = "spark.sql.shuffle.partitions"
    configure(conf_key, 3)
    if not named:
        spark.conf.unset(conf_key)
    data_dir = write_tables(tmp_path, claims=[claim()])
    streams.claims_dashboard_stream(spark, data_dir, data_dir)
    partitions = list(tmp_path.glob("checkpoints/dashboard/state/0/[0-9]*"))
    assert len(partitions) == (3 if named else spark.sparkContext.defaultParallelism)
    assert spark.conf.get(conf_key, None) == ("3" if named else None)


def test_merging_streamed_scores_leaves_unscored_claims_in_backlog(spark, tmp_path):
    replies = [make_reply(1, "a", answer()), make_reply(2, "b", "?")]
    data_dir = write_tables(
        tmp_path, claims=[claim("a"), claim("b")], model_replies=replies
    )
    streams.score_claims_stream(spark, data_dir, data_dir)
    table = ClaimsTable(spark, data_dir)
    merge_scores(table.side_table("arrival_scores").read_all().filter("parsed"), table)
    prompt_versions = table.read().select("claim_id", "ai_prompt_version")
    assert sorted(prompt_versions.collect()) == [("a", "v1.0"), ("b", None)]


def test_ingest_stores_full_claims_and_quarantines_invalid_records_with_reason(
    spark, tmp_path
):
    records = upload([csv_record(claim()), "too,short"])
    data_dir = write_tables(tmp_path, upload_records=records)
    streams.ingest_claims_stream(spark, data_dir, data_dir)
    loaded = (
        CommittedTable(spark, f"{data_dir}/ingested_claims")
        .read_all()
        .select(*CLAIM_COLUMNS)
    )
    assert [row.asDict() for row in loaded.collect()] == [
        dict.fromkeys(CLAIM_COLUMNS) | claim()
    ]
    (quarantined,) = (
        CommittedTable(spark, f"{data_dir}/ingest_quarantine").read_all().collect()
    )
    assert (quarantined.record_text, quarantined.reject_reason) == (
        "too,short",
        "*: field_count",
    )


def test_stream_and_batch_reject_the_same_submissions(spark, tmp_path):
    submissions = [
        make_submission(1),
        make_submission(2, adjuster_id="\u3000", remarks=""),
        make_submission(3, remarks="\n", decision="Hold"),
        make_submission(4, decision="approve"),
        make_submission(5, "c1"),
        make_submission(6, None),
    ]
    data_dir = write_tables(
        tmp_path, claims=[claim()], adjuster_decisions=submissions * 2
    )
    streams.apply_decisions_stream(spark, data_dir, data_dir)
    apply_decisions(spark, data_dir, data_dir)
    batch_rejected = CommittedTable(spark, f"{data_dir}/refused_decisions").latest()
    for rejected in (batch_rejected, get_rejection_table(spark, data_dir).read_all()):
        assert sorted(rejected.select("decision_id", "reject_reason").collect()) == [
            (2, "blank_adjuster_id"),
            (3, "blank_remarks"),
            (4, "unknown_decision"),
            (5, "unknown_claim"),
            (6, "unknown_claim"),
        ]


def test_state_store_defaults_to_rocksdb_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert spark.conf.get(provider_key, None) is None
    job = monitor_failures(
        stream_table(spark, awkward_dir, "model_replies"), str(tmp_path)
    )
    query = start(spark, job.trigger(availableNow=True), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert spark.conf.get(provider_key, None) is None


def test_failures_are_counted_across_reply_id_ranges(spark, tmp_path):
    def make_reply_in_range(range_index: int, offset: int, text: str) -> dict:
        return make_reply(0, "C1", text) | {
            "reply_id": range_index * REPLY_IDS_PER_RANGE + offset
        }

    def append_and_score(*replies: dict) -> tuple:
        append_table_file(tmp_path, "model_replies", list(replies))
        data_dir = write_tables(tmp_path, claims=[claim()])
        (score,) = streams.score_replies_stream(spark, data_dir, data_dir).collect()
        return score.reply_id // REPLY_IDS_PER_RANGE, score.failed_before

    failures = [
        make_reply_in_range(range_index, offset, "?")
        for range_index in range(4)
        for offset in (1, 3)
    ]
    assert append_and_score(*failures, make_reply_in_range(2, 2, answer())) == (2, 5)
    assert append_and_score(failures[0], make_reply_in_range(1, 2, answer())) == (1, 3)
