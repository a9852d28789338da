"""Tests for backlog processing. All model replies are synthetic."""

import json
import os
import re
from collections import Counter
from dataclasses import replace
from itertools import batched
from random import Random
from unittest import mock
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from claimsift.operators.models import LiveModel, LoggedModel
from claimsift.operators.scoring import score_without_model, unscored
from claimsift.plans.backlog import (
    RunSummary,
    merge_scores,
    process_backlog,
    process_batch,
)
from claimsift.plans.claims_table import ClaimsTable
from claimsift.schema import CLAIM_COLUMNS, RESULT_COLUMNS
from claimsift.sources.backends import ChatEndpoint
from tests.tables import CUES, BASE_TIMESTAMP, answer, claim, make_df, make_reply

CLAIM_IDS = [f"C{i:02d}" for i in range(25)]


@pytest.fixture
def table_of(spark, tmp_path):
    def make_table(claims, name="table"):
        return ClaimsTable(
            spark, str(tmp_path / name), make_df(spark, "claims", claims).coalesce(1)
        )

    return make_table


@pytest.fixture
def calls(tmp_path):
    """Return the path of the file that logs the claim ID of each scripted model call."""
    return tmp_path / "calls"


def scripted(call_log_path, mute=(), failing=()):
    valid_reply = answer()

    def backend(_model_name, prompt):
        claim_id = re.search("Claim ID: (.*)", prompt)[1]
        if claim_id in failing:
            raise ConnectionError("the model is down")
        with call_log_path.open("a") as log:
            log.write(f"{claim_id}\n")
        return "No comment." if claim_id in mute else valid_reply

    return LiveModel(backend, "scripted", tasks=1)


def make_reply_log(spark, *texts_by_claim):
    """Build a ``LoggedModel`` with consecutive replies per claim, each duplicated to simulate redelivery."""
    pairs = [(claim_id, text) for claim_id, texts in texts_by_claim for text in texts]
    replies = [make_reply(reply_id, *pair) for reply_id, pair in enumerate(pairs)]
    return LoggedModel(make_df(spark, "model_replies", replies * 2).coalesce(1))


def test_empty_backlog_returns_no_work_status(table_of, calls):
    summary = process_backlog(table_of([claim(ai_fraud_score=0.0)]), scripted(calls))
    assert replace(summary, message=None) == RunSummary("NO_WORK", 0, 0, 0)


def test_retries_parse_failures_until_progress_stops(table_of, calls):
    summary = process_backlog(
        table_of([*map(claim, CLAIM_IDS[:5])]), scripted(calls, mute={"C02"})
    )
    assert summary == RunSummary(
        "SUCCESS", total_processed=4, batches_run=2, remaining=1
    )
    assert Counter(calls.read_text().split()) == Counter([*CLAIM_IDS[:5], "C02"])


def test_run_stops_when_full_pass_scores_no_claims(table_of, calls):
    summary = process_backlog(
        table_of([*map(claim, CLAIM_IDS)]), scripted(calls, mute=set(CLAIM_IDS))
    )
    assert summary == RunSummary(
        "SUCCESS", total_processed=0, batches_run=3, remaining=25
    )
    assert sorted(calls.read_text().split()) == CLAIM_IDS


def test_parse_failures_do_not_block_other_claims(table_of, calls):
    table = table_of([*map(claim, CLAIM_IDS)])
    summary = process_backlog(
        table, scripted(calls, mute=set(CLAIM_IDS[:10])), batch_size=10
    )
    assert summary == RunSummary(
        "SUCCESS", total_processed=15, batches_run=4, remaining=10
    )
    assert (
        sorted(row.claim_id for row in unscored(table.read()).collect())
        == CLAIM_IDS[:10]
    )


def test_process_batch_advances_to_unattempted_claims(table_of, calls):
    table = table_of([*map(claim, CLAIM_IDS)])
    model = scripted(calls, mute=set(CLAIM_IDS[:10]))
    assert [process_batch(table, model).remaining for _ in range(3)] == [25, 15, 10]


def test_reports_error_when_endpoint_rejects_all_requests(table_of):
    def rejecting_backend(model_name, prompt):
        http_error = HTTPError(
            "https://model.invalid", 400, "unknown model", None, None
        )
        with mock.patch("urllib.request.urlopen", side_effect=http_error):
            return ChatEndpoint("https://model.invalid")(model_name, prompt)

    summary = process_backlog(
        table_of([claim()]), LiveModel(rejecting_backend, "m", tasks=1)
    )
    assert summary.status == "ERROR" and "unknown model" in summary.message


def test_failed_batch_is_not_committed_and_next_run_resumes(table_of, calls):
    table = table_of([*map(claim, CLAIM_IDS)])
    failed_run = process_backlog(table, scripted(calls, failing={"C15"}))
    assert "the model is down" in failed_run.message
    assert replace(failed_run, message=None) == RunSummary(
        "ERROR", 10, 1, 15, failed_batch=2
    )
    assert (
        sorted(row.claim_id for row in unscored(table.read()).collect())
        == CLAIM_IDS[10:]
    )

    calls.write_text("")
    assert process_backlog(table, scripted(calls)) == RunSummary("SUCCESS", 15, 2, 0)
    assert sorted(calls.read_text().split()) == CLAIM_IDS[10:]
    runs = table.side_table("runs").read_all().collect()
    assert sorted(run.status for run in runs) == ["ERROR", "SUCCESS"]


def test_task_retry_commits_claims_exactly_once(table_of):
    valid_reply = answer()

    def backend(_model_name, prompt):
        if "C07" in prompt and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return valid_reply

    table = table_of([*map(claim, CLAIM_IDS)])
    summary = process_backlog(
        table, LiveModel(backend, "flaky", tasks=3), batch_size=None
    )
    assert summary == RunSummary("SUCCESS", 25, 1, 0)
    assert (
        sorted(row.claim_id for row in table.batches().read_all().collect())
        == CLAIM_IDS
    )


def test_updates_all_rows_of_claim_only_if_exactly_one_is_unscored(spark, table_of):
    scored_claim = claim("a", ai_fraud_score=0.9, ai_initial_notes="Old notes.")
    table = table_of(
        [claim("a"), scored_claim, claim("twice"), claim("twice"), claim(None)]
    )
    model = make_reply_log(
        spark, ("a", [answer(True, notes=None)]), ("twice", [answer()])
    )
    assert process_batch(table, model) == RunSummary("SUCCESS", 2, 1, 3)
    rows = table.read().filter("claim_id = 'a'").collect()
    assert [(row.ai_fraud_score, row.ai_initial_notes) for row in rows] == [
        (0.15, None)
    ] * 2


def test_results_are_independent_of_batch_size_and_restarts(spark, table_of):
    claims = [
        claim(claim_id, witnesses=i) for i, claim_id in enumerate(["", "a", "é", "🚗"])
    ]
    model = make_reply_log(
        spark,
        ("", [answer(), answer(True)]),
        ("a", ["?", answer(True)]),
        ("é", [answer(notes="Mine.")]),
        ("🚗", [None, answer()]),
    )
    bulk_table = table_of(claims, "at once")
    incremental_table = table_of(claims, "stepwise")
    assert process_backlog(bulk_table, model, None, now=BASE_TIMESTAMP) == RunSummary(
        "SUCCESS", 4, 2, 0
    )
    remaining = [
        process_batch(incremental_table, model, 3, now=BASE_TIMESTAMP).remaining
        for _ in range(3)
    ]
    assert remaining == [2, 1, 0]
    assert sorted(incremental_table.read().collect()) == sorted(
        bulk_table.read().collect()
    )


def test_batch_assignment_matches_reference(spark, table_of):
    rng = Random(3)
    failures_left = {claim_id: rng.choice([0, 0, 1, 2]) for claim_id in CLAIM_IDS}
    model = make_reply_log(
        spark,
        *(
            (key, ["?"] * n_failures + [answer()])
            for key, n_failures in failures_left.items()
        ),
    )
    table = table_of([*map(claim, reversed(CLAIM_IDS))])
    summary = process_backlog(table, model, batch_size=12)

    expected, batch_no, prev_pending_count = [], 0, None
    while len(failures_left) not in (0, prev_pending_count):
        prev_pending_count = len(failures_left)
        for batch in batched(sorted(failures_left), 12):
            batch_no += 1
            expected += [
                (batch_no, claim_id, failures_left[claim_id] == 0) for claim_id in batch
            ]
        failures_left = {
            claim_id: count - 1
            for claim_id, count in failures_left.items()
            if count > 0
        }
    attempts = table.batches().read_all().select("batch_no", "claim_id", "parsed")
    assert sorted(attempts.collect()) == expected
    assert summary == RunSummary(
        "SUCCESS", len(CLAIM_IDS) - len(failures_left), batch_no, len(failures_left)
    )


def test_long_run_fetches_additional_replies_from_log(spark, table_of):
    model = make_reply_log(
        spark,
        *(
            (key, ["?"] * n_failures + [answer()])
            for n_failures, key in enumerate(CLAIM_IDS[:5])
        ),
    )
    model = replace(model, answers_per_request=2)
    summary = process_backlog(
        table_of([*map(claim, CLAIM_IDS[:5])]), model, batch_size=None
    )
    assert summary == RunSummary("SUCCESS", 5, 5, 0)


def test_consumed_replies_are_not_replayed_after_table_rewrite(spark, table_of):
    def fail_second_batch(batch_no, _attempts):
        assert batch_no != 2

    claims = [claim("quick"), claim("slow")]
    model = make_reply_log(spark, ("quick", [answer()]), ("slow", ["?", answer(True)]))
    baseline_table = table_of(claims, "smooth")
    interrupted_table = table_of(claims, "broken")
    process_backlog(baseline_table, model, None, now=BASE_TIMESTAMP)
    assert (
        process_backlog(
            interrupted_table,
            model,
            now=BASE_TIMESTAMP,
            before_commit=fail_second_batch,
        ).failed_batch
        == 2
    )
    interrupted_table.replace(interrupted_table.read())
    assert process_backlog(
        interrupted_table, model, None, now=BASE_TIMESTAMP
    ) == RunSummary("SUCCESS", 1, 1, 0)
    assert sorted(interrupted_table.read().collect()) == sorted(
        baseline_table.read().collect()
    )


def test_replacing_table_discards_earlier_batch_results(spark, table_of):
    table = table_of([claim()])
    process_batch(table, make_reply_log(spark, ("C1", [answer()])))
    table.replace(make_df(spark, "claims", [claim(witnesses=0)]))
    assert table.read().first().ai_fraud_score is None


def test_rejects_zero_batch_size(table_of, calls):
    with pytest.raises(ValueError):
        process_backlog(table_of([claim()]), scripted(calls), batch_size=0)


def test_merge_reports_duplicate_ids_and_preserves_non_result_columns(spark, table_of):
    table = table_of([claim("a", adjuster_id="A1"), claim("twice"), claim("twice")])
    preserved_columns = [name for name in CLAIM_COLUMNS if name not in RESULT_COLUMNS]
    original_rows = sorted(table.read().select(preserved_columns).collect())
    results = score_without_model(table.read(), make_df(spark, "narrative_cues", CUES))
    report = merge_scores(results, table)
    assert report.rows_updated == 1
    assert report.rejected_ids.collect() == [("twice", 2)]
    assert sorted(table.read().select(preserved_columns).collect()) == original_rows
    decision_paths = dict(table.read().select("claim_id", "ai_decision_path").collect())
    assert len(json.loads(decision_paths["a"])["rules_fired"]) == 6
    assert decision_paths["twice"] is None
