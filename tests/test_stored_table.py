"""Tests for incremental commits, published views and run_cycle. All model replies are fake."""

from datetime import timedelta

import pytest

from claimsift.operators.models import LiveModel, LoggedModel
from claimsift.plans.backlog import process_batch
from claimsift.plans.claims_table import ClaimsTable
from claimsift.plans.cycle import StageFailedError, run_cycle
from claimsift.plans.intake import load_records
from claimsift.plans.review import commit_decisions, store_decisions
from tests.tables import (
    BASE_TIMESTAMP,
    answer,
    claim,
    csv_record,
    make_df,
    make_reply,
    make_submission,
    upload,
)


def make_decisions_df(spark, *submissions):
    return make_df(spark, "adjuster_decisions", list(submissions))


def records(spark, *claims):
    return make_df(spark, "upload_records", upload([csv_record(row) for row in claims]))


def make_stub_model(spark, claim_id):
    return LoggedModel(
        make_df(spark, "model_replies", [make_reply(1, claim_id, answer())])
    )


def test_views_reflect_every_commit_in_another_session(spark, tmp_path):
    table = ClaimsTable(spark, str(tmp_path / "it's [a] `table`"))
    load_records(
        records(spark, claim("a"), claim("b"), claim("rejected", age="old")), table
    )
    table.publish("followed")
    reader = spark.newSession()

    def get_view_counts() -> tuple:
        counts = reader.sql(
            "SELECT total_claims, pending_count FROM followed.claims_dashboard"
        )
        decided = reader.table("followed.claims").filter("adjuster_id = 'A1'")
        return (*counts.first(), decided.count())

    def abort_commit(_batch_no, _attempts):
        assert get_view_counts() == (2, 2, 0)
        raise InterruptedError("refused")

    writer = ClaimsTable(spark, table.path)
    assert (
        process_batch(
            writer, make_stub_model(spark, "a"), before_commit=abort_commit
        ).message
        == "refused"
    )
    assert get_view_counts() == (2, 2, 0)
    process_batch(writer, make_stub_model(spark, "a"))
    assert get_view_counts() == (2, 1, 0)
    commit_decisions(make_decisions_df(spark, make_submission(1, "b")), writer)
    assert get_view_counts() == (2, 1, 1)
    writer.replace(writer.read().filter("claim_id = 'b'"))
    assert get_view_counts() == (1, 1, 1)


def test_incremental_decision_commits_skip_snapshot_and_match_full_rewrite(
    spark, tmp_path
):
    claims = [
        claim("a", ai_recommended_action=text)
        for text in ("Approve it.", "Call.", None)
    ]
    seed = make_df(spark, "claims", [*claims, claim("b"), claim(None)])
    incremental, rewritten = (
        ClaimsTable(spark, str(tmp_path / name), seed) for name in ("small", "whole")
    )
    first_batch = [
        make_submission(1, "a", decision="Reject"),
        make_submission(2, "x"),
        make_submission(3, remarks=" "),
    ]
    resubmission = make_submission(
        4, "a", override_ai="Yes", submitted_at=BASE_TIMESTAMP + timedelta(1)
    )

    rejected = commit_decisions(
        make_decisions_df(spark, *first_batch), incremental
    ).filter("reject_reason IS NOT NULL")
    reasons = dict(rejected.select("refused.decision_id", "reject_reason").collect())
    assert reasons == {2: "unknown_claim", 3: "blank_remarks"}
    changes = commit_decisions(make_decisions_df(spark, resubmission), incremental)
    assert sorted(
        changes.select("replaced_decision", "adjuster_overrode_ai").collect()
    ) == [
        ("Reject", "No"),
        ("Reject", "Yes"),
        ("Reject", "Yes"),
    ]
    assert [folder.name for folder in (tmp_path / "small").iterdir()] == ["decisions"]
    store_decisions(make_decisions_df(spark, *first_batch, resubmission), rewritten)
    assert sorted(incremental.read().collect(), key=repr) == sorted(
        rewritten.read().collect(), key=repr
    )


def test_scoring_preserves_existing_decision(spark, tmp_path):
    table = ClaimsTable(spark, str(tmp_path), make_df(spark, "claims", [claim()]))
    commit_decisions(make_decisions_df(spark, make_submission(1)), table)
    process_batch(table, make_stub_model(spark, "C1"))
    (row,) = table.read().collect()
    assert (row.ai_recommended_action, row.adjuster_final_decision) == (
        "Act.",
        "Approve",
    )


def test_failed_stage_stops_cycle_and_preserves_earlier_commits(spark, tmp_path):
    def failing_backend(_model_name, _prompt):
        raise ConnectionError("the model is down")

    table = ClaimsTable(spark, str(tmp_path), make_df(spark, "claims", []))
    with pytest.raises(StageFailedError, match="the model is down") as exc_info:
        run_cycle(
            table,
            records(spark, claim()),
            LiveModel(failing_backend, "m"),
            make_decisions_df(spark, make_submission(1)),
        )
    assert exc_info.value.stage == "scoring"
    assert table.read().select("claim_id", "adjuster_id").collect() == [("C1", None)]
