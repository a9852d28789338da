import json

import pytest

from claimsift import cli
from tests.tables import (
    CUES,
    answer,
    claim,
    make_reply,
    make_submission,
    write_csv,
    write_tables,
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_upload_to_decision(run, spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        narrative_cues=CUES,
        model_replies=[make_reply(1, "a", answer(True, notes="From the model."))],
        adjuster_decisions=[make_submission(1, "a"), make_submission(2, "nobody")],
    )
    write_csv(
        tmp_path / "monday" / "a.csv", [claim("a"), claim("b"), claim("c", age="old")]
    )
    write_csv(tmp_path / "tuesday" / "a.csv", [claim("a"), claim("c", age=70)])

    assert json.loads(run("load", data_dir, tmp_path / "monday")) == {
        "loaded": 2,
        "rejected": 1,
    }
    summary = json.loads(run("score", data_dir, "--batch-size", 5, "--max-batches", 1))
    assert (summary["total_processed"], summary["remaining"]) == (1, 1)
    assert json.loads(run("compact", data_dir)) == {"claims": 2}
    outcomes = json.loads(run("upsert", data_dir, tmp_path / "tuesday"))
    assert outcomes == {"unchanged": 2, "inserted": 1, "rejected": 0}
    assert json.loads(run("score-offline", data_dir)) == {
        "total_processed": 2,
        "remaining": 0,
    }
    assert json.loads(run("decide", data_dir)) == {"updated": 1, "refused": 1}
    assert json.loads(run("sample", data_dir)) == {"sampled": 3}
    assert "From the model." in run("show", data_dir, "a")
    assert "Parked Car" in run(
        "sql", data_dir, "SELECT incident_type FROM claims_dashboard"
    )

    run("query", data_dir, "queue_kpis", "--output", tmp_path / "kpis")
    assert spark.read.parquet(str(tmp_path / "kpis")).collect() == [(3, 0, 0, 3)]


def test_score_replies_skips_unparseable_replies(run, tmp_path):
    replies = [
        make_reply(1, "a", "?"),
        make_reply(2, "a", answer()),
        make_reply(3, "twice", answer()),
    ]
    claims = [claim("a"), claim("twice"), claim("twice")]
    data_dir = write_tables(tmp_path, claims=claims, model_replies=replies)
    assert json.loads(run("score-replies", data_dir)) == {
        "total_processed": 1,
        "ambiguous_ids": 1,
    }


def test_triage_loads_and_validates_rulebook_file(run, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", narrative_cues=CUES)
    write_csv(tmp_path / "landing" / "a.csv", [claim("a")])
    rulebook_path = tmp_path / "rules.json"
    rulebook_path.write_text(
        '{"version": "v2", "high_amount": 500, "weights": [0, 0, 0.85, 0, 0, 1]}'
    )
    assert "Critical_Fraud" in run(
        "triage", data_dir, tmp_path / "landing", "--rulebook", rulebook_path
    )

    rulebook_path.write_text('{"high_amount": 500}')
    with pytest.raises(SystemExit):
        run("triage", data_dir, tmp_path / "landing", "--rulebook", rulebook_path)
    assert "needs a version" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["load", "triage"])
def test_empty_landing_dir_exits_without_writing(run, tmp_path, command):
    with pytest.raises(SystemExit, match="no claim files"):
        run(command, tmp_path / "data", tmp_path)
    assert not (tmp_path / "data").exists()


def test_query_uses_date_from_now_option(run, tmp_path):
    data_dir = write_tables(tmp_path, claims=[claim(total_claim_amount_usd=6e4)])
    assert " 365|" in run(
        "query", data_dir, "high_value_pending", "--now", "2026-01-15"
    )


def test_queries_are_listed_with_descriptions(run):
    assert "backlog_count              The number of claims that still wait" in run(
        "queries"
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "no_such_query"], "there is no query"),
        (["query", "queue_kpis", "--out-dir", "somewhere"], "writes no tables"),
        (["score", "--model", "m"], "go together"),
        (["show", "nobody"], "there is no claim"),
        (["load", "/no/such/folder"], "does not exist"),
        (["sql", "SELECT nothing FROM claims"], "cannot be resolved"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, empty_dir, arguments, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        run(arguments[0], empty_dir, *arguments[1:])


def test_cycle_then_record_decision_and_show_decision_path(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", model_replies=[make_reply(1, "a", answer())]
    )
    write_csv(tmp_path / "landing" / "a.csv", [claim("a", witnesses=0), claim("b")])
    counts = json.loads(run("cycle", data_dir, tmp_path / "landing"))
    assert counts == {"claims": 2, "scored_now": 1, "decided_now": 0, "in_review": 1}

    decision_args = ("Reject", "--adjuster", "A7", "--remarks", "Staged.")
    assert json.loads(run("record", data_dir, "a", *decision_args)) == {"updated": 1}
    assert "A7" in run("sql", data_dir, "SELECT adjuster_id FROM claims")
    with pytest.raises(SystemExit, match="unknown_claim"):
        run("record", data_dir, "nobody", *decision_args)

    output = run("show", data_dir, "a")
    assert (
        "[x] Zero witnesses (0.15)" in output
        and "[ ] Odd hour incident (0.1)" in output
    )
    assert "No AI decision path available." in run("show", data_dir, "b")
