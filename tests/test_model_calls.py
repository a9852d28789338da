"""Tests for prompts, model calls and reply parsing. All model replies, URLs and keys are fake."""

import io
import json
import re
import urllib.request
from hashlib import sha256
from urllib.error import HTTPError, URLError

import pytest
from pyspark.errors import PythonException

from claimsift.operators.models import LiveModel, complete
from claimsift.operators.replies import parse_replies
from claimsift.queries import model, model_sql
from claimsift.rulebook import MEDIUM
from claimsift.sources.backends import ChatEndpoint
from tests.compare import assert_matches_sql
from tests.tables import answer, claim, columns, collect_ordered_column, write_tables


def test_parses_replies_directly_or_falls_back_to_embedded_json(spark):
    valid_reply = answer(True)
    cases = {
        valid_reply: ("direct", True),
        f"~~~json\n{valid_reply}\n~~~": ("fallback", True),
        f"Here you go: {valid_reply} Thanks.": ("fallback", True),
        f"3 issues found: {valid_reply}": ("fallback", True),
        f"{valid_reply}, 1]": ("fallback", True),
        f"a {valid_reply} b {valid_reply}": ("none", None),
        '{"narrative_inconsistent":': ("none", None),
        "I cannot help with that.": ("none", None),
        "": ("none", None),
        None: ("none", None),
        "{}": ("direct", False),
        "42": ("direct", False),
        "null": ("direct", False),
        f"[{valid_reply}]": ("direct", False),
        '{"narrative_inconsistent": "True"}': ("direct", True),
        '{"narrative_inconsistent": "yes\\n"}': ("direct", False),
        '{"narrative_inconsistent": 2}': ("direct", True),
        '{"narrative_inconsistent": [true]}': ("direct", False),
        '{"narrative_inconsistent": null}': ("direct", False),
    }
    rows = parse_replies(columns(spark, ai_raw=list(cases))).collect()
    assert {
        row.ai_raw: (row.parsed_by, row.narrative_inconsistent) for row in rows
    } == cases


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_prompts_list_claim_details_before_rules_tasks_and_format(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    prompts = model.build_prompt(spark, data_dir).toArrow()
    assert_matches_sql(prompts.drop_columns("prompt"), data_dir, model_sql.PROMPT_PARTS)
    for row in prompts.to_pylist():
        details = [row["facts"], row["narrative"], row["police_report"]]
        tasks = ["Consistency", "Score", "Tier", "Summary", "Action"]
        position = 0
        for part in [
            *details,
            *["FIRED"] * 5,
            "Score so far",
            *tasks,
            '"narrative_inconsistent"',
        ]:
            position = row["prompt"].index(part, position) + len(part)


def test_prompts_include_column_rule_outcomes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, claims=[claim(witnesses=0, incident_hour_of_the_day=2)]
    )
    prompt = model.build_prompt(spark, data_dir).first().prompt
    outcomes = re.findall("(NOT )?FIRED", prompt)
    assert [not negated for negated in outcomes] == [False, True, False, False, True]
    assert "Score so far: 0.25" in prompt


@pytest.mark.parametrize("calls_in_flight", [1, 4])
def test_replies_stay_aligned_with_prompts(spark, calls_in_flight):
    def uppercase_backend(model_name, prompt):
        return None if prompt == "p7" else f" {model_name} {prompt.upper()}  "

    prompts = columns(spark, prompt=[f"p{i}" for i in range(50)]).coalesce(2)
    replies = collect_ordered_column(
        complete(prompts, uppercase_backend, "m", calls_in_flight), "ai_raw"
    )
    assert replies == [None if i == 7 else f"m P{i}" for i in range(50)]


def test_dry_run_returns_digest_of_each_full_prompt(spark, awkward_dir):
    rows = model.complete(spark, awkward_dir).collect()
    assert len(rows) == model.build_prompt(spark, awkward_dir).count()
    assert all(
        row.ai_raw == f"stand-in:{sha256(row.prompt.encode()).hexdigest()}"
        for row in rows
    )


def test_live_scoring_calls_the_model_once_per_claim(spark, tmp_path):
    call_log = tmp_path / "calls"
    reply = f"Sure! {answer(True, 'Summary.', 'Advice.')}"

    def backend(_model_name, prompt):
        claim_id = re.search("Claim ID: (.*)", prompt)[1]
        with call_log.open("a") as log:
            log.write(f"{claim_id}\n")
        return "No." if claim_id == "mute" else reply

    claims = [
        claim("a", witnesses=0),
        claim("mute"),
        claim(None),
        claim("b", ai_fraud_score=0.0),
    ]
    data_dir = write_tables(tmp_path / "data", claims=claims)
    scored = model.score_claims_live_model(
        spark, data_dir, model=LiveModel(backend, "m", tasks=2)
    )
    assert scored.filter("parsed").count() == 1
    assert sorted(map(tuple, scored.collect())) == [
        (
            "a",
            1000.0,
            True,
            True,
            0.3,
            MEDIUM,
            "Under_Review",
            "Summary.",
            "Advice.",
            "m",
        ),
        ("mute", 1000.0, False, *[None] * 7),
    ]
    assert sorted(call_log.read_text().split()) == ["a", "mute"]


def test_failed_batch_preserves_results_of_earlier_batches(spark, tmp_path):
    valid_reply = answer()

    def backend(_model_name, prompt):
        if "Claim ID: c" in prompt:
            raise ConnectionError("the model is down")
        return valid_reply

    data_dir = write_tables(tmp_path, claims=[claim("a"), claim("b"), claim("c")])
    with pytest.raises(PythonException, match="the model is down"):
        failing_model = LiveModel(backend, "m", tasks=1)
        model.score_claims_live_model(
            spark, data_dir, data_dir, model=failing_model, batch_size=2
        )
    healthy_model = LiveModel(
        lambda _model_name, _prompt: valid_reply, "other", tasks=1
    )
    resumed = model.score_claims_live_model(
        spark, data_dir, data_dir, model=healthy_model
    )
    models_used = resumed.select("claim_id", "ai_model_used").collect()
    assert sorted(models_used) == [("a", "m"), ("b", "m"), ("c", "other")]


@pytest.fixture
def network(monkeypatch):
    """Mock urlopen and return a queue of errors to raise first and a list of recorded requests."""
    errors, requests = [], []

    def urlopen(request, timeout):
        requests.append(request)
        if errors:
            raise errors.pop(0)
        return io.BytesIO(b'{"choices": [{"message": {"content": "hello"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    return errors, requests


def endpoint(**options):
    return ChatEndpoint(
        "https://model.invalid/v1/chat", first_pause_seconds=0, **options
    )


def status(code, body=b"", headers=None):
    return HTTPError("https://model.invalid", code, "", headers, io.BytesIO(body))


def test_endpoint_sends_prompt_and_api_key(network, monkeypatch):
    monkeypatch.setenv("TEST_MODEL_KEY", "not-a-real-key")
    assert endpoint(key_variable="TEST_MODEL_KEY")("m", "hi") == "hello"
    (request,) = network[1]
    assert request.get_header("Authorization") == "Bearer not-a-real-key"
    body = json.loads(request.data)
    assert body == {"model": "m", "messages": [{"role": "user", "content": "hi"}]}


def test_endpoint_retries_overload_and_network_errors(network):
    network[0].extend([status(429), status(503), URLError("down"), TimeoutError()])
    assert endpoint()("m", "hi") == "hello"


def test_endpoint_sends_options_and_respects_retry_after(network, monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    network[0].append(status(429, headers={"Retry-After": "7"}))
    endpoint(temperature=0, max_tokens=50, json_mode=True)("m", "hi")
    body = json.loads(network[1][-1].data)
    assert (body["temperature"], body["max_tokens"]) == (0, 50)
    assert body["response_format"] == {"type": "json_object"}
    assert 7 in delays


@pytest.mark.parametrize(
    ("code", "body"), [(413, b""), (400, b"maximum context length is 8")]
)
def test_endpoint_returns_error_as_reply_when_prompt_is_too_long(network, code, body):
    network[0].append(status(code, body))
    assert str(code) in endpoint()("m", "hi")


@pytest.mark.parametrize(("code", "attempts"), [(400, 1), (401, 1), (500, 3)])
def test_endpoint_raises_on_non_retryable_error_or_exhausted_retries(
    network, code, attempts
):
    network[0].extend(status(code) for _ in range(5))
    with pytest.raises(HTTPError):
        endpoint(retries=2)("m", "hi")
    assert len(network[1]) == attempts
