"""Check that data that scales with the tables is not broadcast and unaffected claims are not shuffled.

All claims, model replies and decisions here are synthetic.
"""

import pyarrow.parquet as pq
import pytest

from claimsift.operators import keyed
from claimsift.plans.claims_table import ClaimsTable
from claimsift.queries import catalog
from tests.tables import (
    BASE_TIMESTAMP,
    answer,
    claim,
    csv_record,
    make_reply,
    make_submission,
    upload,
    write_tables,
)
from tests.traffic import measure_data_movement

NUM_CLAIMS = 500


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a dataset in which only a few claims are unscored or referenced by another table."""
    detail_request = {
        "request_id": 1,
        "requested_at": BASE_TIMESTAMP,
        "screen": "detail",
        "claim_id": "C3",
    }
    later_ts = BASE_TIMESTAMP.replace(month=4)
    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        claims=[
            claim(f"C{n}", ai_fraud_score=None if n < 5 else 0.1)
            for n in range(NUM_CLAIMS)
        ],
        model_replies=[
            make_reply(1, "C1", answer()),
            make_reply(2, "C2", "No verdict."),
        ],
        adjuster_decisions=[
            make_submission(1),
            make_submission(2, "X"),
            make_submission(3, submitted_at=later_ts),
        ],
        upload_records=upload(
            [csv_record(claim("C4", witnesses=0)), csv_record(claim("new"))]
        ),
        portal_requests=[detail_request],
    )


@pytest.fixture
def traffic(spark, data_dir):
    return lambda name: measure_data_movement(
        spark, lambda: catalog()[name](spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", ["score_claims", "split_unparsed"])
def test_replies_and_claims_are_not_broadcast(traffic, name):
    assert traffic(name).broadcast_tables() == []


def test_merge_scores_broadcasts_no_tables_and_shuffles_only_affected_claims(traffic):
    metrics = traffic("merge_scores")
    assert metrics.broadcast_tables() == []
    assert 0 < max(metrics.shuffled_rows) < 10


def test_live_view_commits_broadcast_no_tables(traffic):
    assert traffic("live_views").broadcast_tables() == []


def test_published_view_does_not_broadcast_scores_or_decisions(
    spark, data_dir, tmp_path
):
    queries, out_dir = catalog(), str(tmp_path)
    ClaimsTable(spark, out_dir, ClaimsTable(spark, data_dir).read()).publish("overlaid")
    queries["process_batch"](spark, data_dir, out_dir)
    queries["record_decisions"](spark, data_dir, out_dir)
    view_df, rows = spark.table("overlaid.claims"), []
    assert (
        measure_data_movement(
            spark, lambda: rows.extend(view_df.collect())
        ).broadcast_tables()
        == []
    )
    scored = [(row.claim_id, row.adjuster_id) for row in rows if row.ai_model_used]
    assert (len(rows), scored) == (NUM_CLAIMS, [("C1", "A1")])


def test_small_commits_broadcast_no_tables_and_shuffle_only_affected_claims(traffic):
    metrics = traffic("record_decisions")
    assert metrics.broadcast_tables() == []
    assert 0 < max(metrics.shuffled_rows) < 10


@pytest.fixture
def too_large_to_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_apply_decisions_shuffles_only_affected_claims(traffic, too_large_to_broadcast):
    assert 0 < max(traffic("apply_decisions").shuffled_rows) < 10


def test_apply_decisions_after_upsert_and_scoring_shuffles_only_affected_claims(
    spark, data_dir, tmp_path, too_large_to_broadcast
):
    queries, out_dir = catalog(), str(tmp_path)
    queries["upsert_uploaded_claims"](spark, data_dir, out_dir)
    queries["process_all_claims"](spark, data_dir, out_dir)
    metrics = measure_data_movement(
        spark, lambda: queries["apply_decisions"](spark, data_dir, out_dir)
    )
    assert 0 < max(metrics.shuffled_rows) < 10
    claims_df = ClaimsTable(spark, out_dir).read()
    scored_df = claims_df.filter("ai_model_used IS NOT NULL").select(
        "claim_id", "adjuster_id"
    )
    assert (claims_df.count(), scored_df.collect()) == (NUM_CLAIMS + 1, [("C1", "A1")])


def test_upsert_shuffles_only_ids_for_new_unique_claims(spark, tmp_path):
    narrative = "It was hit while parked. " * 70
    new_claims = [claim(f"N{n}", claim_narrative=narrative) for n in range(NUM_CLAIMS)]
    uploaded = [*new_claims, claim("N0", witnesses=3), claim("C1", witnesses=2)]
    data_dir = write_tables(
        tmp_path,
        claims=[claim("C1"), claim(None)],
        upload_records=upload([*map(csv_record, uploaded)]),
    )
    upsert = catalog()["upsert_uploaded_claims"]
    metrics = measure_data_movement(spark, lambda: upsert(spark, data_dir, data_dir))
    assert 0 < sum(metrics.shuffled_bytes) < NUM_CLAIMS * len(narrative) / 4
    claims_df = ClaimsTable(spark, data_dir).read("outcome")
    changed_rows = (
        claims_df.filter("witnesses > 1")
        .select("claim_id", "witnesses", "outcome")
        .collect()
    )
    assert sorted(changed_rows) == [("C1", 2, "updated"), ("N0", 3, "inserted")]
    assert claims_df.count() == NUM_CLAIMS + 2


def test_snapshots_use_zstd_compression(spark, data_dir, tmp_path):
    ClaimsTable(spark, str(tmp_path)).replace(ClaimsTable(spark, data_dir).read())
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_lookup_shuffles_only_requested_claims(traffic, too_large_to_broadcast):
    assert 0 < max(traffic("claim_lookup").shuffled_rows) < 10


def test_bloom_filter_with_million_keys_has_few_false_positives_and_no_false_negatives(
    spark,
):
    changed_df = spark.range(1_000_000)
    unchanged_df = spark.range(-100_000, 0)
    assert keyed.bloom_semi_join(unchanged_df, changed_df, "id").count() < 500
    assert keyed.bloom_anti_join(changed_df, changed_df, "id").count() == 0


def test_commit_broadcasts_far_fewer_rows_than_submissions(spark, tmp_path):
    submissions = [make_submission(n, f"C{n}") for n in range(6000)]
    claims = [claim(f"C{n}") for n in range(NUM_CLAIMS)]
    data_dir = write_tables(tmp_path, claims=claims, adjuster_decisions=submissions)
    rows = []
    record_decisions = catalog()["record_decisions"]
    metrics = measure_data_movement(
        spark, lambda: rows.extend(record_decisions(spark, data_dir).collect())
    )
    assert sorted(row.decision_id for row in rows) == list(range(NUM_CLAIMS))
    assert 0 < sum(metrics.broadcast_rows) < len(submissions) / 2


def test_lookup_shuffles_claim_ids_without_narratives(spark, tmp_path):
    narrative = "It was hit while parked. " * 70
    claims = [claim(f"C{n}", claim_narrative=narrative) for n in range(NUM_CLAIMS)]
    detail_requests = [
        {
            "request_id": n,
            "requested_at": BASE_TIMESTAMP,
            "screen": "detail",
            "claim_id": f"C{n}",
        }
        for n in range(0, NUM_CLAIMS, 2)
    ]
    data_dir = write_tables(tmp_path, claims=claims, portal_requests=detail_requests)
    rows = []
    lookup = catalog()["claim_lookup"]
    metrics = measure_data_movement(
        spark, lambda: rows.extend(lookup(spark, data_dir).collect())
    )
    assert sorted(row.claim_id for row in rows) == sorted(
        req["claim_id"] for req in detail_requests
    )
    assert metrics.broadcast_tables() == []
    assert 0 < sum(metrics.shuffled_bytes) < len(detail_requests) * len(narrative) / 4


@pytest.mark.parametrize("words", [1, 16, 1 << 19])
def test_semi_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(keyed, "_FILTER_WORDS", words)
    df = spark.range(3000).selectExpr("id", "string(nullif(id % 1000, 0)) AS key")
    keys_df = spark.range(0, 2400, 4).selectExpr("string(nullif(id % 1200, 0)) AS key")
    expected = sorted(
        df.join(keys_df, "key", "left_semi").select(*df.columns).collect()
    )
    assert sorted(keyed.exact_semi_join(df, keys_df, "key").collect()) == expected
