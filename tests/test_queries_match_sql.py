"""Compare each query with its reference SQL, if any, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from claimsift.queries import catalog
from tests.compare import assert_matches_sql

QUERIES = catalog()
REFERENCE_SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
}
QUERIES_WITH_SQL = [name for name, sql in REFERENCE_SQL.items() if sql]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a future per query. Queries run concurrently as planning dominates at this size."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in QUERIES_WITH_SQL
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, empty_dir, name):
    result = results[name].result()
    assert_matches_sql(result, data_dir, REFERENCE_SQL[name])
    assert result.num_rows > 0 or data_dir == empty_dir


@pytest.mark.parametrize(
    ("name", "within", "by"),
    [
        ("claims_dashboard", [], "total_value_usd"),
        ("high_value_pending", [], "total_claim_amount_usd"),
        ("fraud_risk", [], "total_claim_amount_usd"),
        ("recently_processed", [], "ai_processed_at"),
        ("review_queue", [], "ai_fraud_score"),
        ("filter_queue", ["tier_filter", "incident_filter"], "ai_fraud_score"),
        ("triage_distribution", ["scope"], "avg_fraud_score"),
    ],
)
def test_rows_are_sorted_descending_with_nulls_last(results, name, within, by):
    groups = {}
    for row in results[name].result().to_pylist():
        groups.setdefault(tuple(row[key] for key in within), []).append(row[by])
    for values in groups.values():
        sorted_non_null = sorted(
            (value for value in values if value is not None), reverse=True
        )
        assert values == sorted_non_null + [None] * values.count(None)


def test_only_exempt_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "amount_quantiles_approx",
        "build_prompt",
        "complete",
        "decision_path_entries",
        "distinct_policies_approx",
        "expected_claim_amount",
        "fraud_classifier",
        "fraud_hotspots_approx",
        "learn_rule_weights",
        "linked_claim_groups",
        "narrative_type_classifier",
        "score_claims_live_model",
    }
