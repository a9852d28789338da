"""Check that sketch estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from claimsift.operators.estimates import HOTSPOT_ATTRIBUTES, amount_quantiles
from claimsift.queries import dashboards
from claimsift.sources.tables import conform_to_claims_schema
from tests.compare import run_sql
from tests.tables import claim, make_df, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write synthetic claims whose cardinality is too high for the sketches to be exact."""
    out_dir = tmp_path_factory.mktemp("crowded")
    claims_df = spark.range(300_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 'Parked Car', NULL) AS incident_type",
        "exp(pmod(xxhash64(id), 1000000) / 100000) AS total_claim_amount_usd",
        "string(id % 2) AS incident_state",
        "date_add(DATE '2025-01-01', int(id % 100)) AS incident_date",
        "CASE WHEN id % 3 = 0 THEN 'fleet' WHEN id % 600 IN (1, 2, 4) THEN 'at the limit' "
        "WHEN id % 600 IN (5, 7) THEN 'below it' ELSE string(id) END AS policy_number",
        "string(int(sqrt(id))) AS insured_zip",
        "'Y' AS fraud_reported",
    )
    conform_to_claims_schema(claims_df).write.parquet(str(out_dir / "claims.parquet"))
    return write_tables(out_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT incident_type, incident_severity, list_sort(list(total_claim_amount_usd))
        FROM claims WHERE total_claim_amount_usd IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {row[:2]: row[2] for row in run_exact_query(data_dir, sql)}
    for row in dashboards.amount_quantiles_approx(spark, data_dir).collect():
        amounts = amounts_by_group.pop(row[:2])
        assert row.amount_count == len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
    assert not amounts_by_group


def test_quantiles_treat_nan_as_largest_value(spark):
    amounts_by_type = {"mixed": [1.0, 2.0, 3.0, math.nan], "only": [math.nan]}
    claims = [
        claim(incident_type=name, total_claim_amount_usd=amount)
        for name, values in amounts_by_type.items()
        for amount in values
    ]
    mixed, nan_only = sorted(
        amount_quantiles(make_df(spark, "claims", claims)).collect()
    )
    assert (mixed.amount_count, mixed.p50_usd) == (4, 2.0) and math.isnan(mixed.p99_usd)
    assert nan_only.amount_count == 1 and math.isnan(nan_only.p50_usd)


def test_distinct_policy_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT ['state_month', 'state', '', 'total'][grouping(incident_state, month) + 1],
            incident_state, month, count(*), count(DISTINCT policy_number)
        FROM (SELECT *, date_trunc('month', incident_date)::DATE AS month FROM claims)
        GROUP BY ROLLUP (incident_state, month) HAVING count(*) > 0"""
    exact_counts = {row[:3]: row[3:] for row in run_exact_query(data_dir, sql)}
    for row in dashboards.distinct_policies_approx(spark, data_dir).collect():
        claim_count, policy_count = exact_counts.pop(row[:3])
        assert row.claim_count == claim_count
        assert abs(row.policy_estimate - policy_count) <= max(2, 0.05 * policy_count)
    assert not exact_counts


def test_hotspots_include_all_frequent_values_and_exclude_rare_values(spark, data_dir):
    fraud_clause = "FROM claims WHERE fraud_reported = 'Y'"
    ((total,),) = run_exact_query(data_dir, f"SELECT count(*) {fraud_clause}")
    exact_counts = {
        (name, value): count
        for name in HOTSPOT_ATTRIBUTES
        for value, count in run_exact_query(
            data_dir, f"SELECT {name}, count(*) {fraud_clause} GROUP BY ALL"
        )
        if value is not None
    }
    for row in dashboards.fraud_hotspots_approx(spark, data_dir).collect():
        count = exact_counts.pop(row[:2])
        assert row.fraud_total == total
        assert count >= 0.004 * total
        assert abs(row.estimated_count - count) <= 0.001 * total
    assert all(count < 0.005 * total for count in exact_counts.values())
