"""Check that skew-aware operators match standard windows and joins without skewed partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    spark_partition_id,
    when,
    zeroifnull,
)

from claimsift.operators import ordered
from claimsift.operators.keyed import join_on, top_per_key
from claimsift.operators.queue import review_queue
from tests.tables import claim, make_df

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame of many small partitions with one-third 'hot' and one-third null keys."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('k', id % 1000) END AS key"
    )
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", key_expr, "xxhash64(id) AS at"
    )


@pytest.fixture(params=[ordered.ROWS_PER_SLICE, 10], ids=["few slices", "many slices"])
def slicing(request, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", request.param)


def largest_partition_fraction(df) -> float:
    sizes = df.withColumn("task", spark_partition_id()).toPandas().task.value_counts()
    return sizes.max() / sizes.sum()


def test_running_aggregates_match_window_without_skew(skewed, slicing):
    value = when(col("id") % 7 > 0, col("id"))
    result_df = ordered.with_running_aggregates(
        skewed,
        "key",
        ["at"],
        before=ordered.sum_before(value),
        after=ordered.sum_after(value),
        highest=ordered.max_before(value),
        lowest=ordered.min_after(value),
    )
    preceding_window, following_window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("at"), desc("at"))
    )
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)),
        zeroifnull(F.sum(value).over(following_window)),
        F.max(value).over(preceding_window),
        F.min(value).over(following_window),
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())
    assert largest_partition_fraction(result_df) < 0.25


def test_global_rank_matches_window_without_skew(skewed, slicing):
    result_df = ordered.with_global_rank(skewed, [col("key")], "position")
    expected_df = skewed.select(F.rank().over(Window.orderBy("key")), "*")
    rows = result_df.collect()
    assert sorted(rows) == sorted(expected_df.collect())
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert largest_partition_fraction(result_df) < 0.25


def test_salted_sort_distributes_ties_across_partitions(skewed):
    assert largest_partition_fraction(ordered.sort_with_salt(skewed, "key")) < 0.25


@pytest.fixture
def cluster_sized(configure):
    """Disable automatic broadcast joins and lower the AQE thresholds so hot keys count as skewed."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")


def test_chained_join_on_same_key_splits_skewed_partitions(skewed, cluster_sized):
    by_key = skewed.groupBy("key")
    joined_df = join_on(skewed, by_key.count(), ["key"], "left")
    assert (
        largest_partition_fraction(
            join_on(joined_df, by_key.max("id"), ["key"], "left")
        )
        < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_to_aggregate_splits_skewed_partitions(skewed, cluster_sized, how):
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_fraction(skewed.join(counts_df, "key", how)) > 0.33
    assert largest_partition_fraction(join_on(skewed, counts_df, ["key"], how)) < 0.15


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_key_matches_row_number_window(skewed, limit):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("at"))
    expected_df = skewed.withColumn("rank", row_number).where(col("rank") <= limit)
    result_df = top_per_key(skewed, ["key"], [asc("at")], limit, "rank")
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_review_queue_matches_spark_ordering_for_edge_case_scores(spark):
    rng = Random(0)
    scores = [float("nan"), float("inf"), 1e-300, 0.0, -0.0, -1.0, float("-inf")]
    ids = [None, "", "a", "\uffff", "🚗", '"\\']
    rows = [
        claim(rng.choice(ids), ai_fraud_score=rng.choice(scores)) for _ in range(500)
    ]
    queue_df = review_queue(make_df(spark, "claims", rows))
    window = Window.orderBy(desc("ai_fraud_score"), asc_nulls_last("claim_id"))
    ranks = queue_df.select("queue_position", F.rank().over(window)).collect()
    assert all(position == rank for position, rank in ranks)
