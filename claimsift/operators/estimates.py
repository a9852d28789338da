"""Aggregations that tolerate approximation: quantiles, distinct counts and frequent values.

A large table produces too many partial sketches for a single task to merge, so they are merged in
two stages: first per salt value (``lane``), then across salt values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    when,
    xxhash64,
)

from claimsift.functions.rules import reported_fraud
from claimsift.functions.times import month_start
from claimsift.operators.keyed import lane
from claimsift.schema import AMOUNT

HOTSPOT_ATTRIBUTES = ("policy_number", "insured_zip", "incident_city")


def amount_quantiles(claims: DataFrame, sketch_size: int = 2**14) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount by incident type and severity.

    Each quantile is a value from the input. At the default sketch size, the rank error is about
    0.02% of the group size.
    """
    group_cols = ["incident_type", "incident_severity"]
    count = col("amount_count")
    quantiles = col("quantiles")
    # The sketch ignores NaN, which Spark sorts above all numbers, so map it to infinity.
    amount = nanvl(AMOUNT, lit(float("inf")))
    merged = kll_merge_agg_double("sketch", sketch_size)
    ranks = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

    def restore_nan(quantile: Column, rank: float) -> Column:
        in_nan_range = (col("infinite") == 0) | (rank * count > count - col("nans"))
        return when((quantile == float("inf")) & in_nan_range, float("nan")).otherwise(
            quantile
        )

    quantile_cols = {
        name: restore_nan(quantiles[i], ranks[name]) for i, name in enumerate(ranks)
    }
    return (
        claims.filter(col(AMOUNT).isNotNull())
        .select(*group_cols, AMOUNT, lane().alias("lane"))
        .groupBy(*group_cols, "lane")
        .agg(
            F.count("*").alias("amount_count"),
            count_if(isnan(AMOUNT)).alias("nans"),
            count_if(col(AMOUNT) == float("inf")).alias("infinite"),
            kll_sketch_agg_double(amount, sketch_size).alias("sketch"),
        )
        .groupBy(group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("amount_count", "nans", "infinite")),
            kll_sketch_get_quantile_double(merged, lit([*ranks.values()])).alias(
                "quantiles"
            ),
        )
        .withColumns(quantile_cols)
        .drop("quantiles", "nans", "infinite")
    )


def distinct_policies(claims: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count claims and estimate distinct policies by state and month, by state, and in total.

    The rollup merges the HLL sketches of the finest grain. The default standard error is 0.8%.
    """
    # Hash the policy number because the sketch ignores empty strings, which must be counted too.
    policy_hash = when(col("policy_number").isNotNull(), xxhash64("policy_number"))
    partial_sketches = (
        claims.withColumns(
            {"incident_month": month_start(col("incident_date")), "lane": lane()}
        )
        .groupBy("incident_state", "incident_month", "lane")
        .agg(
            F.count("*").alias("claims"),
            hll_sketch_agg(policy_hash, log2_registers).alias("sketch"),
        )
    )
    grain = (
        when(grouping("incident_state") == 1, "total")
        .when(grouping("incident_month") == 1, "state")
        .otherwise("state_month")
    )
    return (
        partial_sketches.rollup("incident_state", "incident_month")
        .agg(
            grain.alias("grain"),
            F.sum("claims").alias("claim_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("policy_estimate"),
        )
        .select(
            "grain",
            "incident_state",
            "incident_month",
            "claim_count",
            "policy_estimate",
        )
    )


def fraud_hotspots(
    claims: DataFrame,
    attributes: Sequence[str] = HOTSPOT_ATTRIBUTES,
    min_share: float = 0.005,
) -> DataFrame:
    """Return the attribute values that account for at least ``min_share`` of reported fraud.

    The counts are exact. Each task sees too few fraud claims for a frequent-items sketch to be
    smaller than exact counts, which can also be merged in parallel.
    """
    fraud_claims = claims.filter(reported_fraud())
    return (
        fraud_claims.unpivot([], list(attributes), "attribute", "hot_value")
        .filter(col("hot_value").isNotNull())
        .groupBy("attribute", "hot_value")
        .agg(F.count("*").alias("estimated_count"))
        .withColumn("fraud_total", fraud_claims.agg(F.count("*")).scalar())
        .filter(col("estimated_count") / col("fraud_total") >= min_share)
    )
