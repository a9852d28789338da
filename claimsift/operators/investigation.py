"""Context for investigators: policy claim history and groups of linked claims."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    lower,
    monotonically_increasing_id,
    unix_date,
    when,
    zeroifnull,
)

from claimsift.functions.rules import reported_fraud
from claimsift.operators.components import connected_components
from claimsift.operators.keyed import join_on
from claimsift.schema import AMOUNT
from claimsift.sources.scratch import materialize


def policy_claim_history(claims: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Return each claim with aggregates of its policy's prior claims in the lookback window.

    The window runs over one pre-aggregated row per policy and day, so its partition size is
    bounded by the number of days, even for a large fleet policy.
    """
    policy_day_keys = ["policy_number", "incident_date"]
    dated_claims = claims.filter(
        col("policy_number").isNotNull() & col("incident_date").isNotNull()
    )
    daily_totals = dated_claims.groupBy(policy_day_keys).agg(
        count("*").alias("claims"),
        F.sum(AMOUNT).alias("amount"),
        count_if(reported_fraud()).alias("frauds"),
    )
    policy_window = Window.partitionBy("policy_number").orderBy("day")
    lookback_window = policy_window.rangeBetween(-lookback_days, -1)
    history = daily_totals.withColumn(
        "day", unix_date("incident_date").cast("bigint")
    ).select(
        *policy_day_keys,
        zeroifnull(F.sum("claims").over(lookback_window)).alias("prior_claims"),
        zeroifnull(F.sum("amount").over(lookback_window)).alias("prior_amount_usd"),
        zeroifnull(F.sum("frauds").over(lookback_window)).alias("prior_fraud_claims"),
        (col("day") - lag("day").over(policy_window)).alias("days_since_previous"),
    )
    return join_on(
        dated_claims.select("claim_id", *policy_day_keys), history, policy_day_keys
    )


def _link_key(link_type: str, *values: Column) -> Column:
    """Build the key that links claims; null if any value is null or empty."""
    all_present = reduce(and_, (value != "" for value in values))
    return when(all_present, array(lit(link_type), *values))


def linked_claim_groups(claims: DataFrame) -> DataFrame:
    """Find groups of two or more claims transitively linked by a shared policy, person or scene.

    Rows that share a link key are connected to the one with the lowest vertex id rather than
    pairwise, so the edge count stays linear in the row count, even for a hot key.
    """
    link_keys = array(
        array(lit("claim"), "claim_id"),
        _link_key("policy", col("policy_number")),
        _link_key("person", lower("claimant_name"), col("insured_zip")),
        _link_key(
            "scene",
            col("incident_date").cast("string"),
            col("incident_city"),
            col("incident_location"),
        ),
    )
    # Materialize to keep vertex ids stable; a retried task could otherwise assign different ones.
    vertices = materialize(
        claims.filter(col("claim_id").isNotNull()).select(
            monotonically_increasing_id().alias("vertex"),
            "claim_id",
            reported_fraud().alias("fraud"),
            link_keys.alias("links"),
        ),
        "linked-rows",
    )
    vertex_links = vertices.select(
        col("vertex").alias("a"), explode("links").alias("link")
    ).dropna()
    hubs = (
        vertex_links.groupBy("link")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = join_on(vertex_links, hubs, ["link"]).filter(col("a") != col("b"))

    members = materialize(
        vertices.join(connected_components(edges), "vertex")
        .groupBy("component", "claim_id")
        .agg(bool_or("fraud").alias("fraud")),
        "linked-claims",
    )
    groups = (
        members.groupBy("component")
        .agg(
            F.min("claim_id").alias("group_id"),
            count("*").alias("group_size"),
            count_if("fraud").alias("fraud_claims"),
        )
        .filter(col("group_size") > 1)
    )
    return join_on(members, groups, ["component"]).drop("component", "fraud")
