"""Backtest the fraud rules on a set of claims and simulate alternative settings.

The reports take the output of ``triage_by_cues`` and pre-aggregate it into a few counts per pattern
of fired rules. All later steps operate on those aggregates.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    inline,
    lag,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    size,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from claimsift.functions import rules
from claimsift.functions.numbers import TOLERANCE, sum_or_zero
from claimsift.functions.search import partition_point
from claimsift.functions.times import month_start
from claimsift.operators.scoring import scored, triage_by_cues
from claimsift.rulebook import CRITICAL, HIGH, RULE_FLAGS, DEFAULT_RULEBOOK, Rulebook
from claimsift.schema import AMOUNT, SCORE, TIER

SCENARIOS_PER_SCAN = 500


def _count_claims_where(condition: Column, count_col: str = "claims") -> Column:
    return sum_or_zero(when(condition, col(count_col)))


def rule_firing_rates(triaged: DataFrame) -> DataFrame:
    """Report how often each rule fires, and fires alone, by incident month.

    Also includes the previous month's firing rate.
    """
    month = col("incident_month")
    patterns = triaged.groupBy(
        month_start(col("incident_date")).alias("incident_month"), *RULE_FLAGS
    ).agg(F.count("*").alias("claims"))
    flags = array(*RULE_FLAGS)
    fired_alone = col("fired") & (size(array_remove(flags, False)) == 1)
    rule_window = Window.partitionBy("rule_no").orderBy(month)
    is_consecutive_month = lag(month).over(rule_window) == add_months(month, -1)
    return (
        patterns.select("*", posexplode(flags).alias("place", "fired"))
        .groupBy(month, (col("place") + 1).cast("bigint").alias("rule_no"))
        .agg(
            F.sum("claims").alias("claim_count"),
            _count_claims_where(col("fired")).alias("fired_count"),
            _count_claims_where(fired_alone).alias("alone_count"),
        )
        .withColumn("fired_rate", col("fired_count") / col("claim_count"))
        .withColumn(
            "previous_rate",
            when(is_consecutive_month, lag("fired_rate").over(rule_window)),
        )
    )


def rule_combinations(triaged: DataFrame) -> DataFrame:
    """Compute each fired-rule pattern's reported fraud rate and its lift over the overall rate."""
    patterns = triaged.groupBy(rules.rule_pattern().alias("rule_pattern"), SCORE).agg(
        F.count("*").alias("claim_count"),
        count_if(rules.is_labelled()).alias("labelled_count"),
        count_if(rules.reported_fraud()).alias("fraud_count"),
    )
    # Six rules produce at most 64 patterns, so they fit in a single row with the overall rate.
    with_overall_rate = patterns.agg(
        collect_list(struct("*")).alias("patterns"),
        try_divide(F.sum("fraud_count"), F.sum("labelled_count")).alias("overall_rate"),
    ).select(inline("patterns"), "overall_rate")
    return (
        with_overall_rate.withColumn(
            "fraud_rate", try_divide("fraud_count", "labelled_count")
        )
        .withColumn("lift", try_divide("fraud_rate", "overall_rate"))
        .drop("overall_rate")
    )


def outcomes_by_score(triaged: DataFrame) -> DataFrame:
    """Aggregate labelled claim count, reported fraud count and fraud amount by score percentage."""
    is_fraud = rules.reported_fraud()
    return (
        triaged.filter(rules.is_labelled())
        .groupBy(rint(col(SCORE) * 100).cast("bigint").alias("score_pct"))
        .agg(
            F.count("*").alias("labelled_count"),
            count_if(is_fraud).alias("fraud_count"),
            F.sum(when(is_fraud, col(AMOUNT))).alias("fraud_amount"),
        )
    )


def score_threshold_sweep(triaged: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute the confusion matrix against reported fraud at score thresholds from 0 to 100%."""
    thresholds = triaged.sparkSession.range(0, 101, step_pct, 1).toDF("threshold_pct")
    flagged = col("score_pct") >= col("threshold_pct")
    true_pos, false_neg = (
        _count_claims_where(condition, "fraud_count")
        for condition in (flagged, ~flagged)
    )
    false_pos, true_neg = (
        _count_claims_where(condition, "honest_count")
        for condition in (flagged, ~flagged)
    )
    return (
        outcomes_by_score(triaged)
        .withColumn("honest_count", col("labelled_count") - col("fraud_count"))
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100), lit(step_pct))))
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            true_pos.alias("true_pos"),
            false_pos.alias("false_pos"),
            false_neg.alias("false_neg"),
            true_neg.alias("true_neg"),
            try_divide(true_pos, true_pos + false_pos).alias("precision_rate"),
            try_divide(true_pos, true_pos + false_neg).alias("recall_rate"),
            sum_or_zero(when(flagged, col("fraud_amount"))).alias("caught_amount_usd"),
        )
    )


def scenario_impact(
    triaged: DataFrame, scenarios: DataFrame, page_size: int = SCENARIOS_PER_SCAN
) -> DataFrame:
    """Count claims per tier transition under each scenario's weights and thresholds.

    Scenarios are embedded in the query plan as a literal, at most ``page_size`` per claims scan.
    """
    impacts = (
        _page_impact(triaged, page, ArrayType(scenarios.schema))
        for page in _paginate_scenarios(scenarios, page_size)
    )
    return reduce(DataFrame.unionByName, impacts)


def _paginate_scenarios(scenarios: DataFrame, page_size: int) -> Iterator[list[Row]]:
    sorted_scenarios = scenarios.select(
        "scenario_id",
        "high_amount",
        "medium_amount",
        to_json(struct("*")).alias("json"),
    ).orderBy("scenario_id")
    page = sorted_scenarios.take(page_size)
    yield page
    while len(page) == page_size:
        page = sorted_scenarios.filter(col("scenario_id") > page[-1].scenario_id).take(
            page_size
        )
        if page:
            yield page


def _page_impact(
    triaged: DataFrame, page: Sequence[Row], page_type: ArrayType
) -> DataFrame:
    # Bucket amounts by threshold. Amounts in a bucket are equivalent, so any one can represent it.
    amount = col(AMOUNT)
    high_thresholds = sorted({row.high_amount for row in page} or [0.0])
    medium_thresholds = sorted({row.medium_amount for row in page} or [0.0])
    buckets = triaged.groupBy(
        col(TIER).alias("current_tier"),
        *RULE_FLAGS,
        partition_point(
            lit(high_thresholds),
            len(high_thresholds),
            lambda threshold: amount > threshold,
        ).alias("above"),
        partition_point(
            lit(medium_thresholds),
            len(medium_thresholds),
            lambda threshold: amount >= threshold,
        ).alias("reached"),
    ).agg(
        F.count("*").alias("claims"),
        count_if(rules.reported_fraud()).alias("frauds"),
        F.sum(amount).alias("value"),
        F.min(amount).alias(AMOUNT),
    )

    scenario_array = from_json(
        lit(f"[{','.join(row.json for row in page)}]"), page_type
    )
    scenario = col("scenario")
    weights = [
        scenario[f"weight_r{rule_no}"] for rule_no in range(1, len(RULE_FLAGS) + 1)
    ]
    return (
        buckets.withColumn("scenario", explode(scenario_array))
        .withColumn("r3_high_amount", rules.high_amount(scenario.high_amount))
        .withColumn(
            "scenario_tier", rules.assign_tier(rules.fraud_score(weights), scenario)
        )
        .groupBy(
            "scenario.scenario_id",
            "current_tier",
            "scenario_tier",
            "scenario.scenario_name",
        )
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("frauds").alias("fraud_count"),
            sum_or_zero("value").alias("total_value_usd"),
        )
    )


def rescore_outdated_claims(
    claims: DataFrame, cues: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK
) -> DataFrame:
    """Return the old and new score and tier for claims scored with a different rulebook version."""
    outdated = scored(claims).filter(
        ~col("ai_prompt_version").eqNullSafe(rulebook.version)
    )
    with_old_scores = outdated.withColumnsRenamed(
        {SCORE: "old_score", TIER: "old_tier"}
    )
    return triage_by_cues(with_old_scores, cues, rulebook).select(
        "claim_id",
        col("ai_prompt_version").alias("old_version"),
        "old_score",
        "old_tier",
        col(SCORE).alias("new_score"),
        col(TIER).alias("new_tier"),
        "adjuster_final_decision",
    )


def tier_migration(rescored: DataFrame) -> DataFrame:
    """Aggregate the output of ``rescore_outdated_claims`` by old version, old tier and new tier."""
    score_delta = col("new_score") - col("old_score")
    return rescored.groupBy("old_version", "old_tier", "new_tier").agg(
        F.count("*").alias("claim_count"),
        count_if(score_delta > TOLERANCE).alias("raised_count"),
        count_if(score_delta < -TOLERANCE).alias("lowered_count"),
        avg("old_score").alias("avg_old_score"),
        avg("new_score").alias("avg_new_score"),
        F.count("adjuster_final_decision").alias("decided_count"),
    )


def escalation_by_group(triaged: DataFrame) -> DataFrame:
    """Compute escalation and false positive rates by demographic group.

    Claims are grouped separately by sex, education, policy state and ten-year age band.
    """
    age = col("age")
    age_band = (age.cast("decimal(20,0)") - pmod(age, lit(10))).cast("string")
    attributes = ["insured_sex", "insured_education_level", "policy_state", "age_band"]
    is_escalated = col("escalated")
    is_legitimate = col("fraud_reported") == "N"
    groups = (
        triaged.withColumns(
            {"age_band": age_band, "escalated": col(TIER).isin(HIGH, CRITICAL)}
        )
        .unpivot(
            ["escalated", "fraud_reported"], attributes, "attribute", "group_value"
        )
        .groupBy("attribute", "group_value")
    )
    # Each attribute's groups cover all claims, so summing over them gives the overall rate.
    attribute_window = Window.partitionBy("attribute")
    count = F.count("*")
    escalations = count_if(is_escalated)
    overall_rate = F.sum(escalations).over(attribute_window) / F.sum(count).over(
        attribute_window
    )
    return groups.agg(
        count.alias("claim_count"),
        (escalations / count).alias("escalated_rate"),
        try_divide(escalations / count, overall_rate).alias("rate_ratio"),
        try_divide(
            count_if(is_escalated & is_legitimate), count_if(is_legitimate)
        ).alias("false_alarm_rate"),
    )
