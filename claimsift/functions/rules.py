"""Column expressions for a claim's fraud rules, score and tier.

String comparisons are exact, and a null never fires a rule or meets a threshold.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, least, lit, when

from claimsift.rulebook import CRITICAL, HIGH, LOW, MEDIUM, RULE_FLAGS, Rulebook
from claimsift.schema import AMOUNT


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def police_report_missing() -> Column:
    """Flag claims whose police report is marked as unavailable ('NO') or unknown ('?')."""
    return _null_as_false(col("police_report_available").isin("NO", "?"))


def zero_witnesses() -> Column:
    """Flag claims with no witnesses."""
    return _null_as_false(col("witnesses") == 0)


def high_amount(threshold: float | Column) -> Column:
    """Flag claims whose amount is strictly above the threshold."""
    return _null_as_false(col(AMOUNT) > threshold)


def ambulance_without_injury() -> Column:
    """Flag claims where an ambulance was called but there were no injuries."""
    return _null_as_false(
        (col("bodily_injuries") == 0) & (col("authorities_contacted") == "Ambulance")
    )


def odd_hour(start_hour: int, end_hour: int) -> Column:
    """Flag claims with an incident hour between ``start_hour`` and ``end_hour``, inclusive."""
    return _null_as_false(col("incident_hour_of_the_day").between(start_hour, end_hour))


def column_rules(rulebook: Rulebook) -> dict[str, Column]:
    """Return the five rules that need no text analysis, keyed by flag column name."""
    return {
        "r1_police_missing": police_report_missing(),
        "r2_zero_witnesses": zero_witnesses(),
        "r3_high_amount": high_amount(rulebook.high_amount),
        "r4_no_injury_ambulance": ambulance_without_injury(),
        "r5_odd_hour": odd_hour(*rulebook.odd_hours),
    }


def fired_weight(flags: Sequence[str], weights: Sequence[Decimal | Column]) -> Column:
    """Return the exact decimal sum of the weights whose flag column is true."""
    terms = (
        when(col(flag), weight).otherwise(0) for flag, weight in zip(flags, weights)
    )
    return reduce(add, terms)


def fraud_score(weights: Sequence[Decimal | Column]) -> Column:
    """Return the total weight of the fired rules, rounded to two decimals and capped at 1."""
    return least(F.round(fired_weight(RULE_FLAGS, weights), 2), lit(1)).cast("double")


def assign_tier(score: Column, thresholds: Rulebook | Column) -> Column:
    """Return the highest tier whose score or amount threshold is met.

    ``thresholds`` is a rulebook, or a struct column with the same score and amount thresholds.
    """
    amount = col(AMOUNT)
    return (
        when(score >= thresholds.critical_score, CRITICAL)
        .when(
            (score >= thresholds.high_score) | (amount > thresholds.high_amount), HIGH
        )
        .when(
            (score >= thresholds.medium_score) | (amount >= thresholds.medium_amount),
            MEDIUM,
        )
        .otherwise(LOW)
    )


def rule_pattern() -> Column:
    """Encode the six flags as a bit string in rule order, such as '100001'."""
    return concat(*(when(col(flag), "1").otherwise("0") for flag in RULE_FLAGS))


def reported_fraud() -> Column:
    """Check whether the claim was reported as fraud. This is the label, not a scoring result."""
    return col("fraud_reported").eqNullSafe("Y")


def is_labelled() -> Column:
    """Check whether the claim has a known fraud label."""
    return col("fraud_reported").isin("Y", "N")
