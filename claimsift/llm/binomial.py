"""Exact binomial tail probabilities and confidence bounds as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    transform,
    when,
)

from claimsift.functions.evaluation import let
from claimsift.llm.arrays import total


def _log_factorial(n: Column) -> Column:
    """Return log(n!). Above 20, the ``factorial`` limit, use Stirling's series (12 decimals)."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * log(x) - x + log(2 * math.pi * x) / 2 + series
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)


def binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most ``events`` in ``trials``, for ``0 < rate < 1``.

    Terms more than 6 * sqrt(trials) from the largest one are below the precision of the sum and
    are skipped, which keeps the cost low for any number of trials.
    """

    def pmf(k: Column) -> Column:
        log_comb = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(log_comb + k * log(rate) + (trials - k) * log1p(-rate))

    peak = least(events, floor(trials * rate))
    radius = ceil(6 * sqrt(trials))
    counts = sequence(greatest(peak - radius, lit(0)), least(peak + radius, events))
    return least(total(transform(counts, pmf), "double"), lit(1.0))


def clopper_pearson_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence ``1 - alpha``."""

    def bisect(bound: Column, step: Column) -> Column:
        def tighten_bound(candidate: Column) -> Column:
            return when(
                binomial_cdf(events, trials, candidate) <= alpha, candidate
            ).otherwise(bound)

        return let(bound - F.pow(lit(0.5), step), tighten_bound)

    return aggregate(sequence(lit(1), lit(30)), lit(1.0), bisect)
