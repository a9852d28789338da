"""Learn rule weights and calibrate scores from fraud labels, keeping the score explainable.

Both fits need only counts per pattern of fired rules, so the claims are scanned once.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from claimsift.functions.rules import is_labelled, reported_fraud
from claimsift.operators.backtests import outcomes_by_score
from claimsift.rulebook import RULE_FLAGS

_MAX_NEWTON_STEPS = 200


def learn_rule_weights(flagged_claims: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression of reported fraud on the six flags; ``rule_no`` 0 is the intercept.

    The loss is the mean log loss plus ``penalty`` times the sum of squared rule coefficients (L2
    regularization). Coefficients are null unless both classes are present. At most 64 aggregated
    rows are collected to the driver.
    """
    patterns = (
        flagged_claims.filter(is_labelled())
        .groupBy(*RULE_FLAGS)
        .agg(count("*"), count_if(reported_fraud()))
        .collect()
    )
    counts = np.array([(True, *row) for row in patterns], dtype=np.int64)
    counts = counts.reshape(-1, len(RULE_FLAGS) + 3)
    features = counts[:, :-2]
    claim_counts = counts[:, -2]
    fraud_counts = counts[:, -1]

    coefficients = [None] * features.shape[1]
    if 0 < fraud_counts.sum() < claim_counts.sum():
        coefficients = _fit_logistic(features, claim_counts, fraud_counts, penalty)
    weights = {
        "rule_no": np.arange(len(coefficients), dtype=np.int64),
        "coefficient": pa.array(coefficients, pa.float64()),
        "fired_count": claim_counts @ features,
        "fraud_count": fraud_counts @ features,
    }
    return flagged_claims.sparkSession.createDataFrame(pa.table(weights))


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit using the damped Newton method. The first feature (the intercept) is not penalised."""
    ridge = np.full(features.shape[1], 2 * penalty * trials.sum())
    ridge[0] = 0
    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (trials * probs - successes) + ridge * coefficients
        hessian = (features.T * trials * probs * (1 - probs)) @ features + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(features @ step).max()
        coefficients -= step / max(max_logit_change, 1)
        if max_logit_change < 1e-8:
            return coefficients
    raise ArithmeticError("the rule weights did not converge; try a larger penalty")


def calibrate_score(triaged_claims: DataFrame) -> DataFrame:
    """Map each score percentage to a non-decreasing fraud probability using isotonic regression."""
    outcomes = outcomes_by_score(triaged_claims).drop("fraud_amount")
    # Scores have two decimals, so at most 101 rows are collected to the driver.
    outcomes_arrow = outcomes.toArrow()
    calibration_df = triaged_claims.sparkSession.createDataFrame(
        outcomes_arrow, outcomes.schema
    ).withColumns(
        {
            "score": col("score_pct").cast("double"),
            "rate": col("fraud_count") / col("labelled_count"),
        }
    )
    if outcomes_arrow.num_rows == 0:
        return calibration_df.select(
            *outcomes.columns, col("rate").alias("fraud_probability")
        )
    isotonic = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="labelled_count",
        predictionCol="fraud_probability",
    )
    return isotonic.fit(calibration_df).transform(calibration_df).drop("score", "rate")
