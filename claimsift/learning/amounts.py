"""Predict expected claim amounts to detect inflated claims below the fixed amount threshold.

Incident type, severity and vehicle age have multiplicative effects on the amount, so the model is
a linear regression on the log amount. This also keeps a few large outliers from dominating the fit.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, floor, log

from claimsift.learning.holdout import with_placeholders_if_empty
from claimsift.rulebook import DEFAULT_RULEBOOK
from claimsift.schema import AMOUNT

_YEARS_PER_BAND = 3


def _feature_columns() -> dict[str, Column]:
    def cross_features(*col_names: str) -> Column:
        return array(*(col(name).cast("string") for name in col_names))

    features = {
        "type": col("incident_type"),
        "severity": cross_features("incident_severity"),
        "type_and_severity": cross_features("incident_type", "incident_severity"),
        "injuries_and_severity": cross_features("bodily_injuries", "incident_severity"),
        "collision": col("collision_type"),
        "vehicles": col("number_of_vehicles_involved"),
        "property_damage": col("property_damage"),
        "make": col("auto_make"),
        "years": floor(col("auto_year") / _YEARS_PER_BAND),
    }
    return {f"feature_{name}": value.cast("string") for name, value in features.items()}


def train_amount_model(claims: DataFrame) -> PipelineModel:
    """Fit the model on finite, positive amounts, grouping identical features into weighted rows."""
    train_df = claims.filter((col(AMOUNT) > 0) & (col(AMOUNT) < float("inf")))
    train_df = with_placeholders_if_empty(
        train_df, AMOUNT, [DEFAULT_RULEBOOK.medium_amount]
    )
    features = _feature_columns()
    examples = train_df.groupBy(
        *(value.alias(name) for name, value in features.items())
    ).agg(avg(log(AMOUNT)).alias("label"), count("*").alias("count"))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**10
    )
    regression = LinearRegression(weightCol="count", regParam=0.01, solver="normal")
    return Pipeline(stages=[hasher, regression]).fit(examples)


def with_expected_amount(claims: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``expected_amount_usd`` and ``amount_ratio`` (claimed amount / expected amount)."""
    expected = exp("prediction")
    return model.transform(claims.withColumns(_feature_columns())).select(
        *claims.columns,
        expected.alias("expected_amount_usd"),
        (col(AMOUNT) / expected).alias("amount_ratio"),
    )
