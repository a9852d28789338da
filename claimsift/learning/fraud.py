"""A fraud classifier used as a challenger model to the fixed rules.

It is a logistic regression on hashed categorical and bucketed features. Feature hashing needs no
vocabulary, so nulls and unseen values need no special handling. Claims with identical features and
label are grouped into one weighted row. Sex, education and other personal attributes are
deliberately excluded.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, log2, when

from claimsift.functions.rules import column_rules, is_labelled, reported_fraud
from claimsift.learning.holdout import with_placeholders_if_empty
from claimsift.rulebook import DEFAULT_RULEBOOK
from claimsift.schema import AMOUNT


def _log2_bucket(col_name: str) -> Column:
    """Bucket a column on a log2 scale: 0 below 2, 1 for [2, 4), 2 for [4, 8), and so on."""
    value = col(col_name)
    return when(value < 2, 0).otherwise(floor(log2(value)))


def _feature_columns() -> dict[str, Column]:
    features = {
        **column_rules(DEFAULT_RULEBOOK),
        "type": col("incident_type"),
        "severity": col("incident_severity"),
        "authorities": col("authorities_contacted"),
        "umbrella": col("umbrella_limit") > 0,
        "documents": col("num_docs_submitted"),
        "tenure": _log2_bucket("months_as_customer"),
        "amount": _log2_bucket(AMOUNT),
    }
    return {f"feature_{name}": value.cast("string") for name, value in features.items()}


def train_fraud_model(claims: DataFrame) -> PipelineModel:
    """Fit the model on the labelled claims."""
    train_df = with_placeholders_if_empty(
        claims.filter(is_labelled()), "fraud_reported", ["Y", "N"]
    )
    features = _feature_columns()
    examples = train_df.groupBy(
        *(value.alias(name) for name, value in features.items()),
        reported_fraud().cast("double").alias("label"),
    ).count()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, standardization=False, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def with_fraud_probability(claims: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's ``fraud_probability``."""
    predictions = model.transform(claims.withColumns(_feature_columns()))
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(*claims.columns, probability.alias("fraud_probability"))
