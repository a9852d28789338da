"""Classify the incident type from claim text, as a trained alternative to cue phrases.

The model is Naive Bayes on hashed unigrams and bigrams, fitted in a single aggregation pass.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, collect_set, lit

from claimsift.learning.holdout import with_placeholders_if_empty
from claimsift.rulebook import INCIDENT_TYPES


def filter_known_types(claims: DataFrame) -> DataFrame:
    """Keep the claims whose incident type is in ``INCIDENT_TYPES``."""
    return claims.filter(col("incident_type").isin(*INCIDENT_TYPES))


def train_type_model(claims: DataFrame) -> PipelineModel:
    """Fit the model on claims of a known type, using only the narrative and police report text."""
    train_df = with_placeholders_if_empty(
        filter_known_types(claims), "incident_type", list(INCIDENT_TYPES)
    )
    types = sorted(train_df.agg(collect_set("incident_type")).first()[0])
    label = array_position(lit(types), col("incident_type")) - 1.0
    # Uppercase first so that 'straße' and 'STRASSE' normalize to the same lowercase token.
    text_expr = "upper(concat_ws(' ', claim_narrative, police_report_text))"
    stages = [
        SQLTransformer(statement=f"SELECT *, {text_expr} AS text FROM __THIS__"),
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"\P{L}+", toLowercase=True
        ),
        NGram(inputCol="words", outputCol="pairs", n=2),
        SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=2**15, binary=True
        ),
        NaiveBayes(),
        IndexToString(inputCol="prediction", outputCol="predicted_type", labels=types),
    ]
    examples = train_df.select(
        "claim_narrative", "police_report_text", label.alias("label")
    )
    return Pipeline(stages=stages).fit(examples)


def with_predicted_type(claims: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_type`` and flag mismatches with the stated type as ``narrative_inconsistent``."""
    is_mismatch = col("predicted_type") != col("incident_type")
    return model.transform(claims).select(
        *claims.columns, "predicted_type", is_mismatch.alias("narrative_inconsistent")
    )
