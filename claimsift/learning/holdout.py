"""Time-based train/test splits and metrics for out-of-time model validation."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, rint, try_divide

from claimsift.functions.rules import is_labelled, reported_fraud
from claimsift.functions.times import date_or_today
from claimsift.sources.tables import conform_to_claims_schema

log = logging.getLogger(__name__)

_AUC_BINS = 100_000


def split_by_date(claims: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split claims into train (incident before ``cutoff``) and test (the rest, including undated)."""
    before_cutoff = col("incident_date") < date_or_today(cutoff)
    return claims.filter(before_cutoff), claims.filter(
        ~before_cutoff | col("incident_date").isNull()
    )


def with_placeholders_if_empty(
    train_df: DataFrame, label_col: str, labels: list
) -> DataFrame:
    """Return ``train_df`` or, if it is empty, one placeholder row with null features per label.

    A model trained on the placeholders makes the same prediction for every claim.
    """
    if not train_df.isEmpty():
        return train_df
    log.warning(
        "there are no claims to learn %s from, so all predictions are the same",
        label_col,
    )
    return conform_to_claims_schema(
        train_df.sparkSession.range(1).select(explode(lit(labels)).alias(label_col))
    )


def compute_roc_auc(claims: DataFrame, score_cols: list[str]) -> DataFrame:
    """Compute ROC AUC against reported fraud for each score column, with scores in [0, 1].

    Scores are binned at a width of 0.00001 to bound the number of rows to sort. Ties count as half.
    """
    bin_counts = (
        claims.filter(is_labelled())
        .unpivot("fraud_reported", score_cols, "scorer", "value")
        .groupBy("scorer", rint(col("value") * _AUC_BINS).alias("step"))
        .agg(
            count_if(reported_fraud()).cast("double").alias("frauds"),
            count_if(~reported_fraud()).cast("double").alias("honest"),
        )
    )
    score_window = Window.partitionBy("scorer").orderBy("step")
    negatives_below = F.sum("honest").over(score_window) - col("honest") / 2
    return (
        bin_counts.withColumn("right_pairs", col("frauds") * negatives_below)
        .groupBy("scorer")
        .agg(
            F.sum(col("frauds") + col("honest")).cast("bigint").alias("labelled_count"),
            try_divide(F.sum("right_pairs"), F.sum("frauds") * F.sum("honest")).alias(
                "roc_auc"
            ),
        )
    )
