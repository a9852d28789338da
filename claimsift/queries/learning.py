"""Queries that train models on earlier incidents, save them and apply them to later incidents."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.learning import amounts, fraud, incident_type
from claimsift.learning.holdout import compute_roc_auc, split_by_date
from claimsift.learning.store import save_model
from claimsift.operators.scoring import with_column_rules
from claimsift.queries.context import TRAINING_CUTOFF, read_claims
from claimsift.schema import AMOUNT
from claimsift.sources.commits import CommittedTable
from claimsift.sources.scratch import new_folder

log = logging.getLogger(__name__)


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the fraud probability of each holdout claim.

    Saves ``fraud_model`` and writes holdout ROC AUC for it and the rules to ``fraud_model_quality``.
    """
    out_dir = out_dir or new_folder(spark, "model")
    train_df, holdout_df = split_by_date(read_claims(spark, data_dir), cutoff)
    model = fraud.train_fraud_model(train_df)
    save_model(spark, model, f"{out_dir}/fraud_model")
    predictions = fraud.with_fraud_probability(holdout_df, model)
    metrics = compute_roc_auc(
        with_column_rules(predictions), ["fraud_probability", "partial_score"]
    )
    saved_metrics = CommittedTable(spark, f"{out_dir}/fraud_model_quality").commit(
        metrics
    )
    log.info("held-out quality: %s", saved_metrics.collect())
    return predictions.select(
        "claim_id", "incident_date", "fraud_reported", "fraud_probability"
    )


def narrative_type_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each holdout claim's incident type from its text fields. Saves ``type_model``."""
    claims = incident_type.filter_known_types(read_claims(spark, data_dir))
    train_df, holdout_df = split_by_date(claims, cutoff)
    model = incident_type.train_type_model(train_df)
    save_model(spark, model, f"{out_dir or new_folder(spark, 'model')}/type_model")
    return incident_type.with_predicted_type(holdout_df, model).select(
        "claim_id",
        "incident_date",
        "incident_type",
        "predicted_type",
        "narrative_inconsistent",
    )


def expected_claim_amount(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Compare each holdout claim's amount with its predicted amount. Saves ``amount_model``."""
    train_df, holdout_df = split_by_date(
        read_claims(spark, data_dir).filter(col(AMOUNT) > 0), cutoff
    )
    model = amounts.train_amount_model(train_df)
    save_model(spark, model, f"{out_dir or new_folder(spark, 'model')}/amount_model")
    return amounts.with_expected_amount(holdout_df, model).select(
        "claim_id", "incident_date", AMOUNT, "expected_amount_usd", "amount_ratio"
    )
