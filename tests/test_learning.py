"""Evaluate the trained models on held-out claims."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import median, mode

from claimsift.learning import amounts, fraud, incident_type
from claimsift.learning.store import load_model
from claimsift.operators.scoring import triage_by_cues, with_column_rules
from claimsift.queries import backtests, learning
from claimsift.queries.context import read_claims
from claimsift.rulebook import INCIDENT_TYPES, RULE_FLAGS
from claimsift.sources.commits import CommittedTable
from claimsift.sources.tables import read_table
from tests.tables import CUES, claim, make_df, write_tables

TRAIN_FILTER = "incident_date < '2025-07-01'"
TEST_FILTER = "incident_date >= '2025-07-01' OR incident_date IS NULL"


def roc_auc(pdf, score_col: str) -> float:
    pdf = pdf[pdf.fraud_reported.isin(["Y", "N"])]
    is_fraud = pdf.fraud_reported == "Y"
    return (pdf[score_col].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_rule_weights_converge_to_zero_loss_gradient(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_df = read_claims(spark, data_dir).where("fraud_reported IN ('Y', 'N')")
    triaged_df = triage_by_cues(
        labelled_df, read_table(spark, data_dir, "narrative_cues")
    )
    pdf = triaged_df.select("fraud_reported", *RULE_FLAGS).toPandas()
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf[list(RULE_FLAGS)]])
    is_fraud = (pdf.fraud_reported == "Y").to_numpy()

    weights = (
        backtests.learn_rule_weights(spark, data_dir).orderBy("rule_no").toPandas()
    )
    probabilities = 1 / (1 + np.exp(-design_matrix @ weights.coefficient))
    l2_gradient = 0.001 * weights.coefficient * (weights.rule_no > 0)
    assert (
        np.abs(
            design_matrix.T @ (probabilities - is_fraud) / len(pdf) + l2_gradient
        ).max()
        < 1e-9
    )
    assert list(weights.fired_count) == list(design_matrix.sum(axis=0))
    assert list(weights.fraud_count) == list(design_matrix[is_fraud].sum(axis=0))


@pytest.mark.parametrize(
    ("labels", "learned"), [("", False), ("YY", False), ("YN", True)]
)
def test_rule_weights_require_both_classes(spark, tmp_path, labels, learned):
    claims = [
        claim(fraud_reported=label, witnesses=i) for i, label in enumerate(labels)
    ]
    data_dir = write_tables(tmp_path, claims=claims, narrative_cues=CUES)
    rows = backtests.learn_rule_weights(spark, data_dir).collect()
    assert [row.coefficient is not None for row in rows] == [learned] * 7
    assert rows[0].fired_count == len(labels)


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", -0.02), ("sf0.1", 0.02)])
def test_fraud_classifier_auc_meets_rule_baseline_margin(
    spark, data_root, tmp_path, scale, margin
):
    data_dir = f"{data_root}/{scale}"
    predictions = learning.fraud_classifier(spark, data_dir, str(tmp_path)).toPandas()
    test_df = with_column_rules(read_claims(spark, data_dir).where(TEST_FILTER))
    rule_scores = test_df.select("fraud_reported", "partial_score").toPandas()
    auc_by_scorer = {
        "fraud_probability": roc_auc(predictions, "fraud_probability"),
        "partial_score": roc_auc(rule_scores, "partial_score"),
    }
    assert len(predictions) == len(rule_scores)
    assert auc_by_scorer["fraud_probability"] >= auc_by_scorer["partial_score"] + margin
    metrics_df = CommittedTable(spark, f"{tmp_path}/fraud_model_quality").latest()
    assert dict(metrics_df.select("scorer", "roc_auc").collect()) == pytest.approx(
        auc_by_scorer, abs=1e-4
    )


def test_type_classifier_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    predictions = learning.narrative_type_classifier(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    train_df = read_claims(spark, sample_dir).where(TRAIN_FILTER)
    majority_class = train_df.agg(mode("incident_type")).first()[0]
    is_correct = predictions.predicted_type == predictions.incident_type
    assert (
        is_correct.mean() >= (predictions.incident_type == majority_class).mean() + 0.35
    )
    assert (predictions.narrative_inconsistent == ~is_correct).all()

    model = load_model(spark, f"{tmp_path}/type_model")
    narratives = [
        "The car was stolen by a thief.",
        "THE CAR WAS STOLEN BY A THIEF.",
        "",
        None,
    ]
    unseen_df = make_df(
        spark, "claims", [claim(claim_narrative=text) for text in narratives]
    )
    types = [
        row.predicted_type
        for row in incident_type.with_predicted_type(unseen_df, model).collect()
    ]
    assert types[:2] == ["Vehicle Theft"] * 2
    assert types[2] == types[3] in INCIDENT_TYPES


def test_amount_model_halves_median_baseline_error(spark, sample_dir):
    predictions = learning.expected_claim_amount(spark, sample_dir).toPandas()
    train_df = (
        read_claims(spark, sample_dir)
        .where(TRAIN_FILTER)
        .where("total_claim_amount_usd > 0")
    )
    train_median = train_df.agg(median("total_claim_amount_usd")).first()[0]
    actual_amounts = predictions.total_claim_amount_usd
    median_abs_error = (actual_amounts - predictions.expected_amount_usd).abs().median()
    assert median_abs_error <= (actual_amounts - train_median).abs().median() / 2
    assert np.allclose(
        predictions.amount_ratio, actual_amounts / predictions.expected_amount_usd
    )


def test_saved_models_handle_null_unseen_and_extreme_values(
    spark, awkward_dir, tmp_path
):
    learning.fraud_classifier(spark, awkward_dir, str(tmp_path))
    learning.expected_claim_amount(spark, awkward_dir, str(tmp_path))
    extreme_fields = dict.fromkeys(
        ["auto_year", "months_as_customer", "bodily_injuries"], 2**63 - 1
    )
    invalid_amounts = [float("nan"), float("inf"), -1.0]
    outliers = [
        claim(total_claim_amount_usd=amount, **extreme_fields)
        for amount in invalid_amounts
    ]
    unseen_df = make_df(spark, "claims", [{}, claim(incident_type="Meteor"), *outliers])
    fraud_predictions_df = fraud.with_fraud_probability(
        unseen_df, load_model(spark, f"{tmp_path}/fraud_model")
    )
    assert all(
        0 <= row.fraud_probability <= 1 for row in fraud_predictions_df.collect()
    )
    amount_predictions_df = amounts.with_expected_amount(
        unseen_df, load_model(spark, f"{tmp_path}/amount_model")
    )
    assert all(
        0 < row.expected_amount_usd < 1e12 for row in amount_predictions_df.collect()
    )


@pytest.mark.parametrize(
    ("query", "column", "expected", "neutral"),
    [
        (
            learning.fraud_classifier,
            "fraud_probability",
            pytest.approx(0),
            pytest.approx(0.5),
        ),
        (
            learning.narrative_type_classifier,
            "predicted_type",
            "Parked Car",
            min(INCIDENT_TYPES),
        ),
        (
            learning.expected_claim_amount,
            "expected_amount_usd",
            *map(pytest.approx, (1e3, 25e3)),
        ),
    ],
)
def test_holdout_claims_do_not_leak_into_training(
    spark, tmp_path, query, column, expected, neutral
):
    holdout = claim(
        incident_date=date(2025, 7, 1),
        fraud_reported="Y",
        incident_type="Vehicle Theft",
        total_claim_amount_usd=5e4,
    )
    data_dir = write_tables(
        tmp_path / "one", claims=[claim(fraud_reported="N"), holdout, holdout]
    )
    assert [row[column] for row in query(spark, data_dir).collect()] == [expected] * 2
    fallback_df = query(spark, write_tables(tmp_path / "none", claims=[holdout]))
    assert [row[column] for row in fallback_df.collect()] == [neutral]
