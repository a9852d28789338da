"""Backtests that evaluate the current rules against all claims, scored or unscored."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.learning import rules
from claimsift.operators import backtests
from claimsift.operators.scoring import triage_by_cues
from claimsift.plans.review import write_rescored
from claimsift.queries.context import read_claims, create_working_table
from claimsift.sources.tables import read_table


def _read_triaged_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    cues = read_table(spark, data_dir, "narrative_cues")
    return triage_by_cues(read_claims(spark, data_dir), cues)


def rule_firing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly firing rate of each of the six rules."""
    return backtests.rule_firing_rates(_read_triaged_claims(spark, data_dir))


def rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reported fraud rate and lift for each observed rule combination."""
    return backtests.rule_combinations(_read_triaged_claims(spark, data_dir))


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each score threshold, for tuning tier thresholds."""
    return backtests.score_threshold_sweep(_read_triaged_claims(spark, data_dir))


def rule_scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how candidate weights and thresholds would move claims between tiers."""
    scenarios = read_table(spark, data_dir, "rule_scenarios")
    return backtests.scenario_impact(_read_triaged_claims(spark, data_dir), scenarios)


def rescore_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore claims from outdated rule versions into a side table and report tier migration."""
    cues = read_table(spark, data_dir, "narrative_cues")
    return backtests.tier_migration(
        write_rescored(create_working_table(spark, data_dir, out_dir), cues)
    )


def triage_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute escalation rates by demographic group, to audit the rules for fairness."""
    return backtests.escalation_by_group(_read_triaged_claims(spark, data_dir))


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rule weights using reported fraud as the label."""
    return rules.learn_rule_weights(_read_triaged_claims(spark, data_dir))


def calibrate_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the calibrated probability of reported fraud at each score."""
    return rules.calibrate_score(_read_triaged_claims(spark, data_dir))
