"""End-to-end pipeline from claim files to a scored table, its views and a review sample."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from claimsift.operators.dashboards import publish_views
from claimsift.operators.keyed import join_on
from claimsift.operators.merge import merge_results, results_by_id, is_unambiguous
from claimsift.operators.quality import claim_key_audit
from claimsift.operators.scoring import score_without_model, unscored
from claimsift.plans.claims_table import ClaimsTable
from claimsift.plans.intake import validate_and_quarantine
from claimsift.plans.review import write_review_sample
from claimsift.rulebook import DEFAULT_RULEBOOK, Rulebook
from claimsift.schema import AMOUNT, CLAIM_COLUMNS, SCORE, TIER
from claimsift.sources.landing import read_records


@dataclass(frozen=True)
class Triage:
    """The output tables of a triage run."""

    claims: DataFrame
    review_sample: DataFrame
    id_problems: DataFrame

    def summary(self) -> DataFrame:
        """Return total, unscored and sampled claim counts, mean score and amount range per tier."""
        tier_stats = self.claims.groupBy(TIER).agg(
            count("*").alias("claim_count"),
            count_if(col(SCORE).isNull()).alias("unscored_count"),
            avg(SCORE).alias("avg_fraud_score"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
        )
        sample_counts = self.review_sample.groupBy(TIER).agg(
            count("*").alias("sampled_count")
        )
        joined = join_on(tier_stats, sample_counts, [TIER], "left", nulls_match=True)
        return joined.fillna({"sampled_count": 0})


def with_backlog_scored(
    claims: DataFrame,
    cues: DataFrame,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataFrame:
    """Score the eligible backlog without a model and return all claims with the results merged."""
    results = results_by_id(score_without_model(unscored(claims), cues, rulebook, now))
    return merge_results(claims, results.filter(is_unambiguous()))


def triage_files(
    landing_dir: str,
    cues: DataFrame,
    out_dir: str,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
    file_name_fn: Callable[[Column], Column] | None = None,
) -> Triage:
    """Load the CSV files in a folder, score them without a model, and publish the results.

    Writes ``claims``, ``quarantine``, ``id_problems`` and ``review_sample`` under ``out_dir`` and
    publishes the three dashboard views. Rerunning replaces them all. ``file_name_fn`` is passed to
    ``read_records``.
    """
    table = ClaimsTable(cues.sparkSession, out_dir)
    valid_claims = validate_and_quarantine(
        read_records(table.spark, landing_dir, file_name_fn), table
    )
    id_problems = claim_key_audit(valid_claims.selectExpr(*CLAIM_COLUMNS))
    id_problems = table.side_table("id_problems").commit(id_problems)
    claims = table.replace(with_backlog_scored(valid_claims, cues, rulebook, now))
    publish_views(claims, now and now.date())
    return Triage(claims, write_review_sample(table), id_problems)
