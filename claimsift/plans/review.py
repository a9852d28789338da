"""Jobs that write the adjuster review tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from claimsift.operators import decisions
from claimsift.operators.backtests import rescore_outdated_claims
from claimsift.operators.keyed import without_broadcast
from claimsift.operators.samples import DEFAULT_QUOTAS, Quota, review_sample
from claimsift.plans.claims_table import ClaimsTable
from claimsift.rulebook import DEFAULT_RULEBOOK, Rulebook
from claimsift.sources.scratch import materialize


def write_review_sample(
    table: ClaimsTable, quotas: Sequence[Quota] = DEFAULT_QUOTAS
) -> DataFrame:
    """Create or replace ``review_sample``, which holds full claim rows with their ``tier_rank``."""
    return table.side_table("review_sample").commit(review_sample(table.read(), quotas))


def _get_rejected_submissions(submissions: DataFrame, claims: DataFrame) -> DataFrame:
    claim_ids = without_broadcast(claims.select("claim_id").distinct())
    return decisions.refused_decisions(submissions, claim_ids)


def store_decisions(
    submissions: DataFrame, table: ClaimsTable, traces: Sequence[str] = ()
) -> DataFrame:
    """Record each claim's latest valid decision, and return the table with its ``updated`` flags.

    Submissions that are invalid or reference an unknown claim go to ``refused_decisions``. This
    writes a new snapshot, carrying over the metadata columns listed in ``traces``. For a small
    number of submissions, use ``commit_decisions``.
    """
    claims = table.read(*traces)
    rejected = _get_rejected_submissions(submissions, table.read_around(submissions))
    table.side_table("refused_decisions").commit(rejected)
    return table.replace(
        decisions.apply_decisions(claims, submissions).drop("decision_id")
    )


def commit_decisions(submissions: DataFrame, table: ClaimsTable) -> DataFrame:
    """Record submissions in one incremental commit, without rewriting the table.

    Returns the committed rows: each updated row with its new and previous adjuster values, and
    each rejected submission in the ``refused`` column with its ``reject_reason``.
    """
    candidates = table.read_around(submissions, "row_variant")
    commits = table.decisions()
    claims = materialize(
        candidates.select(*decisions.DECISION_INPUTS, "row_variant"), "named-claims"
    )
    changes = decisions.decision_changes(claims, submissions, "row_variant")
    rejected = _get_rejected_submissions(submissions, claims).select(
        "claim_id",
        "decision_id",
        "reject_reason",
        struct(*submissions.columns).alias("refused"),
    )
    entries = changes.unionByName(rejected, allowMissingColumns=True)
    return commits.commit(entries.withColumn("commit_no", lit(commits.next_number())))


def write_decision_history(submissions: DataFrame, table: ClaimsTable) -> DataFrame:
    """Create or replace ``decision_history``, which keeps decisions the claims table overwrites."""
    return table.side_table("decision_history").commit(
        decisions.decision_history(submissions)
    )


def write_rescored(
    table: ClaimsTable, cues: DataFrame, rulebook: Rulebook = DEFAULT_RULEBOOK
) -> DataFrame:
    """Create or replace ``rescored`` with old and new results, without modifying the claims."""
    return table.side_table("rescored").commit(
        rescore_outdated_claims(table.read(), cues, rulebook)
    )
