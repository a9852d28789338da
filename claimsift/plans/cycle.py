"""The processing cycle for a claims table: uploads, scoring, decisions and review sampling."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimsift.operators.keyed import join_on
from claimsift.operators.models import Model
from claimsift.plans.backlog import process_backlog
from claimsift.plans.claims_table import ClaimsTable
from claimsift.plans.intake import FILE_ARRIVAL_ORDER, upsert_uploads
from claimsift.plans.review import store_decisions, write_review_sample
from claimsift.rulebook import DEFAULT_RULEBOOK, Rulebook


class StageFailedError(RuntimeError):
    """Raised when a stage of the cycle fails. Earlier commits are not rolled back."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"the cycle stopped in its {stage} stage: {cause}")
        self.stage = stage


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(name, error) from error


def run_cycle(
    table: ClaimsTable,
    records: DataFrame,
    model: Model,
    submissions: DataFrame,
    *,
    batch_size: int | None = None,
    arrival: Sequence[str] = FILE_ARRIVAL_ORDER,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest the records, score the backlog, record the decisions and draw a new review sample.

    Each stage reads what the previous stage committed. Returns the final table with each row's
    upload ``outcome`` and the flags ``scored_now``, ``decided_now`` and ``in_review``.
    """
    with _wrap_stage_errors("upload"):
        upsert_uploads(records, table, arrival)
    with _wrap_stage_errors("scoring"):
        process_backlog(
            table, model, batch_size, rulebook=rulebook, now=now
        ).raise_on_error()
    with _wrap_stage_errors("decision"):
        claims = store_decisions(submissions, table, traces=("outcome", "scored_now"))
    with _wrap_stage_errors("review"):
        sample = write_review_sample(table)
    sampled_ids = sample.select("claim_id", lit(True).alias("in_review")).distinct()
    flagged = join_on(claims, sampled_ids, ["claim_id"], "left").fillna(
        {"in_review": False}
    )
    return flagged.withColumnRenamed("updated", "decided_now")
