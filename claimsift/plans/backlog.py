"""Jobs that score the backlog and commit the results to the claims table."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from claimsift.functions.numbers import sum_or_zero
from claimsift.operators.keyed import join_on
from claimsift.operators.merge import (
    eligible_claims,
    merge_results,
    results_by_id,
    is_unambiguous,
)
from claimsift.operators.models import REQUEST_COLUMNS, Model, attempt_scoring
from claimsift.operators.ordered import with_global_rank
from claimsift.operators.scoring import unscored
from claimsift.plans.claims_table import ClaimsTable
from claimsift.rulebook import DEFAULT_RULEBOOK, Rulebook
from claimsift.sources.commits import CommittedTable
from claimsift.sources.scratch import materialize

log = logging.getLogger(__name__)

_QUEUED_COLUMNS = (*REQUEST_COLUMNS, "table_rows", "times_asked")
# Prioritize claims with the fewest previous attempts, so even short runs get through the backlog.
_QUEUE_ORDER = ("times_asked", "claim_id")


@dataclass(frozen=True)
class RunSummary:
    """The outcome of a run: 'NO_WORK', 'SUCCESS' (possibly with claims ``remaining``) or 'ERROR'.

    ``total_processed`` counts the table rows updated and ``batches_run`` the batches committed.
    After an error they cover only committed work, and ``failed_batch`` and ``message`` describe
    the failure.
    """

    status: str
    total_processed: int = 0
    batches_run: int = 0
    remaining: int = 0
    failed_batch: int | None = None
    message: str | None = None

    def raise_on_error(self) -> None:
        """Raise if the run ended with a failed batch."""
        if self.status == "ERROR":
            raise RuntimeError(
                f"batch {self.failed_batch} was not committed: {self.message}"
            )


def _build_requests(
    table: ClaimsTable, model: Model, rulebook: Rulebook, limit: int | None
) -> DataFrame:
    """Build one request per eligible claim, up to ``limit``, resuming after all stored attempts."""
    pending = eligible_claims(table.read())
    attempts = table.attempts()
    if attempts is None:
        pending = pending.selectExpr(
            "*", "0L AS times_asked", "bigint(NULL) AS last_reply_id"
        )
    else:
        attempt_stats = (
            attempts.filter(~col("parsed"))
            .groupBy("claim_id")
            .agg(
                count("*").alias("times_asked"),
                F.max("reply_id").alias("last_reply_id"),
            )
        )
        pending = pending.join(attempt_stats, "claim_id", "left").fillna(
            {"times_asked": 0}
        )
    reply_offsets = (
        None if attempts is None else pending.select("claim_id", "last_reply_id")
    )
    if limit is not None:
        first_batch = pending.orderBy(*_QUEUE_ORDER).limit(limit)
        reply_offsets = materialize(
            first_batch.select(*_QUEUE_ORDER, "last_reply_id", "table_rows"), "batch"
        )
        pending = join_on(unscored(table.read()), reply_offsets, ["claim_id"])
    return model.with_request(pending, rulebook, reply_offsets).select(*_QUEUED_COLUMNS)


def _iter_batches(
    requests: DataFrame, batch_size: int | None, order_by: Sequence[str] = _QUEUE_ORDER
) -> Iterator[DataFrame]:
    """Yield batches in order. Row numbers are materialized so each batch reads only its own rows."""
    if batch_size is None or (request_count := requests.count()) <= batch_size:
        yield requests
        return
    ranked = with_global_rank(
        materialize(requests, "backlog"), [*map(col, order_by)], "place"
    )
    numbered = materialize(ranked, "numbered-backlog")
    for start in range(1, request_count + 1, batch_size):
        yield numbered.filter(col("place").between(start, start + batch_size - 1)).drop(
            "place"
        )


@dataclass
class _BacklogRun:
    """The state of a run in progress, including counts of its committed work."""

    table: ClaimsTable
    model: Model
    rulebook: Rulebook
    now: datetime | None
    before_commit: Callable[[int, DataFrame], None] | None
    remaining: int
    processed: int = 0
    batches_run: int = 0

    def __post_init__(self) -> None:
        attempts = self.table.attempts()
        last_run = (
            None if attempts is None else attempts.agg(F.max("run_no")).first()[0]
        )
        self._run_no = (last_run or 0) + 1
        self._batches = self.table.batches()

    def sweep(
        self, batches: Iterator[DataFrame], max_batches: int | None
    ) -> DataFrame | None:
        """Score and commit the batches; return the requests to retry, or None if the run is over."""
        first_commit = self._batches.next_number()
        remaining_before = self.remaining
        for batch in batches:
            self._commit(batch)
            if self.batches_run == max_batches:
                return None
        if self.remaining in (0, remaining_before):
            return None
        commits = range(first_commit, self._batches.next_number())
        attempts = self._batches.read(
            commits, f"{batch.schema.toDDL()}, parsed boolean"
        )
        return attempts.filter(~col("parsed")).drop("parsed")

    def _commit(self, requests: DataFrame) -> None:
        batch_no = self.batches_run + 1
        attempts = attempt_scoring(
            requests, self.model, self.rulebook, self.now
        ).selectExpr(
            "*", f"bigint({self._run_no}) AS run_no", f"bigint({batch_no}) AS batch_no"
        )
        with self._batches.transaction(attempts) as staged:
            # Avoid an Observation here: in Spark 4.1 it makes the session unserializable, along
            # with every regression model trained afterwards.
            scored_counts = staged.agg(
                count_if("parsed").alias("claims"),
                sum_or_zero(when(col("parsed"), col("table_rows"))).alias("rows"),
            ).first()
            if self.before_commit is not None:
                self.before_commit(batch_no, staged)
        self.batches_run = batch_no
        self.processed += scored_counts["rows"]
        self.remaining -= scored_counts["claims"]
        log.info(
            "batch %d scored %d claims, %d remain",
            batch_no,
            scored_counts["claims"],
            self.remaining,
        )


def process_backlog(
    table: ClaimsTable,
    model: Model,
    batch_size: int | None = 10,
    *,
    max_batches: int | None = None,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
    before_commit: Callable[[int, DataFrame], None] | None = None,
) -> RunSummary:
    """Score the backlog until it is empty, a full pass scores nothing, or a batch fails.

    Each pass sends one request per pending claim, in batches of ``batch_size``, or in a single
    batch if that is None. Claims whose reply fails to parse are retried in the next pass. Each
    batch is committed atomically, and a later run resumes from the stored state. ``before_commit``
    receives each batch's number and rows, and may raise to abort the commit.
    """
    if any(limit is not None and limit < 1 for limit in (batch_size, max_batches)):
        raise ValueError(
            "batch_size and max_batches must be at least 1, or None for no limit"
        )
    remaining = unscored(table.read()).count()
    if remaining == 0:
        return _append_run_summary(
            table, RunSummary("NO_WORK", message="no claim is waiting for a score")
        )

    run = _BacklogRun(table, model, rulebook, now, before_commit, remaining)
    # Select a single batch with a limit to avoid sorting and materializing the whole backlog.
    limit, batch_size = (batch_size, None) if max_batches == 1 else (None, batch_size)
    try:
        requests, pass_count = _build_requests(table, model, rulebook, limit), 0
        while (
            requests := run.sweep(_iter_batches(requests, batch_size), max_batches)
        ) is not None:
            pass_count += 1
            if pass_count == model.answers_per_request:
                requests, pass_count = _build_requests(table, model, rulebook, limit), 0
    except Exception as error:
        failed_batch = run.batches_run + 1
        log.error("batch %d failed and was not committed: %s", failed_batch, error)
        summary = RunSummary(
            "ERROR",
            run.processed,
            failed_batch - 1,
            run.remaining,
            failed_batch,
            str(error),
        )
        return _append_run_summary(table, summary)
    return _append_run_summary(
        table, RunSummary("SUCCESS", run.processed, run.batches_run, run.remaining)
    )


def process_batch(
    table: ClaimsTable, model: Model, batch_size: int = 10, **options
) -> RunSummary:
    """Score one batch and commit it atomically. Accepts the options of ``process_backlog``."""
    return process_backlog(table, model, batch_size, max_batches=1, **options)


def score_single_pass(
    claims: DataFrame,
    model: Model,
    attempts: CommittedTable,
    batch_size: int,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataFrame:
    """Score each input row without retries, committing each batch to ``attempts``.

    The claims table is not modified, so duplicate ids are allowed. After a failure, calling again
    resumes with the ids that have not been attempted. Returns all attempts.
    """
    if attempts.has(1):
        attempted_ids = attempts.read_all().select("claim_id").distinct()
        claims = join_on(claims, attempted_ids, ["claim_id"], "left_anti")
    requests = model.with_request(claims, rulebook).select(*REQUEST_COLUMNS)
    for batch in _iter_batches(requests, batch_size, ["claim_id"]):
        attempts.commit(attempt_scoring(batch, model, rulebook, now))
    return attempts.read_all()


def _append_run_summary(table: ClaimsTable, summary: RunSummary) -> RunSummary:
    """Append the summary to the side table ``runs``."""
    columns = (
        lit(value)
        .cast("string" if name in ("status", "message") else "bigint")
        .alias(name)
        for name, value in asdict(summary).items()
    )
    table.side_table("runs").commit(
        table.spark.range(1, numPartitions=1).select(*columns)
    )
    return summary


@dataclass(frozen=True)
class MergeReport:
    """The merged ``claims`` with their ``updated`` flag, and the rejected ids."""

    claims: DataFrame
    rows_updated: int
    rejected_ids: DataFrame


def merge_scores(results: DataFrame, table: ClaimsTable) -> MergeReport:
    """Merge scoring results into the table, atomically replacing its snapshot.

    An id with multiple results is ambiguous: it updates nothing and is listed in ``rejected_ids``.
    """
    grouped_results = materialize(results_by_id(results), "results")
    rejected_ids = table.side_table("rejected_ids").commit(
        grouped_results.filter(~is_unambiguous()).select("claim_id", "source_rows")
    )
    merged = table.replace(
        merge_results(table.read(), grouped_results.filter(is_unambiguous()))
    )
    rows_updated = merged.filter("updated").count()
    log.info("the merge updated %d rows", rows_updated)
    return MergeReport(merged, rows_updated, rejected_ids)
