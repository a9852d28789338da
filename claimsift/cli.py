"""Command-line interface: ``python -m claimsift``, or ``claimsift/__main__.py`` via spark-submit."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from claimsift.operators.audit import EXPLANATION_COLUMNS, with_explanation
from claimsift.operators.dashboards import backlog_count, publish_views
from claimsift.operators.decisions import create_submission
from claimsift.operators.models import LIVE_BATCH_SIZE, LiveModel, LoggedModel, Model
from claimsift.operators.queue import claim_detail, find_claim
from claimsift.operators.scoring import score_by_replies, unscored
from claimsift.plans import backlog, cycle, intake, review, triage
from claimsift.plans.claims_table import ClaimsTable
from claimsift.queries import catalog
from claimsift.rulebook import DECISIONS, DEFAULT_RULEBOOK, Rulebook
from claimsift.session import build_session
from claimsift.sources.backends import ChatEndpoint
from claimsift.sources.landing import has_records, read_records, skipped_files
from claimsift.sources.tables import read_table


def _open_table(args: Namespace) -> ClaimsTable:
    return ClaimsTable(build_session(), args.data_dir)


def _read_input(table: ClaimsTable, name: str) -> DataFrame:
    return read_table(table.spark, table.path, name)


def _require_files(args: Namespace) -> None:
    """Exit if there are no claim files, so a mistyped or empty directory cannot wipe the table."""
    if not has_records(build_session(), args.landing_dir):
        raise SystemExit(f"there are no claim files in {args.landing_dir}")


def _print_metrics(**metrics: object) -> None:
    print(json.dumps(metrics))


def _rejection_metrics(table: ClaimsTable, args: Namespace) -> dict[str, object]:
    """Return the rejected record count and any skipped files."""
    metrics = {"rejected": table.side_table("quarantine").latest().count()}
    skipped = skipped_files(table.spark, args.landing_dir)
    return metrics | {"skipped_files": skipped} if skipped else metrics


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _load(args: Namespace) -> None:
    """Create or replace the claims table from a folder of CSV files."""
    _require_files(args)
    table = _open_table(args)
    loaded = intake.load_claims(args.landing_dir, table)
    _print_metrics(loaded=loaded.count(), **_rejection_metrics(table, args))


def _upsert(args: Namespace) -> None:
    """Upsert new and corrected claims from a folder of CSV files."""
    table = _open_table(args)
    claims = intake.upsert_uploads(read_records(table.spark, args.landing_dir), table)
    outcome_counts = dict(claims.groupBy("outcome").count().collect())
    _print_metrics(**outcome_counts, **_rejection_metrics(table, args))


def _triage(args: Namespace) -> None:
    """Load CSV files, score them without a model and draw the review sample."""
    _require_files(args)
    cues = _read_input(_open_table(args), "narrative_cues")
    run = triage.triage_files(args.landing_dir, cues, args.data_dir, args.rulebook)
    run.summary().orderBy("avg_fraud_score", ascending=False).show(truncate=False)


def _score_offline(args: Namespace) -> None:
    """Score the backlog with cue phrases and templates instead of a model."""
    table = _open_table(args)
    cues = _read_input(table, "narrative_cues")
    claims = table.replace(
        triage.with_backlog_scored(table.read(), cues, args.rulebook)
    )
    remaining = backlog_count(claims).first().unscored_count
    _print_metrics(
        total_processed=claims.filter("updated").count(), remaining=remaining
    )


def _score_replies(args: Namespace) -> None:
    """Score the backlog in one pass, using each claim's first parseable reply in the log."""
    table = _open_table(args)
    replies = _read_input(table, "model_replies")
    results = score_by_replies(unscored(table.read()), replies, args.rulebook)
    report = backlog.merge_scores(results, table)
    _print_metrics(
        total_processed=report.rows_updated, ambiguous_ids=report.rejected_ids.count()
    )


def _build_model(args: Namespace, table: ClaimsTable) -> Model:
    if bool(args.endpoint) != bool(args.model):
        raise SystemExit("--endpoint and --model go together")
    if not args.endpoint:
        return LoggedModel(_read_input(table, "model_replies"))
    options = {
        name: getattr(args, name) for name in ("temperature", "max_tokens", "json_mode")
    }
    backend = ChatEndpoint(args.endpoint, args.key_variable, **options)
    return LiveModel(backend, args.model, args.calls_in_flight)


def _resolve_batch_size(args: Namespace) -> int | None:
    return args.batch_size or (LIVE_BATCH_SIZE if args.endpoint else None)


def _run_pipeline(args: Namespace) -> None:
    """Ingest CSV files, score the backlog, record the decisions and draw the review sample."""
    table = _open_table(args)
    model = _build_model(args, table)
    records = read_records(table.spark, args.landing_dir)
    submissions = _read_input(table, "adjuster_decisions")
    claims = cycle.run_cycle(
        table,
        records,
        model,
        submissions,
        batch_size=_resolve_batch_size(args),
        rulebook=args.rulebook,
    )
    count_exprs = (
        f"count_if({flag}) AS {flag}"
        for flag in ("scored_now", "decided_now", "in_review")
    )
    _print_metrics(
        **claims.selectExpr("count(*) AS claims", *count_exprs).first().asDict()
    )


def _score(args: Namespace) -> None:
    """Score the backlog using a model endpoint or by replaying the log, committing each batch."""
    table = _open_table(args)
    model = _build_model(args, table)
    summary = backlog.process_backlog(
        table,
        model,
        _resolve_batch_size(args),
        max_batches=args.max_batches,
        rulebook=args.rulebook,
    )
    _print_metrics(**asdict(summary))
    if summary.status == "ERROR":
        raise SystemExit(1)


def _compact(args: Namespace) -> None:
    """Compact the committed scores and decisions into a new snapshot for faster reads."""
    table = _open_table(args)
    _print_metrics(claims=table.replace(table.read()).count())


def _apply_decisions(args: Namespace) -> None:
    """Apply adjuster decisions to the claims and write the decision history."""
    table = _open_table(args)
    submissions = _read_input(table, "adjuster_decisions")
    updated_count = review.store_decisions(submissions, table).filter("updated").count()
    review.write_decision_history(submissions, table)
    _print_metrics(
        updated=updated_count,
        refused=table.side_table("refused_decisions").latest().count(),
    )


def _record_decision(args: Namespace) -> None:
    """Record an adjuster's decision on a single claim without rewriting the table."""
    table = _open_table(args)
    submission = create_submission(
        table.spark,
        args.claim_id,
        args.adjuster,
        args.decision,
        args.remarks,
        args.override_reason,
    )
    recorded = review.commit_decisions(submission, table)
    if reject_reason := recorded.first().reject_reason:
        raise SystemExit(f"the decision was refused: {reject_reason}")
    _print_metrics(updated=recorded.count())


def _publish(args: Namespace) -> None:
    """Create catalog views that track the table. They persist only with a shared catalog."""
    _print_metrics(
        views=[
            f"{args.database}.{name}"
            for name in _open_table(args).publish(args.database)
        ]
    )


def _sample(args: Namespace) -> None:
    """Create or replace the review sample."""
    _print_metrics(sampled=review.write_review_sample(_open_table(args)).count())


def _show(args: Namespace) -> None:
    """Show the adjuster's view of a claim and the rules behind its score."""
    explained = with_explanation(find_claim(_open_table(args).read(), args.claim_id))
    rows = claim_detail(explained, *EXPLANATION_COLUMNS).take(args.rows + 1)
    if not rows:
        raise SystemExit(f"there is no claim {args.claim_id!r}")
    for row in rows[: args.rows]:
        for name, value in row.asDict().items():
            if name not in EXPLANATION_COLUMNS:
                print(f"{name:25}{'' if value is None else value}")
        print(
            row.path_text
            or f"{row.fired_count} rules fired, weighing {row.fired_weight:.2f}:"
        )
        for name, weight, fired in row.rules:
            print(
                f"  [{'x' if fired else ' '}] {name} ({'N/A' if weight is None else weight})"
            )
        print()
    if len(rows) > args.rows:
        print("More rows have this id; see --rows.")


def _sql(args: Namespace) -> None:
    """Run SQL over claims, claims_dashboard, high_value_pending and fraud_risk."""
    claims = _open_table(args).read()
    claims.createOrReplaceTempView("claims")
    publish_views(claims)
    _write_or_show(claims.sparkSession.sql(args.statement), args)


def _runnable_queries() -> dict[str, Callable[..., DataFrame]]:
    def needs_only_data(query: Callable[..., DataFrame]) -> bool:
        _spark, _data_dir, *extra_params = inspect.signature(query).parameters.values()
        return all(param.default is not param.empty for param in extra_params)

    return {name: query for name, query in catalog().items() if needs_only_data(query)}


def _run_query(args: Namespace) -> None:
    """Run a predefined query."""
    query = _runnable_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"there is no query {args.name!r}; 'claimsift queries' lists them"
        )
    parameters = inspect.signature(query).parameters
    if args.out_dir and "out_dir" not in parameters:
        raise SystemExit(f"{args.name} writes no tables, so it takes no --out-dir")
    cli_options = {"out_dir": args.out_dir, "now": args.now, "as_of": args.now.date()}
    options = {name: value for name, value in cli_options.items() if name in parameters}
    _write_or_show(query(build_session(), args.data_dir, **options), args)


def _list_queries(_args: Namespace) -> None:
    """List the predefined queries."""
    for name, query in _runnable_queries().items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a whole number above 0")
    return int(text)


def _load_rulebook(path: str) -> Rulebook:
    try:
        return Rulebook.from_json(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


_OPERANDS = {
    "data_dir": "the folder of the claims table and the tables around it",
    "landing_dir": "the folder of CSV files",
    "claim_id": "the id of the claim",
    "statement": "a Spark SQL statement",
    "name": "the name of the query",
    "database": "the database of the catalog to hold the views",
}


def _add_model_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--endpoint",
        help="URL of a chat completions endpoint (default: replay the log)",
    )
    add("--model", help="the model to ask for at the endpoint")
    add("--key-variable", help="environment variable that holds the access key")
    add("--temperature", type=float, help="the model's sampling temperature")
    add("--max-tokens", type=_positive_int, help="the longest answer to allow")
    add("--json-mode", action="store_true", help="ask the server for nothing but JSON")
    add(
        "--calls-in-flight", type=_positive_int, default=8, help="per task (default: 8)"
    )
    add(
        "--batch-size",
        type=_positive_int,
        help=f"claims per batch (default: {LIVE_BATCH_SIZE} with an endpoint, else all)",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "claimsift", description="Triage auto insurance claims on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *operands: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for operand in operands:
            subparser.add_argument(operand, help=_OPERANDS[operand])
        return subparser

    triage_parser = add_command("triage", _triage, "data_dir", "landing_dir")
    add_command("load", _load, "data_dir", "landing_dir")
    add_command("upsert", _upsert, "data_dir", "landing_dir")
    offline_parser = add_command("score-offline", _score_offline, "data_dir")
    replies_parser = add_command("score-replies", _score_replies, "data_dir")
    score_parser = add_command("score", _score, "data_dir")
    cycle_parser = add_command("cycle", _run_pipeline, "data_dir", "landing_dir")
    for command_parser in (score_parser, cycle_parser):
        _add_model_options(command_parser)
    score_parser.add_argument(
        "--max-batches", type=_positive_int, help="stop after so many batches"
    )
    for rulebook_parser in (
        triage_parser,
        offline_parser,
        replies_parser,
        score_parser,
        cycle_parser,
    ):
        rulebook_parser.add_argument(
            "--rulebook",
            type=_load_rulebook,
            default=DEFAULT_RULEBOOK,
            help="JSON file of weights and limits",
        )
    add_command("compact", _compact, "data_dir")
    add_command("decide", _apply_decisions, "data_dir")
    record_parser = add_command("record", _record_decision, "data_dir", "claim_id")
    record_parser.add_argument("decision", choices=DECISIONS)
    record_parser.add_argument("--adjuster", required=True, help="who decides")
    record_parser.add_argument("--remarks", required=True, help="why")
    record_parser.add_argument(
        "--override-reason", help="why this departs from the recommended action"
    )
    add_command("sample", _sample, "data_dir")
    add_command("publish", _publish, "data_dir", "database")
    show_parser = add_command("show", _show, "data_dir", "claim_id")
    sql_parser = add_command("sql", _sql, "data_dir", "statement")
    query_parser = add_command("query", _run_query, "data_dir", "name")
    query_parser.add_argument(
        "--out-dir", help="where the query keeps its tables, models and checkpoints"
    )
    query_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None),
        help="the date and time to take as now (default: the clock, in UTC)",
    )
    for read_parser in (sql_parser, query_parser):
        read_parser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    for read_parser in (show_parser, sql_parser, query_parser):
        read_parser.add_argument(
            "--rows", type=_positive_int, default=20, help="rows to show (default: 20)"
        )
    add_command("queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsift").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except AnalysisException as error:
        raise SystemExit(error.getMessage()) from error
    except cycle.StageFailedError as error:
        raise SystemExit(str(error)) from error
