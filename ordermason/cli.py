"""Run a job from the command line. Exits with status 3 if a blocking check fails."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from ordermason.plans import (
    branch_files,
    contractors,
    facts,
    features,
    ingest,
    models,
    monitoring,
    published,
    quality,
    scoring,
    withdrawal,
)
from ordermason.plans.cycle import WarehouseCycle
from ordermason.plans.daily import DailyRefresh
from ordermason.plans.quality import QualityResult
from ordermason.queries.index import QUERIES
from ordermason.schemas import FEEDS
from ordermason.session import get_spark_session
from ordermason.sources.csv_files import export_result
from ordermason.sources.drifting_csv import read_lines
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import ENVIRONMENTS, Warehouse
from ordermason.streaming.alarms import JobFailureAlarm, JobRunawayAlarm
from ordermason.streaming.churn_alerts import ChurnRiskAlerts
from ordermason.streaming.drop_quality import DropQuality
from ordermason.streaming.order_events import LiveChurnScores, LiveFeatures, LiveRevenue
from ordermason.streaming.reconciliation import OrderReconciliation

_DATED_STREAMS = (LiveFeatures, LiveChurnScores, ChurnRiskAlerts)
_UNDATED_STREAMS = (
    LiveRevenue,
    OrderReconciliation,
    DropQuality,
    JobFailureAlarm,
    JobRunawayAlarm,
)
_STREAMS = {job.name: job for job in (*_DATED_STREAMS, *_UNDATED_STREAMS)}

# Python exits with 1 on an error and 2 on invalid arguments. Failed checks get their own exit code
# because, unlike errors, they are not worth retrying.
EXIT_CHECKS_FAILED = 3

_MAX_DISPLAY_ROWS = 50


def _parse_date(text: str) -> date:
    return (
        datetime.now(timezone.utc).date()
        if text == "today"
        else date.fromisoformat(text)
    )


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )


_OPTIONS = {
    "--as-of": {
        "type": _parse_date,
        "default": "today",
        "help": "the day to report on (default: today)",
    },
    "--now": {
        "type": _parse_utc_timestamp,
        "default": "now",
        "help": "the time of the check, in UTC",
    },
    "--loaded-before": {
        "type": _parse_utc_timestamp,
        "help": "leave later loads for the next run",
    },
    "--run-id": {"help": "a new name under which to redo a finished day"},
    "--changed-before": {
        "type": _parse_utc_timestamp,
        "help": "leave later order events for the next run",
    },
    "--from-inputs": {
        "action": "store_true",
        "help": "read the raw tables, not the marts",
    },
    "--every": {
        "help": "keep running, and look for new files this often, e.g. '1 minute'"
    },
    "--export": {
        "action": "store_true",
        "help": "store the result as CSV under results/",
    },
    "csv_folder": {"help": "a folder of files named <feed>/<drop>/<file>.csv"},
    "statement": {"help": "for example 'SELECT count(*) FROM dev_marts.fct_orders'"},
    "feed": {"choices": FEEDS},
    "drop_date": {"type": _parse_date, "help": "the day on which the drop was loaded"},
    "dates": {"type": _parse_date, "nargs": "+"},
    "live_table": {"choices": sorted(_STREAMS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}


@dataclass(frozen=True)
class Command:
    """A subcommand's handler and options. The handler may return a report to display."""

    run: Callable[[Warehouse, Inputs, Namespace], DataFrame | QualityResult | None]
    options: Sequence[str]


COMMANDS: dict[str, Command] = {}


def _register_command(name: str, *options: str) -> Callable:
    def decorator(handler: Callable) -> Callable:
        COMMANDS[name] = Command(handler, options)
        return handler

    return decorator


@_register_command("daily", "--as-of", "--run-id")
def _run_daily(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> QualityResult:
    """Run the daily pipeline (ingest, marts, tests, features), resuming an interrupted run."""
    return DailyRefresh(warehouse, args.as_of, args.run_id).run()


@_register_command("ingest")
def _ingest(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Clean new CSV files from drops/<feed> and load them into the staging zone."""
    print(*ingest.ingest_feeds(warehouse), sep="\n")


@_register_command(
    "update", "--as-of", "--run-id", "--loaded-before", "--changed-before"
)
def _update(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> QualityResult:
    """Run the daily update from the input tables; publish only if no data test reports an error."""
    cutoffs = args.loaded_before, args.changed_before
    return WarehouseCycle(warehouse, inputs, args.as_of, args.run_id, *cutoffs).run()


@_register_command("withdraw", "drop_date")
def _withdraw(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Roll back an ingested file drop of orders and order lines, and list the affected orders."""
    return withdrawal.roll_back_drop(warehouse, args.drop_date)


@_register_command("crawl", "csv_folder")
def _crawl(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Crawl new branch file drops and update each feed's merged schema."""
    return branch_files.crawl_folder(warehouse, args.csv_folder)


@_register_command("load-raw", "csv_folder")
def _load_raw(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Overwrite the raw tables from a directory of CSV files, inferring column types."""
    return branch_files.load_raw_tables(
        warehouse, read_lines(warehouse.spark, args.csv_folder)
    )


@_register_command("combine-branches", "csv_folder", "feed")
def _combine_branches(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Combine a feed's branch files into one table of string columns, allowing schema drift."""
    lines_df = read_lines(warehouse.spark, args.csv_folder, [args.feed])
    branch_files.combine_files(warehouse, lines_df, args.feed)


@_register_command("ingest-branches", "csv_folder")
def _ingest_branches(
    warehouse: Warehouse, inputs: Inputs, args: Namespace
) -> DataFrame:
    """Clean and stage new branch files, allowing schema drift."""
    lines_df = read_lines(warehouse.spark, args.csv_folder)
    return branch_files.ingest_drifting_feeds(warehouse, lines_df)


@_register_command("rejects")
def _store_rejects(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Write the raw rows rejected during staging, with their rejection reasons."""
    return models.store_rejects(warehouse, inputs).groupBy("feed", "reason").count()


@_register_command("build-marts", "--as-of")
def _build_marts(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Publish the staging views and marts from the raw tables without running data tests."""
    models.ensure_raw_tables(warehouse, inputs)
    models.build_marts(warehouse, args.as_of)
    return models.control_totals(warehouse)


@_register_command("refresh-fact", "--loaded-before")
def _refresh_fact(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Incrementally refresh the fact table, rebuilding only orders affected by new loads."""
    facts.refresh_fact(warehouse, inputs, args.loaded_before)


@_register_command("merge-order-changes")
def _merge_order_changes(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Merge the latest change event for each order into the fact table."""
    facts.merge_order_changes(warehouse, inputs, inputs.table("order_changes"))


@_register_command("merge-contractor-updates")
def _merge_contractor_updates(
    warehouse: Warehouse, inputs: Inputs, args: Namespace
) -> None:
    """Merge account updates into the contractor table and rebuild the plan history."""
    contractors.merge_contractor_updates(
        warehouse, inputs, inputs.table("contractor_updates")
    )
    contractors.store_plan_history(warehouse, inputs)


@_register_command("quality-gate", "--now")
def _run_quality_gate(
    warehouse: Warehouse, inputs: Inputs, args: Namespace
) -> QualityResult:
    """Build the marts, run all data tests, and publish only if none reports an error."""
    return quality.quality_gate(warehouse, inputs, args.now)


@_register_command("quarantine", "--now")
def _quarantine(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Publish valid fact rows and quarantine those that fail a blocking check."""
    return (
        quality.quarantine_fact(warehouse, inputs, args.now)
        .groupBy("failed_checks")
        .count()
    )


@_register_command("publish-sound", "--now")
def _publish_valid(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Merge order events, quarantine invalid rows, and publish all marts from the valid rows."""
    return (
        quality.publish_valid_marts(warehouse, inputs, args.now)
        .groupBy("failed_checks")
        .count()
    )


@_register_command("freshness", "--now")
def _check_freshness(
    warehouse: Warehouse, inputs: Inputs, args: Namespace
) -> QualityResult:
    """Check the freshness of each feed's latest load."""
    return quality.check_freshness(inputs, args.now)


@_register_command("features", "--as-of")
def _features(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Write a churn feature snapshot, add it to the offline store and refresh the serving table."""
    features.add_snapshot(warehouse, inputs, args.as_of)


@_register_command("import-features")
def _import_features(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Import a legacy system's feature history into the offline store."""
    features.FeatureStore(warehouse).import_history(inputs.table("feature_history"))


@_register_command("backfill", "dates")
def _backfill(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Backfill churn features for past snapshot dates."""
    features.backfill_features(warehouse, inputs, args.dates)


@_register_command("training-set", "--as-of")
def _build_training_set(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Write the requested training examples with their features from the offline store."""
    features.store_training_set(warehouse, inputs, args.as_of)


@_register_command("train", "--as-of")
def _train(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> None:
    """Train a churn model, evaluate it on the following quarter and save it."""
    train_date, test_date = scoring.matured_snapshot_dates(args.as_of, 2)
    scoring.train_and_test_model(warehouse, inputs, train_date, test_date, args.as_of)


@_register_command("tune", "--as-of")
def _tune(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Compare churn models over the last four quarters and save the best."""
    snapshot_dates = scoring.matured_snapshot_dates(args.as_of, 4)
    return scoring.tune_model(warehouse, inputs, snapshot_dates, args.as_of)


@_register_command("score", "--as-of")
def _score(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Score all contractors with the saved model and rank them by spend at risk."""
    return scoring.score_contractors(warehouse, inputs, args.as_of).orderBy("risk_rank")


@_register_command("notify", "--now")
def _notify(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Queue new alarm notifications in the outbox."""
    return monitoring.queue_notifications(warehouse, inputs, args.now)


@_register_command("stream", "live_table", "--as-of", "--every")
def _stream(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame | None:
    """Run a live table's streaming job, either until it catches up or continuously."""
    job_cls = _STREAMS[args.live_table]
    job = (
        job_cls(warehouse, inputs, args.as_of)
        if job_cls in _DATED_STREAMS
        else job_cls(warehouse, inputs)
    )
    return job.start(args.every).awaitTermination() if args.every else job.catch_up()


@_register_command("query", "query", "--as-of", "--export", "--from-inputs")
def _run_query(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Run a predefined query. Business reports read the published marts by default."""
    if args.query in published.REPORTS and not args.from_inputs:
        result_df = published.report(warehouse, args.query, args.as_of)
    else:
        query = QUERIES[args.query]
        query_kwargs = (
            {"as_of": args.as_of}
            if "as_of" in inspect.signature(query).parameters
            else {}
        )
        result_df = query(warehouse.spark, inputs.folder, **query_kwargs)
    return (
        export_result(result_df, warehouse.folder("results", args.query))
        if args.export
        else result_df
    )


@_register_command("sql", "statement", "--as-of", "--export")
def _sql(warehouse: Warehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement against the raw tables, staging views and all stored tables."""
    warehouse.publish_stored_tables()
    models.ensure_raw_tables(warehouse, inputs)
    models.publish_staging_views(warehouse, args.as_of)
    result_df = warehouse.spark.sql(args.statement)
    return (
        export_result(result_df, warehouse.folder("results", "sql"))
        if args.export
        else result_df
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermason", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="the folder that holds dev/ and prod/"
    )
    parser.add_argument("--env", type=str.lower, choices=ENVIRONMENTS, default="dev")
    parser.add_argument(
        "--inputs", help="the input tables (default: <root>/<env>/inputs)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in command.options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv``, display its report if any, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermason").setLevel(logging.INFO)
    spark = get_spark_session()
    warehouse = Warehouse.for_environment(spark, args.root, args.env)
    inputs = Inputs(spark, args.inputs or warehouse.folder("inputs"))

    report = COMMANDS[args.command].run(warehouse, inputs, args)
    passed = True
    if isinstance(report, QualityResult):
        report, passed = report.report, report.passed
    if report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0 if passed else EXIT_CHECKS_FAILED
