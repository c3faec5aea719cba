"""Command-line interface for the scheduled jobs and predefined queries."""

from __future__ import annotations

import inspect
import json
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from kpiwatch.clock import MINUTE, UTC_ZONE, wall_clock
from kpiwatch.domain import SERVICES
from kpiwatch.operators.detector import DEFAULTS, DetectorSettings
from kpiwatch.operators.monitoring import LOOKBACK_DAYS
from kpiwatch.plans import report
from kpiwatch.plans.exports import ExportTables
from kpiwatch.plans.extract import extract_logs
from kpiwatch.plans.landing import CompletenessCheck
from kpiwatch.plans.monitor import run_monitor
from kpiwatch.plans.refresh import DEFAULT_REPORTS, DEFAULT_TOLERANCE, refresh_reports
from kpiwatch.queries.catalog import all_queries
from kpiwatch.runtime import build_session
from kpiwatch.sinks.delivery import Destination
from kpiwatch.sinks.revisions import Attempt
from kpiwatch.sources.database import Database
from kpiwatch.sources.logs import Logs
from kpiwatch.sources.readers import Source
from kpiwatch.sources.schemas import EXPORT_LINES, EXTRA_LOG_COLUMNS
from kpiwatch.streaming.courier import DEFAULT_DELAY, DEFAULT_RETRIES, OutboxDispatcher
from kpiwatch.streaming.monitor import DEFAULT_WAIT, MonitorStream


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(), args)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Deliver the daily report, or one section of it."""
    logs = _build_logs(args)
    dest = _build_destination(args)
    paired = not args.unpaired
    completeness_check = (
        None if args.require_landed is None else CompletenessCheck(args.require_landed)
    )
    options = {
        "zone": args.zone,
        "attempt": _build_attempt(args),
        "require": completeness_check,
    }
    if args.part == "feed":
        report.run_feed_report(
            spark, _get_as_of_time(args), logs.feed, dest, args.days, **options
        )
    elif args.part == "messages":
        report.run_message_report(
            spark, _get_as_of_time(args), logs.messages, dest, args.days, **options
        )
    elif args.part == "shares":
        report.run_share_report(
            spark, _get_as_of_time(args), logs, dest, args.days, paired, **options
        )
    else:
        report.run_daily_report(
            spark, _get_as_of_time(args), logs, dest, args.days, paired, **options
        )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Reissue recent reports whose metrics changed because of late-arriving data."""
    job_args = (
        _get_as_of_time(args),
        _build_logs(args),
        _build_destination(args),
        args.reports,
        args.tolerance,
    )
    for run in refresh_reports(spark, *job_args, zone=args.zone):
        outcome = "reissued as" if run.reissued else "stays at"
        print(
            f"{run.run_id} drifted by {run.drift:.2%}: {outcome} revision {run.revision}"
        )


def _run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Check the nine metrics once, and deliver alerts."""
    options = _build_detector_kwargs(args) | {
        "equal_age": args.equal_age,
        "attempt": _build_attempt(args),
    }
    if args.max_lag is not None:
        options["max_lag"] = args.max_lag * MINUTE
    result_df = run_monitor(
        spark,
        _get_as_of_time(args),
        _build_logs(args),
        _build_destination(args),
        **options,
    )
    result_df.select("metric", "ts", "value", "expected", "score").show(truncate=False)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream both logs and check the nine metrics every 15 minutes."""
    wait_options = {"wait": args.wait * MINUTE, "file_lag": args.file_lag * MINUTE}
    options = _build_detector_kwargs(args) | wait_options | {"last_check": args.through}
    job = MonitorStream(
        spark,
        _build_logs(args),
        args.state,
        _build_destination(args),
        args.since,
        **options,
    )
    job.follow(*_build_schedule(args))


def _run_send(spark: SparkSession, args: Namespace) -> None:
    """Dispatch outbox messages and charts to a sender, and record their delivery status."""
    source = Destination(args.outputs, args.channel)
    sender = pkgutil.resolve_name(args.sender)
    dispatcher = OutboxDispatcher(
        spark, source, args.state, sender, args.retries, args.delay * MINUTE
    )
    if args.requeue_failed:
        dispatcher.requeue_failed()
    dispatcher.follow(*_build_schedule(args))
    dispatcher.read().where("is_current").groupBy("status").count().show()


def _run_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract recent days of both logs from a database."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(
        args.url, properties, args.feed, args.messages, args.connections
    )
    days = LOOKBACK_DAYS if args.days is None else dict.fromkeys(SERVICES, args.days)
    extract_logs(spark, _get_as_of_time(args), database, args.to, days, args.extra)


def _run_load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load raw export lines into typed log tables, and quarantine invalid lines."""
    tables = ExportTables(spark, args.to)
    tables.load(Source(args.lines).read(spark, EXPORT_LINES))
    tables.read().groupBy("status").count().show()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    query = all_queries()[args.name]
    accepts_as_of = "clock" in inspect.signature(query).parameters
    if args.as_of and not accepts_as_of:
        raise SystemExit(f"{args.name} covers the whole history and takes no --as-of")
    result_df = (
        query(spark, args.data, _get_as_of_time(args))
        if accepts_as_of
        else query(spark, args.data)
    )
    if args.to:
        result_df.write.parquet(args.to)
    else:
        result_df.show(truncate=False)


def _get_as_of_time(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def _build_attempt(args: Namespace) -> Attempt:
    return Attempt(args.attempt, args.rerun)


def _build_schedule(args: Namespace) -> tuple[Iterable[datetime], timedelta]:
    return (
        ([datetime.now(UTC)], timedelta(0))
        if args.once
        else (wall_clock(), args.every * MINUTE)
    )


def _build_logs(args: Namespace) -> Logs:
    locations = (args.feed, args.messages)
    return Logs(
        *[Source(loc, args.format, day_column=args.day_column) for loc in locations]
    )


def _build_destination(args: Namespace) -> Destination:
    return Destination(args.to, args.channel)


def _build_detector_kwargs(args: Namespace) -> dict[str, object]:
    settings = DetectorSettings(
        **{f.name: getattr(args, f.name) for f in fields(DetectorSettings)}
    )
    rules = json.loads(args.rules.read_text()) if args.rules else {}
    overrides = {
        metric: replace(settings, **changes) for metric, changes in rules.items()
    }
    return dict(
        settings=settings, overrides=overrides, fill_gaps=args.fill_gaps, zone=args.zone
    )


def _build_clock_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the moment that the run stands for instead of now; ISO form, by default in UTC",
    )
    return parser


def _build_delivery_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--feed", required=True, help="folder or table of the feed log")
    add("--messages", required=True, help="folder or table of the message log")
    add("--format", default=Source.format, help="parquet, orc, csv, json or table")
    add("--day-column", help="date column by which the logs are partitioned")
    add("--to", required=True, help="folder of the outbox and the chart table")
    add("--channel", default=Destination.channel, help="who should get the texts")
    add(
        "--zone",
        default=UTC_ZONE,
        help="whose days and times of day count, such as Europe/Oslo",
    )
    return parser


def _build_attempt_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--rerun",
        metavar="NAME",
        help="deliver a new revision; its retries pass the same name",
    )
    add(
        "--attempt",
        type=int,
        default=Attempt.number,
        help="the scheduler's count of starts",
    )
    return parser


def _build_schedule_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--state",
        required=True,
        help="folder for the job's progress and its own tables",
    )
    add("--once", action="store_true", help="do what is due now, then stop")
    add("--every", type=float, default=1, help="minutes between looks at the input")
    return parser


def _build_detector_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--period", type=int, default=DEFAULTS.period, help="points in the trend window"
    )
    add("--min-periods", type=int, help="values that the window needs; all by default")
    add("--periods", type=int, default=DEFAULTS.periods, help="windows shown in charts")
    add(
        "--sigma-k",
        type=float,
        default=DEFAULTS.sigma_k,
        help="width of the sigma band",
    )
    add(
        "--iqr-k",
        type=float,
        default=DEFAULTS.iqr_k,
        help="width of the quartile fences",
    )
    add(
        "--rules",
        type=Path,
        help='JSON file of settings by metric: {"ctr": {"min_periods": 48}}',
    )
    add("--fill-gaps", action="store_true", help="count empty quarter hours as zero")
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kpiwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    clock = _build_clock_options()
    delivery = _build_delivery_options()
    detector = _build_detector_options()
    attempt = _build_attempt_options()
    schedule = _build_schedule_options()

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add = add_command("report", _run_report, clock, delivery, attempt)
    add("--part", choices=["feed", "messages", "shares"], help="deliver only this part")
    add("--days", type=int, default=report.REPORT_DAYS, help="complete days to cover")
    add(
        "--unpaired",
        action="store_true",
        help="count each segment once in the share charts",
    )
    add(
        "--require-landed",
        nargs="?",
        type=float,
        const=CompletenessCheck.min_share,
        metavar="SHARE",
        help="fail unless every day has rows, and this share of the median day's audience",
    )

    add = add_command("refresh", _run_refresh, clock, delivery)
    add(
        "--reports",
        type=int,
        default=DEFAULT_REPORTS,
        help="mornings to compare, with today's",
    )
    add(
        "--tolerance",
        type=float,
        default=DEFAULT_TOLERANCE,
        help="share that a figure may move",
    )

    add = add_command("monitor", _run_monitor, clock, delivery, attempt, detector)
    add(
        "--max-lag",
        type=float,
        help="fail if a log ends over so many minutes before the bucket",
    )
    add(
        "--equal-age",
        action="store_true",
        help="ignore rows too late for the newest bucket",
    )

    add = add_command("follow", _follow, delivery, schedule, detector)
    add(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="moment of the first check",
    )
    add("--through", type=datetime.fromisoformat, help="moment of the last check")
    add(
        "--wait",
        type=float,
        default=DEFAULT_WAIT / MINUTE,
        help="minutes allowed a silent log",
    )
    add(
        "--file-lag",
        type=float,
        default=0,
        help="minutes from a row's arrival to its file's",
    )

    add = add_command("send", _run_send, schedule)
    add(
        "--outputs",
        required=True,
        help="folder to which the report and the monitor deliver",
    )
    add("--channel", default=Destination.channel, help="whose texts and charts to send")
    add(
        "--sender",
        required=True,
        metavar="MODULE:FUNCTION",
        help="takes an item; true if sent",
    )
    add(
        "--retries",
        type=int,
        default=DEFAULT_RETRIES,
        help="further tries of a refused part",
    )
    add(
        "--delay",
        type=float,
        default=DEFAULT_DELAY / MINUTE,
        help="minutes between tries",
    )
    add(
        "--requeue-failed",
        action="store_true",
        help="first give failed parts their tries anew",
    )

    add = add_command("extract", _run_extract, clock)
    add("--url", required=True, help="JDBC address")
    add(
        "--properties",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    add("--feed", default=Database.feed_table, help="table of the feed log")
    add("--messages", default=Database.message_table, help="table of the message log")
    add(
        "--connections",
        type=int,
        default=Database.connections,
        help="slices read side by side",
    )
    add(
        "--days",
        type=int,
        help="days to read before today; the monitor's lookback by default",
    )
    add(
        "--extra",
        nargs="+",
        default=[],
        choices=list(EXTRA_LOG_COLUMNS),
        help="further columns",
    )
    add("--to", required=True, help="folder for the landed logs")

    add = add_command("load-exports", _run_load_exports)
    add("--lines", required=True, help="Parquet table of dump lines")
    add("--to", required=True, help="folder for the typed logs and the quarantine")

    add = add_command("query", _run_query, clock)
    add(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add("--data", required=True, help="folder that holds <table>.parquet")
    add(
        "--to",
        help="new folder for the whole result; without it the first rows are shown",
    )
    return parser
