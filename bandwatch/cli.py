"""Command-line interface with one subcommand per schedulable pipeline step."""

import argparse
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bandwatch import catalog
from bandwatch.operators.alerts import DEFAULT_RECIPIENT, DEFAULT_SENDER
from bandwatch.operators.ranking import PAGE_SIZE
from bandwatch.plans.alerting.history import check_history
from bandwatch.plans.alerting.rule_edits import recheck_edits
from bandwatch.plans.ingest.fetch import fetch_listing, build_page_requests
from bandwatch.plans.loading.backfill import Backfill
from bandwatch.plans.loading.daily_run import DailyRun, run_daily
from bandwatch.plans.loading.strict_run import RunFailedError, StrictRunConfig
from bandwatch.plans.mail.delivery import deliver, delivery_log
from bandwatch.session import build_session
from bandwatch.sinks import stores
from bandwatch.sinks.mail import SmtpSender
from bandwatch.sinks.warehouse import DEFAULT_TABLE, Warehouse
from bandwatch.sources.landing import LAYOUTS
from bandwatch.sources.threshold_files import read_bands
from bandwatch.sources.transports import (
    RETRY_DELAY,
    ListingOptions,
    Transport,
    http_getter,
    live_transport,
)
from bandwatch.streaming.listings import run_incrementally
from bandwatch.workspace import scratch_scope


def _build_live_requests(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Transport]:
    requests_df = build_page_requests(
        spark, args.run_date, fetch_id=int(time.time()), pages=args.pages
    )
    return requests_df, live_transport(
        http_getter(args.url), args.connections, timedelta(seconds=args.retry_delay)
    )


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse | None:
    if not args.table.startswith("jdbc:"):
        return None
    credentials = (
        {"user": args.db_user, "password": os.environ["DB_PASSWORD"]}
        if args.db_user
        else {}
    )
    return Warehouse(spark, args.table, args.db_table, credentials)


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch pages of the market listing into the landing folder; fail if a page is still missing after a retry."""
    results_df = fetch_listing(
        *_build_live_requests(spark, args),
        args.landing,
        ListingOptions(per_page=args.per_page),
    )
    if failed_page := results_df.filter("error_text IS NOT NULL").head():
        raise SystemExit(f"page {failed_page.page_no}: {failed_page.error_text}")


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the top assets for each day in the landing folder and queue alerts for the stored breaches."""
    options = {field.name: getattr(args, field.name) for field in fields(DailyRun)}
    options["table"] = _build_warehouse(spark, args) or args.table
    if args.checkpoint:
        run_incrementally(spark, DailyRun(**options), args.checkpoint)
    else:
        run_daily(spark, DailyRun(**options)).groupBy("condition").count().show()


def _run_strict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run fetch, load and check in sequence, record the outcome in the ledger, and stop at the first failed step."""
    config = StrictRunConfig(
        **{field.name: getattr(args, field.name) for field in fields(StrictRunConfig)}
    )
    try:
        config.run(
            *_build_live_requests(spark, args), ListingOptions(per_page=args.per_page)
        ).show(truncate=False)
    except RunFailedError as error:
        raise SystemExit(str(error)) from error


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored history against the rules and queue alerts for breaches, without loading new data."""
    table = _build_warehouse(spark, args) or stores.snapshots(spark, args.table)
    option_names = (
        "first_day",
        "last_day",
        "to_email",
        "from_email",
        "strict",
        "unruled_report",
    )
    options = {name: getattr(args, name) for name in option_names}
    result = check_history(
        table.read(),
        read_bands(spark, args.rules),
        stores.outbox(spark, args.outbox),
        **options,
    )
    print(
        f"{result.alerts.count()} breaches, {result.without_rule.count()} rows without a rule"
    )


def _run_recheck(spark: SparkSession, args: argparse.Namespace) -> None:
    """Queue the alerts that each recipient's last rule edit raises or reverses in the stored history."""
    days = args.first_day, args.last_day
    recheck_edits(
        spark, args.table, args.configs, args.outbox, *days, args.from_email
    ).groupBy("effect").count().show()


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the snapshot table for all assets, or resume an interrupted backfill."""
    snapshots_df = Backfill(
        spark, args.responses, args.table, args.quarantine, args.layout
    ).run(args.days_per_step)
    print(f"{snapshots_df.count()} rows stored")


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the outbox's undelivered emails. With --smtp-user, the password is read from SMTP_PASSWORD."""
    credentials = (
        (args.smtp_user, os.environ["SMTP_PASSWORD"]) if args.smtp_user else None
    )
    sender = SmtpSender(args.smtp_host, args.smtp_port, credentials)
    outbox = stores.outbox(spark, args.outbox)
    log = delivery_log(spark, args.log)
    options = {
        name: getattr(args, name)
        for name in ("since", "resend", "connections", "slice_size")
    }
    deliver(outbox, log, sender, **options).groupBy("status").count().show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder of tables, and show its first rows or write all of them to a new Parquet folder."""
    result_df = catalog.discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bandwatch", description="Daily market snapshots and band alerts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what they return.")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in required_options:
            command_parser.add_argument(option, required=True)
        return command_parser

    fetch = add_command("fetch", _run_fetch, "--url", "--landing")
    daily = add_command(
        "daily-run",
        _run_daily,
        "--responses",
        "--rules",
        "--table",
        "--outbox",
        "--quarantine",
    )
    strict = add_command(
        "strict-run", _run_strict, "--url", "--rules", "--table", "--outbox", "--ledger"
    )
    check = add_command("check", _run_check, "--rules", "--table", "--outbox")
    recheck = add_command("recheck", _run_recheck, "--configs", "--table", "--outbox")

    for subparser in (fetch, strict):
        subparser.add_argument(
            "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
        )
        subparser.add_argument("--pages", type=int, default=1)
        subparser.add_argument("--per-page", type=int, default=PAGE_SIZE)
        subparser.add_argument("--connections", type=int, default=8)
        subparser.add_argument(
            "--retry-delay",
            type=float,
            default=RETRY_DELAY.total_seconds(),
            help="in seconds",
        )
    for subparser in (daily, strict):
        subparser.add_argument("--top-n", type=int, default=PAGE_SIZE)
    for subparser in (daily, check):
        subparser.add_argument(
            "--db-table",
            default=DEFAULT_TABLE,
            help="the table's name, if --table is a JDBC URL",
        )
        subparser.add_argument(
            "--db-user",
            help="the database user, whose password is read from DB_PASSWORD",
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail where the job would otherwise go on",
        )
    for subparser in (check, recheck):
        subparser.add_argument("--first-day", type=date.fromisoformat)
        subparser.add_argument("--last-day", type=date.fromisoformat)
    for subparser in (daily, strict, check):
        subparser.add_argument("--to-email", default=DEFAULT_RECIPIENT)
    for subparser in (daily, strict, check, recheck):
        subparser.add_argument("--from-email", default=DEFAULT_SENDER)

    check.add_argument(
        "--unruled-report", help="a folder for the rows that have no rule"
    )
    daily.add_argument("--layout", choices=LAYOUTS, default="parquet")
    daily.add_argument(
        "--since", type=date.fromisoformat, help="skip landed days before this one"
    )
    daily.add_argument(
        "--checkpoint",
        help="read only newly landed responses, and check only their rows",
    )

    backfill = add_command(
        "backfill", _run_backfill, "--responses", "--table", "--quarantine"
    )
    backfill.add_argument("--layout", choices=LAYOUTS, default="parquet")
    backfill.add_argument("--days-per-step", type=int, default=30)

    mail = add_command("deliver", _run_deliver, "--outbox", "--log", "--smtp-host")
    mail.add_argument("--smtp-port", type=int, default=587)
    mail.add_argument("--smtp-user")
    mail.add_argument(
        "--since", type=date.fromisoformat, help="skip the alerts of earlier days"
    )
    mail.add_argument(
        "--resend", action="store_true", help="also send what has been accepted before"
    )
    mail.add_argument("--connections", type=int, default=8)
    mail.add_argument(
        "--slice-size", type=int, help="the most messages that a stop can repeat"
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=catalog.discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:30}{query.__doc__}\n"
                for name, query in sorted(catalog.discover_queries().items())
            ),
            end="",
        )
        return
    with scratch_scope():
        args.run(SparkSession.getActiveSession() or build_session(), args)
