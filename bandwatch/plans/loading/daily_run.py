"""End-to-end daily job: read landed listings, select the top assets, upsert snapshots and queue alerts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions import messages
from bandwatch.operators import alerts
from bandwatch.operators.conform import latest_daily_snapshots
from bandwatch.operators.daily import collect_distinct_days
from bandwatch.operators.listings import ARRIVAL_ORDER, filter_by_currency
from bandwatch.operators.ranking import PAGE_SIZE, top_assets_per_day
from bandwatch.plans.ingest.records import validate_and_quarantine
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sinks.outbox import queue_breaches
from bandwatch.sinks.warehouse import Warehouse
from bandwatch.sources.landing import read_responses
from bandwatch.sources.tables import read_table, table_path
from bandwatch.sources.threshold_files import read_bands
from bandwatch.workspace import new_output_path, scratch_scope


class EmptyDayError(RuntimeError):
    """Raised in strict mode when all of a day's responses failed or contain no valid records."""


@dataclass(frozen=True)
class DailyRun:
    """Sources, sinks and options for the daily job.

    ``rules`` is a ``.parquet`` rule table or JSON threshold files, and ``table`` is a directory or a SQL warehouse. If
    ``since`` is set, earlier landed days are skipped. A ``strict`` run fails before loading if a landed day has no
    valid records, and before alerting if a loaded symbol has no rule.
    """

    responses: str
    rules: str
    table: str | Warehouse
    outbox: str
    quarantine: str
    layout: str = "parquet"
    since: date | None = None
    top_n: int = PAGE_SIZE
    to_email: str = alerts.DEFAULT_RECIPIENT
    from_email: str = alerts.DEFAULT_SENDER
    strict: bool = False

    def open_table(self, spark: SparkSession) -> DayTable | Warehouse:
        return (
            self.table
            if isinstance(self.table, Warehouse)
            else stores.snapshots(spark, self.table)
        )

    def pick_largest(self, responses: DataFrame) -> DataFrame:
        """Return each day's top assets as snapshot rows. Failed responses and invalid records are quarantined."""
        if self.since:
            responses = responses.filter(F.col("run_date") >= self.since)
        records = validate_and_quarantine(
            responses,
            stores.listing_quarantine(responses.sparkSession, self.quarantine),
        )
        if self.strict and (
            empty_days := collect_distinct_days(
                filter_by_currency(responses), "run_date"
            )
            - collect_distinct_days(records, "run_date")
        ):
            raise EmptyDayError(
                f"no response of {min(empty_days)} has a valid record; see {self.quarantine}"
            )
        return top_assets_per_day(
            latest_daily_snapshots(records, ARRIVAL_ORDER), self.top_n
        )

    def load(self, top_assets: DataFrame, bands: DataFrame) -> None:
        self.open_table(top_assets.sparkSession).upsert(top_assets)
        if self.strict:
            alerts.require_bands(top_assets, bands)

    def queue_alerts(self, snapshots: DataFrame, bands: DataFrame) -> None:
        """Queue a message for each breach that is not already in the outbox."""
        outbox = stores.outbox(snapshots.sparkSession, self.outbox)
        queue_breaches(
            alerts.find_snapshot_breaches(snapshots, bands),
            outbox,
            self.to_email,
            self.from_email,
        )

    @classmethod
    def over(cls, data_dir: str, output_dir: str) -> "DailyRun":
        """Create a run that reads responses and rules from ``data_dir`` and writes all output under ``output_dir``."""
        return cls(
            responses=table_path(data_dir, "api_responses"),
            rules=table_path(data_dir, "alert_bands"),
            table=f"{output_dir}/snapshots",
            outbox=f"{output_dir}/outbox",
            quarantine=f"{output_dir}/quarantine",
        )


def run_daily(spark: SparkSession, run: DailyRun) -> DataFrame:
    """Upsert each landed day's top assets, then queue an alert for every breach in the stored table.

    All writes are idempotent by key, so the job can be rerun after a failure at any point. Returns the checked table.
    """
    bands = read_bands(spark, run.rules)
    with scratch_scope():
        run.load(
            run.pick_largest(read_responses(spark, run.responses, run.layout)), bands
        )
    snapshots = run.open_table(spark).read()
    run.queue_alerts(snapshots, bands)
    return alerts.check_snapshots(snapshots, bands).select(
        "id",
        "symbol",
        "inserted_at",
        "current_price",
        "market_cap",
        "pct",
        "condition",
        messages.subject(),
    )


def daily_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for all landed days on a copy of the history, and return each row with its alert, if any."""
    run = DailyRun.over(data_dir, new_output_path(spark, "daily-run"))
    stores.snapshots(spark, run.table).create_if_absent(
        read_table(spark, data_dir, "market_history")
    )
    return run_daily(spark, run)
