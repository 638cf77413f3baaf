"""Backfill the snapshot table for all assets from landed responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.conform import latest_daily_snapshots
from bandwatch.operators.daily import collect_distinct_days
from bandwatch.operators.listings import ARRIVAL_ORDER
from bandwatch.plans.ingest.records import validate_and_quarantine
from bandwatch.sinks import stores
from bandwatch.sources.landing import read_responses
from bandwatch.sources.tables import table_path
from bandwatch.workspace import Folder, new_output_path, scratch_scope


class Backfill:
    """A backfill that can be interrupted at any point and resumed from persisted state.

    A day's completion marker is written only after the day is published. A restart skips marked days and rewrites all
    others, replacing any partial output from the interrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        responses: str,
        table: str,
        quarantine: str,
        layout: str = "parquet",
    ):
        self.responses = read_responses(spark, responses, layout)
        self.table = stores.snapshots(spark, table)
        self.quarantine = stores.listing_quarantine(spark, quarantine)
        self._finished = Folder(spark, f"{self.table.path}/_finished_days")

    def pending_days(self) -> list[date]:
        finished = self._finished.names()
        return sorted(
            day
            for day in collect_distinct_days(self.responses, "run_date")
            if day.isoformat() not in finished
        )

    @scratch_scope()
    def publish(self, days: Sequence[date]) -> None:
        records = validate_and_quarantine(
            self.responses.filter(F.col("run_date").isin(list(days))), self.quarantine
        )
        self.table.replace_days(latest_daily_snapshots(records, ARRIVAL_ORDER))

    def mark_finished(self, days: Sequence[date]) -> None:
        for day in days:
            self._finished.mark(day.isoformat())

    def run(self, days_per_step: int = 30) -> DataFrame:
        """Publish all pending days and return the table. An interruption loses at most one step's work."""
        self.table.create_if_absent()
        pending = self.pending_days()
        for start in range(0, len(pending), days_per_step):
            step_days = pending[start : start + days_per_step]
            self.publish(step_days)
            self.mark_finished(step_days)
        return self.table.read()


def snapshot_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill halfway, before its last written day is marked, then resume it and return the table."""
    output_dir = new_output_path(spark, "backfill")
    paths = (
        table_path(data_dir, "api_responses"),
        f"{output_dir}/snapshots",
        f"{output_dir}/quarantine",
    )
    interrupted_run = Backfill(spark, *paths)
    days = interrupted_run.pending_days()
    published_days = days[: len(days) // 2]
    interrupted_run.publish(published_days)
    interrupted_run.mark_finished(published_days[:-1])
    return Backfill(spark, *paths).run()
