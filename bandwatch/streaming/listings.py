"""Incrementally update the snapshot table as listing responses land."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.functions import messages
from bandwatch.operators import alerts
from bandwatch.operators.conform import latest_daily_snapshots
from bandwatch.operators.listings import ARRIVAL_ORDER
from bandwatch.plans.ingest.records import validate_and_quarantine
from bandwatch.plans.loading.daily_run import DailyRun
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sources.landing import read_responses, stream_responses
from bandwatch.sources.tables import read_table
from bandwatch.sources.threshold_files import read_bands
from bandwatch.streaming.runner import run_available_now, replay_as_stream
from bandwatch.workspace import materialize, new_output_path, scratch_scope


def daily_run_job(responses: DataFrame, run: DailyRun) -> DataStreamWriter:
    """Load each day's top assets and queue alerts for only those rows. A day must arrive in a single micro-batch.

    A micro-batch interrupted between loading and alerting is replayed. Both writes are idempotent by key, so nothing is
    lost or duplicated.
    """
    bands = read_bands(responses.sparkSession, run.rules)

    @scratch_scope()
    def load_and_alert(batch_df: DataFrame, _batch_id: int) -> None:
        top_assets = materialize(run.pick_largest(batch_df))
        run.load(top_assets, bands)
        run.queue_alerts(top_assets, bands)

    return responses.writeStream.foreachBatch(load_and_alert)


@scratch_scope()
def run_incrementally(spark: SparkSession, run: DailyRun, checkpoint: str) -> None:
    """Run the daily job on only the responses that have landed since its last run with this ``checkpoint``."""
    run_available_now(
        daily_run_job(stream_responses(spark, run.responses, run.layout), run),
        checkpoint,
    )


def listing_upsert_job(
    responses: DataFrame, table_path: str, quarantine: DayTable
) -> DataStreamWriter:
    """Upsert all valid records. Rows are versioned by arrival order, so micro-batches can be processed in any order."""
    table = stores.snapshots(responses.sparkSession, table_path)

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            latest_daily_snapshots(
                validate_and_quarantine(batch_df, quarantine), ARRIVAL_ORDER
            ),
            version=ARRIVAL_ORDER,
        )

    return responses.writeStream.foreachBatch(upsert_batch)


def stream_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses through the daily job and return each day's top ten assets and their alerts."""
    output_dir = new_output_path(spark, "daily-stream")
    run = DailyRun.over(data_dir, output_dir)
    replay_as_stream(
        read_responses(spark, run.responses),
        F.unix_date("run_date"),
        output_dir,
        partial(daily_run_job, run=run),
    )
    return alerts.check_snapshots(
        run.open_table(spark).read(), read_bands(spark, run.rules)
    ).select(
        "symbol",
        F.col("inserted_at").alias("run_date"),
        "market_cap",
        "pct",
        "condition",
        messages.subject(),
    )


def stream_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into a copy of the history table, restarting midway, and return the result."""
    output_dir = new_output_path(spark, "listing-stream")
    table = stores.snapshots(spark, f"{output_dir}/snapshots")
    quarantine = stores.listing_quarantine(spark, f"{output_dir}/quarantine")
    table.create_if_absent(read_table(spark, data_dir, "market_history"))
    responses = read_table(spark, data_dir, "api_responses")
    replay_as_stream(
        responses,
        F.col("response_id"),
        output_dir,
        lambda stream: listing_upsert_job(stream, table.path, quarantine),
    )
    return table.read()
