"""Streaming alerts on incoming quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.operators.alerts import (
    DEFAULT_RECIPIENT,
    DEFAULT_SENDER,
    check_quotes,
    find_quote_breaches,
)
from bandwatch.operators.conform import snapshot_id, filter_valid_records
from bandwatch.operators.ordered import nearest_non_null, with_running_aggregates
from bandwatch.operators.quotes import deduplicate_records
from bandwatch.operators.ranking import latest_per_key
from bandwatch.schemas import CHANGE_COLUMN, QUOTE_FIELDS, STORED_DECIMAL, Schema
from bandwatch.sinks.day_table import DayTable
from bandwatch.sinks.outbox import queue_breaches
from bandwatch.sinks.stores import MESSAGE_KEY, OUTBOX_SCHEMA
from bandwatch.sources.tables import read_table
from bandwatch.streaming.runner import replay_as_stream
from bandwatch.streaming.state import MicroBatchState, MicroBatchLog
from bandwatch.workspace import new_output_path, scratch_scope

# The quote that triggered an alert, stored with its message.
ALERT_QUOTE_SCHEMA: Schema = {
    "symbol": "string",
    "condition": "string",
    "seq": "bigint",
    "pct": STORED_DECIMAL,
}

TRANSITION_SCHEMA: Schema = {
    "seq": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "pct": STORED_DECIMAL,
    "old_state": "string",
    "new_state": "string",
}

_SYMBOL_STATE_SCHEMA: Schema = {
    "symbol": "string",
    "last_seq": "bigint",
    "last_state": "string",
}


def quote_outbox(spark: SparkSession, path: str) -> DayTable:
    """Return an outbox that also stores each message's triggering quote. Delivery works as for any other outbox."""
    return DayTable(
        spark, path, OUTBOX_SCHEMA | ALERT_QUOTE_SCHEMA, "alert_date", MESSAGE_KEY
    )


def band_alerts_job(
    feed: DataFrame,
    bands: DataFrame,
    outbox: DayTable,
    to_email: str = DEFAULT_RECIPIENT,
    from_email: str = DEFAULT_SENDER,
) -> DataStreamWriter:
    """Queue one alert per symbol, run date and direction, for the first valid quote that breaches its band.

    Alerts are deduplicated against the outbox itself, so quotes can arrive arbitrarily late.
    """

    @scratch_scope()
    def queue_alerts(quotes: DataFrame, _batch_id: int) -> None:
        first_breaches = (
            filter_valid_records(find_quote_breaches(quotes, bands))
            .groupBy("symbol", "run_date", "condition")
            .agg(
                F.min("seq").alias("seq"),
                *[
                    F.min_by(name, "seq").alias(name)
                    for name in ("pct", "min_t", "max_t")
                ],
            )
            .withColumns({"id": snapshot_id(), "inserted_at": F.col("run_date")})
        )
        queue_breaches(first_breaches, outbox, to_email, from_email)

    return feed.writeStream.foreachBatch(queue_alerts)


def transition_log(spark: SparkSession, path: str) -> MicroBatchLog:
    return MicroBatchLog(spark, path, TRANSITION_SCHEMA)


def skipped_quote_log(spark: SparkSession, state_path: str) -> MicroBatchLog:
    return MicroBatchLog(spark, f"{state_path}/passed_over", ALERT_QUOTE_SCHEMA)


def band_transitions_job(
    feed: DataFrame, bands: DataFrame, log: MicroBatchLog, state_path: str
) -> DataStreamWriter:
    """Log each quote at which a symbol exits its band, switches breach direction or re-enters. Symbols start ``inside``.

    Micro-batches must arrive in ``seq`` order. A duplicate or late quote, at or before its symbol's last processed
    ``seq``, cannot change logged transitions and is written to ``skipped_quote_log`` instead.
    """
    symbol_state = MicroBatchState(
        feed.sparkSession, f"{state_path}/symbols", _SYMBOL_STATE_SCHEMA
    )
    skipped_log = skipped_quote_log(feed.sparkSession, state_path)

    @scratch_scope()
    def log_transitions(quotes: DataFrame, batch_id: int) -> None:
        previous_state = symbol_state.before(batch_id)
        is_new = F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
        checked_quotes = check_quotes(
            quotes, bands.join(previous_state, "symbol", "left")
        ).filter(F.col("pct").isNotNull())
        skipped_log.write(batch_id, checked_quotes.filter(~is_new))
        new_quotes = checked_quotes.filter(is_new).withColumn(
            "new_state", F.coalesce("condition", F.lit("inside"))
        )
        records = deduplicate_records(
            new_quotes, "symbol", "fetched_at", "pct", "last_state", "new_state"
        )
        quote_states = with_running_aggregates(
            records,
            ["symbol"],
            ["seq"],
            earlier={"state_before": nearest_non_null(F.col("new_state"))},
        )
        quote_states = quote_states.withColumn(
            "old_state", F.coalesce("state_before", "last_state", F.lit("inside"))
        )
        log.write(
            batch_id, quote_states.filter(F.col("old_state") != F.col("new_state"))
        )
        state_updates = quote_states.select("symbol", "seq", "new_state").toDF(
            *_SYMBOL_STATE_SCHEMA
        )
        symbol_state.save(
            batch_id,
            latest_per_key(
                previous_state.unionByName(state_updates), ["symbol"], ["last_seq"]
            ),
        )

    return feed.writeStream.foreachBatch(log_transitions)


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the resulting alerts, at most one per symbol, day and direction."""
    output_dir = new_output_path(spark, "alert-stream")
    bands = read_table(spark, data_dir, "alert_bands")
    outbox = quote_outbox(spark, f"{output_dir}/outbox")
    feed = read_table(spark, data_dir, "market_feed").select(
        "seq", "run_date", *QUOTE_FIELDS
    )
    replay_as_stream(
        feed,
        F.col("seq"),
        output_dir,
        lambda stream: band_alerts_job(stream, bands, outbox),
    )
    alerts = outbox.read().withColumnRenamed("alert_date", "run_date")
    return alerts.select(
        "alert_key", "symbol", "run_date", "condition", "subject", "seq", "pct"
    )


def stream_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return each symbol's band exits, breach direction changes and re-entries."""
    output_dir = new_output_path(spark, "transition-stream")
    bands = read_table(spark, data_dir, "alert_bands")
    log = transition_log(spark, f"{output_dir}/transitions")
    feed = read_table(spark, data_dir, "market_feed").select(
        "seq", "symbol", "fetched_at", CHANGE_COLUMN
    )
    replay_as_stream(
        feed,
        F.col("seq"),
        output_dir,
        lambda stream: band_transitions_job(stream, bands, log, f"{output_dir}/states"),
    )
    return log.read()
