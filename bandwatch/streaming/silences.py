"""Detect feed gaps: periods when a symbol has no quotes, so its alerts cannot fire."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.functions.times import epoch_micros, to_microseconds
from bandwatch.schemas import Schema, to_ddl
from bandwatch.sources.tables import read_table
from bandwatch.streaming.runner import replay_as_stream
from bandwatch.streaming.state import MicroBatchState, MicroBatchLog
from bandwatch.workspace import (
    materialize,
    new_output_path,
    replace_table,
    scratch_scope,
)

MAX_QUOTE_GAP = timedelta(hours=24)

_LAST_SEEN_SCHEMA: Schema = {"symbol": "string", "last_seen_at": "timestamp_ntz"}

FEED_GAP_SCHEMA: Schema = {**_LAST_SEEN_SCHEMA, "next_seen_at": "timestamp_ntz"}


def feed_gaps_job(
    feed: DataFrame, path: str, max_gap: timedelta = MAX_QUOTE_GAP
) -> DataStreamWriter:
    """Record under ``path`` each gap longer than ``max_gap`` in a symbol's quotes.

    Micro-batches must arrive in ``fetched_at`` order. The watermark is the feed's maximum ``fetched_at`` so far. A gap
    opens once the watermark is more than ``max_gap`` past a symbol's last quote, and closes at its next quote.
    """
    spark = feed.sparkSession
    closed_gap_log = MicroBatchLog(spark, f"{path}/closed", FEED_GAP_SCHEMA)
    last_seen_state = MicroBatchState(spark, f"{path}/sightings", _LAST_SEEN_SCHEMA)
    has_symbol = F.col("symbol").isNotNull()
    last_seen = F.col("last_seen_at")

    @scratch_scope()
    def detect_gaps(quotes: DataFrame, batch_id: int) -> None:
        # A gap cannot fit inside a time bucket of width ``max_gap``, so only each bucket's first and last quotes matter.
        fetched_us = epoch_micros(F.col("fetched_at"))
        buckets = quotes.groupBy(
            "symbol",
            (fetched_us - F.pmod(fetched_us, F.lit(to_microseconds(max_gap)))).alias(
                "period"
            ),
        ).agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        intervals = materialize(buckets).unionByName(
            last_seen_state.before(batch_id), allowMissingColumns=True
        )
        symbol_window = Window.partitionBy("symbol").orderBy(
            F.asc_nulls_first("period")
        )
        gaps = intervals.filter(has_symbol).withColumn(
            "next_seen_at", F.lead("first_seen_at").over(symbol_window)
        )
        closed_gap_log.write(
            batch_id, gaps.filter(F.col("next_seen_at") > last_seen + max_gap)
        )

        # Keep records with a null symbol in the state, since they also advance the watermark.
        current_state = last_seen_state.save(
            batch_id,
            intervals.groupBy("symbol").agg(F.max(last_seen).alias("last_seen_at")),
        )
        watermark = current_state.agg(F.max(last_seen)).scalar()
        replace_table(
            current_state.filter(has_symbol & (watermark > last_seen + max_gap)),
            f"{path}/open",
        )

    return feed.writeStream.foreachBatch(detect_gaps)


def read_feed_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Read all gaps recorded so far. Open gaps have a null ``next_seen_at``."""
    open_gaps = (
        spark.read.schema(to_ddl(FEED_GAP_SCHEMA))
        .parquet(f"{path}/open")
        .select(*FEED_GAP_SCHEMA)
    )
    return (
        MicroBatchLog(spark, f"{path}/closed", FEED_GAP_SCHEMA)
        .read()
        .unionByName(open_gaps)
    )


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the gaps longer than a day in each symbol's quotes."""
    output_dir = new_output_path(spark, "silence-stream")
    feed = read_table(spark, data_dir, "market_feed").select("symbol", "fetched_at")
    replay_as_stream(
        feed,
        epoch_micros(F.col("fetched_at")),
        output_dir,
        lambda stream: feed_gaps_job(stream, f"{output_dir}/silences"),
    )
    return read_feed_gaps(spark, f"{output_dir}/silences")
