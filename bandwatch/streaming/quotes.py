"""Maintain tables of deduplicated quotes, hourly candles and daily rankings from a feed that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.functions.times import hour_start
from bandwatch.operators.conform import latest_daily_snapshots, filter_valid_records
from bandwatch.operators.daily import partition_date
from bandwatch.operators.quotes import priced_quotes, timestamped_quotes
from bandwatch.operators.ranking import PAGE_SIZE, top_assets_per_day, latest_per_key
from bandwatch.schemas import QUOTE_FIELDS, RAW_DECIMAL, Schema
from bandwatch.sinks.day_table import DayTable
from bandwatch.sources.tables import read_table
from bandwatch.streaming.runner import replay_as_stream
from bandwatch.streaming.state import summary_job
from bandwatch.workspace import new_output_path

QUOTE_SCHEMA: Schema = {
    "asset_id": "string",
    "quoted_at": "timestamp_ntz",
    "seq": "bigint",
    "symbol": "string",
    "current_price": RAW_DECIMAL,
}

CANDLE_SCHEMA: Schema = {
    "asset_id": "string",
    "hour_start": "timestamp_ntz",
    "records": "bigint",
    "open_price": RAW_DECIMAL,
    "high_price": RAW_DECIMAL,
    "low_price": RAW_DECIMAL,
    "close_price": RAW_DECIMAL,
    "quote_date": "date",
}

RANKING_SCHEMA: Schema = {
    "run_date": "date",
    "cap_rank": "int",
    "symbol": "string",
    "seq": "bigint",
    "market_cap": "bigint",
}

_PRICE_FIELDS = ["seq", "asset_id", "current_price", "last_updated"]

_PRICE_SCHEMA: Schema = {
    name: sql_type for name, sql_type in QUOTE_SCHEMA.items() if name != "symbol"
} | {"quote_date": "date"}

_RANKING_STATE_SCHEMA: Schema = {
    "symbol": "string",
    "inserted_at": "date",
    "market_cap": "bigint",
    "seq": "bigint",
}


def _with_quote_date(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn(
        "quote_date", partition_date(F.col("quoted_at").cast("date"))
    )


def quote_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(
        spark,
        path,
        QUOTE_SCHEMA | {"quote_date": "date"},
        "quote_date",
        ["asset_id", "quoted_at"],
    )


def quote_dedup_job(feed: DataFrame, table: DayTable) -> DataStreamWriter:
    """Append each quote exactly once, deduplicating by asset and timestamp against the target table."""

    def append_new_quotes(quotes: DataFrame, _batch_id: int) -> None:
        table.append_new(latest_per_key(quotes, table.keys, ["seq"]))

    return _with_quote_date(
        timestamped_quotes(feed).select(*QUOTE_SCHEMA)
    ).writeStream.foreachBatch(append_new_quotes)


def candle_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(
        spark, path, CANDLE_SCHEMA, "quote_date", ["asset_id", "hour_start"]
    )


def hourly_candles_job(
    feed: DataFrame, table: DayTable, state_path: str
) -> DataStreamWriter:
    """Maintain one OHLC candle per asset and event-time hour. A late quote updates its candle."""

    def aggregate_candles(prices: DataFrame) -> DataFrame:
        price = F.col("current_price")
        sort_key = F.struct("quoted_at", "seq")
        return prices.groupBy(
            "quote_date", "asset_id", hour_start(F.col("quoted_at")).alias("hour_start")
        ).agg(
            F.count("*").alias("records"),
            F.min_by(price, sort_key).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max_by(price, sort_key).alias("close_price"),
        )

    state_table = DayTable(
        feed.sparkSession, state_path, _PRICE_SCHEMA, "quote_date", ["seq"]
    )
    return summary_job(
        _with_quote_date(priced_quotes(feed)), state_table, aggregate_candles, table
    )


def ranking_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, RANKING_SCHEMA, "run_date", ["run_date", "cap_rank"])


def daily_ranking_job(
    feed: DataFrame, ranking: DayTable, state_path: str, top_n: int = PAGE_SIZE
) -> DataStreamWriter:
    """Maintain each day's top assets by market cap, re-ranking only the days affected by a micro-batch.

    State holds every symbol's latest market cap, since a top asset may drop and be replaced by one outside the top N.
    """
    state_table = DayTable(
        feed.sparkSession,
        state_path,
        _RANKING_STATE_SCHEMA,
        "inserted_at",
        ["symbol", "inserted_at"],
    )

    def update_ranking(quotes: DataFrame, _batch_id: int) -> None:
        affected_days = state_table.upsert(
            latest_daily_snapshots(filter_valid_records(quotes), ["seq"]),
            version=["seq"],
        )
        top_assets = top_assets_per_day(state_table.read(affected_days), top_n)
        ranking.replace_days(top_assets.withColumnRenamed("inserted_at", "run_date"))

    return feed.writeStream.foreachBatch(update_ranking)


def stream_quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return its distinct quotes, dropping re-fetched unchanged quotes and duplicate polls."""
    output_dir = new_output_path(spark, "quote-stream")
    feed = read_table(spark, data_dir, "market_feed").select("symbol", *_PRICE_FIELDS)
    table = quote_table(spark, f"{output_dir}/quotes")
    replay_as_stream(
        feed, F.col("seq"), output_dir, lambda stream: quote_dedup_job(stream, table)
    )
    return table.read().drop("quote_date")


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return hourly open, high, low and close prices per asset."""
    output_dir = new_output_path(spark, "candle-stream")
    table = candle_table(spark, f"{output_dir}/candles")
    feed = read_table(spark, data_dir, "market_feed").select(*_PRICE_FIELDS)
    replay_as_stream(
        feed,
        F.col("seq"),
        output_dir,
        lambda stream: hourly_candles_job(stream, table, f"{output_dir}/prices"),
    )
    return table.read().drop("quote_date")


def stream_daily_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return each day's top ten assets by market cap."""
    output_dir = new_output_path(spark, "ranking-stream")
    ranking = ranking_table(spark, f"{output_dir}/ranking")
    feed = read_table(spark, data_dir, "market_feed").select(
        "seq", "run_date", *QUOTE_FIELDS
    )
    replay_as_stream(
        feed,
        F.col("seq"),
        output_dir,
        lambda stream: daily_ranking_job(stream, ranking, f"{output_dir}/standings"),
    )
    return ranking.read()
