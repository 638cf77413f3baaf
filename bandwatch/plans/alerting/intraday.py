"""Quote-level band checks that detect intraday breaches a daily snapshot can miss."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.times import epoch_micros, to_microseconds
from bandwatch.operators.alerts import check_quotes, find_quote_breaches
from bandwatch.operators.conform import filter_valid_records
from bandwatch.operators.quotes import deduplicate_records
from bandwatch.operators.skew import MAX_GROUP_ROWS, join_lookup
from bandwatch.operators.spacing import throttle_times
from bandwatch.sources.tables import read_tables
from bandwatch.workspace import materialize

COOLDOWN = timedelta(hours=6)


def find_intraday_only_breaches(feed: DataFrame, bands: DataFrame) -> DataFrame:
    """Return symbol-days where a valid quote breached its band but the last one, used for the snapshot, did not."""
    condition = F.col("condition")
    checked = deduplicate_records(
        filter_valid_records(check_quotes(feed, bands)),
        "symbol",
        "run_date",
        "pct",
        "condition",
    )
    breach_seq = F.when(condition.isNotNull(), F.col("seq"))
    return (
        checked.groupBy("symbol", "run_date")
        .agg(
            F.count("*").alias("records"),
            F.count_if(condition == "below").alias("below_records"),
            F.count_if(condition == "above").alias("above_records"),
            F.min(breach_seq).alias("first_breach_seq"),
            F.max_by("pct", "seq").alias("final_pct"),
            (F.max(breach_seq) < F.max("seq")).alias("is_overwritten"),
        )
        .filter("is_overwritten")
        .drop("is_overwritten")
    )


def throttle_breaches(
    feed: DataFrame,
    bands: DataFrame,
    cooldown: timedelta = COOLDOWN,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the breaches that trigger an alert, applying a per-symbol ``cooldown`` after each alert.

    ``held_back`` counts the breaches suppressed during an alert's cooldown; they do not extend it.
    """
    cooldown_us = to_microseconds(cooldown)
    breaches = deduplicate_records(
        find_quote_breaches(feed, bands), "symbol", "fetched_at", "pct", "condition"
    )
    breach_times = materialize(
        breaches.groupBy("symbol", epoch_micros(F.col("fetched_at")).alias("at")).agg(
            F.count("*").alias("breaches"),
            F.min(F.struct("seq", "fetched_at", "pct", "condition")).alias("first"),
        )
    )
    alert_times = throttle_times(
        breach_times.select("symbol", "at"), "symbol", cooldown_us, max_group_rows
    )

    # Range join on cooldown-sized time buckets: a cooldown spans at most two buckets, and a bucket overlaps at most two cooldowns.
    bucket = F.col("at") - F.pmod("at", F.lit(cooldown_us))
    cooldowns = alert_times.withColumn(
        "period", F.explode(F.array(bucket, bucket + cooldown_us))
    ).withColumnRenamed("at", "raised_at")
    elapsed_us = F.col("at") - F.col("raised_at")
    return (
        join_lookup(
            breach_times.withColumn("period", bucket), cooldowns, ["symbol", "period"]
        )
        .filter(elapsed_us.between(0, cooldown_us - 1))
        .groupBy("symbol", "raised_at")
        .agg(
            F.min_by("first", "at").alias("first"),
            (F.sum("breaches") - 1).alias("held_back"),
        )
        .select(
            "first.seq",
            "symbol",
            "first.fetched_at",
            "first.pct",
            "first.condition",
            "held_back",
        )
    )


def find_noisy_symbols(
    feed: DataFrame, bands: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return symbols that account for at least ``1 / share_denominator`` of all breaching quotes, using exact counts."""
    breaches = deduplicate_records(find_quote_breaches(feed, bands), "symbol")
    counts = breaches.groupBy("symbol").agg(F.count("*").alias("breaches"))
    with_total = counts.withColumn(
        "total_breaches", counts.agg(F.sum("breaches")).scalar()
    )
    return with_total.filter(
        F.col("breaches") * share_denominator >= F.col("total_breaches")
    )


def overwritten_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breaches that the daily check misses because a later quote on the same day overwrote them."""
    return find_intraday_only_breaches(
        *read_tables(spark, data_dir, "market_feed", "alert_bands")
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote-level alerts, throttled to at most one per symbol every six hours."""
    return throttle_breaches(
        *read_tables(spark, data_dir, "market_feed", "alert_bands")
    )


def frequent_breach_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols with a large share of all breaching quotes, to identify which bands to widen first."""
    return find_noisy_symbols(
        *read_tables(spark, data_dir, "market_feed", "alert_bands")
    )
