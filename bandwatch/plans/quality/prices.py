"""Validate reported prices, changes and ranges against other quotes in the feed."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.bands import breach_condition
from bandwatch.functions.numbers import is_ratio_at_least
from bandwatch.operators.alerts import check_quotes
from bandwatch.operators.ordered import middle_values
from bandwatch.operators.quotes import deduplicate_records, priced_quotes
from bandwatch.operators.skew import join_lookup
from bandwatch.operators.trailing import as_of, trailing_extremes
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.workspace import materialize

DAY = timedelta(hours=24)
CENT = Decimal("0.01")


def check_reported_changes(
    feed: DataFrame, tolerance: timedelta = timedelta(hours=1), max_diff: float = 1.0
) -> DataFrame:
    """Recompute each quote's 24-hour change from the asset's last quote a day earlier, or up to ``tolerance`` older.

    ``mismatch`` is true when the reported change differs by more than ``max_diff`` percentage points.
    """
    price = F.col("price")
    base_price = F.col("base.price")
    quotes = priced_quotes(feed).select(
        "seq",
        "asset_id",
        "quoted_at",
        F.col("current_price").cast("double").alias("price"),
        F.col(CHANGE_COLUMN).cast("double").alias("reported_pct"),
    )
    quotes_with_base = as_of(
        quotes,
        "asset_id",
        "quoted_at",
        "seq",
        DAY,
        tolerance=tolerance,
        columns=["seq", "price"],
        name="base",
    )
    # Round just enough that floating-point error cannot push a difference of exactly ``max_diff`` over the threshold.
    abs_diff = F.round(F.abs(F.col("computed_pct") - F.col("reported_pct")), 11)
    return quotes_with_base.select(
        "seq",
        "asset_id",
        F.col("base.seq").alias("base_seq"),
        (100 * (price - base_price) / base_price).alias("computed_pct"),
        "reported_pct",
    ).withColumn("mismatch", abs_diff > max_diff)


def check_reported_ranges(feed: DataFrame) -> DataFrame:
    """Compute each quote's trailing 24-hour high and low, and flag reported ranges that do not cover them."""
    quotes = priced_quotes(feed).select(
        "seq", "asset_id", "quoted_at", "current_price", "high_24h", "low_24h"
    )
    observed_ranges = trailing_extremes(
        quotes, "asset_id", "quoted_at", "seq", span=DAY, value="current_price"
    )
    too_narrow = (F.col("seen_high") > F.col("high_24h")) | (
        F.col("seen_low") < F.col("low_24h")
    )
    return observed_ranges.select(
        "seq",
        "asset_id",
        "window_records",
        "seen_high",
        "seen_low",
        too_narrow.eqNullSafe(True).alias("too_narrow"),
    )


def find_price_spikes(
    feed: DataFrame, factor: int = 5, min_peers: int = 3
) -> DataFrame:
    """Return prices that are non-positive or differ from the asset's daily median by a ratio of at least ``factor``."""
    price = F.col("current_price")
    median = F.col("median_price")
    group_keys = ["asset_id", "run_date"]
    prices = feed.dropna(subset=["asset_id", "current_price"]).select(
        "seq", *group_keys, price
    )

    # Sort only the few groups that can hold an outlier: a non-positive price or a max/min ratio of at least ``factor``.
    price_ranges = prices.groupBy(*group_keys).agg(
        F.min(price).alias("least"), F.max(price).alias("greatest")
    )
    candidate_groups = price_ranges.filter(
        (F.col("least") <= 0)
        | is_ratio_at_least(F.col("greatest"), F.col("least"), factor)
    )
    candidates = materialize(
        join_lookup(
            prices,
            materialize(candidate_groups.select(*group_keys)),
            group_keys,
            "left_semi",
        ).distinct()
    )

    medians = middle_values(
        candidates.filter(price > 0), group_keys, "current_price"
    ).select(
        *group_keys,
        F.col("value_count").alias("peer_prices"),
        F.when(F.col("value_count") >= min_peers, F.col("low_middle")).alias(
            "median_price"
        ),
    )
    fault = (
        F.when(price <= 0, "not_positive")
        .when(is_ratio_at_least(price, median, factor), "too_high")
        .when(is_ratio_at_least(median, price, factor), "too_low")
    )
    return (
        join_lookup(candidates, medians, group_keys, how="left")
        .select(
            "seq",
            *group_keys,
            price,
            F.zeroifnull("peer_prices").alias("peer_prices"),
            median,
            fault.alias("fault"),
        )
        .filter(F.col("fault").isNotNull())
    )


def measure_rounding_loss(feed: DataFrame, bands: DataFrame) -> DataFrame:
    """Measure the effect of rounding to two decimals per symbol: zeroed prices and hidden or added breaches."""
    price = F.when(F.col("current_price") > 0, F.col("current_price"))
    # At this precision, modulo preserves all 18 decimal places, whereas subtraction does not.
    remainder = price % CENT
    records = deduplicate_records(
        check_quotes(feed.filter(F.col("symbol").isNotNull()), bands, how="left"),
        "symbol",
        (price < CENT / 2).alias("is_zeroed"),
        (
            F.least(remainder, CENT - remainder).cast("double") / price.cast("double")
        ).alias("price_error"),
        breach_condition(F.col(CHANGE_COLUMN)).isNotNull().alias("breach_before"),
        breach_condition(F.round(CHANGE_COLUMN, 2)).isNotNull().alias("breach_after"),
    )
    return records.groupBy("symbol").agg(
        F.count("*").alias("records"),
        F.count_if("is_zeroed").alias("zeroed_prices"),
        F.max("price_error").alias("max_price_error"),
        F.count_if(F.col("breach_before") & ~F.col("breach_after")).alias(
            "hidden_breaches"
        ),
        F.count_if(F.col("breach_after") & ~F.col("breach_before")).alias(
            "added_breaches"
        ),
    )


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported 24-hour change, which all alerts depend on, with the change computed from feed prices."""
    return check_reported_changes(read_table(spark, data_dir, "market_feed"))


def trailing_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's observed 24-hour high and low, flagging reported ranges that are too narrow."""
    return check_reported_ranges(read_table(spark, data_dir, "market_feed"))


def price_spike_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous prices that column-level validation does not catch."""
    return find_price_spikes(read_table(spark, data_dir, "market_feed"))


def rounding_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's precision loss from being stored with two decimal places."""
    return measure_rounding_loss(
        *read_tables(spark, data_dir, "market_feed", "alert_bands")
    )
