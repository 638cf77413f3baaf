"""Approximate aggregates over the whole feed, using sketches that merge across tasks and days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.operators.daily import daily_window
from bandwatch.operators.quotes import deduplicate_records
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sinks.day_table import DayTable
from bandwatch.sources.tables import read_table
from bandwatch.workspace import new_output_path

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A sketch has 2^15 registers: at most 32 KB a day, for a standard error of 0.6%.
HLL_LG_CONFIG_K = 15


def estimate_change_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of each run date's changes, with a relative rank error of at most ``1 / accuracy``."""
    changes = deduplicate_records(
        feed.dropna(subset=[CHANGE_COLUMN]),
        "run_date",
        F.col(CHANGE_COLUMN).cast("double").alias("pct"),
    )
    estimates = F.percentile_approx(
        "pct", [percentile / 100 for percentile in percentiles], accuracy
    )
    daily_stats = changes.groupBy("run_date").agg(
        F.count("*").alias("quotes"), estimates.alias("estimates")
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    exploded = daily_stats.select(
        "run_date", "quotes", F.explode(by_percentile).alias("percentile", "estimate")
    )
    return exploded.select("run_date", "percentile", "quotes", "estimate")


def symbol_sketch_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(
        spark, path, {"run_date": "date", "sketch": "binary"}, "run_date", ["run_date"]
    )


def build_symbol_sketches(feed: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the quoted symbols per run date."""
    # HLL sketches ignore empty strings, so hash the symbols first to count the empty symbol too.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), HLL_LG_CONFIG_K)
    return (
        feed.filter(F.col("symbol").isNotNull())
        .groupBy("run_date")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_symbols(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct symbols quoted in an inclusive date range, using only the sketches."""
    in_range = sketches.filter(F.col("run_date").between(start_date, end_date))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).head()[0]


def estimate_active_symbols(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbol counts per day, over the trailing seven calendar days, and cumulatively."""
    merged = F.hll_union_agg("sketch")
    return sketches.select(
        "run_date",
        F.hll_sketch_estimate("sketch").alias("symbols_day"),
        F.hll_sketch_estimate(
            merged.over(daily_window("run_date").rangeBetween(-6, 0))
        ).alias("symbols_7d"),
        F.hll_sketch_estimate(
            merged.over(
                daily_window("run_date").rangeBetween(Window.unboundedPreceding, 0)
            )
        ).alias("symbols_to_date"),
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's market-wide distribution of 24-hour changes, to help calibrate bands."""
    return estimate_change_quantiles(read_table(spark, data_dir, "market_feed"))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct symbol counts from stored daily sketches."""
    sketches = symbol_sketch_table(spark, new_output_path(spark, "symbol-sketches"))
    sketches.replace_days(
        build_symbol_sketches(read_table(spark, data_dir, "market_feed"))
    )
    return estimate_active_symbols(sketches.read())
