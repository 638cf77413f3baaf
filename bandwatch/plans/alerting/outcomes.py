"""Historical analysis of the daily band check: status counts, breach episodes and forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.operators.alerts import check_snapshots, find_snapshot_breaches
from bandwatch.operators.daily import daily_window, symbol_window
from bandwatch.operators.ordered import exact_medians
from bandwatch.sources.tables import read_tables
from bandwatch.workspace import materialize

STATUSES = ("no_rule", "no_value", "below", "above", "inside")


def count_statuses(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Count rows per day and status. ``alerts_to_date`` is the running total of breaches through that day."""
    status = (
        F.when(~F.col("has_rule"), "no_rule")
        .when(F.col("pct").isNull(), "no_value")
        .otherwise(F.coalesce("condition", F.lit("inside")))
    )
    return (
        check_snapshots(snapshots, bands)
        .withColumn("status", status)
        .groupBy("inserted_at")
        .agg(
            F.count("*").alias("stored_rows"),
            *[F.count_if(F.col("status") == name).alias(name) for name in STATUSES]
        )
        .withColumn(
            "alerts_to_date",
            F.sum(F.col("below") + F.col("above")).over(daily_window()),
        )
    )


def group_breach_episodes(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Group a symbol's consecutive daily breaches in the same direction into episodes, each with its peak."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    row_number = F.row_number().over(
        Window.partitionBy("symbol", "condition").orderBy("inserted_at")
    )
    peak_sort_key = F.when(F.col("condition") == "below", F.col("pct")).otherwise(
        -F.col("pct")
    )
    return (
        find_snapshot_breaches(snapshots, bands)
        .withColumn("run", F.unix_date("inserted_at") - row_number)
        .groupBy("symbol", "condition", "run")
        .agg(
            F.min("inserted_at").alias("first_day"),
            F.max("inserted_at").alias("last_day"),
            F.count("*").cast("int").alias("breach_days"),
            F.min(F.struct(peak_sort_key, "inserted_at", "pct")).alias("peak"),
        )
        .withColumns(
            {"peak_pct": F.col("peak.pct"), "peak_day": F.col("peak.inserted_at")}
        )
        .select(
            "symbol",
            "first_day",
            "last_day",
            "condition",
            "breach_days",
            "peak_pct",
            "peak_day",
        )
    )


def returns_by_condition(
    snapshots: DataFrame, bands: DataFrame, horizons: Sequence[int] = (1, 7)
) -> DataFrame:
    """Summarize forward returns, in percent, by calendar-day horizon and condition (``none`` for non-breach days)."""
    price = F.col("current_price")
    forward_price = F.col("later_price")
    horizon_prices = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            F.max(price)
            .over(symbol_window().rangeBetween(days, days))
            .alias("later_price"),
        )
        for days in horizons
    ]
    returns = materialize(
        check_snapshots(snapshots.filter(price > 0), bands)
        .withColumn("outlooks", F.array(*horizon_prices))
        .select("condition", price, F.inline("outlooks"))
        .filter(forward_price.isNotNull())
        .select(
            F.coalesce("condition", F.lit("none")).alias("condition"),
            "horizon_days",
            (100 * (forward_price - price).cast("double") / price.cast("double")).alias(
                "gain"
            ),
        )
    )
    group_keys = ["condition", "horizon_days"]
    stats = returns.groupBy(*group_keys).agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("gain") > 0).alias("rises"),
        F.count_if(F.col("gain") < 0).alias("falls"),
        F.avg("gain").alias("mean_return"),
    )
    return stats.join(
        exact_medians(returns, group_keys, "gain", "median_return"), group_keys
    )


def band_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's stored rows by band check status, including rows that could not be checked."""
    return count_statuses(
        *read_tables(spark, data_dir, "market_history", "alert_bands")
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive daily alerts into episodes, so that a sustained move counts as one incident."""
    return group_breach_episodes(
        *read_tables(spark, data_dir, "market_history", "alert_bands")
    )


def post_alert_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-day and seven-day forward returns for breach and non-breach days."""
    return returns_by_condition(
        *read_tables(spark, data_dir, "market_history", "alert_bands")
    )
