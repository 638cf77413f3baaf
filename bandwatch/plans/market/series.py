"""Daily time series views per symbol."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.functions.numbers import exact_sum
from bandwatch.operators.daily import days_before_latest, symbol_window
from bandwatch.operators.ranking import latest_per_key
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sources.tables import read_table
from bandwatch.workspace import new_output_path, replace_table


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each symbol's latest row and how many days it lags the table's latest date."""
    latest = latest_per_key(snapshots, ["symbol"], ["inserted_at"])
    other_columns = [name for name in snapshots.columns if name != "symbol"]
    return latest.select(
        "symbol", *other_columns, days_before_latest(snapshots).alias("days_behind")
    )


def publish_latest_snapshots(snapshots: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with each symbol's latest row."""
    return replace_table(get_latest_snapshots(snapshots), path)


def forward_fill_gaps(snapshots: DataFrame) -> DataFrame:
    """Return one row per symbol and calendar day between its first and last snapshots, forward-filling missing days."""
    source_day = F.col("inserted_at")
    missing_days = F.col("missing_days")
    is_filled = F.col("market_day") != source_day
    return (
        snapshots.withColumn(
            "missing_days",
            F.datediff(F.lead(source_day).over(symbol_window()), source_day) - 1,
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.zeroifnull(missing_days)))
        )
        .withColumn("market_day", F.date_add(source_day, F.col("offset")))
        .select(
            "symbol",
            "market_day",
            source_day.alias("source_day"),
            "current_price",
            "market_cap",
            is_filled.alias("is_filled"),
            F.when(is_filled, missing_days).otherwise(0).alias("gap_days"),
        )
    )


def roll_up_candles(
    snapshots: DataFrame, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Aggregate open, high, low, close and volume per symbol and period. Weeks start on Monday."""
    price = F.col("current_price")
    priced_day = F.when(price.isNotNull(), F.col("inserted_at"))
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("inserted_at", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        snapshots.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.count("*").alias("stored_days"),
            F.min_by(price, priced_day).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max_by(price, priced_day).alias("close_price"),
            exact_sum(F.col("total_volume")).alias("volume"),
        )
    )


def compute_rolling_statistics(snapshots: DataFrame) -> DataFrame:
    """Compute moving average prices over 7 and 30 calendar days, and the 30-day standard deviation of changes."""

    def rolling(aggregate: Column, days: int) -> Column:
        return aggregate.over(symbol_window().rangeBetween(1 - days, 0))

    series = snapshots.withColumns(
        {
            "price": F.col("current_price").cast("double"),
            "pct": F.col(CHANGE_COLUMN).cast("double"),
        }
    )
    return series.select(
        "symbol",
        "inserted_at",
        rolling(F.avg("price"), 7).alias("mean_price_7d"),
        rolling(F.avg("price"), 30).alias("mean_price_30d"),
        rolling(F.count("pct"), 30).alias("changes_30d"),
        rolling(F.stddev_samp("pct"), 30).alias("volatility_30d"),
    )


def compute_max_drawdowns(snapshots: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown in percent, with its peak, trough and recovery dates."""
    price = F.col("current_price")
    day = F.col("inserted_at")
    # Keep the ratio as a decimal so that equal drawdowns tie exactly and the earliest is selected.
    candidate = F.struct(
        (price / F.col("peak")).alias("ratio"),
        day.alias("day"),
        "peak",
        price.alias("price"),
    )
    with_trough = (
        snapshots.filter(price > 0)
        .withColumn("peak", F.max(price).over(symbol_window()))
        .withColumn("trough", F.min(candidate).over(Window.partitionBy("symbol")))
    )
    peak = F.col("trough.peak")
    trough_day = F.col("trough.day")
    drawdown = F.col("trough.peak") - F.col("trough.price")
    return with_trough.groupBy("symbol").agg(
        F.max(100 * drawdown.cast("double") / peak.cast("double")).alias(
            "drawdown_pct"
        ),
        F.min(F.when((drawdown > 0) & (price == peak), day)).alias("peak_day"),
        F.min(F.when(drawdown > 0, trough_day)).alias("trough_day"),
        F.min(F.when((drawdown > 0) & (day > trough_day) & (price >= peak), day)).alias(
            "recovery_day"
        ),
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each symbol's latest snapshot as a table."""
    return publish_latest_snapshots(
        read_table(spark, data_dir, "market_history"), new_output_path(spark, "latest")
    )


def snapshot_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the gaps in each symbol's daily series."""
    return forward_fill_gaps(read_table(spark, data_dir, "market_history"))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly candles per symbol."""
    return roll_up_candles(read_table(spark, data_dir, "market_history"))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and volatility for every snapshot."""
    return compute_rolling_statistics(read_table(spark, data_dir, "market_history"))


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's maximum drawdown and recovery date."""
    return compute_max_drawdowns(read_table(spark, data_dir, "market_history"))
