"""Coverage gaps in the daily job: missed run days and rules with no recent data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.daily import days_before_latest, stored_days
from bandwatch.sources.tables import read_table, read_tables


def find_missing_days(snapshots: DataFrame) -> DataFrame:
    """Return dates with no snapshot between the first and last stored days, with the previous and next stored day."""
    gaps = stored_days(snapshots).filter(F.datediff("inserted_at", "previous_day") > 1)
    day_offset = F.explode(
        F.sequence(F.lit(1), F.datediff("inserted_at", "previous_day") - 1)
    )
    return gaps.withColumn("offset", day_offset).select(
        F.date_add("previous_day", "offset").alias("missed_day"),
        "previous_day",
        F.col("inserted_at").alias("next_day"),
    )


def find_idle_bands(
    snapshots: DataFrame, bands: DataFrame, max_days_behind: int = 7
) -> DataFrame:
    """Return rules whose symbol has no snapshots or lags the latest stored day by more than ``max_days_behind``."""
    latest_dates = snapshots.groupBy("symbol").agg(
        F.max("inserted_at").alias("inserted_at")
    )
    bands_with_lag = bands.join(latest_dates, "symbol", "left").withColumn(
        "days_behind", days_before_latest(snapshots)
    )
    idle = bands_with_lag.filter(
        F.col("days_behind").isNull() | (F.col("days_behind") > max_days_behind)
    )
    return idle.withColumnRenamed("inserted_at", "last_day")


def missed_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that are entirely missing from the history and need a backfill."""
    return find_missing_days(read_table(spark, data_dir, "market_history"))


def idle_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules that cannot trigger because their symbol is no longer stored or never was."""
    return find_idle_bands(
        *read_tables(spark, data_dir, "market_history", "alert_bands")
    )
