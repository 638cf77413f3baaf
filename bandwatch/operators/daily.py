"""Windows and joins whose size is bounded by the number of days, regardless of the number of assets.

The snapshot table has at most one row per symbol and day, so neither a symbol's time series nor a table of daily totals
has more rows than the number of days covered.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Partition for rows whose date is missing or outside the plausible range for market quotes.
FALLBACK_PARTITION_DATE = date(1970, 1, 1)
_VALID_DATE_RANGE = (date(2000, 1, 1), date(2099, 12, 31))


def partition_date(day: Column) -> Column:
    """Map an unvalidated date to its partition, using a fallback so dirty data cannot create unbounded partitions."""
    return F.when(day.between(*_VALID_DATE_RANGE), day).otherwise(
        F.lit(FALLBACK_PARTITION_DATE)
    )


def symbol_window() -> WindowSpec:
    """Return a window over each symbol's snapshots, oldest first. Range frames are measured in calendar days."""
    return Window.partitionBy("symbol").orderBy(F.unix_date("inserted_at"))


def daily_window(date_col: str = "inserted_at") -> WindowSpec:
    """Return a window over a table with one row per day, oldest first. Range frames are measured in calendar days."""
    return Window.orderBy(F.unix_date(date_col))


def join_daily(
    df: DataFrame,
    daily_df: DataFrame,
    date_col: str = "inserted_at",
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a table with one row per day, to avoid shuffling ``df``."""
    return df.join(F.broadcast(daily_df), date_col, how)


def days_before_latest(snapshots: DataFrame) -> Column:
    """Return the number of calendar days from a row's ``inserted_at`` to the latest date in ``snapshots``."""
    return F.datediff(snapshots.agg(F.max("inserted_at")).scalar(), "inserted_at")


def collect_distinct_days(df: DataFrame, date_col: str) -> set[date]:
    """Collect the distinct values of a date column, for pruning other tables to the same dates."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def filter_date_range(
    snapshots: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return the rows from ``first_day`` to ``last_day`` inclusive. Either bound may be ``None``."""
    if first_day:
        snapshots = snapshots.filter(F.col("inserted_at") >= first_day)
    return snapshots.filter(F.col("inserted_at") <= last_day) if last_day else snapshots


def stored_days(snapshots: DataFrame) -> DataFrame:
    """Return each distinct ``inserted_at``, with the preceding stored date as ``previous_day``."""
    return (
        snapshots.select("inserted_at")
        .distinct()
        .withColumn("previous_day", F.lag("inserted_at").over(daily_window()))
    )
