"""Measure quote freshness at fetch time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.times import parse_quote_time, seconds_between
from bandwatch.operators.ordered import exact_medians
from bandwatch.operators.quotes import deduplicate_records
from bandwatch.sources.tables import read_table
from bandwatch.workspace import materialize

HOUR_SECONDS, DAY_SECONDS = 3600, 86400


def summarize_quote_ages(feed: DataFrame) -> DataFrame:
    """Aggregate quote ages in seconds per run date, counting unparseable, future, stale and other-day timestamps."""
    quoted_at, age = F.col("quoted_at"), F.col("age")
    ages = materialize(
        deduplicate_records(
            feed.withColumn("quoted_at", parse_quote_time("last_updated")),
            "run_date",
            seconds_between(quoted_at, F.col("fetched_at")).alias("age"),
            (quoted_at.cast("date") != F.col("run_date")).alias("is_other_day"),
        ).drop("seq")
    )
    daily_stats = ages.groupBy("run_date").agg(
        F.count("*").alias("records"),
        F.count_if(age.isNull()).alias("unreadable"),
        F.count_if(age < 0).alias("ahead"),
        F.count_if(age > HOUR_SECONDS).alias("over_hour"),
        F.count_if(age > DAY_SECONDS).alias("over_day"),
        F.count_if("is_other_day").alias("other_day"),
        F.max(age).cast("double").alias("max_age"),
    )
    return daily_stats.join(
        exact_medians(ages, ["run_date"], "age", "median_age"), "run_date", "left"
    ).select(
        "run_date",
        "records",
        "unreadable",
        "ahead",
        "over_hour",
        "over_day",
        "other_day",
        "median_age",
        "max_age",
    )


def quote_staleness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quote ages at fetch time and the number of quotes whose date differs from their run date."""
    return summarize_quote_ages(read_table(spark, data_dir, "market_feed"))
