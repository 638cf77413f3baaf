"""Deduplicate, repartition and filter the quote feed, which may deliver a record more than once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.times import parse_quote_time
from bandwatch.operators.skew import HotKeys


def deduplicate_records(
    feed: DataFrame, *columns: str | Column, by_sorting: bool = False
) -> DataFrame:
    """Select ``seq`` and ``columns`` and drop duplicates. Rows with the same ``seq`` are assumed to be identical.

    Use ``by_sorting`` when the feed is already partitioned by ``seq`` or a subset of ``columns``. Each task then buffers
    its rows in one sort instead of two hash tables, and grouping by the leading ``columns`` needs no further sort.
    """
    records = feed.select("seq", *columns)
    if not by_sorting:
        return records.distinct()
    dedup_window = Window.partitionBy(*records.columns[1:], "seq").orderBy("seq")
    return (
        records.withColumn("_copy", F.row_number().over(dedup_window))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def repartition_records(feed: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by ``seq`` to co-locate duplicates, first deduplicating hot buckets to avoid skew."""
    # Counting by hash bucket keeps the aggregation small. An average bucket holds at most a quarter of the hot-key threshold.
    bucket = F.pmod(F.xxhash64("seq"), F.lit(8 * num_partitions))
    is_hot = F.xxhash64(bucket).isin(
        HotKeys(feed.select(bucket.alias("bucket")), ["bucket"]).hashes
    )
    return (
        feed.filter(~is_hot)
        .unionByName(feed.filter(is_hot).distinct())
        .repartition(num_partitions, "seq")
    )


def timestamped_quotes(feed: DataFrame) -> DataFrame:
    """Return records with a non-null ``asset_id`` and a parseable timestamp, added in UTC as ``quoted_at``."""
    return feed.withColumn("quoted_at", parse_quote_time("last_updated")).filter(
        F.col("asset_id").isNotNull() & F.col("quoted_at").isNotNull()
    )


def priced_quotes(feed: DataFrame) -> DataFrame:
    """Return timestamped quotes with a positive price."""
    return timestamped_quotes(feed).filter(F.col("current_price") > 0)
