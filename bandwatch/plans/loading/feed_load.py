"""Load the quote feed with record-level validation, quarantine and dry-run previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators import merge
from bandwatch.operators.conform import (
    latest_daily_snapshots,
    faulty_columns,
    invalid_records,
    require_valid,
    to_snapshots,
    filter_valid_records,
)
from bandwatch.operators.daily import collect_distinct_days
from bandwatch.operators.ranking import latest_per_key
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.workspace import new_output_path


def load_feed(
    feed: DataFrame, table: DayTable, quarantine: DayTable, strict: bool = False
) -> None:
    """Upsert the latest valid record per symbol and day. Existing rows may be updated but are never deleted.

    Invalid records go to ``quarantine`` or, if ``strict``, raise an error before anything is written.
    """
    if strict:
        require_valid(feed)
    # Invalid records are also keyed by seq, so one pass and one shuffle deduplicate both valid and rejected rows.
    is_rejected = F.col("reasons") != ""
    checked = feed.withColumn("reasons", faulty_columns()).withColumn(
        "refused_seq", F.when(is_rejected, F.col("seq"))
    )
    deduplicated = latest_per_key(
        checked, ["symbol", "run_date", "refused_seq"], ["seq"]
    )
    batch = to_snapshots(
        deduplicated.withColumn(
            "refused", F.when(is_rejected, F.struct(*quarantine.schema))
        ),
        ["refused"],
    )
    table.upsert(
        batch.withColumn(
            "inserted_at", F.when(F.col("refused").isNull(), F.col("inserted_at"))
        ),
        set_aside=lambda rejected: quarantine.append_new(rejected.select("refused.*")),
    )


def preview_load(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows that ``load_feed`` would insert, update or leave unchanged, without writing anything."""
    incoming = latest_daily_snapshots(filter_valid_records(feed), ["seq"])
    existing = snapshots.filter(
        F.col("inserted_at").isin(collect_distinct_days(feed, "run_date"))
    )
    return merge.changes(existing, incoming).select(
        "id", "seq", "change_kind", "changed_columns"
    )


def _copy_history_table(spark: SparkSession, data_dir: str, path: str) -> DayTable:
    table = stores.snapshots(spark, path)
    table.create_if_absent(read_table(spark, data_dir, "market_history"))
    return table


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return each feed record that fails snapshot validation, listing all of its invalid columns."""
    quarantine = stores.feed_quarantine(spark, new_output_path(spark, "quarantine"))
    quarantine.append_new(
        invalid_records(read_table(spark, data_dir, "market_feed")).distinct()
    )
    return quarantine.read().select("seq", "batch_id", "run_date", "symbol", "reasons")


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into a copy of the history and return the resulting table."""
    output_dir = new_output_path(spark, "feed-load")
    table = _copy_history_table(spark, data_dir, f"{output_dir}/snapshots")
    load_feed(
        read_table(spark, data_dir, "market_feed"),
        table,
        stores.feed_quarantine(spark, f"{output_dir}/quarantine"),
    )
    return table.read()


def upsert_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows and columns of the history would change if the feed were loaded."""
    return preview_load(*read_tables(spark, data_dir, "market_feed", "market_history"))


def feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one snapshot row per symbol and day from the feed alone, with keys, rounded values and UTC timestamps."""
    return latest_daily_snapshots(
        filter_valid_records(read_table(spark, data_dir, "market_feed")), ["seq"]
    ).drop("seq")


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the history after an update-only feed load, which corrects existing rows and inserts none."""
    table = _copy_history_table(
        spark, data_dir, new_output_path(spark, "refreshed-snapshots")
    )
    table.update(feed_snapshots(spark, data_dir))
    return table.read()


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the history after an insert-only feed load, which adds missing rows and updates none."""
    table = _copy_history_table(
        spark, data_dir, new_output_path(spark, "appended-snapshots")
    )
    table.append_new(feed_snapshots(spark, data_dir))
    return table.read()
