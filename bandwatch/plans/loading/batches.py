"""Load each feed poll as an atomic batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators import merge
from bandwatch.operators.conform import (
    latest_daily_snapshots,
    faulty_columns,
    snapshot_id,
)
from bandwatch.operators.daily import collect_distinct_days
from bandwatch.operators.quotes import deduplicate_records
from bandwatch.operators.skew import join_lookup
from bandwatch.schemas import Schema
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sources.tables import read_table
from bandwatch.workspace import materialize, new_output_path, scratch_scope

BATCH_LEDGER_SCHEMA: Schema = {
    "batch_id": "bigint",
    "records": "bigint",
    "invalid_records": "bigint",
    "committed": "boolean",
    "inserted": "bigint",
    "updated": "bigint",
    "run_date": "date",
}


def batch_ledger(spark: SparkSession, path: str) -> DayTable:
    """Return the ledger of per-batch load results, partitioned by each batch's earliest run date."""
    return DayTable(spark, path, BATCH_LEDGER_SCHEMA, "run_date", ["batch_id"])


@scratch_scope()
def load_batches(feed: DataFrame, table: DayTable, ledger: DayTable) -> None:
    """Commit each batch whose records are all valid, and reject all other batches in full.

    Uses a single upsert that is equivalent to upserting the batches sequentially in ``batch_id`` order: the first
    committed batch containing an id inserts the row, and the last one determines its final values.
    """
    batch_stats = materialize(
        deduplicate_records(
            feed, "batch_id", "run_date", (faulty_columns() != "").alias("is_invalid")
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if("is_invalid").alias("invalid_records"),
            F.min("run_date").alias("run_date"),
        )
        .withColumn("committed", F.col("invalid_records") == 0)
    )
    aborted_batches = batch_stats.filter(~F.col("committed")).select("batch_id")
    committed_records = join_lookup(
        feed, aborted_batches, ["batch_id"], how="left_anti"
    )

    table.recover()
    table.create_if_absent()
    existing = table.read(collect_distinct_days(feed, "run_date"))
    batch_keys = committed_records.select(
        "batch_id", snapshot_id().alias("id")
    ).distinct()
    first_batch_per_id = batch_keys.groupBy("id").agg(
        F.min("batch_id").alias("batch_id")
    )
    insert_counts = (
        merge.find_new_rows(existing, first_batch_per_id)
        .groupBy("batch_id")
        .agg(F.count("*").alias("inserted"))
    )
    upsert_counts = batch_keys.groupBy("batch_id").agg(F.count("*").alias("touched"))
    ledger_entries = (
        batch_stats.join(upsert_counts, "batch_id", "left")
        .join(insert_counts, "batch_id", "left")
        .fillna(0, ["touched", "inserted"])
        .withColumn("updated", F.col("touched") - F.col("inserted"))
    )
    # Write the ledger first: after the upsert, a rerun could no longer distinguish inserts from updates.
    ledger.append_new(ledger_entries)
    table.upsert(latest_daily_snapshots(committed_records, ["batch_id", "seq"]))


def atomic_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed poll as an atomic batch into a copy of the history, and return the ledger."""
    output_dir = new_output_path(spark, "batch-load")
    table = stores.snapshots(spark, f"{output_dir}/snapshots")
    ledger = batch_ledger(spark, f"{output_dir}/ledger")
    table.create_if_absent(read_table(spark, data_dir, "market_history"))
    load_batches(read_table(spark, data_dir, "market_feed"), table, ledger)
    return ledger.read().drop("run_date")
