"""Migrate the history from symbol keys to the source's asset ids.

Keying by asset id keeps a renamed asset in one time series and distinguishes assets that share a symbol.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.ranking import top_per_group
from bandwatch.operators.skew import join_lookup
from bandwatch.schemas import SNAPSHOT_SCHEMA
from bandwatch.sinks.day_table import DayTable
from bandwatch.sources.tables import read_tables
from bandwatch.workspace import materialize, new_output_path, replace_table

MIGRATED = "migrated"


def asset_snapshots(spark: SparkSession, path: str) -> DayTable:
    """Return the history table keyed by asset and day."""
    return DayTable(
        spark,
        path,
        {"asset_id": "string", **SNAPSHOT_SCHEMA},
        "inserted_at",
        ["asset_id", "inserted_at"],
    )


def assign_assets(snapshots: DataFrame, feed: DataFrame) -> DataFrame:
    """Add a ``candidates`` count, an ``asset_id`` if the match is unique, and a ``status`` to each snapshot.

    A candidate is a feed asset that matches the row on symbol and on either name or logo. Rows with no candidate are
    ``unknown``, and rows with several are ``ambiguous``. For each asset and day, the row with the latest quote is
    ``migrated``, with ties broken by lowest id, and the others are ``superseded``.
    """

    def extract_match_keys(df: DataFrame, id_col: str, image_col: str) -> DataFrame:
        match_keys = df.select(
            id_col,
            "symbol",
            F.posexplode(F.array("name", image_col)).alias("field", "text"),
        )
        return match_keys.dropna().distinct()

    # A symbol's name and logo rarely change, so look up each distinct label once rather than once per day.
    labelled = snapshots.withColumn("label", F.struct("symbol", "name", "image_url"))
    feed_keys = materialize(extract_match_keys(feed, "asset_id", "image"))
    snapshot_keys = materialize(extract_match_keys(labelled, "label", "image_url"))
    candidate_count = F.col("candidates")
    asset_lookup = (
        join_lookup(feed_keys, snapshot_keys, ["symbol", "field", "text"])
        .groupBy("label")
        .agg(
            F.count_distinct("asset_id").alias("candidates"),
            F.min("asset_id").alias("asset_id"),
        )
        .withColumn("asset_id", F.when(candidate_count == 1, F.col("asset_id")))
    )
    enriched = materialize(
        labelled.join(asset_lookup, "label", "left")
        .drop("label")
        .fillna(0, ["candidates"])
    )

    order_by = [F.desc_nulls_last("last_updated"), F.asc("id")]
    latest_rows = top_per_group(
        enriched.filter(candidate_count == 1),
        ["asset_id", "inserted_at"],
        order_by,
        1,
        "place",
    )
    status = (
        F.when(candidate_count == 0, "unknown")
        .when(candidate_count > 1, "ambiguous")
        .when(F.col("place").isNull(), "superseded")
        .otherwise(MIGRATED)
    )
    return (
        enriched.join(latest_rows.select("id", "place"), "id", "left")
        .withColumn("status", status)
        .drop("place")
    )


def migrate_to_assets(
    snapshots: DataFrame, feed: DataFrame, table: DayTable, quarantine_path: str
) -> DataFrame:
    """Create ``table`` from the migrated rows and write all others, with their status, to ``quarantine_path``.

    ``snapshots`` is not modified. An interrupted migration can be rerun; a completed one is never overwritten.
    """
    if table.exists():
        raise FileExistsError(f"{table.path} already holds a table")
    assigned = materialize(assign_assets(snapshots, feed))
    replace_table(assigned.filter(F.col("status") != MIGRATED), quarantine_path)
    table.create_if_absent(assigned.filter(F.col("status") == MIGRATED))
    return assigned


def asset_keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history to a table keyed by asset and day, and return each row's migration status."""
    output_dir = new_output_path(spark, "migration")
    history, feed = read_tables(spark, data_dir, "market_history", "market_feed")
    assigned = migrate_to_assets(
        history,
        feed,
        asset_snapshots(spark, f"{output_dir}/snapshots"),
        f"{output_dir}/set-aside",
    )
    return assigned.select(
        "id", "symbol", "inserted_at", "asset_id", "candidates", "status"
    )
