"""Detect symbols that do not uniquely identify an asset. Snapshots and rules are keyed by symbol, so these mix data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.components import component_roots
from bandwatch.operators.ordered import (
    nearest_non_null,
    running_count,
    with_running_aggregates,
)
from bandwatch.operators.quotes import deduplicate_records, repartition_records
from bandwatch.operators.skew import HotKeys, join_lookup
from bandwatch.sources.tables import read_table
from bandwatch.workspace import materialize, new_output_path, write_table

_COLLISION_COLUMNS = ["symbol", "run_date", "asset_id", "market_cap"]


def find_collisions(feed: DataFrame) -> DataFrame:
    """Return symbol-days shared by multiple assets. ``displaced`` means the last quote is not the largest asset's."""
    labelled = feed.dropna(subset=["symbol", "asset_id"])
    quotes = labelled.select("seq", *_COLLISION_COLUMNS)
    is_hot_key = F.xxhash64("symbol").isin(HotKeys(quotes, ["symbol"]).hashes)
    # Without an explicit count, Spark coalesces by compressed size, which packs similar rows into a few large tasks.
    num_partitions = max(
        int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        quotes.rdd.getNumPartitions(),
    )
    # Aggregate each regular symbol-day in one task. Spread hot keys across tasks and merge only their per-asset totals.
    regular_quotes = quotes.filter(~is_hot_key).repartition(
        num_partitions, "symbol", "run_date"
    )
    hot_quotes = repartition_records(quotes.filter(is_hot_key), num_partitions)
    return _summarize_collisions(regular_quotes).unionByName(
        _summarize_collisions(hot_quotes)
    )


def _summarize_collisions(quotes: DataFrame) -> DataFrame:
    records = deduplicate_records(quotes, *_COLLISION_COLUMNS, by_sorting=True)
    asset_stats = records.groupBy("symbol", "run_date", "asset_id").agg(
        F.count("*").alias("records"),
        F.max("seq").alias("last"),
        F.max(F.struct("market_cap", "seq")).alias("largest"),
    )
    return (
        asset_stats.groupBy("symbol", "run_date")
        .agg(
            F.count("*").alias("assets"),
            F.sum("records").alias("records"),
            F.max_by("asset_id", "last").alias("last_asset_id"),
            F.max_by("asset_id", "largest").alias("largest_asset_id"),
        )
        .filter(F.col("assets") > 1)
        .withColumn("displaced", F.col("last_asset_id") != F.col("largest_asset_id"))
    )


def build_label_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an asset's consecutive records sharing a symbol and name."""
    label = F.struct("symbol", "name")
    labelled = feed.dropna(subset=["asset_id", "symbol", "name"])
    records = deduplicate_records(labelled, "asset_id", "symbol", "name", "fetched_at")
    with_previous_label = with_running_aggregates(
        records,
        ["asset_id"],
        ["seq"],
        earlier={"label_before": nearest_non_null(label)},
        later={"records_after": running_count()},
    )
    version_starts = materialize(
        with_previous_label.filter(~label.eqNullSafe(F.col("label_before"))).drop(
            "label_before"
        )
    )

    next_start = nearest_non_null(F.struct("fetched_at", "records_after"))
    versions = with_running_aggregates(
        version_starts,
        ["asset_id"],
        ["seq"],
        {"versions_before": running_count()},
        {"next": next_start},
    )
    return versions.select(
        "asset_id",
        (F.col("versions_before") + 1).alias("version_no"),
        "symbol",
        "name",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.col("records_after") - F.coalesce("next.records_after", F.lit(-1))).alias(
            "records"
        ),
    )


def find_connected_assets(feed: DataFrame) -> DataFrame:
    """Group assets into connected components linked by shared symbols, each identified by its smallest asset ID."""
    labelled = feed.filter(F.col("asset_id").isNotNull() & (F.col("symbol") != ""))
    asset_symbols = materialize(labelled.select("asset_id", "symbol").distinct())
    # Linking a symbol's assets to its smallest asset ID connects them all with only one edge per asset.
    owners = asset_symbols.groupBy("symbol").agg(F.min("asset_id").alias("owner"))
    edges = materialize(
        join_lookup(asset_symbols, owners, ["symbol"]).select("asset_id", "owner")
    )
    roots = component_roots(edges).withColumnRenamed("node", "asset_id")

    members = materialize(
        edges.groupBy("asset_id")
        .agg(F.count_if(F.col("asset_id") == F.col("owner")).alias("owned_symbols"))
        .join(roots, "asset_id", "left")
        .select(
            "asset_id",
            F.coalesce("root", "asset_id").alias("group_id"),
            "owned_symbols",
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_assets"),
        F.sum("owned_symbols").alias("group_symbols"),
    )
    members_with_sizes = join_lookup(members, group_sizes, ["group_id"])
    return members_with_sizes.select(
        "asset_id", "group_id", "group_assets", "group_symbols"
    )


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily keys where one asset's quote would overwrite another's."""
    return find_collisions(read_table(spark, data_dir, "market_feed"))


def asset_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a versioned asset dimension that tracks symbol and name changes."""
    return write_table(
        build_label_history(read_table(spark, data_dir, "market_feed")),
        new_output_path(spark, "asset-labels"),
    )


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of assets whose histories and rules overlap through shared, renamed or reassigned symbols."""
    return find_connected_assets(read_table(spark, data_dir, "market_feed"))
