"""Daily rankings of the market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.conform import latest_daily_snapshots, filter_valid_records
from bandwatch.operators.daily import daily_window
from bandwatch.operators.ordered import with_row_number
from bandwatch.operators.ranking import (
    PAGE_SIZE,
    market_cap_order,
    top_assets_per_day,
    listing_page,
    top_per_group,
)
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.workspace import materialize


def rank_in_pages(snapshots: DataFrame, per_page: int = PAGE_SIZE) -> DataFrame:
    """Rank and paginate each day's assets by market cap. ``rank_gap`` is the source's rank minus the computed rank."""
    rank = F.col("cap_rank")
    assets = snapshots.select("inserted_at", "symbol", "market_cap", "market_cap_rank")
    return with_row_number(
        assets, ["inserted_at"], market_cap_order(), "cap_rank"
    ).select(
        "inserted_at",
        rank,
        F.ceil(rank / per_page).alias("page_no"),
        ((rank - 1) % per_page + 1).cast("int").alias("pos"),
        "symbol",
        "market_cap",
        (F.col("market_cap_rank") - rank).alias("rank_gap"),
    )


def get_current_listing(
    feed: DataFrame, page_no: int = 1, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Return one listing page for the feed's latest run date, using each symbol's last valid quote of that day."""
    latest_records = feed.filter(
        F.col("run_date") == feed.agg(F.max("run_date")).scalar()
    )
    return listing_page(
        latest_daily_snapshots(filter_valid_records(latest_records), ["seq"]).drop(
            "seq"
        ),
        page_no,
        per_page,
    )


def find_top_movers(snapshots: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return each day's top ``n`` gainers and losers, breaking ties by descending market cap."""
    pct = F.col("pct")
    moves = snapshots.withColumn("pct", F.col(CHANGE_COLUMN)).filter(pct != 0)
    with_side = moves.withColumn("side", F.when(pct > 0, "gainer").otherwise("loser"))
    ranked = top_per_group(
        with_side,
        ["inserted_at", "side"],
        [F.abs(pct).desc(), *market_cap_order()],
        n,
        "move_rank",
    )
    return ranked.select(
        "inserted_at", "side", "move_rank", "symbol", pct, "current_price", "market_cap"
    )


def find_membership_changes(
    snapshots: DataFrame, bands: DataFrame, n: int = PAGE_SIZE
) -> DataFrame:
    """Find symbols that entered or left the top ``n`` since the previous stored day, and flag those with a rule."""
    daily_ranks = (
        top_assets_per_day(snapshots, n)
        .groupBy("inserted_at")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "cap_rank"))).alias(
                "now"
            )
        )
        .withColumns(
            {
                "previous_day": F.lag("inserted_at").over(daily_window()),
                "before": F.lag("now").over(daily_window()),
            }
        )
    )
    current_rank = F.col("now")[F.col("symbol")]
    previous_rank = F.col("before")[F.col("symbol")]
    changes = materialize(
        daily_ranks.withColumn(
            "symbol", F.explode(F.array_union(F.map_keys("now"), F.map_keys("before")))
        )
        .filter(current_rank.isNull() | previous_rank.isNull())
        .select(
            "inserted_at",
            "symbol",
            "previous_day",
            F.when(previous_rank.isNull(), "entered")
            .otherwise("left")
            .alias("movement"),
            F.coalesce(current_rank, previous_rank).alias("cap_rank"),
        )
    )
    # Semi-join down to the few relevant rules first to avoid shuffling the rule table.
    rules = bands.join(changes, "symbol", "left_semi").select(
        "symbol", F.lit(True).alias("has_rule")
    )
    return changes.join(rules, "symbol", "left").select(
        *changes.columns, F.col("has_rule").isNotNull().alias("has_rule")
    )


def market_cap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all assets by market cap for every stored day, in pages of ten."""
    return rank_in_pages(read_table(spark, data_dir, "market_history"))


def current_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the current listing: the ten largest assets on the feed's latest run date."""
    return get_current_listing(read_table(spark, data_dir, "market_feed"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return find_top_movers(read_table(spark, data_dir, "market_history"))


def top_ten_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that enter or leave the top ten between consecutive stored days."""
    return find_membership_changes(
        *read_tables(spark, data_dir, "market_history", "alert_bands")
    )
