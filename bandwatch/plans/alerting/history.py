"""Check market history against the primary recipient's alert bands."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions import messages
from bandwatch.functions.text import ascii_lower
from bandwatch.operators import alerts
from bandwatch.operators.conform import latest_daily_snapshots, filter_valid_records
from bandwatch.operators.daily import filter_date_range
from bandwatch.operators.ranking import PAGE_SIZE, top_assets_per_day
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sinks.outbox import queue_breaches
from bandwatch.sources.tables import read_tables
from bandwatch.workspace import new_output_path, replace_table


@dataclass(frozen=True)
class BandCheckResult:
    """Breaches with their formatted alert messages, and the snapshots skipped because they have no matching rule."""

    alerts: DataFrame
    without_rule: DataFrame


def check_history(
    snapshots: DataFrame,
    bands: DataFrame,
    outbox: DayTable,
    first_day: date | None = None,
    last_day: date | None = None,
    to_email: str = alerts.DEFAULT_RECIPIENT,
    from_email: str = alerts.DEFAULT_SENDER,
    strict: bool = False,
    unruled_report: str | None = None,
) -> BandCheckResult:
    """Check snapshots, optionally within a date range, and queue any breaches not already in the outbox.

    If ``unruled_report`` is set, rows without a matching rule overwrite the table at that path. With ``strict``, any
    such row raises an error after the report is written and before anything is queued.
    """
    snapshots = filter_date_range(snapshots, first_day, last_day)
    without_rule = alerts.filter_missing_band(snapshots, bands).select(
        "id", "symbol", "inserted_at", CHANGE_COLUMN
    )
    if unruled_report:
        without_rule = replace_table(without_rule, unruled_report)
    if strict:
        alerts.require_bands(snapshots, bands)
    breaches = alerts.find_snapshot_breaches(snapshots, bands)
    queue_breaches(breaches, outbox, to_email, from_email)
    message_columns = [messages.subject(), messages.body(), messages.log_line()]
    formatted_alerts = breaches.select(
        "id",
        "symbol",
        "inserted_at",
        "pct",
        "min_t",
        "max_t",
        "condition",
        *message_columns,
    )
    return BandCheckResult(formatted_alerts, without_rule)


def find_top_asset_breaches(
    feed: DataFrame, bands: DataFrame, top_n: int = PAGE_SIZE
) -> DataFrame:
    """Return band breaches in the latest valid quotes of each day's ``top_n`` assets by market cap. Nothing is written."""
    latest_snapshots = latest_daily_snapshots(filter_valid_records(feed), ["seq"])
    return alerts.find_snapshot_breaches(
        top_assets_per_day(latest_snapshots, top_n), bands
    ).select(
        "id",
        "symbol",
        "inserted_at",
        "cap_rank",
        "pct",
        "min_t",
        "max_t",
        "condition",
        messages.subject(),
    )


def find_symbols_without_rules(
    snapshots: DataFrame, bands: DataFrame, strict: bool = False
) -> DataFrame:
    """Return stored symbols with no matching rule. ``near_rule`` is a rule symbol differing only in case or padding.

    With ``strict``, raise an error if any symbol has no rule.
    """
    if strict:
        alerts.require_bands(snapshots, bands)
    normalized_symbol = ascii_lower(F.trim("symbol")).alias("folded")
    symbol_stats = snapshots.groupBy("symbol").agg(
        F.count("*").alias("stored_rows"),
        F.min("inserted_at").alias("first_day"),
        F.max("inserted_at").alias("last_day"),
        F.min("market_cap_rank").alias("best_rank"),
    )
    rule_lookup = bands.groupBy(normalized_symbol).agg(
        F.min("symbol").alias("near_rule")
    )
    return (
        alerts.filter_missing_band(symbol_stats, bands)
        .select("*", normalized_symbol)
        .join(rule_lookup, "folded", "left")
        .drop("folded")
    )


def history_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and return one formatted alert per stored row outside its band.

    Rows without a matching rule are written to a report next to the outbox.
    """
    output_path = new_output_path(spark, "band-check")
    history, bands = read_tables(spark, data_dir, "market_history", "alert_bands")
    return check_history(
        history,
        bands,
        stores.outbox(spark, f"{output_path}/outbox"),
        unruled_report=f"{output_path}/unruled",
    ).alerts


def top_ten_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return band breaches in the feed for each day's top ten assets by market cap."""
    return find_top_asset_breaches(
        *read_tables(spark, data_dir, "market_feed", "alert_bands")
    )


def symbols_without_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored symbols that cannot trigger alerts because they have no matching rule."""
    return find_symbols_without_rules(
        *read_tables(spark, data_dir, "market_history", "alert_bands")
    )
