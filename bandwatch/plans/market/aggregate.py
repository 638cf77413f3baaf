"""Market-wide metrics: size, concentration, price index, betas and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.numbers import exact_sum
from bandwatch.operators.daily import daily_window, join_daily, stored_days
from bandwatch.operators.ranking import PAGE_SIZE, top_assets_per_day
from bandwatch.operators.similarity import find_similar_pairs
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sources.tables import read_table
from bandwatch.workspace import materialize

INDEX_BASE = 100.0

# Relative tolerance within which two floating-point quotients are treated as equal.
_ROUNDING_TOLERANCE = 1e-15


def compute_daily_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute daily breadth, volume, total market cap, top-ten share and Herfindahl index (sum of squared shares)."""
    cap = F.when(F.col("market_cap") > 0, F.col("market_cap"))
    total_cap = F.col("total_cap").cast("double")
    daily_totals = snapshots.groupBy("inserted_at").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.col(CHANGE_COLUMN) > 0).alias("gainers"),
        F.count_if(F.col(CHANGE_COLUMN) < 0).alias("losers"),
        exact_sum(F.col("total_volume")).alias("volume"),
        exact_sum(cap).alias("total_cap"),
        F.sum(F.pow(cap, 2)).alias("squared_caps"),
    )
    top_assets = top_assets_per_day(snapshots.filter(F.col("market_cap") > 0))
    top_caps = top_assets.groupBy("inserted_at").agg(
        exact_sum(cap).cast("double").alias("top_cap")
    )
    shares = {
        "top_ten_share": F.col("top_cap") / total_cap,
        "concentration": F.col("squared_caps") / total_cap**2,
    }
    return (
        join_daily(daily_totals, top_caps, how="left")
        .withColumns(shares)
        .drop("top_cap", "squared_caps")
    )


def compute_chained_index(snapshots: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Compute a cap-weighted price index of the ``n`` largest assets, rebalanced on every stored day.

    Daily growth is measured on the previous day's basket, using only the ``members`` that still have a price.
    """
    priced = snapshots.filter(F.col("current_price") > 0)
    days = stored_days(snapshots)
    baskets = top_assets_per_day(priced.filter(F.col("market_cap") > 0), n).select(
        F.col("inserted_at").alias("previous_day"),
        "symbol",
        F.col("market_cap").cast("double").alias("weight"),
        F.col("current_price").cast("double").alias("bought_at"),
    )
    # Materialize the holdings so Spark knows they are small enough to broadcast, avoiding a shuffle of the snapshots.
    holdings = materialize(join_daily(baskets, days, "previous_day"))
    price_ratio = F.col("current_price").cast("double") / F.col("bought_at")
    growth = (
        priced.join(holdings, ["inserted_at", "symbol"])
        .groupBy("inserted_at")
        .agg(
            F.count("*").cast("int").alias("members"),
            (F.sum(F.col("weight") * price_ratio) / F.sum("weight")).alias("growth"),
        )
    )
    return (
        join_daily(days.drop("previous_day"), growth, how="left")
        .fillna({"members": 0, "growth": 1.0})
        .withColumn(
            "index_level", INDEX_BASE * F.product("growth").over(daily_window())
        )
    )


def fit_betas(snapshots: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit a least-squares regression of each symbol's daily change on the market's cap-weighted mean change."""
    cap = F.col("market_cap")
    pct = F.col(CHANGE_COLUMN).cast("double")
    market_move = F.col("market_move")
    changes = snapshots.filter(F.col(CHANGE_COLUMN).isNotNull())
    # Sum as decimals unless that overflows, so floating-point summation order does not give a flat market a slope.
    weighted_sum = F.coalesce(
        F.try_sum(F.col(CHANGE_COLUMN) * cap.cast("decimal(19,0)")).cast("double"),
        F.sum(pct * cap),
    )
    weighted_mean = weighted_sum / exact_sum(cap).cast("double")
    market = (
        changes.filter(cap > 0)
        .groupBy("inserted_at")
        .agg(weighted_mean.alias("market_move"))
    )
    both_vary = (F.max(CHANGE_COLUMN) > F.min(CHANGE_COLUMN)) & (
        F.max(market_move) - F.min(market_move)
        > _ROUNDING_TOLERANCE * F.max(F.abs(market_move))
    )
    return (
        join_daily(changes, market)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observed_days"),
            F.regr_intercept(pct, market_move).alias("alpha"),
            F.regr_slope(pct, market_move).alias("beta"),
            F.regr_r2(pct, market_move).alias("r_squared"),
            both_vary.alias("both_vary"),
        )
        .filter((F.col("observed_days") >= min_days) & F.col("both_vary"))
        .drop("both_vary")
    )


def find_correlated_pairs(
    snapshots: DataFrame, min_similarity: float = 0.85, min_days: int = 30
) -> DataFrame:
    """Find symbol pairs whose mean-centred daily changes have a cosine similarity of at least ``min_similarity``.

    Uses hashing instead of comparing all pairs. It may miss about 1% of matches but returns no false positives.
    """
    pct = F.col(CHANGE_COLUMN)
    dated_change = F.struct(
        F.unix_date("inserted_at").alias("day"), pct.cast("double").alias("pct")
    )
    series = (
        snapshots.filter(pct.isNotNull())
        .groupBy("symbol")
        .agg(
            F.collect_list(dated_change).alias("days"),
            (F.sum(pct).cast("double") / F.count("*")).alias("mean"),
            ((F.count("*") >= min_days) & (F.max(pct) > F.min(pct))).alias(
                "is_comparable"
            ),
        )
        .filter("is_comparable")
    )
    vectors = series.select(
        F.col("symbol").alias("key"),
        F.col("days.day").alias("indices"),
        F.transform("days.pct", lambda change: change - F.col("mean")).alias("values"),
    )
    return find_similar_pairs(vectors, min_similarity).toDF(
        "symbol_a", "symbol_b", "similarity", "common_days"
    )


def market_concentration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily market size and concentration, including the market share of the ten largest assets."""
    return compute_daily_concentration(read_table(spark, data_dir, "market_history"))


def top_ten_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index of the ten largest assets."""
    return compute_chained_index(read_table(spark, data_dir, "market_history"))


def market_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each symbol's daily change is explained by the market."""
    return fit_betas(read_table(spark, data_dir, "market_history"))


def comoving_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated symbol pairs, which raise redundant alerts."""
    return find_correlated_pairs(read_table(spark, data_dir, "market_history"))
