"""Tune alert bands from historical price changes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.bands import breach_condition
from bandwatch.operators.clipping import sigma_clip
from bandwatch.operators.quotes import deduplicate_records
from bandwatch.operators.skew import MAX_GROUP_ROWS
from bandwatch.schemas import CHANGE_COLUMN, STORED_DECIMAL
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.sources.threshold_files import write_threshold_files
from bandwatch.workspace import materialize, new_output_path

# Candidate half widths, in percentage points. The first is the default band.
HALF_WIDTHS = tuple(map(Decimal, ("0.10", "0.50", "1", "2", "5", "10", "20", "50")))

# Minimum number of observed changes per symbol for a reliable estimate.
MIN_OBSERVATIONS = 20


def backtest_widths(
    snapshots: DataFrame, half_widths: Sequence[Decimal] = HALF_WIDTHS
) -> DataFrame:
    """For each half width, count the alerts that one symmetric band across all symbols would have raised.

    All widths are counted together in one aggregation by day and one by symbol, which avoids row fan-out.
    """
    change = F.col(CHANGE_COLUMN)
    indexed_widths = list(enumerate(half_widths))
    daily_counts = snapshots.groupBy("inserted_at").agg(
        F.count(change).alias("checked"),
        *[
            F.count_if(change < -width).alias(f"below_{i}")
            for i, width in indexed_widths
        ],
        *[
            F.count_if(change > width).alias(f"above_{i}")
            for i, width in indexed_widths
        ],
    )
    largest_moves = snapshots.groupBy("symbol").agg(F.max(F.abs(change)).alias("move"))
    symbol_counts = largest_moves.agg(
        F.array(*[F.count_if(F.col("move") > width) for _, width in indexed_widths])
    ).scalar()

    def summarize_width(i: int, width: Decimal) -> Column:
        alert_count = F.col(f"below_{i}") + F.col(f"above_{i}")
        return F.struct(
            F.lit(i).alias("index"),
            F.lit(width).cast(STORED_DECIMAL).alias("half_width"),
            F.zeroifnull(F.sum("checked")).alias("checked_rows"),
            F.zeroifnull(F.sum(f"below_{i}")).alias("below"),
            F.zeroifnull(F.sum(f"above_{i}")).alias("above"),
            F.min_by(
                "inserted_at",
                F.when(alert_count > 0, F.struct(-alert_count, "inserted_at")),
            ).alias("busiest_day"),
            F.zeroifnull(F.max(alert_count)).alias("busiest_day_alerts"),
        )

    summaries = daily_counts.agg(
        F.array(*[summarize_width(i, width) for i, width in indexed_widths]).alias(
            "outcomes"
        )
    )
    return (
        summaries.select(F.inline("outcomes"))
        .withColumn("alerted_symbols", F.get(symbol_counts, "index"))
        .select(
            "half_width",
            "checked_rows",
            "below",
            "above",
            "alerted_symbols",
            "busiest_day",
            "busiest_day_alerts",
        )
    )


def calibrate_bands(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Fit a band to each symbol's 5th and 95th percentile daily change, and count alerts under old and new bands."""
    observed_days = F.col("observed_days")
    proposals = (
        snapshots.groupBy("symbol")
        .agg(
            F.count(CHANGE_COLUMN).alias("observed_days"),
            F.sort_array(F.collect_list(CHANGE_COLUMN)).alias("changes"),
        )
        .filter(observed_days >= MIN_OBSERVATIONS)
        .withColumn(
            "new_min", F.element_at("changes", F.ceil(observed_days / 20).cast("int"))
        )
        .withColumn(
            "new_max",
            F.element_at("changes", F.ceil(19 * observed_days / 20).cast("int")),
        )
    )
    new_breaches = F.filter(
        "changes", lambda change: ~change.between(F.col("new_min"), F.col("new_max"))
    )
    old_breaches = F.filter(
        "changes", lambda change: breach_condition(change).isNotNull()
    )
    return proposals.join(
        bands.withColumn("has_rule", F.lit(True)), "symbol", "left"
    ).select(
        "symbol",
        observed_days,
        "new_min",
        "new_max",
        F.size(new_breaches).cast("bigint").alias("new_alerts"),
        F.when(F.col("has_rule"), F.size(old_breaches))
        .cast("bigint")
        .alias("old_alerts"),
    )


def propose_bands(
    snapshots: DataFrame, bands: DataFrame, documents_path: str
) -> DataFrame:
    """Calibrate bands and write them as threshold documents readable by ``read_threshold_files``."""
    proposals = materialize(calibrate_bands(snapshots, bands))
    write_threshold_files(
        proposals.withColumnsRenamed({"new_min": "min_t", "new_max": "max_t"}),
        documents_path,
    )
    return proposals


def check_adaptive_bands(
    snapshots: DataFrame,
    warm_up: int = 10,
    alpha: float = 0.06,
    sigmas: float = 3.0,
    min_half_width: float = 0.1,
) -> DataFrame:
    """Check each change after a symbol's first ``warm_up`` observations against a band based on recent volatility.

    The variance is an exponentially weighted moving average with smoothing factor ``alpha``. Changes are clipped to the
    band first, so one outlier cannot inflate it. This makes it a recurrence, evaluated over each symbol's daily series.
    """

    def compute_half_width(variance: Column) -> Column:
        return F.greatest(F.lit(min_half_width), sigmas * F.sqrt(variance))

    def append_next_variance(variances: Column, change: Column) -> Column:
        variance = F.element_at(variances, -1)
        clipped_change = F.least(F.abs(change), compute_half_width(variance))
        return F.concat(
            variances,
            F.array((1 - alpha) * variance + alpha * (clipped_change * clipped_change)),
        )

    series = (
        snapshots.filter(F.col(CHANGE_COLUMN).isNotNull())
        .groupBy("symbol")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("inserted_at", F.col(CHANGE_COLUMN).alias("pct"))
                )
            ).alias("days")
        )
        .filter(F.size("days") > warm_up)
    )
    changes = F.col("days.pct").cast("array<double>")
    sum_of_squares = F.aggregate(
        F.slice(changes, 1, warm_up),
        F.lit(0.0),
        lambda acc, change: acc + change * change,
    )
    update_changes = F.slice(changes, warm_up + 1, F.size("days") - warm_up - 1)
    variances = F.aggregate(
        update_changes, F.array(sum_of_squares / warm_up), append_next_variance
    )
    checked_days = F.arrays_zip(
        F.slice("days", warm_up + 1, F.size("days")).alias("day"),
        F.transform(variances, compute_half_width).alias("half_width"),
    )
    half_width = F.col("half_width")
    condition = F.coalesce(
        breach_condition(F.col("day.pct"), -half_width, half_width), F.lit("inside")
    )
    daily_bands = series.select("symbol", F.inline(checked_days))
    return daily_bands.select(
        "symbol", "day.*", half_width, condition.alias("condition")
    )


def fit_clipped_bands(
    feed: DataFrame, sigmas: float = 3.0, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Estimate each symbol's normal range of unrounded changes, removing outliers by sigma clipping."""
    changes = feed.dropna(subset=["symbol", CHANGE_COLUMN])
    records = deduplicate_records(
        changes, "symbol", F.col(CHANGE_COLUMN).cast("double").alias("value")
    )
    return sigma_clip(
        materialize(records.drop("seq")),
        "symbol",
        sigmas,
        max_group_rows,
        MIN_OBSERVATIONS,
    )


def band_width_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert volume of the default band and wider bands over the full history."""
    return backtest_widths(read_table(spark, data_dir, "market_history"))


def band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a band per symbol that would have alerted on at most 10% of its days."""
    history, bands = read_tables(spark, data_dir, "market_history", "alert_bands")
    return propose_bands(history, bands, new_output_path(spark, "proposed-bands"))


def adaptive_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot against a band based on its symbol's recent volatility."""
    return check_adaptive_bands(read_table(spark, data_dir, "market_history"))


def clipped_band_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a band to each symbol's raw quotes, excluding outliers."""
    return fit_clipped_bands(read_table(spark, data_dir, "market_feed"))
