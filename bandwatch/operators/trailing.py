"""As-of joins and trailing window aggregates over per-key time series, without a range join.

Rows are bucketed into time blocks, and each block also receives the previous block's rows that fall within its lookback.
Regular blocks use an expanding window frame. In oversized blocks, each row is placed on a timeline as both a data row
and a probe row (the point its lookup starts from), and one distributed ordered scan resolves all probes. In both cases
the cost scales with the row count, not with the number of rows per window. Duplicate rows are counted once.

The partition count scales with the row count, so a longer series produces more tasks rather than larger ones.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.times import epoch_micros, to_microseconds
from bandwatch.operators.ordered import (
    RunningAggregate,
    running_max,
    running_min,
    nearest_non_null,
    with_running_aggregates,
    total,
)
from bandwatch.operators.skew import MAX_GROUP_ROWS, GroupSizes, choose_partition_count

# Data rows sort before probe rows at equal timestamps, so a probe runs after all data at that time has entered or expired.
_IS_DATA, _LOOKS = 0, 1

# As-of block length as a multiple of the lookback, chosen so that few rows are replicated into a second block.
_LOOKBACKS_PER_BLOCK = 8


def as_of(
    rows: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    lag: timedelta,
    tolerance: timedelta,
    columns: Sequence[str],
    name: str,
    max_block_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """As-of join each row to the latest row with the same key from ``lag + tolerance`` to ``lag`` earlier, inclusive.

    The matched row's ``columns`` are added as the struct ``name``. Timestamp ties are resolved by the greatest
    ``tiebreak``. Unmatched rows are dropped.
    """
    event_time = F.col("_at")
    lookback = to_microseconds(lag + tolerance)
    regular, oversized, num_partitions = _split_by_block_size(
        rows,
        key,
        time,
        _LOOKBACKS_PER_BLOCK * max(lookback, 1),
        lookback,
        max_block_rows,
    )
    candidate = F.struct(event_time, F.col(tiebreak), F.struct(*columns).alias("row"))
    lag_window = (
        Window.partitionBy(key, "_block")
        .orderBy(event_time)
        .rangeBetween(Window.unboundedPreceding, -to_microseconds(lag))
    )
    matched = regular.withColumn("_partner", F.max(candidate).over(lag_window))
    if oversized is not None:
        timeline = _build_timeline(
            oversized, data_at=event_time, looks_at=event_time - to_microseconds(lag)
        )
        aggregates = {
            "_partner": nearest_non_null(F.when(F.col("_role") == _IS_DATA, candidate))
        }
        scanned = with_running_aggregates(
            timeline,
            [key, "_block"],
            ["_point", "_role", tiebreak],
            aggregates,
            tasks=num_partitions,
        )
        matched = matched.unionByName(_select_probe_rows(scanned))
    is_valid_match = F.col("_is_own") & (F.col("_partner._at") >= event_time - lookback)
    return matched.filter(is_valid_match).select(
        *rows.columns, F.col("_partner.row").alias(name)
    )


def trailing_extremes(
    rows: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    span: timedelta,
    value: str,
    max_block_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the per-key count (``window_records``), max (``seen_high``) and min (``seen_low``) over ``(time - span, time]``.

    Blocks are one ``span`` long, so a row's window combines the current block's rows up to its timestamp with the
    previous block's rows that have not yet expired.
    """
    event_time = F.col("_at")
    in_current_block = F.col("_is_own")
    span_micros = to_microseconds(span)
    regular, oversized, num_partitions = _split_by_block_size(
        rows, key, time, span_micros, span_micros, max_block_rows
    )

    def build_aggregates(prefix: str, condition: Column) -> dict[str, RunningAggregate]:
        filtered_value = F.when(condition, F.col(value))
        return {
            f"_{prefix}_rows": total(condition.cast("int")),
            f"_{prefix}_high": running_max(filtered_value),
            f"_{prefix}_low": running_min(filtered_value),
        }

    block_window = Window.partitionBy(key, "_block")
    cumulative_window = block_window.orderBy(event_time).rangeBetween(
        Window.unboundedPreceding, 0
    )
    unexpired_window = block_window.orderBy(event_time.desc()).rangeBetween(
        Window.unboundedPreceding, span_micros - 1
    )
    aggregated = regular.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for prefix, condition, window in (
                ("new", in_current_block, cumulative_window),
                ("old", ~in_current_block, unexpired_window),
            )
            for name, agg in build_aggregates(prefix, condition).items()
        }
    )
    if oversized is not None:
        timeline = _build_timeline(
            oversized,
            data_at=F.when(in_current_block, event_time).otherwise(
                event_time + span_micros
            ),
            looks_at=event_time,
        )
        is_data = F.col("_role") == _IS_DATA
        aggregates = build_aggregates(
            "new", is_data & in_current_block
        ), build_aggregates("old", is_data & ~in_current_block)
        scanned = with_running_aggregates(
            timeline,
            [key, "_block"],
            ["_point", "_role", tiebreak],
            *aggregates,
            tasks=num_partitions,
        )
        aggregated = aggregated.unionByName(_select_probe_rows(scanned))
    return aggregated.filter(in_current_block).select(
        *rows.columns,
        (F.col("_new_rows") + F.col("_old_rows")).alias("window_records"),
        F.greatest("_new_high", "_old_high").alias("seen_high"),
        F.least("_new_low", "_old_low").alias("seen_low"),
    )


def _split_by_block_size(
    rows: DataFrame,
    key: str,
    time: str,
    block_length: int,
    lookback: int,
    max_block_rows: int,
) -> tuple[DataFrame, DataFrame | None, int]:
    """The distinct rows of ordinary blocks, those of oversized ones if there are any, and the tasks to scan the latter.

    Lengths are in microseconds.
    """
    spark = rows.sparkSession
    event_time = F.col("_at")
    first_block, last_block = (
        ts - F.pmod(ts, F.lit(block_length))
        for ts in (event_time, event_time + lookback)
    )
    bucketed = (
        rows.withColumn("_at", epoch_micros(F.col(time)))
        .withColumn(
            "_block",
            F.explode(F.sequence(first_block, last_block, F.lit(block_length))),
        )
        .withColumn("_is_own", F.col("_block") <= event_time)
    )
    block_sizes = GroupSizes(bucketed, [key, "_block"], max_block_rows)
    regular, oversized = block_sizes.split()
    # Repartition by block first so that deduplication and the window share a single shuffle.
    regular = regular.repartition(
        choose_partition_count(spark, block_sizes.small_rows), key, "_block"
    ).distinct()
    # Each row of an oversized block appears on the timeline up to twice: as data and as a probe.
    return (
        regular,
        None if oversized is None else oversized.distinct(),
        choose_partition_count(spark, 2 * block_sizes.large_rows),
    )


def _build_timeline(blocks: DataFrame, data_at: Column, looks_at: Column) -> DataFrame:
    roles = F.when(F.col("_is_own"), F.lit([_IS_DATA, _LOOKS])).otherwise(
        F.lit([_IS_DATA])
    )
    timeline = blocks.withColumn("_role", F.explode(roles))
    return timeline.withColumn(
        "_point", F.when(F.col("_role") == _LOOKS, looks_at).otherwise(data_at)
    )


def _select_probe_rows(timeline: DataFrame) -> DataFrame:
    return timeline.filter(F.col("_role") == _LOOKS).drop("_role", "_point")
