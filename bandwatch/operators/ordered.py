"""Running aggregates, row numbers and exact medians over ordered groups of any size.

A plain window processes each group in a single task. This module range-partitions rows by group key and sort order
instead, splitting a large group into consecutive chunks. A window runs within each chunk, and its result is combined
with a small table of partial aggregates from the group's other chunks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bandwatch.workspace import materialize

# Each partition's monotonically increasing IDs start at a multiple of this value.
_ROW_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` that can be merged from partial results.

    ``combine`` takes the partial result nearer to the current row as its first argument.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: Column) -> RunningAggregate:
    """Return a running sum of ``value`` that is 0 for an empty frame."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def running_count() -> RunningAggregate:
    return total(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate that selects the non-null ``value`` closest to the current row."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        depends_on_order=True,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    earlier: Mapping[str, RunningAggregate] | None = None,
    later: Mapping[str, RunningAggregate] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add per-group aggregates over preceding (``earlier``) and following (``later``) rows, excluding the current row.

    ``order_by`` should be unique within a group, because tied rows cannot be split across chunks. ``tasks`` sets the
    number of chunks, which otherwise follows the session's shuffle settings.
    """
    agg_specs = [(name, agg, 1) for name, agg in (earlier or {}).items()]
    agg_specs += [(name, agg, -1) for name, agg in (later or {}).items()]

    # Range boundaries are sampled, so materialize the chunks to keep them identical across consumers and retries.
    chunks = materialize(
        (
            df.repartitionByRange(tasks, *keys, *order_by)
            if tasks
            else df.repartitionByRange(*keys, *order_by)
        )
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_chunk": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )

    def build_preceding_window(
        partition_by: Sequence[str], sort_column: str, direction: int
    ) -> WindowSpec:
        ordering = F.asc(sort_column) if direction > 0 else F.desc(sort_column)
        return (
            Window.partitionBy(*partition_by)
            .orderBy(ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def aggregate_chunk(agg: RunningAggregate, direction: int) -> Column:
        if agg.depends_on_order:
            return F.max_by(
                agg.value, F.when(agg.value.isNotNull(), F.col("_place") * direction)
            )
        return agg.aggregate(agg.value)

    # A group that spans chunks contains the first row of some chunk, so only groups that start a chunk need partial
    # aggregates: at most two per chunk.
    group_key = F.struct(*keys)
    boundary_keys = chunks.filter(F.col("_place") % _ROW_IDS_PER_PARTITION == 0).select(
        group_key.alias("_leading")
    )
    cross_chunk_aggs = (
        chunks.join(
            F.broadcast(boundary_keys), group_key == F.col("_leading"), "left_semi"
        )
        .groupBy(*keys, "_chunk")
        .agg(
            *[
                aggregate_chunk(agg, direction).alias(name)
                for name, agg, direction in agg_specs
            ]
        )
        .select(
            F.struct(*keys, "_chunk").alias("_piece"),
            *[
                agg.aggregate(F.col(name))
                .over(build_preceding_window(keys, "_chunk", direction))
                .alias(f"_far_{name}")
                for name, agg, direction in agg_specs
            ],
        )
    )
    # Partition directly by chunk ID; hash partitioning would assign several chunks to the same task.
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    within_chunk_aggs = chunks.repartitionById(tasks, "_chunk").select(
        *df.columns,
        F.struct(*keys, "_chunk").alias("_piece"),
        *[
            agg.aggregate(agg.value)
            .over(build_preceding_window([*keys, "_chunk"], "_place", direction))
            .alias(f"_near_{name}")
            for name, agg, direction in agg_specs
        ],
    )
    return within_chunk_aggs.join(
        F.broadcast(cross_chunk_aggs), "_piece", "left"
    ).select(
        *df.columns,
        *[
            agg.combine(F.col(f"_near_{name}"), F.col(f"_far_{name}")).alias(name)
            for name, agg, _ in agg_specs
        ],
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``name``."""
    return with_running_aggregates(
        df, keys, order_by, earlier={name: running_count()}
    ).withColumn(name, F.col(name) + 1)


def middle_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's non-null ``value_count``, lower median ``low_middle`` and upper median ``high_middle``.

    The two medians are equal when the count is odd.
    """
    value_counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("copies"))
    )
    frequency = F.col("copies")
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        [value_column],
        earlier={"smaller": total(frequency)},
        later={"larger": total(frequency)},
    )
    return (
        cumulative_counts.filter(F.abs(F.col("smaller") - F.col("larger")) <= frequency)
        .groupBy(*keys)
        .agg(
            F.max(F.col("smaller") + frequency + F.col("larger")).alias("value_count"),
            F.min(value_column).alias("low_middle"),
            F.max(value_column).alias("high_middle"),
        )
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Return the exact median (the mean of the two middle values) of each group that has a non-null value."""
    median_bounds = middle_values(df, keys, value_column)
    return median_bounds.select(
        *keys,
        ((F.col("low_middle") + F.col("high_middle")) / 2).cast("double").alias(name),
    )
