"""Greedy event throttling: keep the first event, then each event at least a minimum gap after the last retained one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.operators.ordered import running_min, with_running_aggregates
from bandwatch.operators.skew import MAX_GROUP_ROWS, join_lookup, split_large_groups
from bandwatch.workspace import keeps_only_its_result, materialize


def throttle_times(
    times: DataFrame, key: str, gap: int, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """The kept rows of ``times``, which has distinct rows of ``key`` and a whole-number time ``at``.

    Each choice depends on the one before. A key with few times is walked in one task; a larger one is followed by
    pointer doubling, which spreads it over the cluster.
    """
    if gap <= 0:
        raise ValueError("the gap must be positive")
    small_groups, large_groups = split_large_groups(times, [key], max_group_rows)
    retained = _throttle_sequentially(small_groups, key, gap)
    return (
        retained
        if large_groups is None
        else retained.unionByName(_throttle_by_pointer_jumping(large_groups, key, gap))
    )


def _throttle_sequentially(times: DataFrame, key: str, gap: int) -> DataFrame:
    def append_if_gap_elapsed(acc: Column, event_time: Column) -> Column:
        return F.when(
            event_time < F.try_element_at(acc, F.lit(-1)) + gap, acc
        ).otherwise(F.concat(acc, F.array(event_time)))

    retained_times = F.aggregate(
        F.sort_array(F.collect_list("at")),
        F.array().cast("array<bigint>"),
        append_if_gap_elapsed,
    )
    return (
        times.groupBy(key)
        .agg(retained_times.alias("kept"))
        .select(key, F.explode_outer("kept").alias("at"))
    )


@keeps_only_its_result
def _throttle_by_pointer_jumping(times: DataFrame, key: str, gap: int) -> DataFrame:
    """Link each event to the first one at least ``gap`` later, then follow the chain, doubling the jump each iteration."""
    event_time = F.col("at")
    is_gap_end = F.col("is_due_mark")
    markers = times.select(
        key,
        event_time,
        F.explode(F.array(F.lit(True), F.lit(False))).alias("is_due_mark"),
    )
    markers = markers.withColumn(
        "mark", F.when(is_gap_end, event_time + gap).otherwise(event_time)
    )
    successors = with_running_aggregates(
        markers,
        [key],
        ["mark", is_gap_end.desc()],
        later={"to": running_min(F.when(~is_gap_end, event_time))},
    )
    pointers = materialize(
        successors.filter(is_gap_end & F.col("to").isNotNull()).select(
            key, event_time, "to"
        )
    )

    retained = materialize(times.groupBy(key).agg(F.min(event_time).alias("at")))
    while not pointers.isEmpty():
        reachable = pointers.join(retained, [key, "at"], "left_semi").select(
            key, F.col("to").alias("at")
        )
        retained = materialize(retained.unionByName(reachable))
        next_hops = pointers.select(
            key, event_time.alias("to"), F.col("to").alias("beyond")
        )
        two_hop_paths = join_lookup(pointers, next_hops, [key, "to"])
        pointers = materialize(
            two_hop_paths.select(key, event_time, F.col("beyond").alias("to"))
        )
    return retained
