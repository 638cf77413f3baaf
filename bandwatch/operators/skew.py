"""Skew-aware joins and partitioning helpers for data with hot keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.workspace import materialize

# Maximum number of numeric values per group that a task collects into an array (2 MB).
MAX_GROUP_ROWS = 250_000

# Target average row count for tasks that buffer all their rows to sort or deduplicate them.
TASK_ROWS = 200_000

# A key is hot if it exceeds half of an average shuffle partition. Capping the number of hot keys bounds the broadcast
# size; any other key holds at most 1/4,000 of the rows and goes through the regular join.
MAX_HOT_KEYS = 4000


class HotKeys:
    """Detects keys that hold a large share of ``rows``. Detection runs lazily on first use and is cached."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = rows, keys

    @cached_property
    def hashes(self) -> list[int]:
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_counts = self._rows.groupBy(
            F.xxhash64(*self._keys).alias("key_hash")
        ).count()
        hot_keys = key_counts.filter(
            F.col("count") * min(2 * num_partitions, MAX_HOT_KEYS)
            > key_counts.agg(F.sum("count")).scalar()
        )
        return [row.key_hash for row in hot_keys.collect()]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup``, which has one row per join key, or per key and day.

    Spark broadcasts a side whose estimated size is within the session's broadcast threshold. Otherwise, hot keys use a
    broadcast join against their few lookup rows, and the remaining keys use a shuffle join. Unlike salting, this also
    balances a key whose rows are all exact duplicates.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Passing ``hot`` saves a scan of ``rows``: reuse it
    across joins, or compute it from a narrower table with the same key types. It affects load balance, never the result.
    """
    keys = list(keys)
    can_broadcast = _fits_broadcast(lookup) or (
        how == "inner" and _fits_broadcast(rows)
    )
    if can_broadcast or not (hot_hashes := (hot or HotKeys(rows, keys)).hashes):
        return rows.join(lookup, keys, how)
    is_hot = F.xxhash64(
        *[F.col(key).cast(rows.schema[key].dataType) for key in keys]
    ).isin(hot_hashes)
    hot_joined = rows.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), keys, how)
    return rows.filter(~is_hot).join(lookup, keys, how).unionByName(hot_joined)


def _fits_broadcast(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class GroupSizes:
    """Counts rows in groups of at most ``max_rows`` rows (``small_rows``) and in larger groups (``large_rows``)."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], max_rows: int):
        group_counts = rows.groupBy(*keys).count()
        is_large = F.col("count") > max_rows
        totals = dict(group_counts.groupBy(is_large).agg(F.sum("count")).collect())
        self.small_rows = totals.get(False, 0)
        self.large_rows = totals.get(True, 0)
        self._rows = rows
        self._keys = keys
        self._large = group_counts.filter(is_large).select(*keys)

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        rows, keys = self._rows, self._keys
        if not self.large_rows:
            return rows, None
        large_keys = materialize(self._large)
        hot_keys = HotKeys(rows, keys)
        return join_lookup(rows, large_keys, keys, "left_anti", hot_keys), join_lookup(
            rows, large_keys, keys, "left_semi", hot_keys
        )


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most ``max_rows`` rows, and those in larger groups (``None`` if there are none)."""
    return GroupSizes(rows, keys, max_rows).split()


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and averages at most ``TASK_ROWS`` rows per partition."""
    return max(math.ceil(row_count / TASK_ROWS), spark.sparkContext.defaultParallelism)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too few and too small to use all cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    needs_repartition = (
        0 < len(rows._jdf.inputFiles()) < num_cores
        and estimated_bytes(rows) < num_cores * split_bytes
    )
    return rows.repartition(num_cores) if needs_repartition else rows
