"""Exact top-k search with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A task searches one
(shard, block) cell at a time. Each query first searches a single shard. Its k-th best score there becomes the threshold
for all other shards, which prune nodes that cannot beat it and return only better candidates.

Components are integers, so scores and ties are exact regardless of partitioning. Pruning is effective up to about
twenty dimensions; beyond that, results are still exact but the cost approaches a full scan.
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.operators.ranking import top_per_group
from bandwatch.workspace import materialize

_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


class Metric(NamedTuple):
    """A similarity metric, where higher scores mean closer vectors.

    ``scores`` scores vectors against a query. ``best_in_box`` returns the upper bound on scores in a bounding box.
    """

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_in_box: Callable[[np.ndarray, np.ndarray, np.ndarray], float]


INNER_PRODUCT = Metric(
    scores=lambda rows, query: rows @ query,
    best_in_box=lambda low, high, query: np.where(query > 0, high, low) @ query,
)
# The score is the negative squared distance.
EUCLIDEAN = Metric(
    scores=lambda rows, query: -np.square(rows - query).sum(axis=1),
    best_in_box=lambda low, high, query: -np.square(
        np.minimum(np.maximum(query, low), high) - query
    ).sum(),
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    metric: Metric = INNER_PRODUCT,
    exclude_own_id: bool = True,
    shard_rows: int = 50_000,
    block_rows: int = 20_000,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Ids must be integers and vectors must be integer arrays; see ``quantize``. Ties are broken by the smaller id. Rows
    with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. The result is empty if either input is empty. Other columns are
    ignored. Scores must fit in a bigint.
    """
    valid_vectors_df = materialize(_prepare_vectors(vectors_df, id_col, vector_col))
    valid_queries_df = materialize(_prepare_vectors(queries_df, id_col, vector_col))
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(valid_vectors_df.count() / shard_rows), parallelism)
    num_queries = valid_queries_df.count()
    shard_id = F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
    search = partial(
        _search_cell,
        k=k,
        metric=metric,
        exclude_own_id=exclude_own_id,
        leaf_rows=leaf_rows,
    )

    def search_shards(probes_df: DataFrame, probes_per_shard: float) -> DataFrame:
        num_blocks = max(math.ceil(probes_per_shard / block_rows), 1)
        num_tasks = min(
            num_shards * num_blocks,
            int(probes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        replicated_df = valid_vectors_df.select(
            "*",
            F.lit(False).alias("is_query"),
            shard_id.alias("shard"),
            all_blocks.alias("block"),
        )
        probes_df = probes_df.withColumns(
            {"is_query": F.lit(True), "block": F.pmod(F.hash("id"), F.lit(num_blocks))}
        )
        cells = replicated_df.unionByName(probes_df, allowMissingColumns=True)
        task_id = (
            (F.col("shard").cast("bigint") * num_blocks + F.col("block")) % num_tasks
        ).cast("int")
        cells = (
            cells.withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "shard", "block")
        )
        return cells.applyInArrow(
            lambda cell: search(cell), "query_id bigint, id bigint, score bigint"
        )

    def select_top_k(neighbours_df: DataFrame) -> DataFrame:
        return top_per_group(
            neighbours_df, ["query_id"], [F.desc("score"), F.asc("id")], k, "rank"
        )

    first_pass_df = materialize(
        search_shards(
            valid_queries_df.withColumn("shard", shard_id), num_queries / num_shards
        )
    )
    kth_best_df = select_top_k(first_pass_df).filter(F.col("rank") == k)
    thresholds_df = kth_best_df.select(
        F.struct("score", "id").alias("to_beat"), F.col("query_id").alias("id")
    )
    other_shards = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(num_shards - 1)), shard_id)
    )
    second_pass_df = search_shards(
        valid_queries_df.join(thresholds_df, "id", "left").withColumn(
            "shard", other_shards
        ),
        num_queries,
    )
    return select_top_k(first_pass_df.unionByName(second_pass_df)).select(
        "query_id", "rank", "id", "score"
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    if vectors_df.dtypes[1][1] not in {
        f"array<{int_type}>" for int_type in ("tinyint", "smallint", "int", "bigint")
    }:
        raise TypeError(f"{vector_col} must be an array of integers; quantize it first")
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return top_per_group(valid_df, ["id"], [F.asc("vector")], 1, "choice").drop(
        "choice"
    )


@dataclass
class KdTree:
    """A KD-tree node with a tight bounding box. Internal nodes have two children; leaves store the rows."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    halves: tuple["KdTree", ...] = ()
    ids: np.ndarray | None = None
    rows: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "KdTree":
        """Build a tree by splitting at the median of the widest dimension, breaking ties by id to keep it balanced."""
        low, high = rows.min(axis=0), rows.max(axis=0)
        if len(ids) <= leaf_rows:
            return cls(low, high, int(ids.min()), ids=ids, rows=rows)
        order = np.lexsort((ids, rows[:, np.argmax(high - low)].astype(np.int64)))
        children = tuple(
            cls.build(ids[indices], rows[indices], leaf_rows)
            for indices in np.array_split(order, 2)
        )
        return cls(low, high, int(ids.min()), children)

    def search(
        self,
        query: np.ndarray,
        k: int,
        metric: Metric,
        skip_id: int | None = None,
        to_beat: dict | None = None,
    ) -> list[tuple[int, int]]:
        """Return ``(id, score)`` for the top ``k`` rows that outrank ``to_beat``, using best-first search."""
        threshold = (to_beat["score"], -to_beat["id"]) if to_beat else (-math.inf, 0)
        top_k_heap = []
        frontier = [(-math.inf, self.least_id, self)]
        while frontier:
            neg_bound, min_id, node = heapq.heappop(frontier)
            if (-neg_bound, -min_id) <= threshold:
                break
            for child in node.halves:
                heapq.heappush(
                    frontier,
                    (
                        -int(metric.best_in_box(child.low, child.high, query)),
                        child.least_id,
                        child,
                    ),
                )
            if node.halves:
                continue
            scores = metric.scores(node.rows, query)
            for i in np.flatnonzero(scores >= threshold[0]):
                candidate = (int(scores[i]), -int(node.ids[i]))
                if candidate > threshold and -candidate[1] != skip_id:
                    (heapq.heappush if len(top_k_heap) < k else heapq.heapreplace)(
                        top_k_heap, candidate
                    )
                    threshold = top_k_heap[0] if len(top_k_heap) == k else threshold
        return [(-neg_id, score) for score, neg_id in top_k_heap]


def _search_cell(
    cell: pa.Table, k: int, metric: Metric, exclude_own_id: bool, leaf_rows: int
) -> pa.Table:
    ids = cell["id"].to_numpy()
    matrix = _to_exact_matrix(cell["vector"])
    is_query = cell["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return _NEIGHBOURS_SCHEMA.empty_table()
    tree = KdTree.build(ids[~is_query], matrix[~is_query], leaf_rows)
    neighbours = []
    for i in np.flatnonzero(is_query):
        query_id = int(ids[i])
        to_beat = cell["to_beat"][i].as_py() if "to_beat" in cell.schema.names else None
        matches = tree.search(
            matrix[i], k, metric, query_id if exclude_own_id else None, to_beat
        )
        neighbours += [(query_id, *neighbour) for neighbour in matches]
    return pa.Table.from_struct_array(
        pa.array(neighbours, pa.struct(_NEIGHBOURS_SCHEMA))
    )


def _to_exact_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, using Python integers instead if scores could lose precision."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_abs_diff = 2 * max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(
        np.float64 if max_abs_diff**2 * matrix.shape[1] < 2**53 else object
    )
