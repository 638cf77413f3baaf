"""Run streaming jobs on the available data, and replay stored tables through them."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.operators.skew import estimated_bytes, ensure_parallelism
from bandwatch.workspace import ScratchFolder

# Approximate micro-batch size limit, which bounds the input reprocessed after an interruption.
MAX_INCREMENT_BYTES = 64 * 2**30


def run_available_now(job: DataStreamWriter, checkpoint: str) -> None:
    """Resume ``job`` from ``checkpoint``, process all available data, and stop."""
    job.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay_as_stream(
    df: DataFrame,
    order_col: Column,
    work_dir: str,
    build_job: Callable[[DataFrame], DataStreamWriter],
    max_increment_bytes: int = MAX_INCREMENT_BYTES,
) -> None:
    """Replay a stored table through a streaming job in two or more micro-batches of similar size.

    The table is range-partitioned by the integer ``order_col`` in one pass. Each batch then lands as files, and the job
    is started and stopped once per batch, as under a scheduler. Rows with equal ``order_col`` values share a batch. The
    job's checkpoint is kept under ``work_dir``; the staged files are deleted.
    """
    spark = df.sparkSession
    num_batches = max(2, math.ceil(estimated_bytes(df) / max_increment_bytes))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, quantiles, 50 * num_batches)).head()[0]
        or []
    )

    staging = ScratchFolder(spark, work_dir, "landing")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    try:
        bucketed_df = ensure_parallelism(df).withColumn(
            "increment", _bucket_index(order_col, boundaries)
        )
        bucketed_df.write.partitionBy("increment").parquet(f"{staging.path}/waiting")
        # Run one micro-batch even for an empty table, so that the job creates its outputs.
        if not boundaries:
            df.write.parquet(f"{staging.path}/waiting/increment=0")
        for batch_index in range(len(boundaries) + 1):
            if staging.has(f"waiting/increment={batch_index}"):
                staging.move(
                    f"waiting/increment={batch_index}", f"landed/{batch_index}"
                )
                run_available_now(
                    build_job(reader.parquet(f"{staging.path}/landed")),
                    f"{work_dir}/checkpoint",
                )
    finally:
        staging.remove()


def _bucket_index(value: Column, boundaries: list[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` less than ``value``."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    upper = _bucket_index(value, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(value > boundaries[middle], upper).otherwise(
        _bucket_index(value, boundaries[:middle], offset)
    )
