"""Run pipeline stages with checkpointing, so that an interrupted run can resume from its last completed stage.

Each stage attempt writes to its own directory and ends by adding a success marker that records its input version.
Output is reused only if that version still matches, so nothing is overwritten and no stage reads stale data.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.documents import read_corpus_table
from bandwatch.sources.tables import table_path
from bandwatch.workspace import Folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's output path, its document count, and whether the output was reused from an earlier run."""

    name: str
    path: str
    documents: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    side_tables: Sequence[str] = (),
) -> list[StageResult]:
    """Apply ``stages`` in order to the ``documents`` table in ``data_dir``, writing each output under ``output_dir``.

    A completed stage is skipped unless a file in ``documents`` or ``side_tables`` has changed or an upstream stage
    was rerun. Changes to a stage's code or config are not detected; rename the stage to force a rerun. An empty table
    produces empty outputs.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    results = []
    version = _files_digest(
        spark, [table_path(data_dir, name) for name in ("documents", *side_tables)]
    )
    for name, stage in stages:
        stage_dir, marker = Folder(spark, f"{output_dir}/{name}"), f"_FROM_{version}"
        completed_attempts = [
            attempt
            for attempt in stage_dir.names()
            if stage_dir.has(f"{attempt}/{marker}")
        ]
        version = min(completed_attempts, default=f"attempt-{uuid.uuid4().hex}")
        path = f"{stage_dir.path}/{version}"
        if not completed_attempts:
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(path)
            stage_dir.mark(f"{version}/{marker}")
        docs = spark.read.parquet(path)
        results.append(StageResult(name, path, docs.count(), bool(completed_attempts)))
    return results


def _files_digest(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of every file under ``paths``, without reading file contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
