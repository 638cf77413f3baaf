"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._as_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> set[str]:
        """Return the names of the direct children, or an empty set if the directory does not exist."""
        if not self._fs.exists(self._root):
            return set()
        return {
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        }

    def has(self, name: str) -> bool:
        return self._fs.exists(self._as_path(self._root, name))

    def mark(self, name: str) -> None:
        """Create an empty marker file, creating the directory if needed."""
        self._fs.create(self._as_path(self._root, name), True).close()


class ScratchFolder(Folder):
    """A uniquely named directory created by this run. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def unmark(self, name: str) -> None:
        self._fs.delete(self._as_path(self._root, name), False)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory to another path within this directory."""
        target = self._as_path(self._root, new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._as_path(self._root, name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def remove(self) -> None:
        self._fs.delete(self._root, True)


_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bandwatch-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory for one run's outputs."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(
    df: DataFrame, path: str, label: str = "version", value: str | int = "current"
) -> DataFrame:
    """Overwrite the table's previous version, if any, with ``df``. A failed write leaves that version intact.

    Rows go to the partition ``<label>=<value>``, so Spark stages them in full before swapping them in. Other partitions
    are untouched. Raises ``FileExistsError`` if the directory contains unrelated entries.
    """
    spark = df.sparkSession
    is_table_entry = re.compile(rf"{label}=.*|[._].*").fullmatch
    if unexpected_entries := [
        name for name in Folder(spark, path).names() if not is_table_entry(name)
    ]:
        raise FileExistsError(
            f"{path} is not a table that can be replaced: it holds {min(unexpected_entries)}"
        )
    partition_dir = Folder(spark, f"{path}/{label}={value}")
    previous_files = partition_dir.names()
    writer = (
        df.withColumn(label, F.lit(value))
        .write.partitionBy(label)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("overwrite").parquet(path)
    # Dynamic partition overwrite is a no-op for empty input, so overwrite the partition explicitly.
    if partition_dir.names() == previous_files:
        df.limit(0).write.mode("overwrite").parquet(partition_dir.path)
    return spark.read.schema(df.schema).parquet(partition_dir.path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics and supports column pruning.
    """
    return _materialize_in_scope(_scope.get(), df)


def materialize_slices(
    df: DataFrame, max_files: int, max_file_rows: int
) -> Iterator[DataFrame]:
    """Materialize ``df`` and yield it in batches of up to ``max_files`` files of up to ``max_file_rows`` rows each."""
    folder = _create_scratch_folder(_scope.get(), df.sparkSession)
    df.hint("rebalance").write.option("maxRecordsPerFile", max_file_rows).parquet(
        folder.path
    )
    paths = [
        f"{folder.path}/{name}"
        for name in sorted(folder.names())
        if name.endswith(".parquet")
    ]
    for start in range(0, len(paths), max_files):
        yield df.sparkSession.read.schema(df.schema).parquet(
            *paths[start : start + max_files]
        )


def _materialize_in_scope(
    scope: list[ScratchFolder] | None, df: DataFrame
) -> DataFrame:
    return write_table(df, _create_scratch_folder(scope, df.sparkSession).path)


def _create_scratch_folder(
    scope: list[ScratchFolder] | None, spark: SparkSession
) -> ScratchFolder:
    folder = ScratchFolder(spark, get_checkpoint_dir(spark), "scratch")
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Results must be persisted elsewhere."""
    scratch_folders: list[ScratchFolder] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def keeps_only_its_result(
    iterate: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an iterative function to materialize its result and clean up its intermediate tables."""

    @wraps(iterate)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            return _materialize_in_scope(outer_scope, iterate(*args, **kwargs))

    return wrapper
