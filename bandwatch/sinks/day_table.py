"""A keyed, day-partitioned Parquet table with idempotent writes.

Assumes a single writer. Plain Parquet has no atomic commit across partitions, so a reader may see a partially
applied upsert while it is running.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators import merge
from bandwatch.operators.daily import collect_distinct_days
from bandwatch.operators.skew import join_lookup
from bandwatch.schemas import Schema, to_ddl
from bandwatch.session import preferring
from bandwatch.workspace import (
    Folder,
    ScratchFolder,
    materialize,
    scratch_scope,
    write_table,
)

Completion = Callable[[DataFrame], DataFrame]

_CREATING = "_CREATING"
_CREATED = "_CREATED"
_VERSIONED = "_VERSIONED"
_STAGING = "_staging"
_READY = "_READY"
_RECOVERED = "_RECOVERED"

# Opening a file per day costs more than writing a few rows to it, so even small writes run in parallel.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class DayTable:
    """A Parquet table at ``path``, partitioned by the non-null date column ``day`` and unique on ``keys``.

    A key must always map to the same partition. The columns in ``versions`` are not returned by ``read``. They are
    stored with the rows from the first upsert that uses them, and every subsequent writer preserves them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        day: str,
        keys: Sequence[str],
        versions: Schema | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.day = day
        self.keys = list(keys)
        self.versions = versions or {}
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table exists, even if created externally. A partially created table does not count."""
        return self._folder.has(_CREATED) or (
            not self._folder.has(_CREATING) and bool(self.days())
        )

    def create_if_absent(self, initial_df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populating it with ``initial_df``."""
        if self.exists():
            return
        if initial_df is not None:
            self._folder.mark(_CREATING)
            self._overwrite_days(initial_df)
        self._folder.mark(_CREATED)

    def days(self) -> set[date]:
        prefix = f"{self.day}="
        partitions = [name for name in self._folder.names() if name.startswith(prefix)]
        return {date.fromisoformat(name.removeprefix(prefix)) for name in partitions}

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days`` without listing files in other partitions."""
        return self._read(self.schema, days)

    def _read(self, schema: Schema, days: Iterable[date] | None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema))
        if days is None:
            return reader.parquet(self.path).select(*schema)
        partition_paths = [
            f"{self.path}/{self.day}={day}"
            for day in sorted(self.days().intersection(days))
        ]
        return (
            reader.option("basePath", self.path)
            .parquet(*partition_paths)
            .select(*schema)
        )

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the Spark catalog as ``name``."""
        self.create_if_absent()
        columns = to_ddl(self.schema)
        location = self.path.replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) "
            f"USING parquet PARTITIONED BY ({self.day}) LOCATION '{location}'"
        )
        self.spark.catalog.recoverPartitions(name)

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new. Writes without a shuffle so that no row is computed twice."""
        self.create_if_absent()
        df.select(*self.schema).write.partitionBy(self.day).mode("append").parquet(
            self.path
        )

    @scratch_scope()
    def append_new(self, df: DataFrame, enrich: Completion | None = None) -> set[date]:
        """Append rows with new keys and return all days in ``df``, which must be unique on the keys.

        With ``enrich``, ``df`` needs only the key and day columns. The callback adds the rest to the new rows only.
        """
        self.recover()
        self.create_if_absent()
        if not self.days():
            self._write(df, "append", enrich)
            return self.days()
        df = materialize(df if enrich else self._shaped(df))
        batch_days = collect_distinct_days(df, self.day)
        self._write(
            merge.find_new_rows(self.read(batch_days), df, self.keys), "append", enrich
        )
        return batch_days

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``."""
        self.recover()
        self.create_if_absent()
        self._overwrite_days(df)

    @scratch_scope()
    def update(self, batch: DataFrame) -> None:
        """Update existing rows that match a key in ``batch``, without inserting new rows."""
        self.recover()
        batch = materialize(
            batch.filter(F.col(self.day).isin(self.days())).select(*self.schema)
        )
        self.upsert(
            merge.update_matched(
                self.read(collect_distinct_days(batch, self.day)), batch, self.keys
            )
        )

    def upsert(
        self,
        batch: DataFrame,
        version: Sequence[str] = (),
        set_aside: Callable[[DataFrame], object] | None = None,
    ) -> set[date]:
        """Upsert a batch that is unique on the keys and return the affected days. Only those partitions are rewritten.

        The batch and the rows retained in its partitions are fully staged before the table changes. If publishing is
        interrupted, the next write completes it from staging. See ``merge.rows_retained_by_upsert`` for ``version``.

        Rows with a null day are not loaded. They are passed from staging to the ``set_aside`` callback with all their
        columns, so the input is scanned only once.
        """
        self.recover()
        self.create_if_absent()
        if self.versions.keys() & set(version):
            self._folder.mark(_VERSIONED)
        staging_dir = ScratchFolder(self.spark, f"{self.path}/{_STAGING}", "load")
        try:
            with scratch_scope():
                batch = self._with_stored_versions(batch)
                staged = write_table(
                    batch if set_aside else self._shaped(batch),
                    f"{staging_dir.path}/batch",
                )
            if set_aside:
                set_aside(staged.filter(F.col(self.day).isNull()))
            batch_days = collect_distinct_days(
                self._staged(staging_dir, "batch"), self.day
            )
            if existing_days := batch_days & self.days():
                updates = self._staged(staging_dir, "batch").filter(
                    F.col(self.day).isin(existing_days)
                )
                retained = merge.rows_retained_by_upsert(
                    self._read(self._stored_schema(), existing_days),
                    updates,
                    self.keys,
                    version,
                )
                retained.write.parquet(f"{staging_dir.path}/kept")
        except Exception:
            staging_dir.remove()
            raise
        if version:
            staging_dir.mark(_VERSIONED)
        staging_dir.mark(_READY)
        self._publish(staging_dir)
        # Remove the marker first, so that a partially deleted staging directory is never republished.
        staging_dir.unmark(_READY)
        staging_dir.remove()
        return batch_days

    def recover(self) -> None:
        """Complete any interrupted publish. Its staging directory is marked as recovered and left in place."""
        for name in sorted(Folder(self.spark, f"{self.path}/{_STAGING}").names()):
            staging_dir = Folder(self.spark, f"{self.path}/{_STAGING}/{name}")
            if staging_dir.has(_READY) and not staging_dir.has(_RECOVERED):
                self._publish(staging_dir)
                staging_dir.mark(_RECOVERED)

    def _publish(self, staging_dir: Folder) -> None:
        df = self._staged(staging_dir, "batch")
        if staging_dir.has("kept"):
            retained = self._staged(staging_dir, "kept")
            df = (
                merge.insert_new(retained, df, self.keys)
                if staging_dir.has(_VERSIONED)
                else retained.unionByName(df)
            )
        self._overwrite_days(df)

    def _staged(self, staging_dir: Folder, subdir: str) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self._stored_schema())).parquet(
            f"{staging_dir.path}/{subdir}"
        )
        return df.filter(F.col(self.day).isNotNull())

    def _stored_schema(self) -> Schema:
        return (
            self.schema | self.versions
            if self.versions and self._folder.has(_VERSIONED)
            else self.schema
        )

    def _with_stored_versions(self, batch: DataFrame) -> DataFrame:
        """Copy missing version columns from the rows being replaced, so that stale data cannot overwrite them later."""
        missing_columns = [
            name
            for name in self._stored_schema()
            if name in self.versions and name not in batch.columns
        ]
        if not missing_columns:
            return batch
        batch = materialize(batch)
        existing = self._read(
            self._stored_schema(), collect_distinct_days(batch, self.day)
        )
        return join_lookup(
            batch, existing.select(*self.keys, *missing_columns), self.keys, "left"
        )

    def _shaped(self, df: DataFrame) -> DataFrame:
        schema = self._stored_schema()
        input_columns = {*self.schema, *df.columns}
        return df.select(
            *[
                (
                    name
                    if name in input_columns
                    else F.lit(None).cast(schema[name]).alias(name)
                )
                for name in schema
            ]
        )

    def _overwrite_days(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def _write(
        self, df: DataFrame, mode: str, enrich: Completion | None = None
    ) -> None:
        # Rebalancing coalesces a small day partition into one file and splits a large one across many tasks.
        df = df.hint("rebalance", self.day)
        writer = self._shaped(enrich(df) if enrich else df).write.partitionBy(self.day)
        with preferring(df.sparkSession, _PARALLEL_WRITE_CONF):
            writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(
                self.path
            )
