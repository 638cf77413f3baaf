"""Idempotent state and output helpers that stay correct when a micro-batch is replayed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.schemas import Schema, to_ddl
from bandwatch.sinks.day_table import DayTable
from bandwatch.workspace import replace_table


def summary_job(
    stream: DataFrame,
    state_table: DayTable,
    aggregate: Callable[[DataFrame], DataFrame],
    summary_table: DayTable,
) -> DataStreamWriter:
    """Keep ``summaries`` equal to ``summarise`` of all distinct rows of ``stream``, which are kept in ``records``.

    A summary must fall on the day of its records. An increment stores those that are new and sums up the days that it
    touches afresh, so a row may come late, twice or in a replay, and days that are over cost nothing.
    """

    def update_summaries(batch_df: DataFrame, _batch_id: int) -> None:
        affected_days = state_table.append_new(
            batch_df.select(*state_table.schema).distinct()
        )
        summary_table.replace_days(aggregate(state_table.read(affected_days)))

    return stream.writeStream.foreachBatch(update_summaries)


class MicroBatchLog:
    """An append-only table with one partition per micro-batch. A replayed micro-batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        replace_table(df.select(*self.schema), self.path, "increment", batch_id)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.path)
            .select(*self.schema)
        )


class MicroBatchState:
    """A state table carried from one micro-batch to the next.

    Unlike keyed state in Spark's state store, it lets one key's rows be processed by many tasks. Writes alternate between
    two slots, so a replayed micro-batch reads the same input state and old versions do not accumulate.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            columns = [
                F.lit(None).cast(sql_type).alias(name)
                for name, sql_type in self.schema.items()
            ]
            return self.spark.range(1).select(*columns).limit(0)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            f"{self.path}/slot={(batch_id - 1) % 2}"
        )

    def save(self, batch_id: int, df: DataFrame) -> DataFrame:
        return replace_table(df.select(*self.schema), self.path, "slot", batch_id % 2)
