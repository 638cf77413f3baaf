"""Shared helpers for corpus operators: table reads, document keys and text UDFs."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bandwatch.sources.tables import table_path

# Number of rows converted to Python objects at a time, regardless of Spark's Arrow batch size.
_ROW_BATCH_SIZE = 256


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that matches rows on both their id and the hash of their text."""
    # Keep the digest nullable to match the stored schema. Otherwise a join with a stored key adds a cast and cannot
    # reuse a shuffle.
    digest = F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col))
    return F.struct(F.col(id_col).alias("id"), digest.alias("digest"))


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def apply_text_udf(
    func_factory: Callable[[], Callable[..., Any]],
    result_ddl: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply a function to each row's UTF-8 encoded ``text`` and ``extra_cols`` using an Arrow UDF.

    ``func_factory`` is called once per task to create the function. ``result_ddl`` is its return type as a DDL string.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                arguments = [
                    field.to_pylist()
                    for field in batch.slice(start, _ROW_BATCH_SIZE).flatten()
                ]
                yield pa.array(list(map(func, *arguments)), arrow_type)

    return process_batches(
        F.struct(
            *[
                value.alias(f"argument{i}")
                for i, value in enumerate([encode_utf8(text), *extra_cols])
            ]
        )
    )
