"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = """
    id document _document place intervals choice contamination personal_data fingerprint own host declared address
    best_rule url_tokens token source_key source_plan size rate seed pretoken bucket corpus count dotted.name back`tick
""".split()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def generate_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows
    assert all(
        row[df.columns.index(name)] == f"own {name}"
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
