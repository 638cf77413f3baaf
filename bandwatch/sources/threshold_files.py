"""Bands stored as JSON files of the form ``{"symbols": ["abc"], "thresholds": {"abc": {"min": -2.5, "max": 3}}}``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.ranking import latest_per_key
from bandwatch.operators.thresholds import parse_documents, explode_rules
from bandwatch.schemas import BAND_SCHEMA, to_ddl
from bandwatch.workspace import materialize


class InvalidDocumentError(ValueError):
    """Raised when a threshold file is not a JSON object with a ``thresholds`` object."""


def read_threshold_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bands from a file or directory, one row per symbol. On conflict, the last file by name takes precedence.

    An invalid file raises an error, since skipping it would silently disable its alerts.
    """
    files = spark.read.text(path, wholetext=True)
    documents = materialize(
        parse_documents(
            files.select(
                F.col("_metadata.file_path").alias("file"), F.col("value").alias("body")
            )
        )
    )
    if invalid_row := documents.filter(F.col("rules").isNull()).select("file").head():
        raise InvalidDocumentError(
            f"{invalid_row.file} is not a JSON object with a thresholds object"
        )
    # Spark skips zero-byte files, which its own writers may leave in a directory.
    if path.endswith(".json") and documents.isEmpty():
        raise InvalidDocumentError(f"{path} is empty")
    return latest_per_key(
        explode_rules(documents, "file"), ["symbol"], ["file"]
    ).select(*BAND_SCHEMA)


def write_threshold_files(
    bands: DataFrame, path: str, rules_per_file: int = 10_000
) -> None:
    """Write ``bands`` to a new directory, one threshold document per file with up to about ``rules_per_file`` rules."""
    num_files = max(1, math.ceil(bands.count() / rules_per_file))
    rule = F.struct(
        "symbol", F.struct(F.col("min_t").alias("min"), F.col("max_t").alias("max"))
    )
    shards = bands.groupBy(F.pmod(F.xxhash64("symbol"), F.lit(num_files))).agg(
        F.sort_array(F.collect_list(rule)).alias("rules")
    )
    documents = shards.select(
        F.col("rules.symbol").alias("symbols"),
        F.map_from_entries("rules").alias("thresholds"),
    )
    documents.write.options(maxRecordsPerFile=1, ignoreNullFields=False).json(path)


def read_bands(spark: SparkSession, path: str) -> DataFrame:
    """Read bands from a rule table if ``path`` ends in ``.parquet``, and from threshold files otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(to_ddl(BAND_SCHEMA)).parquet(path)
    return read_threshold_files(spark, path)
