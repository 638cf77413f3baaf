"""Readers for the landing directory, which holds raw market API responses and their request metadata.

Three layouts are supported:

- ``parquet``: rows matching ``RESPONSE_SCHEMA``, as written by ``fetch_listing``;
- ``json``: the same rows as JSON lines, with the body in a single string field;
- ``bodies``: raw bodies of successful responses, at ``run_date=<date>/fetch=<n>/page=<n>/<any name>``.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bandwatch.operators.listings import CURRENCY, HTTP_OK
from bandwatch.schemas import RESPONSE_SCHEMA, to_ddl

LAYOUTS = ("parquet", "json", "bodies")

# Spark moves partition columns to the end once it discovers them. A stream defined on an empty directory matches
# columns by position, so the run date must be declared last from the start.
_LANDING_SCHEMA = dict(
    sorted(RESPONSE_SCHEMA.items(), key=lambda column: column[0] == "run_date")
)

# Response id stride per fetch in the ``bodies`` layout, where arrival order is by fetch, then page.
_PAGES_PER_FETCH = 10**9


def read_responses(
    spark: SparkSession, path: str, layout: str = "parquet"
) -> DataFrame:
    """Read all landed responses."""
    return _load_responses(spark.read, path, layout)


def stream_responses(
    spark: SparkSession,
    path: str,
    layout: str = "parquet",
    max_increment_bytes: int | None = None,
) -> DataFrame:
    """Read landed responses as a stream that picks up new files.

    ``max_increment_bytes`` caps the micro-batch size, limiting the work lost on interruption. It may split a day across
    micro-batches, which the daily job does not allow.
    """
    options = {"maxBytesPerTrigger": max_increment_bytes} if max_increment_bytes else {}
    return _load_responses(spark.readStream.options(**options), path, layout)


def _load_responses(
    reader: DataFrameReader | DataStreamReader, path: str, layout: str
) -> DataFrame:
    if layout != "bodies":
        return (
            reader.schema(to_ddl(_LANDING_SCHEMA))
            .format(layout)
            .option("mode", "FAILFAST")
            .load(path)
            .select(*RESPONSE_SCHEMA)
        )
    files = reader.schema("value string, run_date date, `fetch` bigint, page int").text(
        path, wholetext=True
    )
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return files.select(
        (F.col("fetch") * _PAGES_PER_FETCH + F.col("page")).alias("response_id"),
        F.col("fetch").alias("fetch_id"),
        "run_date",
        F.lit(CURRENCY).alias("vs_currency"),
        F.col("page").alias("page_no"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
        F.lit(HTTP_OK).alias("status_code"),
        F.col("value").alias("body"),
    )
