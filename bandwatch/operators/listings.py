"""Parse market API responses into typed records."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions import json_values
from bandwatch.functions.messages import format_template
from bandwatch.operators.skew import ensure_parallelism
from bandwatch.schemas import LISTING_RECORD_SCHEMA, QUOTE_FIELDS

CURRENCY = "usd"
HTTP_OK = 200

# Sort columns that define the arrival order of records.
ARRIVAL_ORDER = ["response_id", "pos"]

# Error messages for failed requests.
NO_RESPONSE_ERROR = "no response"
BAD_STATUS_ERROR = "API request failed with status code {}"
MALFORMED_BODY_ERROR = "malformed body"


def filter_by_currency(responses: DataFrame, currency: str = CURRENCY) -> DataFrame:
    return responses.filter(F.col("vs_currency") == currency)


def check_responses(responses: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Validate responses, adding parsed ``elements`` (``id`` and ``fields``) on success or ``error_text`` on failure.

    A response is valid if its status is exactly 200 and its entire body is a well-formed JSON array.
    """
    status = F.col("status_code")
    error_text = (
        F.when(status.isNull(), NO_RESPONSE_ERROR)
        .when(status != HTTP_OK, format_template(BAD_STATUS_ERROR, status))
        .when(F.col("elements").isNull(), MALFORMED_BODY_ERROR)
    )
    return (
        ensure_parallelism(responses)
        .withColumn("elements", _parse_elements(fields))
        .withColumn("error_text", error_text)
    )


@cache
def _parse_elements(fields: tuple[str, ...]) -> Column:
    schema = {"id": "string", **{name: QUOTE_FIELDS[name] for name in fields}}
    return F.when(
        F.col("status_code") == HTTP_OK,
        json_values.parse_records(F.col("body"), schema),
    )


def decode_responses(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per record and one per failed response, parsing the JSON only once.

    Records have the columns of ``LISTING_RECORD_SCHEMA``. Missing fields and type mismatches become null. Numbers that
    overflow their column type also become null and are recorded in ``json_values.OVERFLOWS_FIELD``. A failed response
    has ``pos`` 0, its ``error_text`` and its ``body``. Response columns listed in ``keep`` are passed through.
    """
    has_failed = F.col("error_text").isNotNull()
    return (
        check_responses(responses, tuple(QUOTE_FIELDS))
        .withColumn("body", F.when(has_failed, F.col("body")))
        .select("*", F.posexplode_outer("elements").alias("index", "record"))
        .filter(F.col("index").isNotNull() | has_failed)
        .select("*", "record.*", F.coalesce(F.col("index") + 1, F.lit(0)).alias("pos"))
        .withColumnRenamed("id", "asset_id")
        .select(
            *LISTING_RECORD_SCHEMA,
            json_values.OVERFLOWS_FIELD,
            "status_code",
            "error_text",
            "body",
            *keep
        )
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded records that have no ``error_text``."""
    return decoded.filter(F.col("error_text").isNull()).select(*LISTING_RECORD_SCHEMA)


def get_rejected_rows(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that have an ``error_text``. ``payload`` holds the response body or the record as JSON."""
    record_json = F.to_json(F.struct("asset_id", *QUOTE_FIELDS))
    return decoded.filter(F.col("error_text").isNotNull()).select(
        "response_id",
        "pos",
        "status_code",
        F.col("error_text").alias("reasons"),
        F.when(F.col("pos") == 0, F.col("body"))
        .otherwise(record_json)
        .alias("payload"),
        "run_date",
    )
