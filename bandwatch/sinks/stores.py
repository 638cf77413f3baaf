"""Table definitions shared by multiple jobs."""

from pyspark.sql import SparkSession

from bandwatch.operators.listings import ARRIVAL_ORDER
from bandwatch.schemas import (
    CONFIG_SCHEMA,
    FEED_SCHEMA,
    LISTING_RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    SNAPSHOT_SCHEMA,
    Schema,
)
from bandwatch.sinks.day_table import DayTable

MESSAGE_KEY = ["alert_key", "to_email"]

_RECORD_KEY = ["run_date", "response_id", "pos"]

OUTBOX_SCHEMA: Schema = {
    "alert_key": "string",
    "to_email": "string",
    "from_email": "string",
    "subject": "string",
    "html_content": "string",
    "alert_date": "date",
}

LISTING_QUARANTINE_SCHEMA: Schema = {
    "response_id": "bigint",
    "pos": "int",
    "status_code": "int",
    "reasons": "string",
    "payload": "string",
    "run_date": "date",
}


def landing(spark: SparkSession, path: str) -> DayTable:
    """Return the landing table of raw, successful market API responses."""
    return DayTable(
        spark,
        path,
        RESPONSE_SCHEMA,
        "run_date",
        ["run_date", "vs_currency", "fetch_id", "page_no"],
    )


def listing_records(spark: SparkSession, path: str) -> DayTable:
    """Return the table of typed, uncleaned records parsed from landed listings."""
    return DayTable(spark, path, LISTING_RECORD_SCHEMA, "run_date", _RECORD_KEY)


def snapshots(spark: SparkSession, path: str) -> DayTable:
    """Return the history table, one row per symbol and day. Loads that may be out of order version rows by arrival order."""
    return DayTable(
        spark,
        path,
        SNAPSHOT_SCHEMA,
        "inserted_at",
        ["id"],
        {name: LISTING_RECORD_SCHEMA[name] for name in ARRIVAL_ORDER},
    )


def outbox(spark: SparkSession, path: str) -> DayTable:
    """Return the table of messages to send, one per alert and recipient."""
    return DayTable(spark, path, OUTBOX_SCHEMA, "alert_date", MESSAGE_KEY)


def listing_quarantine(spark: SparkSession, path: str) -> DayTable:
    """Return the quarantine table for failed responses (``pos`` 0) and rejected listing records."""
    return DayTable(spark, path, LISTING_QUARANTINE_SCHEMA, "run_date", _RECORD_KEY)


def feed_quarantine(spark: SparkSession, path: str) -> DayTable:
    """Return the quarantine table for rejected feed records, stored unchanged with their rejection reasons."""
    return DayTable(
        spark, path, {**FEED_SCHEMA, "reasons": "string"}, "run_date", ["seq"]
    )


def config_quarantine(spark: SparkSession, path: str) -> DayTable:
    """Return the table of raw, invalid threshold documents. Volume is low, so it is partitioned by month start date."""
    return DayTable(
        spark,
        path,
        {**CONFIG_SCHEMA, "saved_month": "date"},
        "saved_month",
        ["config_id"],
    )
