"""Stream the mail log to track which messages still need a retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.operators.daily import partition_date
from bandwatch.plans.mail.accounting import build_delivery_aggregates
from bandwatch.schemas import MAIL_ATTEMPT_SCHEMA, Schema
from bandwatch.sinks.day_table import DayTable
from bandwatch.sinks.stores import MESSAGE_KEY
from bandwatch.sources.tables import read_table
from bandwatch.streaming.runner import replay_as_stream
from bandwatch.streaming.state import summary_job
from bandwatch.workspace import new_output_path

DELIVERY_STATUS_SCHEMA: Schema = {
    "alert_key": "string",
    "to_email": "string",
    "attempts": "bigint",
    "accepted": "bigint",
    "first_accepted_at": "timestamp_ntz",
    "last_status_code": "int",
    "needs_retry": "boolean",
    "alert_date": "date",
}

_ATTEMPT_SCHEMA: Schema = {
    **{
        name: sql_type
        for name, sql_type in MAIL_ATTEMPT_SCHEMA.items()
        if name != "error_text"
    },
    "alert_date": "date",
}


def status_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, DELIVERY_STATUS_SCHEMA, "alert_date", MESSAGE_KEY)


def delivery_status_job(
    attempts: DataFrame, table: DayTable, state_path: str
) -> DataStreamWriter:
    """Maintain one status per alert and recipient. Attempts may arrive out of order; a failure never overrides a delivery."""

    def aggregate_statuses(distinct_attempts: DataFrame) -> DataFrame:
        last_code = F.max_by("status_code", "attempt_id").alias("last_status_code")
        statuses = distinct_attempts.groupBy("alert_date", *MESSAGE_KEY).agg(
            *build_delivery_aggregates(), last_code
        )
        return statuses.withColumn("needs_retry", F.col("accepted") == 0)

    alert_date = F.regexp_extract(
        "alert_key", r"_(\d{4}-\d\d-\d\d)(?:_[a-z]+)?\z", 1
    ).try_cast("date")
    valid_attempts = attempts.filter(F.col("to_email").isNotNull()).withColumn(
        "alert_date", partition_date(alert_date)
    )
    state_table = DayTable(
        attempts.sparkSession, state_path, _ATTEMPT_SCHEMA, "alert_date", ["attempt_id"]
    )
    return summary_job(valid_attempts, state_table, aggregate_statuses, table)


def stream_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full mail log and return each message's final delivery status."""
    output_dir = new_output_path(spark, "delivery-stream")
    table = status_table(spark, f"{output_dir}/statuses")
    attempts = read_table(spark, data_dir, "mail_attempts").drop("error_text")
    replay_as_stream(
        attempts,
        F.col("attempt_id"),
        output_dir,
        lambda stream: delivery_status_job(stream, table, f"{output_dir}/attempts"),
    )
    return table.read().drop("alert_date")
