"""Send outbox messages and record their delivery status."""

import calendar
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.messages import alert_key, is_accepted, subject
from bandwatch.operators.alerts import (
    DEFAULT_RECIPIENT,
    DEFAULT_SENDER,
    find_snapshot_breaches,
)
from bandwatch.schemas import Schema
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sinks.mail import Message, Sender, send_messages
from bandwatch.sinks.outbox import queue_breaches
from bandwatch.sinks.stores import MESSAGE_KEY
from bandwatch.sources.tables import read_tables
from bandwatch.workspace import materialize_slices, new_output_path, scratch_scope

# Each slice is a separate job that reconnects, so slices are sized to keep every connection busy for a few minutes.
MESSAGES_PER_CONNECTION = 1250

DELIVERY_SCHEMA: Schema = {
    "alert_key": "string",
    "to_email": "string",
    "status": "string",
    "status_code": "int",
    "error_text": "string",
    "run_at": "timestamp_ntz",
    "run_date": "date",
}


def delivery_log(spark: SparkSession, path: str) -> DayTable:
    """Return the delivery log table, with one status row per message and run that attempted it."""
    return DayTable(spark, path, DELIVERY_SCHEMA, "run_date", [*MESSAGE_KEY, "run_at"])


def queue_undelivered_breaches(
    breaches: DataFrame,
    past_attempts: DataFrame,
    outbox: DayTable,
    to_email: str = DEFAULT_RECIPIENT,
    from_email: str = DEFAULT_SENDER,
) -> DataFrame:
    """Queue undelivered breaches and return the already delivered ones, which are not written to the outbox."""
    accepted = past_attempts.filter(is_accepted() & (F.col("to_email") == to_email))
    sent_keys = accepted.select("alert_key", F.lit(True).alias("is_mailed")).distinct()
    flagged = breaches.select("*", alert_key(), F.lit(to_email).alias("to_email")).join(
        sent_keys, "alert_key", "left"
    )
    queue_breaches(
        flagged.filter(F.col("is_mailed").isNull()), outbox, to_email, from_email
    )
    return flagged.filter("is_mailed").drop("is_mailed")


def deliver(
    outbox: DayTable,
    log: DayTable,
    sender: Sender,
    past_attempts: DataFrame | None = None,
    since: date | None = None,
    resend: bool = False,
    connections: int | None = None,
    slice_size: int | None = None,
) -> DataFrame:
    """Send every outbox message that neither ``log`` nor ``past_attempts`` shows as accepted, or all if ``resend``.

    Messages are sent in slices of at most ``slice_size``, and each slice's statuses are logged before the next is sent.
    After an interruption, only the in-flight slice is resent. The defaults are one connection per core and
    ``MESSAGES_PER_CONNECTION`` messages per connection in each slice.

    Alerts dated before ``since`` are neither read nor sent. Returns each message with its ``status``:
    ``sent`` or ``failed`` if attempted in this run, otherwise ``already_sent``.
    """
    connections = connections or outbox.spark.sparkContext.defaultParallelism
    slice_size = (
        connections * MESSAGES_PER_CONNECTION if slice_size is None else slice_size
    )
    if (connections := min(connections, slice_size)) < 1:
        raise ValueError("a slice needs at least one message and one connection")

    log.create_if_absent()
    messages = outbox.read(
        [day for day in outbox.days() if day >= since] if since else None
    )
    accepted = log.read().filter(is_accepted()).select(*MESSAGE_KEY)
    if past_attempts is not None:
        accepted = accepted.unionByName(
            past_attempts.filter(is_accepted()).select(*MESSAGE_KEY)
        )
    pending = (
        messages
        if resend
        else messages.join(accepted.distinct(), MESSAGE_KEY, "left_anti")
    )

    now = datetime.now(UTC).replace(tzinfo=None)
    run_at = F.lit(now.isoformat()).cast("timestamp_ntz")
    with scratch_scope():
        for message_slice in materialize_slices(
            pending, connections, slice_size // connections
        ):
            outcomes = send_messages(message_slice, sender, connections)
            log.append(
                outcomes.withColumns({"run_at": run_at, "run_date": F.lit(now.date())})
            )

    attempted = log.read([now.date()]).filter(F.col("run_at") == run_at)
    return (
        messages.join(attempted, MESSAGE_KEY, "left")
        .fillna("already_sent", ["status"])
        .select(*MESSAGE_KEY, "subject", "status", "status_code", "error_text")
    )


def rehearsal_sender(message: Message) -> int:
    """Simulate a mail service that fails for alerts dated on a Sunday. Nothing is sent."""
    if message.alert_date.weekday() == calendar.SUNDAY:
        raise ConnectionError("the mail service is unavailable")
    return 202


def alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run delivery of every stored breach that the mail log does not show as accepted. No mail is sent."""
    out = new_output_path(spark, "delivery")
    outbox = stores.outbox(spark, f"{out}/outbox")
    history, bands, attempts = read_tables(
        spark, data_dir, "market_history", "alert_bands", "mail_attempts"
    )
    sent_breaches = queue_undelivered_breaches(
        find_snapshot_breaches(history, bands), attempts, outbox
    )
    already_sent = sent_breaches.select(
        *MESSAGE_KEY, subject(), F.lit("already_sent").alias("status")
    )
    outcomes = deliver(
        outbox, delivery_log(spark, f"{out}/deliveries"), rehearsal_sender
    )
    return outcomes.unionByName(already_sent, allowMissingColumns=True)
