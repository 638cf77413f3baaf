"""Queue alert messages for band breaches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions import messages
from bandwatch.sinks.day_table import DayTable


def queue_breaches(
    breaches: DataFrame,
    outbox: DayTable,
    to_email: str | Column,
    from_email: str,
    alert_key: Column | None = None,
) -> None:
    """Append a message for each breach not already in the outbox. ``to_email`` is a fixed address or a column.

    Only new messages are rendered, and only after the shuffle, so checking the full history shuffles no HTML.
    """
    key = messages.alert_key() if alert_key is None else alert_key
    keyed = breaches.withColumns(
        {
            "alert_key": key,
            "to_email": F.lit(to_email),
            "alert_date": F.col("inserted_at"),
        }
    )
    required_cols = {"symbol", "pct", "min_t", "max_t", "condition", *outbox.schema}
    email_cols = {
        "from_email": F.lit(from_email),
        "subject": messages.subject(),
        "html_content": messages.body(),
    }
    outbox.append_new(
        keyed.select(*sorted(required_cols.intersection(keyed.columns))),
        lambda df: df.withColumns(email_cols),
    )
