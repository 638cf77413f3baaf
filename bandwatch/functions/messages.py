"""Alert keys and message text, built from the columns ``id, symbol, pct, min_t, max_t, condition``."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwatch.functions.numbers import plain_decimal
from bandwatch.functions.text import escape_html

# Templates for an alert's subject, HTML body and audit log line.
SUBJECT_TEMPLATE = "Alert: {} {} threshold"
BODY_TEMPLATE = (
    "<p>The 24h price change percentage for {} is {}%, "
    "which is {} the set thresholds of {}% minimum and {}% maximum.</p>"
)
LOG_LINE_TEMPLATE = "Alert sent for {}. Condition: {}. Price change percentage: {}%"


def format_template(template: str, *values: Column) -> Column:
    """Substitute ``values`` into the template's ``{}`` placeholders. Return null if any value is null."""
    first, *rest = template.split("{}")
    parts = [
        part
        for value, text in zip(values, rest, strict=True)
        for part in (value.cast("string"), F.lit(text))
    ]
    return F.concat(F.lit(first), *parts)


def alert_key() -> Column:
    return format_template("{}_{}", F.col("id"), F.col("condition")).alias("alert_key")


def subject() -> Column:
    return format_template(SUBJECT_TEMPLATE, F.col("symbol"), F.col("condition")).alias(
        "subject"
    )


@cache
def body() -> Column:
    bounds = [
        F.coalesce(plain_decimal(F.col(bound)), F.lit("None"))
        for bound in ("min_t", "max_t")
    ]
    return format_template(
        BODY_TEMPLATE,
        escape_html(F.col("symbol")),
        F.col("pct"),
        F.col("condition"),
        *bounds
    ).alias("body")


def log_line() -> Column:
    return format_template(
        LOG_LINE_TEMPLATE, F.col("symbol"), F.col("condition"), F.col("pct")
    ).alias("log_line")


def is_accepted() -> Column:
    """Check whether the mail service accepted the message (2xx ``status_code``)."""
    return F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
