"""Reports on the mail service call log, which may contain duplicate rows for an attempt."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.messages import alert_key, is_accepted
from bandwatch.functions.text import ascii_lower
from bandwatch.operators.alerts import DEFAULT_RECIPIENT, find_snapshot_breaches
from bandwatch.sources.tables import read_table, read_tables

HTTP_TOO_MANY_REQUESTS = 429


def build_delivery_aggregates() -> list[Column]:
    """Build attempt count, accepted count and first acceptance time aggregates over a message's distinct attempts."""
    return [
        F.count("*").alias("attempts"),
        F.count_if(is_accepted()).alias("accepted"),
        F.min(F.when(is_accepted(), F.col("attempted_at"))).alias("first_accepted_at"),
    ]


def reconcile_alerts(
    snapshots: DataFrame,
    bands: DataFrame,
    attempts: DataFrame,
    to_email: str = DEFAULT_RECIPIENT,
) -> DataFrame:
    """Return a ``verdict`` for every alert key that has a breach or a send attempt to ``to_email``."""
    expected_alerts = find_snapshot_breaches(snapshots, bands).select(
        alert_key(), F.lit(True).alias("is_breach")
    )
    attempt_stats = (
        attempts.filter(F.col("to_email") == to_email)
        .select("attempt_id", "alert_key", "attempted_at", "status_code")
        .distinct()
        .groupBy("alert_key")
        .agg(*build_delivery_aggregates())
    )
    verdict = (
        F.when(F.col("is_breach").isNull(), "no_breach")
        .when(F.col("attempts") == 0, "never_tried")
        .when(F.col("accepted") == 0, "undelivered")
        .when(F.col("accepted") == 1, "delivered")
        .otherwise("repeated")
    )
    joined = attempt_stats.join(expected_alerts, "alert_key", "full").fillna(
        0, ["attempts", "accepted"]
    )
    return joined.withColumn("verdict", verdict).drop("is_breach")


def summarize_delivery_by_domain(attempts: DataFrame) -> DataFrame:
    """Count outcomes per day and recipient domain. ``repeats`` counts duplicate deliveries of a message."""
    status = F.col("status_code")
    address = F.col("to_email")
    group_keys = ["mail_day", "mail_domain"]
    domain = F.when(
        address.contains("@"), ascii_lower(F.substring_index(address, "@", -1))
    ).otherwise("(none)")
    distinct_attempts = (
        attempts.withColumn("mail_day", F.col("attempted_at").cast("date"))
        .select("attempt_id", "alert_key", address, status, "mail_day")
        .distinct()
        .withColumn("mail_domain", domain)
    )
    is_addressed_delivery = is_accepted() & address.isNotNull()
    totals = distinct_attempts.groupBy(*group_keys).agg(
        F.count("*").alias("attempts"),
        F.count_if(is_accepted()).alias("accepted"),
        F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(status.isNull()).alias("unanswered"),
        F.count_if(~is_accepted() & (status != HTTP_TOO_MANY_REQUESTS)).alias(
            "other_failures"
        ),
        F.count_if(is_addressed_delivery).alias("deliveries"),
    )
    # Every delivery after a message's first is a duplicate, so subtract first deliveries from the total.
    first_deliveries = (
        distinct_attempts.filter(is_addressed_delivery)
        .groupBy("alert_key", address, "mail_domain")
        .agg(F.min_by("mail_day", "attempt_id").alias("mail_day"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("firsts"))
    )
    repeats = F.col("deliveries") - F.zeroifnull("firsts")
    return (
        totals.join(first_deliveries, group_keys, "left")
        .withColumn("repeats", repeats)
        .drop("deliveries", "firsts")
    )


def alert_mail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the default recipient's alerts as never tried, undelivered, delivered, repeated or having no breach."""
    return reconcile_alerts(
        *read_tables(spark, data_dir, "market_history", "alert_bands", "mail_attempts")
    )


def mail_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report send errors and duplicate deliveries per day and recipient domain."""
    return summarize_delivery_by_domain(read_table(spark, data_dir, "mail_attempts"))
