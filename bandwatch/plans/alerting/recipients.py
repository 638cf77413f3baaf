"""Band checks against per-recipient threshold documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.functions import messages
from bandwatch.functions.text import escape_html
from bandwatch.operators.alerts import DEFAULT_SENDER, find_recipient_breaches
from bandwatch.operators.ranking import latest_per_key
from bandwatch.operators.thresholds import (
    VERSION_COLUMNS,
    latest_valid_documents,
    parse_configs,
    explode_rules,
    filter_valid_documents,
)
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sinks.outbox import queue_breaches
from bandwatch.sources.tables import read_tables
from bandwatch.workspace import materialize, new_output_path

DIGEST_TOP_MOVES = 5

# Digest email templates.
DIGEST_SUBJECT = "Alerts for {}: {} below, {} above"
DIGEST_BODY = "<p>24h price changes outside your bands on {}:</p><ul>{}</ul>"
DIGEST_ITEM = "<li>{}: {}%, {} its band</li>"


def find_breaches_under_current_rules(
    documents: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return all snapshot breaches under each recipient's latest valid document."""
    return find_recipient_breaches(
        snapshots,
        explode_rules(latest_valid_documents(documents), "to_email", "config_id"),
    )


def queue_recipient_alerts(
    configs: DataFrame,
    snapshots: DataFrame,
    outbox: DayTable,
    quarantine: DayTable,
    from_email: str = DEFAULT_SENDER,
) -> DataFrame:
    """Queue one message per recipient and breach, and write invalid documents to ``quarantine``."""
    documents = parse_configs(configs)
    invalid_configs = configs.join(
        documents.filter(F.col("rules").isNull()), "config_id", "left_semi"
    )
    quarantine.append_new(
        invalid_configs.withColumn(
            "saved_month", F.trunc(F.col("saved_at").cast("date"), "month")
        )
    )
    breaches = materialize(
        find_breaches_under_current_rules(documents, snapshots).drop(CHANGE_COLUMN)
    )
    queue_breaches(breaches, outbox, F.col("to_email"), from_email)
    return breaches.select(
        "to_email",
        "id",
        "config_id",
        "symbol",
        "inserted_at",
        "pct",
        "min_t",
        "max_t",
        "condition",
        messages.subject(),
    )


def build_daily_digests(breaches: DataFrame) -> DataFrame:
    """Build one digest per recipient and day, largest moves first. Its size is bounded by one document's rule count."""

    def format_list_item(move: Column) -> Column:
        return messages.format_template(
            DIGEST_ITEM, escape_html(move["symbol"]), move["pct"], move["condition"]
        )

    entry = F.struct((-F.abs("pct")).alias("order"), "symbol", "pct", "condition")
    grouped = breaches.groupBy("to_email", "inserted_at").agg(
        F.count_if(F.col("condition") == "below").alias("below"),
        F.count_if(F.col("condition") == "above").alias("above"),
        F.sort_array(F.collect_list(entry)).alias("moves"),
    )
    items_html = F.array_join(F.transform("moves", format_list_item), "")
    return grouped.withColumns(
        {
            "top_symbols": F.array_join(
                F.slice("moves.symbol", 1, DIGEST_TOP_MOVES), ","
            ),
            "body": messages.format_template(
                DIGEST_BODY, F.col("inserted_at"), items_html
            ),
        }
    ).drop("moves")


def queue_digests(
    configs: DataFrame,
    snapshots: DataFrame,
    outbox: DayTable,
    from_email: str = DEFAULT_SENDER,
) -> DataFrame:
    """Queue one digest per recipient and day instead of one message per breach, and return the digests."""
    digests = materialize(
        build_daily_digests(
            find_breaches_under_current_rules(parse_configs(configs), snapshots)
        )
    )
    day = F.col("inserted_at")
    outbox.append_new(
        digests.select(
            messages.format_template("digest_{}", day).alias("alert_key"),
            "to_email",
            F.lit(from_email).alias("from_email"),
            messages.format_template(
                DIGEST_SUBJECT, day, F.col("below"), F.col("above")
            ).alias("subject"),
            F.col("body").alias("html_content"),
            day.alias("alert_date"),
        )
    )
    return digests


def find_breaches_as_of(configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return breaches under the document version in effect for each recipient at the start of each day."""
    saved_on = F.col("saved_at").cast("date")
    valid_from = F.when(
        F.col("saved_at") == saved_on.cast("timestamp_ntz"), saved_on
    ).otherwise(F.date_add(saved_on, 1))
    versions = (
        filter_valid_documents(parse_configs(configs))
        .drop("listed")
        .withColumn("first_day", valid_from)
    )
    # Only a day's latest version takes effect, so each window partition has at most one row per day.
    effective_versions = latest_per_key(
        versions, ["to_email", "first_day"], VERSION_COLUMNS
    ).withColumn(
        "replaced_on",
        F.lead("first_day").over(Window.partitionBy("to_email").orderBy("first_day")),
    )

    def to_week(date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / 7)

    # Add the week to the join key so each version joins only to the weeks it was in effect, not the full history.
    day = F.col("inserted_at")
    min_week, max_week = snapshots.agg(
        F.zeroifnull(F.min(to_week(day))), F.zeroifnull(F.max(to_week(day)))
    ).first()
    first_week = F.greatest(to_week(F.col("first_day")), F.lit(min_week))
    last_week = F.least(to_week(F.date_sub("replaced_on", 1)), F.lit(max_week))
    version_weeks = effective_versions.filter(first_week <= last_week).withColumn(
        "week", F.explode(F.sequence(first_week, last_week))
    )
    rules = explode_rules(
        version_weeks, "to_email", "config_id", "first_day", "replaced_on", "week"
    )
    return (
        find_recipient_breaches(
            snapshots.withColumn("week", to_week(day)), rules, ["symbol", "week"]
        )
        .filter(
            (day >= F.col("first_day"))
            & (F.col("replaced_on").isNull() | (day < F.col("replaced_on")))
        )
        .select("to_email", "id", "config_id", "pct", "min_t", "max_t", "condition")
    )


def config_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and return each recipient's alerts over the full history, using their latest valid threshold document."""
    output_dir = new_output_path(spark, "recipient-alerts")
    configs, history = read_tables(spark, data_dir, "alert_configs", "market_history")
    outbox = stores.outbox(spark, f"{output_dir}/outbox")
    quarantine = stores.config_quarantine(spark, f"{output_dir}/quarantine")
    return queue_recipient_alerts(configs, history, outbox, quarantine)


def recipient_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and return one digest per recipient and day, listing all breaches and the largest moves."""
    configs, history = read_tables(spark, data_dir, "alert_configs", "market_history")
    return queue_digests(
        configs, history, stores.outbox(spark, new_output_path(spark, "outbox"))
    )


def alerts_under_rules_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's point-in-time alerts, using the rules in effect on each day."""
    return find_breaches_as_of(
        *read_tables(spark, data_dir, "alert_configs", "market_history")
    )
