"""Recheck the stored history after recipients edit their rules, without fetching or loading new data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.bands import breach_condition
from bandwatch.operators.alerts import DEFAULT_SENDER, join_snapshots_to_rules
from bandwatch.operators.daily import filter_date_range
from bandwatch.operators.ranking import top_per_group
from bandwatch.operators.thresholds import (
    VERSION_COLUMNS,
    parse_configs,
    explode_rules,
    filter_valid_documents,
)
from bandwatch.schemas import CHANGE_COLUMN, CONFIG_SCHEMA, to_ddl
from bandwatch.sinks import stores
from bandwatch.sinks.outbox import queue_breaches
from bandwatch.sources.tables import table_path
from bandwatch.workspace import materialize, new_output_path

_NEW, _OLD = 1, 2


def get_latest_rule_edits(configs: DataFrame) -> DataFrame:
    """Diff each recipient's two latest valid documents, returning ``old`` and ``new`` bounds per changed symbol."""
    documents = filter_valid_documents(parse_configs(configs)).drop("listed")
    latest_versions = top_per_group(
        documents, ["to_email"], [F.desc(name) for name in VERSION_COLUMNS], 2, "age"
    )
    new_config_id = F.when(F.count("*") == 2, F.min_by("config_id", "age"))
    edited_configs = (
        latest_versions.groupBy("to_email")
        .agg(new_config_id.alias("config_id"))
        .dropna()
    )
    bounds = [
        F.max(F.when(F.col("age") == rank, F.struct("min_t", "max_t")))
        for rank in (_OLD, _NEW)
    ]
    return (
        explode_rules(latest_versions, "to_email", "age")
        .groupBy("to_email", "symbol")
        .agg(bounds[0].alias("old"), bounds[1].alias("new"))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .join(edited_configs, "to_email")
    )


def compute_edit_effects(configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the alerts that the latest edit made ``new``, ``withdrawn`` or ``reversed``, per recipient and snapshot.

    Only symbols whose rule changed are checked against the history.
    """
    old = F.col("old_condition")
    new = F.col("new_condition")
    conditions = {
        f"{version}_condition": breach_condition(
            F.col(CHANGE_COLUMN), F.col(version)["min_t"], F.col(version)["max_t"]
        )
        for version in ("old", "new")
    }
    return (
        join_snapshots_to_rules(snapshots, materialize(get_latest_rule_edits(configs)))
        .withColumns(conditions)
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "effect",
            F.when(old.isNull(), "new")
            .when(new.isNull(), "withdrawn")
            .otherwise("reversed"),
        )
        .withColumnRenamed(CHANGE_COLUMN, "pct")
    )


def recheck_edits(
    spark: SparkSession,
    snapshots_path: str,
    configs_path: str,
    outbox_path: str,
    start_date: date | None = None,
    end_date: date | None = None,
    from_email: str = DEFAULT_SENDER,
) -> DataFrame:
    """Return ``compute_edit_effects`` for all days or a date range, and idempotently queue new and reversed alerts.

    The three paths point to the snapshot table, the Parquet table of threshold documents, and the outbox.
    """
    snapshots = filter_date_range(
        stores.snapshots(spark, snapshots_path).read(), start_date, end_date
    )
    effects = materialize(
        compute_edit_effects(
            spark.read.schema(to_ddl(CONFIG_SCHEMA)).parquet(configs_path), snapshots
        )
    )
    new_breaches = effects.dropna(subset="new_condition").select(
        "*", "new.*", F.col("new_condition").alias("condition")
    )
    queue_breaches(
        new_breaches, stores.outbox(spark, outbox_path), F.col("to_email"), from_email
    )
    return effects.select(
        "to_email", "id", "config_id", "pct", "old_condition", "new_condition", "effect"
    )


def rule_edit_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that each recipient's latest rule edit raises, withdraws or reverses over the full history."""
    snapshots_path = table_path(data_dir, "market_history")
    configs_path = table_path(data_dir, "alert_configs")
    return recheck_edits(
        spark, snapshots_path, configs_path, new_output_path(spark, "outbox")
    )
