"""Build rule tables, audits and change logs from threshold documents, and export rule tables as documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.ordered import nearest_non_null, with_running_aggregates
from bandwatch.operators.skew import ensure_parallelism
from bandwatch.operators.thresholds import (
    VERSION_COLUMNS,
    latest_valid_documents,
    parse_configs,
    parse_documents,
    explode_rules,
    filter_valid_documents,
)
from bandwatch.sources.tables import read_table
from bandwatch.sources.threshold_files import (
    read_threshold_files,
    write_threshold_files,
)
from bandwatch.workspace import new_output_path, write_table


def flatten_rules(configs: DataFrame) -> DataFrame:
    """Return one row per valid document and symbol. ``is_current`` marks each recipient's latest valid document."""
    documents = parse_configs(configs)
    current_ids = latest_valid_documents(documents).select(
        "config_id", F.lit(True).alias("is_current")
    )
    flagged_documents = documents.join(current_ids, "config_id", "left").fillna(
        False, ["is_current"]
    )
    rules = explode_rules(
        flagged_documents, "config_id", "to_email", "saved_at", "is_current"
    )
    return rules.select(
        "config_id", "symbol", "to_email", "saved_at", "min_t", "max_t", "is_current"
    )


def audit_documents(configs: DataFrame) -> DataFrame:
    """Return one row per document, finding and symbol. Documents are checked independently, with no aggregation."""

    def filter_symbols(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("rules", predicate)["symbol"]

    symbols_by_finding = {
        "unusable": F.when(F.col("rules").isNull(), F.array(F.lit(""))),
        "missing_bound": filter_symbols(
            lambda rule: rule["min_t"].isNull() | rule["max_t"].isNull()
        ),
        "inverted": filter_symbols(lambda rule: rule["min_t"] > rule["max_t"]),
        "repeated": filter_symbols(lambda rule: rule["repeated"]),
        "not_listed": F.array_except("rules.symbol", "listed"),
        "no_threshold": F.array_except("listed", "rules.symbol"),
    }
    findings = F.map_from_arrays(
        F.lit(list(symbols_by_finding)), F.array(*symbols_by_finding.values())
    )
    return (
        parse_documents(ensure_parallelism(configs))
        .select(
            "config_id", "to_email", F.explode(findings).alias("finding", "symbols")
        )
        .select(
            "config_id", "finding", F.explode("symbols").alias("symbol"), "to_email"
        )
    )


def diff_versions(configs: DataFrame) -> DataFrame:
    """Return the rules each valid document added, removed or changed since the recipient's previous valid version."""
    documents = filter_valid_documents(parse_configs(configs))
    successors = with_running_aggregates(
        documents.select("to_email", *VERSION_COLUMNS),
        ["to_email"],
        VERSION_COLUMNS,
        later={"next_id": nearest_non_null(F.col("config_id"))},
    )
    superseded = documents.join(
        successors.select("config_id", "next_id").dropna(), "config_id"
    )

    join_keys = ["config_id", "symbol", "to_email"]
    bounds = F.struct("min_t", "max_t")
    old_rules = explode_rules(
        superseded, F.col("next_id").alias("config_id"), "to_email"
    ).select(*join_keys, bounds.alias("old"))
    new_rules = explode_rules(documents, "config_id", "to_email").select(
        *join_keys, bounds.alias("new")
    )
    old, new = F.col("old"), F.col("new")
    return (
        new_rules.join(old_rules, join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *join_keys,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            old["min_t"].alias("old_min"),
            old["max_t"].alias("old_max"),
            new["min_t"].alias("new_min"),
            new["max_t"].alias("new_max"),
        )
    )


def threshold_config_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all threshold documents into one rule table, then write and return it."""
    return write_table(
        flatten_rules(read_table(spark, data_dir, "alert_configs")),
        new_output_path(spark, "rules"),
    )


def threshold_config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors in threshold documents that would suppress alerts or trigger too many."""
    return audit_documents(read_table(spark, data_dir, "alert_configs"))


def config_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of each recipient's rules."""
    return diff_versions(read_table(spark, data_dir, "alert_configs"))


def threshold_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rule table as threshold files for manual editing, and return the bands read back from them."""
    output_path = new_output_path(spark, "threshold-files")
    write_threshold_files(read_table(spark, data_dir, "alert_bands"), output_path)
    return read_threshold_files(spark, output_path)
