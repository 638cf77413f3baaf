"""Parse JSON threshold documents into rules."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions import json_values
from bandwatch.functions.binding import let
from bandwatch.operators.ranking import latest_per_key
from bandwatch.operators.skew import ensure_parallelism
from bandwatch.workspace import materialize

# Sort columns that define the version order of a recipient's documents.
VERSION_COLUMNS = ["saved_at", "config_id"]


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with ``rules``, an array of ``(symbol, min_t, max_t, repeated)``, and the ``listed`` symbols.

    ``rules`` is null unless the document is a well-formed JSON object whose ``thresholds`` member is an object. For
    duplicate symbols, the last rule takes precedence. Bounds that are not JSON numbers become null. The ``symbols``
    list neither creates nor filters rules.
    """
    fields, rules, listed_symbols = _document_columns()
    return (
        documents.withColumn("_parts", fields)
        .withColumns({"rules": rules, "listed": listed_symbols})
        .drop("body", "_parts")
    )


@cache
def _document_columns() -> tuple[Column, Column, Column]:
    fields = json_values.extract_fields(
        json_values.parse(F.col("body")), ["thresholds", "symbols"]
    )
    rules = F.transform(json_values.members(F.col("_parts.thresholds")), _parse_rule)
    listed_symbols = F.transform(
        json_values.elements(F.col("_parts.symbols")),
        lambda item: json_values.scalar(item, "string"),
    )
    return fields, rules, F.coalesce(F.array_compact(listed_symbols), F.array())


def _parse_rule(member: Column) -> Column:
    def build_rule(bounds: Column) -> Column:
        return F.struct(
            member["key"].alias("symbol"),
            json_values.scalar(bounds["min"], "double").alias("min_t"),
            json_values.scalar(bounds["max"], "double").alias("max_t"),
            member["repeated"].alias("repeated"),
        )

    return let(json_values.extract_fields(member["value"], ["min", "max"]), build_rule)


def parse_configs(configs: DataFrame) -> DataFrame:
    """Parse all saved documents once and materialize the result for downstream reuse."""
    return materialize(parse_documents(ensure_parallelism(configs)))


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("rules").isNotNull())


def latest_valid_documents(documents: DataFrame) -> DataFrame:
    """Return the latest valid document for each recipient."""
    return latest_per_key(
        filter_valid_documents(documents).drop("listed"), ["to_email"], VERSION_COLUMNS
    )


def explode_rules(documents: DataFrame, *keep: str | Column) -> DataFrame:
    """Return one row per rule, with the document columns in ``keep`` followed by the rule fields."""
    return documents.select(*keep, F.inline("rules")).drop("repeated")
