"""Monitor the market API for missing pages and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions import json_values
from bandwatch.operators.daily import join_daily
from bandwatch.operators.listings import HTTP_OK, check_responses, filter_by_currency
from bandwatch.operators.skew import ensure_parallelism
from bandwatch.schemas import QUOTE_FIELDS
from bandwatch.sources.tables import read_table
from bandwatch.workspace import materialize


def check_fetch_completeness(responses: DataFrame) -> DataFrame:
    """Count failed requests, missing pages and assets duplicated across pages for each listing fetch.

    Uses each page's latest successful response. An asset can appear on two pages when ranks change during pagination.
    """
    is_successful = F.col("asset_ids").isNotNull()
    pages = materialize(
        check_responses(responses)
        .withColumn("asset_ids", F.col("elements.id"))
        .groupBy("fetch_id", "page_no")
        .agg(
            F.min("run_date").alias("run_date"),
            F.count("*").alias("requests"),
            F.count_if(~is_successful).alias("failed_requests"),
            F.max_by("asset_ids", F.when(is_successful, F.col("response_id"))).alias(
                "asset_ids"
            ),
        )
    )
    fetch_stats = pages.groupBy("fetch_id").agg(
        F.min("run_date").alias("run_date"),
        F.sum("requests").alias("requests"),
        F.sum("failed_requests").alias("failed_requests"),
        F.count("*").alias("pages"),
        F.count_if(~is_successful).alias("lost_pages"),
        F.sum(F.coalesce(F.array_size("asset_ids"), F.lit(0))).alias("records"),
    )
    duplicate_counts = (
        pages.select(
            "fetch_id",
            F.explode(F.array_distinct(F.array_compact("asset_ids"))).alias("asset_id"),
        )
        .groupBy("fetch_id", "asset_id")
        .count()
        .groupBy("fetch_id")
        .agg(F.count_if(F.col("count") > 1).alias("repeated_assets"))
    )
    return fetch_stats.join(duplicate_counts, "fetch_id", "left").fillna(
        0, ["repeated_assets"]
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count non-null, null and missing values per run date and top-level field, and flag the fields that are loaded."""
    ok_responses = ensure_parallelism(
        filter_by_currency(responses).filter(F.col("status_code") == HTTP_OK)
    )
    records = ok_responses.select(
        "run_date", F.posexplode_outer(json_values.parse_array(F.col("body")))
    )
    present_fields = F.transform(
        json_values.members(F.col("col")),
        lambda member: F.struct(
            member["key"].alias("field_name"),
            member["value"].isNotNull().alias("is_filled"),
        ),
    )
    # Append a sentinel with a null field name to each record so that the same pass also counts records.
    sentinel = F.struct(
        F.lit(None).cast("string").alias("field_name"), F.lit(True).alias("is_filled")
    )
    counts = materialize(
        records.filter(F.col("pos").isNotNull())
        .select(
            "run_date",
            F.inline(F.array_append(F.coalesce(present_fields, F.array()), sentinel)),
        )
        .groupBy("run_date", "field_name")
        .agg(
            F.count_if("is_filled").alias("filled"),
            F.count_if(~F.col("is_filled")).alias("null_values"),
        )
    )
    daily_totals = counts.filter(F.col("field_name").isNull()).select(
        "run_date", F.col("filled").alias("records")
    )
    expected_fields = daily_totals.select(
        "run_date",
        F.explode(F.lit(list(QUOTE_FIELDS))).alias("field_name"),
        F.lit(0).alias("filled"),
        F.lit(0).alias("null_values"),
    )
    field_counts = (
        counts.filter(F.col("field_name").isNotNull())
        .unionByName(expected_fields)
        .groupBy("run_date", "field_name")
        .agg(F.sum("filled").alias("filled"), F.sum("null_values").alias("null_values"))
    )
    return join_daily(field_counts, daily_totals, "run_date").select(
        "run_date",
        "field_name",
        F.col("field_name").isin(*QUOTE_FIELDS).alias("is_loaded"),
        "filled",
        "null_values",
        (F.col("records") - F.col("filled") - F.col("null_values")).alias("absent"),
    )


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing pages and duplicate assets for each listing fetch."""
    return check_fetch_completeness(read_table(spark, data_dir, "api_responses"))


def listing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily non-null, null and missing counts for each JSON field."""
    return profile_fields(read_table(spark, data_dir, "api_responses"))
