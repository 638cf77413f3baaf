"""Fetch a paginated market listing into the landing directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.listings import check_responses, filter_by_currency
from bandwatch.operators.ranking import latest_per_key
from bandwatch.sinks import stores
from bandwatch.sources.tables import read_table
from bandwatch.sources.transports import (
    MAX_ATTEMPTS,
    PAGE_KEY,
    ListingOptions,
    Transport,
    replay_transport,
)
from bandwatch.workspace import materialize, new_output_path


def build_page_requests(
    spark: SparkSession, run_date: date, fetch_id: int, pages: int = 1
) -> DataFrame:
    """Build requests for the first ``pages`` pages. The run date is fixed here, so a fetch can run past midnight."""
    return spark.range(1, pages + 1).select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"),
        F.col("id").cast("int").alias("page_no"),
        F.lit(run_date).alias("run_date"),
    )


def fetch_pages(
    requests: DataFrame,
    transport: Transport,
    options: ListingOptions = ListingOptions(),
) -> DataFrame:
    """Fetch every page, retrying failures once. Return all responses, each with its ``records`` or ``error_text``."""
    responses = None
    for attempt in range(1, MAX_ATTEMPTS + 1):
        checked = check_responses(
            transport(requests.withColumn("attempt", F.lit(attempt)), options)
        )
        # Materialize immediately so that later actions do not resend the requests.
        attempt_responses = materialize(
            checked.withColumn("records", F.array_size("elements")).drop("elements")
        )
        responses = (
            attempt_responses
            if responses is None
            else responses.unionByName(attempt_responses)
        )
        requests = attempt_responses.filter(F.col("error_text").isNotNull()).select(
            *requests.columns
        )
    return responses


def build_replay_requests(archive: DataFrame) -> DataFrame:
    """Build one request for each page in a response archive."""
    return (
        filter_by_currency(archive)
        .groupBy(*PAGE_KEY)
        .agg(F.min("run_date").alias("run_date"))
    )


def fetch_listing(
    requests: DataFrame,
    transport: Transport,
    landing_path: str,
    options: ListingOptions = ListingOptions(),
) -> DataFrame:
    """Fetch every page, retry failures once, land the successful responses and return each page's final outcome."""
    responses = fetch_pages(requests, transport, options)
    stores.landing(requests.sparkSession, landing_path).append_new(
        responses.filter(F.col("error_text").isNull())
    )
    outcomes = responses.select(
        *PAGE_KEY,
        F.col("attempt").alias("attempts"),
        "response_id",
        "status_code",
        "records",
        "error_text"
    )
    return latest_per_key(outcomes, PAGE_KEY, ["attempts"])


def paged_listing_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every archived page by replaying its responses instead of calling the market API."""
    archive = read_table(spark, data_dir, "api_responses")
    return fetch_listing(
        build_replay_requests(archive),
        replay_transport(archive),
        new_output_path(spark, "landing"),
    )
