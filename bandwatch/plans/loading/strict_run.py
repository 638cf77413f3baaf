"""Fail-fast pipeline that fetches, loads and checks quotes against their alert bands.

A run is one paginated fetch of the listing. Unlike the daily job, which quarantines invalid records and continues, it
loads its top assets all or nothing and raises no alert unless each has a rule. A ledger records each run's outcome.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.functions import messages
from bandwatch.functions.json_values import OVERFLOWS_FIELD
from bandwatch.operators import alerts
from bandwatch.operators.conform import (
    latest_daily_snapshots,
    faulty_columns,
    snapshot_id,
)
from bandwatch.operators.listings import (
    ARRIVAL_ORDER,
    NO_RESPONSE_ERROR,
    decode_responses,
)
from bandwatch.operators.ranking import PAGE_SIZE, latest_per_key, top_per_group
from bandwatch.plans.ingest.fetch import build_replay_requests, fetch_pages
from bandwatch.schemas import Schema
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sinks.outbox import queue_breaches
from bandwatch.sources.tables import read_table, table_path
from bandwatch.sources.threshold_files import read_bands
from bandwatch.sources.transports import (
    PAGE_KEY,
    RETRY_DELAY,
    ListingOptions,
    Transport,
    replay_transport,
)
from bandwatch.workspace import keeps_only_its_result, materialize, new_output_path

SUCCEEDED = "succeeded"

RUN_LEDGER_SCHEMA: Schema = {
    "fetch_id": "bigint",
    "outcome": "string",
    "loaded": "bigint",
    "unruled": "bigint",
    "alerts": "bigint",
    "cause": "string",
    "run_date": "date",
}


class RunFailedError(RuntimeError):
    """Raised when a step of a strict run fails. The cause is also recorded in the ledger."""


def run_ledger(spark: SparkSession, path: str) -> DayTable:
    """Return the table of each run's latest outcome, partitioned by its earliest run date."""
    return DayTable(spark, path, RUN_LEDGER_SCHEMA, "run_date", ["fetch_id"])


@dataclass(frozen=True)
class StrictRunConfig:
    """Rules path, output paths and alert settings for a strict run. The transport controls the retry delay."""

    rules: str
    table: str
    outbox: str
    ledger: str
    top_n: int = PAGE_SIZE
    to_email: str = alerts.DEFAULT_RECIPIENT
    from_email: str = alerts.DEFAULT_SENDER

    def run(
        self,
        requests: DataFrame,
        transport: Transport,
        options: ListingOptions = ListingOptions(),
    ) -> DataFrame:
        """Same as ``record``, but raise ``RunFailedError`` if any run failed."""
        entries = self.record(requests, transport, options)
        if (
            failed := entries.filter(F.col("outcome") != SUCCEEDED)
            .orderBy("fetch_id")
            .head()
        ):
            raise RunFailedError(
                f"run {failed.fetch_id}: {failed.outcome}: {failed.cause}"
            )
        return entries

    @keeps_only_its_result
    def record(
        self,
        requests: DataFrame,
        transport: Transport,
        options: ListingOptions = ListingOptions(),
    ) -> DataFrame:
        """Execute the runs in ``requests`` in parallel, each up to its first failure, and return their ledger entries.

        If several runs load the same symbol and day, the one with the highest first response ID takes precedence,
        regardless of execution order. Every write is keyed, so reruns create no duplicates.
        """
        spark = requests.sparkSession
        responses = fetch_pages(requests, transport, options)
        batches = materialize(
            self._checked_batches(responses, read_bands(spark, self.rules))
        )
        entries = materialize(
            _build_ledger_entries(
                _summarize_fetch_outcomes(requests, responses), batches
            )
        )

        outcomes = entries.filter(F.col("loaded") > 0).select(
            "fetch_id", "outcome", "first_response_id"
        )
        loaded = batches.filter("is_symbols_last").join(outcomes, "fetch_id")
        versioned = loaded.withColumn("response_id", F.col("first_response_id"))
        stores.snapshots(spark, self.table).upsert(
            latest_daily_snapshots(versioned, ARRIVAL_ORDER), version=ARRIVAL_ORDER
        )

        breaches = loaded.filter(
            (F.col("outcome") == SUCCEEDED) & F.col("condition").isNotNull()
        )
        queue_breaches(
            breaches.withColumns(
                {"id": snapshot_id(), "inserted_at": F.col("run_date")}
            ),
            stores.outbox(spark, self.outbox),
            self.to_email,
            self.from_email,
            alert_key=messages.format_template(
                "run{}_{}", F.col("fetch_id"), messages.alert_key()
            ),
        )
        run_ledger(spark, self.ledger).upsert(entries)
        return entries.select(*RUN_LEDGER_SCHEMA)

    def _checked_batches(self, responses: DataFrame, bands: DataFrame) -> DataFrame:
        """Return each run's top records with ``reasons``, ``has_rule``, ``condition`` and ``is_symbols_last``."""
        records = decode_responses(
            responses.filter(F.col("error_text").isNull()), keep=PAGE_KEY
        ).drop("body")
        cap_with_overflow = F.coalesce(
            F.col("market_cap").cast("double"), F.col(OVERFLOWS_FIELD)["market_cap"]
        )
        cap_order = [
            cap_with_overflow.desc_nulls_last(),
            F.desc("market_cap"),
            F.asc("page_no"),
            F.asc("pos"),
        ]
        newest_first = Window.partitionBy("fetch_id", "symbol").orderBy(
            F.desc("page_no"), F.desc("pos")
        )
        batches = top_per_group(
            records, ["fetch_id"], cap_order, self.top_n, "cap_rank"
        ).withColumns(
            {
                "reasons": faulty_columns(OVERFLOWS_FIELD),
                "is_symbols_last": F.row_number().over(newest_first) == 1,
            }
        )
        return alerts.check_quotes(
            materialize(batches), bands.withColumn("has_rule", F.lit(True)), how="left"
        )


def _summarize_fetch_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's date, first response ID and, as ``fetch_failed``, its first page error left after retries."""
    attempts = responses.select(*PAGE_KEY, "attempt", "error_text")
    placeholders = requests.select(
        *PAGE_KEY,
        F.lit(0).alias("attempt"),
        F.lit(NO_RESPONSE_ERROR).alias("error_text"),
    )
    failed_pages = latest_per_key(
        attempts.unionByName(placeholders), PAGE_KEY, ["attempt"]
    ).dropna(subset="error_text")
    cause = F.min_by(
        messages.format_template("page {}: {}", F.col("page_no"), F.col("error_text")),
        "page_no",
    )
    return (
        requests.groupBy("fetch_id")
        .agg(F.min("run_date").alias("run_date"))
        .join(
            responses.groupBy("fetch_id").agg(
                F.min("response_id").alias("first_response_id")
            ),
            "fetch_id",
            "left",
        )
        .join(
            failed_pages.groupBy("fetch_id").agg(cause.alias("fetch_failed")),
            "fetch_id",
            "left",
        )
    )


def _build_ledger_entries(runs: DataFrame, batches: DataFrame) -> DataFrame:
    def format_error(template: str, names: Column) -> Column:
        return F.when(
            F.size(names) > 0,
            messages.format_template(template, F.array_join(F.sort_array(names), ", ")),
        )

    is_last = F.col("is_symbols_last")
    lacks_rule = is_last & F.col("has_rule").isNull()
    invalid_columns = F.array_remove(
        F.array_distinct(F.flatten(F.collect_list(F.split("reasons", ",")))), ""
    )
    checks = batches.groupBy("fetch_id").agg(
        format_error("faulty columns: {}", invalid_columns).alias("load_failed"),
        format_error(
            "no rule for: {}", F.collect_set(F.when(lacks_rule, F.col("symbol")))
        ).alias("check_failed"),
        F.count_if(is_last).alias("loaded"),
        F.count_if(lacks_rule).alias("unruled"),
        F.count_if(is_last & F.col("condition").isNotNull()).alias("alerts"),
    )

    def count_for_outcomes(name: str, *outcomes: str) -> Column:
        return F.zeroifnull(F.when(F.col("outcome").isin(*outcomes), F.col(name)))

    failures = ("fetch_failed", "load_failed", "check_failed")
    outcome = F.coalesce(
        *[F.when(F.col(failure).isNotNull(), failure) for failure in failures],
        F.lit(SUCCEEDED),
    )
    results = runs.join(checks, "fetch_id", "left").withColumns(
        {"outcome": outcome, "cause": F.coalesce(*failures)}
    )
    return results.withColumns(
        {
            "loaded": count_for_outcomes("loaded", "check_failed", SUCCEEDED),
            "unruled": count_for_outcomes("unruled", "check_failed"),
            "alerts": count_for_outcomes("alerts", SUCCEEDED),
        }
    )


def strict_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each archived fetch as a strict run and return the outcomes."""
    out = new_output_path(spark, "strict-runs")
    archive = read_table(spark, data_dir, "api_responses")
    config = StrictRunConfig(
        table_path(data_dir, "alert_bands"),
        f"{out}/snapshots",
        f"{out}/outbox",
        f"{out}/ledger",
    )
    config.record(
        build_replay_requests(archive), replay_transport(archive, RETRY_DELAY)
    )
    return run_ledger(spark, config.ledger).read().drop("cause", "run_date")
