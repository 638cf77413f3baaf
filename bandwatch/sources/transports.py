"""Transports for sending listing requests to the market API.

A transport maps a DataFrame of requests to a DataFrame of responses, so that requests are made on the executors.
Requests have ``fetch_id, page_no, run_date, attempt``. Responses have the ``RESPONSE_SCHEMA`` columns and ``attempt``.
"""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.operators.ranking import top_per_group
from bandwatch.operators.skew import join_lookup

MAX_ATTEMPTS = 2
RETRY_DELAY = timedelta(minutes=5)
PAGE_KEY = ["fetch_id", "page_no"]

_log = logging.getLogger(__name__)

_RESPONSE_DDL = (
    "response_id bigint, fetched_at timestamp_ntz, status_code int, body string"
)


@dataclass(frozen=True)
class ListingOptions:
    """Query options for a market API listing request."""

    vs_currency: str = "usd"
    order: str = "market_cap_desc"
    per_page: int = 10
    sparkline: bool = False

    def parameters(self, page_no: int) -> dict[str, str]:
        return {
            "vs_currency": self.vs_currency,
            "order": self.order,
            "per_page": str(self.per_page),
            "page": str(page_no),
            "sparkline": str(self.sparkline).lower(),
        }


Transport = Callable[[DataFrame, ListingOptions], DataFrame]

# Takes a request's query parameters and returns the response status code and body.
PageFetcher = Callable[[dict[str, str]], tuple[int, str]]


def http_getter(
    url: str, headers: dict[str, str] | None = None, timeout: float = 30.0
) -> PageFetcher:
    """Return a page fetcher that sends GET requests to the listing endpoint at ``url``."""

    def fetch_page(parameters: dict[str, str]) -> tuple[int, str]:
        request = Request(
            f"{url}{'&' if '?' in url else '?'}{urlencode(parameters)}",
            headers=headers or {},
        )
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return fetch_page


def live_transport(
    fetch_page: PageFetcher, connections: int = 8, retry_delay: timedelta = RETRY_DELAY
) -> Transport:
    """Return a transport that calls ``fetch_page`` once per request, from at most ``connections`` concurrent tasks.

    A call that raises produces a null status code and body. ``response_id`` is the arrival time in nanoseconds. Before
    retries, the driver sleeps once for ``retry_delay``, so the wait does not occupy a task slot.
    """

    def transport(requests: DataFrame, options: ListingOptions) -> DataFrame:
        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, page_no in enumerate(batch["page_no"].to_pylist()):
                    try:
                        status_code, body = fetch_page(options.parameters(page_no))
                    except Exception:
                        status_code, body = None, None
                    now_ns = time.time_ns()
                    yield (
                        batch.slice(index, 1)
                        .append_column("response_id", pa.array([now_ns], pa.int64()))
                        .append_column(
                            "fetched_at", pa.array([now_ns // 1000], pa.timestamp("us"))
                        )
                        .append_column(
                            "status_code", pa.array([status_code], pa.int32())
                        )
                        .append_column("body", pa.array([body], pa.string()))
                    )

        if retry_delay and not requests.filter(F.col("attempt") > 1).isEmpty():
            _pause(retry_delay)
        output_schema = f"{requests.schema.toDDL()}, {_RESPONSE_DDL}"
        responses = requests.repartition(connections, *PAGE_KEY).mapInArrow(
            fetch_batches, output_schema
        )
        return responses.withColumn("vs_currency", F.lit(options.vs_currency))

    return transport


def _pause(delay: timedelta) -> None:
    _log.warning("retrying the failed pages in %s", delay)
    time.sleep(delay.total_seconds())


def replay_transport(
    responses: DataFrame, retry_delay: timedelta | None = None
) -> Transport:
    """Return a transport that replays ``responses``: a page's nth attempt gets its nth recorded response, if any.

    It never sleeps. With ``retry_delay``, it skips responses recorded less than that long after a page's first response.
    """

    def transport(requests: DataFrame, options: ListingOptions) -> DataFrame:
        candidates = responses.filter(F.col("vs_currency") == options.vs_currency)
        if retry_delay is not None:
            first_responses = candidates.groupBy(*PAGE_KEY).agg(
                F.min(F.struct("response_id", "fetched_at")).alias("first")
            )
            is_first = F.col("response_id") == F.col("first.response_id")
            is_after_delay = (
                F.col("fetched_at") >= F.col("first.fetched_at") + retry_delay
            )
            candidates = (
                join_lookup(candidates, first_responses, PAGE_KEY)
                .filter(is_first | is_after_delay)
                .drop("first")
            )
        attempts = top_per_group(
            candidates, PAGE_KEY, [F.col("response_id")], MAX_ATTEMPTS, "attempt"
        )
        return attempts.join(requests, [*PAGE_KEY, "attempt"], "left_semi")

    return transport
