import io
import json
import os
from datetime import datetime, timedelta
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from bandwatch.operators.listings import decode_responses
from bandwatch.plans.ingest.fetch import fetch_listing, build_page_requests
from bandwatch.plans.ingest.records import ingest_listings
from bandwatch.schemas import RESPONSE_SCHEMA
from bandwatch.sinks import stores
from bandwatch.sources import transports
from bandwatch.sources.landing import read_responses, stream_responses
from bandwatch.sources.transports import ListingOptions, http_getter, live_transport
from bandwatch.streaming.runner import run_available_now
from tests.rows import DAY, make_df, listed, make_response, values


def test_default_options_request_top_ten_by_market_cap_in_usd():
    expected = {
        "vs_currency": "usd",
        "order": "market_cap_desc",
        "per_page": "10",
        "page": "3",
        "sparkline": "false",
    }
    assert ListingOptions().parameters(3) == expected


def test_fetch_retries_once_after_delay_and_writes_only_valid_responses(
    spark, tmp_path, monkeypatch
):
    valid_body = '[ {"symbol": "é"},\n{"symbol": "b"} ]'
    # Mock API responses for each page, in attempt order. None simulates a timeout.
    responses_by_page = {
        1: [(200, valid_body)],
        2: [(429, "slow down"), (200, "[]")],
        3: [(500, ""), (204, "")],
        4: [None, None],
        5: [(200, '{"error": 1}'), (200, '[{"symbol": "cut')],
    }
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_get(params: dict) -> tuple[int, str]:
        page = int(params["page"])
        attempt = len(list(Path(calls_dir).glob(f"{page}-*")))
        (calls_dir / f"{page}-{attempt}").touch()
        if responses_by_page[page][attempt] is None:
            raise TimeoutError
        return responses_by_page[page][attempt]

    def record_pause(delay: timedelta) -> None:
        pauses.append((delay, len(list(calls_dir.iterdir()))))

    landing_dir = str(tmp_path / "landing")
    pauses = []
    monkeypatch.setattr(transports, "_pause", record_pause)
    outcomes_df = fetch_listing(
        build_page_requests(spark, DAY, fetch_id=9, pages=5),
        live_transport(fake_get, 3),
        landing_dir,
    )

    assert values(
        outcomes_df, "page_no", "attempts", "status_code", "records", "error_text"
    ) == [
        (1, 1, 200, 2, None),
        (2, 2, 200, 0, None),
        (3, 2, 204, None, "API request failed with status code 204"),
        (4, 2, None, None, "no response"),
        (5, 2, 200, None, "malformed body"),
    ]
    landing_df = read_responses(spark, landing_dir)
    assert values(landing_df, "page_no", "fetch_id", "run_date", "body") == [
        (1, 9, DAY, valid_body),
        (2, 9, DAY, "[]"),
    ]
    assert len(list(calls_dir.iterdir())) == 9
    assert pauses == [(timedelta(minutes=5), 5)]


def test_http_getter_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {},
            io.BytesIO(request.full_url.encode()),
        )

    monkeypatch.setattr(transports, "urlopen", raise_http_error)
    response = http_getter("https://example.invalid/markets?tier=free")({"page": "2"})
    assert response == (429, "https://example.invalid/markets?tier=free&page=2")


def test_ingest_keeps_all_records_and_quarantines_failed_responses(spark, tmp_path):
    responses = [
        make_response(
            1, [listed("aaa"), listed("aaa"), listed(None, last_updated="never")]
        ),
        make_response(2, []),
        make_response(3, '{"error": 1}'),
        make_response(4, [listed("bbb")], status_code=203),
        make_response(5, [listed("eur")], vs_currency="eur"),
    ]
    records_table = stores.listing_records(spark, tmp_path / "records")
    quarantine_table = stores.listing_quarantine(spark, tmp_path / "quarantine")
    for _ in range(2):
        ingest_listings(
            make_df(spark, RESPONSE_SCHEMA, responses), records_table, quarantine_table
        )

    assert values(records_table.read(), "response_id", "pos", "symbol") == [
        (1, 1, "aaa"),
        (1, 2, "aaa"),
        (1, 3, None),
    ]
    assert records_table.days() == {DAY}
    assert values(
        quarantine_table.read(), "response_id", "status_code", "reasons", "payload"
    ) == [
        (3, 200, "malformed body", '{"error": 1}'),
        (
            4,
            203,
            "API request failed with status code 203",
            json.dumps([listed("bbb")]),
        ),
    ]


def test_read_responses_supports_json_lines_and_fails_on_truncated_file(
    spark, tmp_path
):
    responses_df = make_df(
        spark,
        RESPONSE_SCHEMA,
        [
            make_response(1, '[\n{"symbol": "é"}]'),
            make_response(2, None, status_code=None),
        ],
    )
    responses_df.write.partitionBy("run_date").json(str(tmp_path / "landing"))
    landing_df = read_responses(spark, str(tmp_path / "landing"), "json")
    assert values(landing_df, *RESPONSE_SCHEMA) == values(
        responses_df, *RESPONSE_SCHEMA
    )

    (tmp_path / "landing" / f"run_date={DAY}" / "torn.json").write_text(
        '{"response_id": 3, "bo'
    )
    with pytest.raises(Exception, match="torn.json"):
        read_responses(spark, str(tmp_path / "landing"), "json").select(
            F.max("response_id")
        ).collect()


def test_bodies_layout_derives_request_metadata_from_path(spark, tmp_path):
    for fetch_id, page in [(10, 1), (9, 2), (9, 10)]:
        body_path = (
            tmp_path
            / f"run_date={DAY}"
            / f"fetch={fetch_id}"
            / f"page={page}"
            / "body.json"
        )
        body_path.parent.mkdir(parents=True)
        body_path.write_text(
            json.dumps([listed("aaa", market_cap=fetch_id * 100 + page)], indent=2)
        )
        os.utime(body_path, (0, 86400))
    landing_df = read_responses(spark, str(tmp_path), "bodies")
    assert dict(landing_df.dtypes) == RESPONSE_SCHEMA
    assert set(values(landing_df, "run_date", "fetched_at")) == {
        (DAY, datetime(1970, 1, 2))
    }
    assert [
        cap
        for _, cap in values(decode_responses(landing_df), "response_id", "market_cap")
    ] == [902, 910, 1001]


@pytest.mark.parametrize("layout", ["parquet", "bodies"])
def test_stream_can_be_defined_on_empty_landing_directory(spark, tmp_path, layout):
    landing_dir = tmp_path / "landing"
    collected_rows = []
    landing_dir.mkdir()
    stream_df = stream_responses(spark, str(landing_dir), layout)
    if layout == "parquet":
        stores.landing(spark, landing_dir).append_new(
            make_df(spark, RESPONSE_SCHEMA, [make_response(2, "[]")])
        )
    else:
        (page_dir := landing_dir / f"run_date={DAY}" / "fetch=1" / "page=2").mkdir(
            parents=True
        )
        (page_dir / "body.json").write_text("[]")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: collected_rows.extend(
            values(batch_df, "run_date", "page_no", "body")
        )
    )
    run_available_now(writer, str(tmp_path / "checkpoint"))
    assert collected_rows == [(DAY, 2, "[]")]
