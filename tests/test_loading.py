import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from bandwatch.operators.alerts import MissingBandError
from bandwatch.operators.conform import (
    InvalidRecordError,
    invalid_records,
    to_snapshots,
)
from bandwatch.plans.ingest.records import validate_and_quarantine
from bandwatch.plans.loading.backfill import Backfill, snapshot_backfill_resume
from bandwatch.plans.loading.batches import batch_ledger, load_batches
from bandwatch.plans.loading.daily_run import (
    DailyRun,
    EmptyDayError,
    daily_market_run,
    run_daily,
)
from bandwatch.plans.loading.feed_load import load_feed, preview_load
from bandwatch.plans.market.rankings import get_current_listing
from bandwatch.schemas import FEED_SCHEMA, RESPONSE_SCHEMA, SNAPSHOT_SCHEMA
from bandwatch.sinks import stores
from bandwatch.sinks.day_table import DayTable
from bandwatch.sources.tables import table_path
from bandwatch.streaming.listings import stream_daily_run, stream_listing_upsert
from tests.rows import (
    DAY,
    day,
    make_df,
    listed,
    make_quote,
    make_response,
    make_snapshot,
    values,
    write_tables,
)


def test_to_snapshots_conforms_to_snapshot_schema(spark):
    record = make_quote(
        1,
        pct="2.49994",
        image="logo",
        current_price="1200.505",
        total_volume="4500.5",
        market_cap_rank=7,
    )
    record["last_updated"] = "2024-03-31T12:00:00.123+02:00"
    snapshots_df = to_snapshots(make_df(spark, FEED_SCHEMA, [record]))
    assert dict(snapshots_df.dtypes) == SNAPSHOT_SCHEMA
    assert {
        name: value
        for name, value in snapshots_df.head().asDict().items()
        if value is not None
    } == {
        "id": "aaa_2024-04-01",
        "symbol": "aaa",
        "name": "Some Coin",
        "image_url": "logo",
        "current_price": Decimal("1200.51"),
        "market_cap": 1000,
        "market_cap_rank": 7,
        "total_volume": 4501,
        "price_change_percentage_24h": Decimal("2.50"),
        "last_updated": datetime(2024, 3, 31, 10, 0, 0, 123000),
        "inserted_at": DAY,
    }


def test_invalid_records_list_all_rejection_reasons(spark):
    records = [
        make_quote(1, "", name="ñ" * 25, current_price=None),
        make_quote(2, "elevenbytes"),
        make_quote(3, name="ñ" * 26),
        make_quote(4, None, current_price="1e16", last_updated=None),
    ]
    invalid_df = invalid_records(make_df(spark, FEED_SCHEMA, records))
    assert values(invalid_df, "seq", "reasons") == [
        (2, "symbol"),
        (3, "name"),
        (4, "current_price,last_updated,symbol"),
    ]


def test_upsert_replaces_entire_row_with_latest_valid_record(spark, tmp_path):
    table = stores.snapshots(spark, tmp_path / "table")
    quarantine = stores.feed_quarantine(spark, tmp_path / "refused")
    existing_rows = [
        make_snapshot(symbol, current_price=5, last_updated=datetime(2030, 1, 1))
        for symbol in ("aaa", "bbb", "ccc")
    ]
    table.create_if_absent(make_df(spark, SNAPSHOT_SCHEMA, existing_rows))
    invalid_quote = make_quote(3, "aaa", current_price=3, last_updated="x")
    feed = [
        make_quote(2, "aaa", current_price=2),
        make_quote(1, "aaa"),
        invalid_quote,
        invalid_quote,
        make_quote(4, "bbb", current_price=None),
    ]
    feed = make_df(spark, FEED_SCHEMA, [*feed, make_quote(5, "AAA")])

    preview_df = preview_load(feed, table.read())
    assert values(preview_df, "seq", "change_kind") == [
        (2, "update"),
        (4, "update"),
        (5, "insert"),
    ]
    for _ in range(2):
        load_feed(feed, table, quarantine)
    assert values(table.read(), "symbol", "current_price") == [
        ("AAA", 1),
        ("aaa", 2),
        ("bbb", None),
        ("ccc", 5),
    ]
    assert values(quarantine.read(), "seq", "last_updated", "reasons") == [
        (3, "x", "last_updated")
    ]
    assert set(values(preview_load(feed, table.read()), "change_kind")) == {"unchanged"}


def test_strict_load_fails_before_any_write(spark, tmp_path):
    table = stores.snapshots(spark, tmp_path / "table")
    quarantine = stores.feed_quarantine(spark, tmp_path / "refused")
    with pytest.raises(
        InvalidRecordError, match="'bbb' on 2024-04-01 has faulty last_updated"
    ):
        load_feed(
            make_df(
                spark,
                FEED_SCHEMA,
                [make_quote(1), make_quote(2, "bbb", last_updated="x")],
            ),
            table,
            quarantine,
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_aborted_batch_writes_no_rows_to_table(spark, tmp_path):
    table = stores.snapshots(spark, tmp_path / "table")
    ledger = batch_ledger(spark, tmp_path / "ledger")
    table.create_if_absent(
        make_df(spark, SNAPSHOT_SCHEMA, [make_snapshot("old", current_price=9)])
    )
    feed = [
        *[
            make_quote(8, "aaa", batch_id=1, current_price=1),
            make_quote(9, "old", batch_id=1, current_price=1),
        ],
        *[
            make_quote(3, "bbb", batch_id=2),
            make_quote(4, "old", batch_id=2, current_price=2),
            make_quote(5, None, batch_id=2),
        ],
        *[
            make_quote(1, "aaa", batch_id=3, current_price=3),
            make_quote(2, "aaa", batch_id=3, current_price=4),
        ],
    ]
    for _ in range(2):
        load_batches(make_df(spark, FEED_SCHEMA, feed), table, ledger)
    assert values(table.read(), "symbol", "current_price") == [("aaa", 4), ("old", 1)]
    entries = values(
        ledger.read(), "batch_id", "records", "committed", "inserted", "updated"
    )
    assert entries == [(1, 2, True, 1, 1), (2, 3, False, 0, 0), (3, 2, True, 0, 1)]


def test_current_listing_is_paginated(spark):
    feed = [
        make_quote(n, f"s{n}", market_cap=cap)
        for n, cap in enumerate([5, None, 9, 5, 7])
    ]
    feed = make_df(
        spark,
        FEED_SCHEMA,
        [*feed, make_quote(9, "past", market_cap=99, run_date=day(-1))],
    )
    pages = [
        [row.symbol for row in get_current_listing(feed, page_no, per_page=2).collect()]
        for page_no in (1, 2, 3, 4)
    ]
    assert pages == [["s2", "s4"], ["s0", "s3"], ["s1"], []]


def test_resumed_backfill_skips_finished_days_and_rewrites_partial_partition(
    spark, tmp_path
):
    responses = [
        make_response(n, [listed("aaa"), listed("bbb"), listed(None)], run_date=day(n))
        for n in range(3)
    ]
    responses.append(make_response(3, None, run_date=day(3), status_code=500))
    responses_path = table_path(
        write_tables(tmp_path, api_responses=responses), "api_responses"
    )
    paths = responses_path, str(tmp_path / "table"), str(tmp_path / "quarantine")

    interrupted = Backfill(spark, *paths)
    interrupted.publish([day(0), day(1)])
    interrupted.mark_finished([day(0)])
    finished_files = set((tmp_path / "table" / f"inserted_at={day(0)}").iterdir())
    # Simulate a partial write with a deliberately truncated Parquet file.
    (tmp_path / "table" / f"inserted_at={day(1)}" / "part-torn.parquet").write_bytes(
        b"PAR1"
    )

    resumed = Backfill(spark, *paths)
    assert resumed.pending_days() == [day(1), day(2), day(3)]
    ids = values(resumed.run(days_per_step=2), "id")
    assert ids == [f"{symbol}_{day(n)}" for symbol in ("aaa", "bbb") for n in range(3)]
    assert (
        set((tmp_path / "table" / f"inserted_at={day(0)}").iterdir()) == finished_files
    )
    assert values(resumed.quarantine.read(), "response_id", "pos") == [
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 0),
    ]
    assert resumed.pending_days() == []


@pytest.fixture
def daily(tmp_path) -> DailyRun:
    records = [
        listed("big", 30, 2.5),
        listed("mid", 20, 0.1),
        listed("small", 10, -9),
        listed("elevenbytes", 99),
    ]
    responses = [
        make_response(1, records),
        make_response(2, "[", run_date=day(1)),
        make_response(3, [listed("new")], run_date=day(1)),
    ]
    thresholds = {
        symbol: {"min": -0.1, "max": 0.1} for symbol in ("big", "mid", "small", "old")
    }
    (tmp_path / "rules.json").write_text(
        json.dumps({"symbols": [], "thresholds": thresholds}, indent=4)
    )
    responses_path = table_path(
        write_tables(tmp_path, api_responses=responses), "api_responses"
    )
    paths = [
        str(tmp_path / name) for name in ("rules.json", "table", "outbox", "refused")
    ]
    return DailyRun(responses_path, *paths, top_n=2)


def test_daily_run_retry_is_idempotent_after_outbox_failure(spark, daily, monkeypatch):
    stores.snapshots(spark, daily.table).create_if_absent(
        make_df(spark, SNAPSHOT_SCHEMA, [make_snapshot("old", day(-5), -1)])
    )
    original_append_new = DayTable.append_new

    def fail_on_outbox_append(table, *args):
        if table.path == daily.outbox:
            raise InterruptedError
        return original_append_new(table, *args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(DayTable, "append_new", fail_on_outbox_append)
        run_daily(spark, daily)
    run_daily(spark, daily)
    result_df = run_daily(spark, daily)

    assert values(result_df, "symbol", "condition") == [
        ("big", "above"),
        ("mid", None),
        ("new", None),
        ("old", "below"),
    ]
    queued_keys = values(stores.outbox(spark, daily.outbox).read(), "alert_key")
    assert queued_keys == ["big_2024-04-01_above", "old_2024-03-27_below"]
    assert values(
        stores.listing_quarantine(spark, daily.quarantine).read(), "reasons"
    ) == ["malformed body", "symbol"]


def test_daily_run_creates_table_and_skips_days_before_since(spark, daily):
    assert values(run_daily(spark, replace(daily, since=day(1))), "id") == [
        "new_2024-04-02"
    ]
    assert dict(spark.read.parquet(daily.table).dtypes) == SNAPSHOT_SCHEMA


def test_strict_daily_run_fails_on_missing_band_or_empty_day(
    spark, daily, tmp_path_factory
):
    with pytest.raises(MissingBandError, match="'new'"):
        run_daily(spark, replace(daily, strict=True))
    assert values(daily.open_table(spark).read(), "symbol") == ["big", "mid", "new"]
    assert not stores.outbox(spark, daily.outbox).exists()

    outage_dir = write_tables(
        tmp_path_factory.mktemp("outage"),
        api_responses=[make_response(9, None, status_code=503)],
    )
    with pytest.raises(EmptyDayError, match="2024-04-01"):
        run_daily(
            spark,
            replace(
                daily, responses=table_path(outage_dir, "api_responses"), strict=True
            ),
        )


@pytest.mark.parametrize(
    "load",
    [
        daily_market_run,
        snapshot_backfill_resume,
        stream_listing_upsert,
        stream_daily_run,
    ],
)
def test_load_rejects_numeric_overflow_and_keeps_earlier_record(spark, tmp_path, load):
    body_template = (
        '[{"symbol": "aaa", "last_updated": "2024-04-01T00:00:00Z", "market_cap": %s}]'
    )
    responses = [
        make_response(n, body_template % cap)
        for n, cap in enumerate(["500", "1e19", "1e20", "1e30", "-1e9999"])
    ]
    assert values(
        load(spark, write_tables(tmp_path, api_responses=responses)), "market_cap"
    ) == [500]


def test_quarantine_reasons_list_overflowing_columns(spark, tmp_path):
    quarantine = stores.listing_quarantine(spark, tmp_path)
    responses = [
        make_response(
            1,
            [
                listed("aaa", 1e20, high_24h=1e30),
                listed("bbb", market_cap_rank=2**31),
                listed("ccc"),
            ],
        )
    ]
    assert values(
        validate_and_quarantine(make_df(spark, RESPONSE_SCHEMA, responses), quarantine),
        "symbol",
    ) == ["ccc"]
    assert values(quarantine.read(), "reasons") == [
        "high_24h,market_cap",
        "market_cap_rank",
    ]
