"""Tests for reports on small inputs, with hand-calculated expected results."""

import json
from datetime import timedelta

import pytest

from bandwatch import cli
from bandwatch.plans.alerting.history import find_top_asset_breaches
from bandwatch.plans.alerting.intraday import throttle_breaches
from bandwatch.plans.alerting.recipients import find_breaches_as_of
from bandwatch.plans.alerting.rule_edits import recheck_edits
from bandwatch.plans.loading.migration import asset_snapshots, migrate_to_assets
from bandwatch.plans.market.aggregate import INDEX_BASE, compute_chained_index
from bandwatch.plans.market.series import compute_max_drawdowns
from bandwatch.plans.quality.prices import check_reported_changes, check_reported_ranges
from bandwatch.plans.rules.documents import audit_documents, diff_versions
from bandwatch.plans.rules.tuning import check_adaptive_bands
from bandwatch.schemas import BAND_SCHEMA, CONFIG_SCHEMA, FEED_SCHEMA, SNAPSHOT_SCHEMA
from bandwatch.sinks import stores
from bandwatch.sources.tables import table_path
from tests.rows import (
    MIDNIGHT,
    day,
    make_df,
    make_quote,
    make_snapshot,
    values,
    write_tables,
)

HOUR = timedelta(hours=1)
INSTANT = timedelta(microseconds=1)


def rules(**bands) -> str:
    return json.dumps(
        {
            "thresholds": {
                symbol: {"min": low, "max": high}
                for symbol, (low, high) in bands.items()
            }
        }
    )


def test_tie_at_rank_ten_is_broken_by_symbol(spark):
    feed = [make_quote(n, f"big{n}", market_cap=900 - n) for n in range(9)]
    feed += [
        make_quote(20, "b", 5, market_cap="100.4"),
        make_quote(21, "B", -5, market_cap="99.5"),
    ]
    feed += [make_quote(22, "B", 0, last_updated="unreadable")]
    bands_df = make_df(spark, BAND_SCHEMA, [("b", -1.0, 1.0), ("B", -1.0, 1.0)])
    breaches_df = find_top_asset_breaches(make_df(spark, FEED_SCHEMA, feed), bands_df)
    assert values(breaches_df, "id", "cap_rank", "subject") == [
        ("B_2024-04-01", 10, "Alert: B below threshold")
    ]


def test_config_takes_effect_next_day_unless_saved_at_midnight(spark):
    configs = [
        (1, "ann", MIDNIGHT + 24 * HOUR, rules(aaa=(-9, 9))),
        (2, "ann", MIDNIGHT + 24 * HOUR, rules(aaa=(-1, 1))),
        (3, "ann", MIDNIGHT + 10 * 24 * HOUR + INSTANT, rules(aaa=(6, 9))),
        (4, "ann", MIDNIGHT + 12 * 24 * HOUR, "{"),
    ]
    history_df = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [make_snapshot("aaa", day(n), 5) for n in (0, 1, 10, 11, 29)],
    )
    assert values(
        find_breaches_as_of(make_df(spark, CONFIG_SCHEMA, configs), history_df),
        "id",
        "config_id",
        "condition",
    ) == [
        ("aaa_2024-04-02", 2, "above"),
        ("aaa_2024-04-11", 2, "above"),
        ("aaa_2024-04-12", 3, "below"),
        ("aaa_2024-04-30", 3, "below"),
    ]


def test_throttle_allows_next_alert_at_exactly_six_hours(spark):
    offsets = [0 * HOUR, 0 * HOUR, 6 * HOUR - INSTANT, 6 * HOUR, 11 * HOUR, 13 * HOUR]
    feed = [
        make_quote(seq, pct=5, fetched_at=MIDNIGHT + offset)
        for seq, offset in enumerate(offsets)
    ]
    alerts_df = throttle_breaches(
        make_df(spark, FEED_SCHEMA, feed * 2),
        make_df(spark, BAND_SCHEMA, [("aaa", -1.0, 1.0)]),
    )
    assert values(alerts_df, "seq", "held_back") == [(0, 2), (3, 1), (5, 0)]


def test_adaptive_band_update_clips_outliers_to_band_edge(spark):
    history = [
        make_snapshot("aaa", day(2 * n), pct)
        for n, pct in enumerate([1, -1] * 5 + [None, 100, -3.65, 0])
    ]
    history += [make_snapshot("flat", day(n), 0.1 * (n == 10)) for n in range(11)]
    history += [make_snapshot("young", day(n), 5) for n in range(10)]
    actual = values(
        check_adaptive_bands(make_df(spark, SNAPSHOT_SCHEMA, history)),
        "symbol",
        "half_width",
        "condition",
    )
    assert actual == [
        ("aaa", 3, "above"),
        ("aaa", pytest.approx(3.649657518), "below"),
        ("aaa", pytest.approx(4.44), "inside"),
        ("flat", 0.1, "inside"),
    ]


def test_diff_versions_skips_invalid_document(spark):
    bodies = [
        rules(a=(-1, 1), b=(-1, 1), c=(None, 1)),
        "[]",
        rules(a=(-1.0, 1.0), b=(-2, 1), d=(None, None)),
    ]
    configs_df = make_df(
        spark,
        CONFIG_SCHEMA,
        [(config_id, "ann", MIDNIGHT, body) for config_id, body in enumerate(bodies)],
    )
    assert values(
        diff_versions(configs_df).filter("config_id > 0"),
        "symbol",
        "change_kind",
        "old_min",
        "new_min",
    ) == [
        ("b", "changed", -1, -2),
        ("c", "removed", None, None),
        ("d", "added", None, None),
    ]


def test_audit_reports_each_config_error(spark):
    body = """{"symbols": ["a", "b", "gone"], "thresholds": {
        "a": {"min": 2, "max": 1}, "b": {"min": 1, "max": 1}, "b": {"min": "1", "max": 2},
        "c": {"min": 0, "max": 0}}}"""
    configs_df = make_df(
        spark, CONFIG_SCHEMA, [(1, "ann", MIDNIGHT, body), (2, "ann", MIDNIGHT, None)]
    )
    assert values(audit_documents(configs_df), "config_id", "finding", "symbol") == [
        (1, "inverted", "a"),
        (1, "missing_bound", "b"),
        (1, "no_threshold", "gone"),
        (1, "not_listed", "c"),
        (1, "repeated", "b"),
        (2, "unusable", ""),
    ]


def test_chained_index_uses_constituents_from_previous_snapshot_date(spark):
    rows = [("a", 0, 10, 300), ("b", 0, 10, 100), ("c", 0, 10, 50)]
    rows += [
        ("a", 3, 20, 100),
        ("b", 3, 5, 50),
        ("c", 3, 90, 900),
        ("a", 4, 0, 100),
        ("b", 4, 50, 50),
        ("c", 4, 45, 1),
    ]
    history = [
        make_snapshot(symbol, day(n), current_price=price, market_cap=cap)
        for symbol, n, price, cap in rows
    ]
    index_df = compute_chained_index(make_df(spark, SNAPSHOT_SCHEMA, history), n=2)
    assert values(index_df, "inserted_at", "members", "growth", "index_level") == [
        (day(0), 0, 1, INDEX_BASE),
        (day(3), 2, 1.625, INDEX_BASE * 1.625),
        (day(4), 1, 0.5, INDEX_BASE * 0.8125),
    ]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    prices_by_symbol = {
        "falls": [10, 10, 5, 0, 10, 20, 10],
        "rises": [1, 2],
        "stays down": [4, 3],
    }
    history = [
        make_snapshot(s, day(n), current_price=price)
        for s in prices_by_symbol
        for n, price in enumerate(prices_by_symbol[s])
    ]
    drawdowns_df = compute_max_drawdowns(make_df(spark, SNAPSHOT_SCHEMA, history))
    assert values(drawdowns_df, *drawdowns_df.columns) == [
        ("falls", 50, day(0), day(2), day(4)),
        ("rises", 0, None, None, None),
        ("stays down", 25, day(0), day(1), None),
    ]


def test_24h_old_quote_is_change_baseline_but_outside_range_window(spark):
    def make_priced_quote(seq: int, hours: int, price: int, **fields) -> dict:
        return make_quote(
            seq,
            current_price=price,
            last_updated=(MIDNIGHT + hours * HOUR).isoformat(),
            **fields,
        )

    feed = [
        make_priced_quote(1, 0, 100),
        make_priced_quote(2, 24, 110, pct=11, low_24h=105),
        make_priced_quote(3, 25, 120, pct=5, low_24h=115),
    ]
    feed = make_df(spark, FEED_SCHEMA, [*feed, make_priced_quote(4, 26, 90)] * 2)
    changes = values(
        check_reported_changes(feed), "seq", "base_seq", "computed_pct", "mismatch"
    )
    assert changes == [(2, 1, 10, False), (3, 1, 20, True)]
    ranges = values(
        check_reported_ranges(feed), "seq", "window_records", "seen_low", "too_narrow"
    )
    assert ranges == [
        (1, 1, 100, False),
        (2, 1, 110, False),
        (3, 2, 110, True),
        (4, 3, 90, False),
    ]


def test_rule_edit_creates_withdraws_and_reverses_alerts(spark, tmp_path):
    configs = [
        (
            1,
            "ann",
            MIDNIGHT,
            rules(same=(-1, 1), eased=(-1, 1), moved=(-1, 1), still=(-1, 1)),
        ),
        (
            2,
            "ann",
            MIDNIGHT,
            rules(same=(-1, 1), added=(-1, 1), moved=(6, 9), still=(-2, 2)),
        ),
        (3, "ann", MIDNIGHT, "{"),
        (4, "bob", MIDNIGHT, rules(added=(-1, 1))),
    ]
    history = [
        make_snapshot(symbol, pct=5) for symbol in ("same", "eased", "moved", "still")
    ]
    history += [make_snapshot("added", day(1), 5)]
    input_dir = write_tables(tmp_path, alert_configs=configs, market_history=history)
    history_path = table_path(input_dir, "market_history")
    configs = table_path(input_dir, "alert_configs")
    outbox = stores.outbox(spark, tmp_path / "outbox")

    cli.main(
        [
            "recheck",
            f"--table={history_path}",
            f"--configs={configs}",
            f"--outbox={outbox.path}",
            f"--last-day={day(0)}",
        ]
    )
    assert values(outbox.read(), "alert_key") == ["moved_2024-04-01_below"]
    assert values(
        recheck_edits(spark, history_path, configs, outbox.path),
        "to_email",
        "id",
        "config_id",
        "effect",
    ) == [
        ("ann", "added_2024-04-02", 2, "new"),
        ("ann", "eased_2024-04-01", 2, "withdrawn"),
        ("ann", "moved_2024-04-01", 2, "reversed"),
    ]
    assert values(outbox.read(), "alert_key") == [
        "added_2024-04-02_above",
        "moved_2024-04-01_below",
    ]
    assert (
        "of 6.0% minimum and 9.0% maximum" in values(outbox.read(), "html_content")[1]
    )


def test_migration_resolves_renamed_asset_without_data_loss(spark, tmp_path):
    feed = [
        make_quote(1, "old", asset_id="x", name="X"),
        make_quote(2, "new", asset_id="x", image="x.png", last_updated=None),
    ]
    feed += [
        make_quote(3, "two", asset_id="y", name="Y"),
        make_quote(4, "two", asset_id="z", name=None, image="z.png"),
    ]
    history = [
        make_snapshot("old", name="X"),
        make_snapshot("new", image_url="x.png", last_updated=MIDNIGHT),
        make_snapshot("two", day(0), name="Y", image_url="z.png"),
        make_snapshot("two", day(1), name="Y"),
        make_snapshot("two", day(2), image_url="Y"),
    ]
    history = make_df(spark, SNAPSHOT_SCHEMA, history)
    feed = make_df(spark, FEED_SCHEMA, feed)
    table = asset_snapshots(spark, tmp_path / "table")
    quarantine_path = str(tmp_path / "set-aside")
    migrate_to_assets(history, feed, table, quarantine_path)

    assert values(table.read(), "asset_id", "id") == [
        ("x", "new_2024-04-01"),
        ("y", "two_2024-04-02"),
    ]
    assert table.read().drop("asset_id").exceptAll(history).isEmpty()
    assert values(
        spark.read.parquet(quarantine_path), "id", "candidates", "status"
    ) == [
        ("old_2024-04-01", 1, "superseded"),
        ("two_2024-04-01", 2, "ambiguous"),
        ("two_2024-04-03", 0, "unknown"),
    ]
    with pytest.raises(FileExistsError):
        migrate_to_assets(history, feed, table, quarantine_path)
