"""Tests for report queries on small on-disk datasets, with hand-calculated expected rows."""

import math
from datetime import date, timedelta

import pytest

from bandwatch import catalog
from bandwatch.operators.alerts import DEFAULT_RECIPIENT
from tests.rows import (
    DAY,
    MIDNIGHT,
    day,
    make_quote,
    make_response,
    make_snapshot,
    values,
    write_tables,
)

BAND = [("aaa", -1.0, 1.0)]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables: list) -> list[tuple]:
        result_df = catalog.discover_queries()[name](
            spark, write_tables(tmp_path, **tables)
        )
        return values(result_df, *result_df.columns)

    return run_report


def at_minute(minute: int):
    return MIDNIGHT + timedelta(minutes=minute)


def test_band_status_daily(report):
    history = [
        make_snapshot("aaa", day(n), pct) for n, pct in enumerate([-2, 1, None, 2])
    ] + [make_snapshot("AAA", pct=None)]
    assert report("band_status_daily", market_history=history, alert_bands=BAND) == [
        (day(0), 2, 1, 0, 1, 0, 0, 1),
        (day(1), 1, 0, 0, 0, 0, 1, 1),
        (day(2), 1, 0, 1, 0, 0, 0, 1),
        (day(3), 1, 0, 0, 0, 1, 0, 2),
    ]


def test_breach_episode_ends_on_missing_day_or_direction_change(report):
    history = [
        make_snapshot("aaa", day(n), pct)
        for n, pct in {0: 2, 1: 5, 2: 5, 4: 3, 5: -4, 6: -2, 7: 0}.items()
    ]
    assert report("breach_episodes", market_history=history, alert_bands=BAND) == [
        ("aaa", day(0), day(2), "above", 3, 5, day(1)),
        ("aaa", day(4), day(4), "above", 1, 3, day(4)),
        ("aaa", day(5), day(6), "below", 2, -4, day(5)),
    ]


def test_post_alert_returns_use_calendar_days_and_positive_prices(report):
    pct_and_price_by_day = {
        0: (5, 100),
        1: (5, 150),
        2: (0, 120),
        3: (0, 0),
        9: (0, 120),
    }
    history = [
        make_snapshot("aaa", day(n), pct, current_price=price)
        for n, (pct, price) in pct_and_price_by_day.items()
    ]
    assert report("post_alert_returns", market_history=history, alert_bands=BAND) == [
        ("above", 1, 2, 1, 1, 15, 15),
        ("none", 7, 1, 0, 0, 0, 0),
    ]


def test_overwritten_breaches_ignore_invalid_latest_quote(report):
    feed = [
        make_quote(1),
        make_quote(2, pct=-3),
        make_quote(3, pct="1.005"),
        make_quote(4, pct=None),
        make_quote(5, pct=9, last_updated=""),
    ]
    feed += [make_quote(6, pct=9, run_date=day(1))]
    assert report("overwritten_breaches", market_feed=feed * 2, alert_bands=BAND) == [
        ("aaa", DAY, 4, 1, 1, 2, None)
    ]


def test_frequent_breach_threshold_is_inclusive(report):
    feed = [
        make_quote(seq, symbol, 5)
        for seq, symbol in enumerate(["aaa"] * 1496 + ["bbb"] * 3 + ["ccc"])
    ]
    bands = [(symbol, -1.0, 1.0) for symbol in ("aaa", "bbb", "ccc")]
    actual = report(
        "frequent_breach_symbols", market_feed=feed + feed[-1:] * 9, alert_bands=bands
    )
    assert actual == [("aaa", 1496, 1500), ("bbb", 3, 1500)]


def test_alert_mail_reconciliation(report):
    history = [make_snapshot("aaa", day(n), 5) for n in range(4)]
    attempts = [(1, 500), (2, None), (2, 299), (3, 200), (3, 202), (4, 202)]
    mail_log = [
        (n, f"aaa_{day(day_offset)}_above", DEFAULT_RECIPIENT, at_minute(n), code, None)
        for n, (day_offset, code) in enumerate(attempts)
    ]
    mail_log += [(9, f"aaa_{day(0)}_above", "other@x.invalid", MIDNIGHT, 202, None)]
    actual = report(
        "alert_mail_reconciliation",
        market_history=history,
        alert_bands=BAND,
        mail_attempts=mail_log * 2,
    )
    assert [row[1:] for row in actual] == [
        (0, 0, None, "never_tried"),
        (1, 0, None, "undelivered"),
        (2, 1, at_minute(2), "delivered"),
        (2, 2, at_minute(3), "repeated"),
        (1, 1, at_minute(5), "no_breach"),
    ]


def test_duplicate_mail_is_counted_on_resend_date(report):
    attempts = [
        ("a@b@X.invalid", 0, 202),
        ("a@b@X.invalid", 1, 202),
        ("c@x.invalid", 1, 429),
        ("c@x.invalid", 1, None),
    ]
    attempts += [(None, 0, 202), (None, 0, 202), ("nobody", 0, 400)]
    mail_log = [
        (n, "key", to_email, at_minute(1440 * day_offset), code, None)
        for n, (to_email, day_offset, code) in enumerate(attempts)
    ]
    assert report("mail_health_daily", mail_attempts=mail_log * 2) == [
        (day(0), "(none)", 3, 2, 0, 0, 1, 0),
        (day(0), "x.invalid", 1, 1, 0, 0, 0, 0),
        (day(1), "x.invalid", 3, 1, 1, 1, 0, 1),
    ]


def test_collisions_flag_larger_asset_overwritten_by_smaller_asset(report):
    feed = [
        make_quote(1, asset_id="big"),
        make_quote(2, asset_id="tiny", market_cap=None),
    ]
    feed += [make_quote(3, asset_id=None), make_quote(4, "b")]
    assert report("symbol_collisions", market_feed=feed * 2) == [
        ("aaa", DAY, 2, 2, "tiny", "big", True)
    ]


@pytest.mark.parametrize(
    "other_symbols", [0, 100, 400], ids=["all hot", "one hot", "none hot"]
)
def test_collision_edge_cases_are_independent_of_skew(report, other_symbols):
    feed = [
        make_quote(1, asset_id="x"),
        make_quote(2, asset_id="y"),
        make_quote(3, asset_id="x", market_cap=None),
    ]
    feed += [
        make_quote(4, asset_id=None),
        make_quote(5, asset_id="z", run_date=day(1)),
        make_quote(6, "AAA"),
        make_quote(7, "aaa "),
    ]
    feed += [
        make_quote(8, "", asset_id="x", market_cap=None),
        make_quote(9, "", asset_id="", market_cap=None),
    ]
    feed += [make_quote(10, None, asset_id="x"), make_quote(11, None, asset_id="y")]
    # Same seq as an earlier record, but not an exact duplicate.
    feed += [make_quote(1, asset_id="x", market_cap=-5)]
    other_quotes = [make_quote(100 + n, f"s{n}") for n in range(other_symbols)]
    assert report("symbol_collisions", market_feed=feed + other_quotes + feed) == [
        ("", DAY, 2, 2, "", "", False),
        ("aaa", DAY, 2, 4, "x", "y", True),
    ]


@pytest.mark.parametrize(
    "feed",
    [[], [make_quote(1, None), make_quote(2, asset_id=None)]],
    ids=["empty", "unlabelled"],
)
def test_no_collisions_for_empty_feed_or_null_identifiers(report, feed):
    assert report("symbol_collisions", market_feed=feed) == []


def test_reverting_to_earlier_label_starts_new_version(report):
    feed = [
        make_quote(seq, symbol, asset_id="x", name="X")
        for seq, symbol in enumerate(["a", None, "a", "b", "a"])
    ]
    assert report("asset_label_history", market_feed=feed * 2) == [
        ("x", 1, "a", "X", at_minute(0), at_minute(3), 2),
        ("x", 2, "b", "X", at_minute(3), at_minute(4), 1),
        ("x", 3, "a", "X", at_minute(4), None, 1),
    ]


def test_assets_are_linked_transitively_by_non_empty_symbols(report):
    pairs = [
        ("z", "s"),
        ("y", "s"),
        ("y", "t"),
        ("x", "t"),
        ("x", ""),
        ("w", ""),
        ("w", "S"),
    ]
    feed = [
        make_quote(seq, symbol, asset_id=asset)
        for seq, (asset, symbol) in enumerate(pairs)
    ]
    actual = report("asset_identity_groups", market_feed=feed)
    assert actual == [
        ("w", "w", 1, 1),
        ("x", "x", 3, 2),
        ("y", "x", 3, 2),
        ("z", "x", 3, 2),
    ]


def test_quote_staleness_daily(report):
    timestamps = [
        "2024-04-01T00:00:00.5Z",
        "2024-04-01T01:00:00+02:00",
        "2024-03-31T00:00:00",
        "2024-03-30T23:59:59Z",
        "?",
    ]
    feed = [
        make_quote(seq, last_updated=timestamp, fetched_at=MIDNIGHT)
        for seq, timestamp in enumerate(timestamps)
    ]
    assert report("quote_staleness_daily", market_feed=feed * 2) == [
        (DAY, 5, 1, 1, 2, 1, 3, 45_000, 86_401)
    ]


def test_price_spike_threshold_is_inclusive(report):
    feed = [
        make_quote(seq, current_price=price)
        for seq, price in enumerate([2, 3, 10, 11, 49, 50, 0])
    ]
    assert [
        (row[0], *row[4:]) for row in report("price_spike_quotes", market_feed=feed * 2)
    ] == [
        (0, 6, 10, "too_low"),
        (5, 6, 10, "too_high"),
        (6, 6, 10, "not_positive"),
    ]


def test_rounding_can_hide_or_introduce_breach(report):
    feed = [
        make_quote(1, pct="-1.004", current_price="0.004"),
        make_quote(2, pct="0.995", current_price="0.005"),
        make_quote(3),
    ]
    actual = report(
        "rounding_loss_audit", market_feed=feed * 2, alert_bands=[("aaa", -1.0, 0.999)]
    )
    assert actual == [("aaa", 3, 1, 1, 1, 1)]


def test_second_page_starts_at_eleventh_asset(report):
    history = [make_snapshot(f"s{n}", market_cap=5) for n in range(10)] + [
        make_snapshot("a", market_cap_rank=1)
    ]
    last_two = report("market_cap_pages", market_history=history)[9:]
    assert last_two == [
        (DAY, 10, 1, 10, "s9", 5, None),
        (DAY, 11, 2, 1, "a", None, -10),
    ]


def test_top_movers_break_ties_by_market_cap(report):
    rows = [("a", 3, None), ("b", 3, 1), ("c", 0, 9), ("d", -1, 9), ("e", -7, 1)]
    actual = report(
        "daily_top_movers",
        market_history=[
            make_snapshot(s, pct=pct, market_cap=cap) for s, pct, cap in rows
        ],
    )
    assert [row[1:4] for row in actual] == [
        ("gainer", 1, "b"),
        ("gainer", 2, "a"),
        ("loser", 1, "e"),
        ("loser", 2, "d"),
    ]


def test_turnover_compares_against_previous_snapshot_date(report):
    history = [
        make_snapshot(f"s{n}", day(day_offset), market_cap=50)
        for n in range(9)
        for day_offset in (0, 3)
    ]
    history += [
        make_snapshot("aaa", market_cap=99),
        make_snapshot("aaa", day(3)),
        make_snapshot("new", day(3), market_cap=1),
    ]
    assert report("top_ten_turnover", market_history=history, alert_bands=BAND) == [
        (day(3), "aaa", day(0), "left", 1, True),
        (day(3), "new", day(0), "entered", 10, False),
    ]


def test_gap_fill_forward_fills_previous_row_including_nulls(report):
    history = [
        make_snapshot("a", current_price=4),
        make_snapshot("a", day(3), current_price=5, market_cap=6),
    ]
    assert report("snapshot_gap_fill", market_history=history) == [
        ("a", day(0), day(0), 4, None, False, 0),
        ("a", day(1), day(0), 4, None, True, 2),
        ("a", day(2), day(0), 4, None, True, 2),
        ("a", day(3), day(3), 5, 6, False, 0),
    ]


def test_candle_weeks_start_on_monday_and_volume_can_exceed_bigint(report):
    price_by_day = {-1: 9, 0: None, 1: 3, 6: 0, 7: 2}
    history = [
        make_snapshot("a", day(n), current_price=price, total_volume=2**62)
        for n, price in price_by_day.items()
    ]
    assert report("period_candles", market_history=history) == [
        ("a", "month", date(2024, 3, 1), 1, 9, 9, 9, 9, 2**62),
        ("a", "month", date(2024, 4, 1), 4, 3, 3, 0, 2, 2**64),
        ("a", "week", date(2024, 3, 25), 1, 9, 9, 9, 9, 2**62),
        ("a", "week", date(2024, 4, 1), 3, 3, 3, 0, 0, 3 * 2**62),
        ("a", "week", date(2024, 4, 8), 1, 2, 2, 2, 2, 2**62),
    ]


def test_rolling_windows_count_calendar_days(report):
    pct_and_price_by_day = {0: (1, 10), 6: (3, 20), 7: (5, 0), 36: (None, None)}
    history = [
        make_snapshot("a", day(n), pct, current_price=price)
        for n, (pct, price) in pct_and_price_by_day.items()
    ]
    assert [
        row[2:] for row in report("rolling_price_stats", market_history=history)
    ] == [
        (10, 10, 1, None),
        (15, 15, 2, pytest.approx(math.sqrt(2))),
        (10, 10, 3, pytest.approx(2)),
        (None, 0, 1, None),
    ]


def test_market_concentration_limits_top_ten_despite_ties(report):
    history = [make_snapshot(f"s{n}", pct=n - 5, market_cap=10) for n in range(16)] + [
        make_snapshot("z", market_cap=-3)
    ]
    actual = report("market_concentration_daily", market_history=history)
    assert actual == [(DAY, 17, 10, 5, None, 160, 0.625, 0.0625)]


def test_beta_fit_includes_symbol_without_market_cap(report):
    history = [make_snapshot("market", day(n), n, market_cap=7) for n in range(20)]
    history += [make_snapshot("levered", day(n), 1 + 2 * n) for n in range(20)]
    history += [make_snapshot("flat", day(n), 1) for n in range(20)]
    levered, market = report("market_beta_fit", market_history=history)
    assert (levered[1:], market[1:]) == (
        pytest.approx((20, 1, 2, 1)),
        pytest.approx((20, 0, 1, 1)),
    )


def test_change_equal_to_half_width_does_not_alert(report):
    rows = [("a", 0, 0.5), ("b", 0, -1), ("a", 1, 2), ("b", 1, -0.2), ("c", 1, None)]
    actual = report(
        "band_width_backtest",
        market_history=[make_snapshot(s, day(n), pct) for s, n, pct in rows],
    )
    narrow_band_rows = [
        (4, 2, 2, 2, day(0), 2),
        (4, 1, 1, 2, day(0), 1),
        (4, 0, 1, 1, day(1), 1),
    ]
    assert [row[1:] for row in actual] == narrow_band_rows + [(4, 0, 0, 0, None, 0)] * 5


def test_listing_completeness_uses_latest_valid_response_per_page(report):
    responses = [
        make_response(1, [{"id": "b"}], page_no=1),
        make_response(2, [{"id": "a"}, {"id": "c"}, {"id": "c"}, {}], page_no=1),
        make_response(3, "[", page_no=1),
        make_response(4, [{"id": "a"}, {"id": "b"}, {}], page_no=2, run_date=day(1)),
        make_response(5, [], page_no=3, status_code=204),
    ]
    assert report("listing_completeness", api_responses=responses) == [
        (1, DAY, 5, 2, 3, 1, 7, 1)
    ]


def test_field_profile_distinguishes_null_from_missing_and_ignores_nested_fields(
    report,
):
    responses = [
        make_response(1, [{"symbol": "a", "roi": {"times": 1}}, {"symbol": None}, {}])
    ]
    profile_by_field = {
        row[1]: row[2:]
        for row in report("listing_field_profile", api_responses=responses)
    }
    assert (
        profile_by_field["symbol"],
        profile_by_field["roi"],
        profile_by_field["name"],
    ) == ((True, 1, 1, 1), (False, 1, 0, 2), (True, 0, 0, 3))
    assert len(profile_by_field) == 13


def test_newer_config_with_empty_thresholds_leaves_no_current_rules(report):
    single_rule_json = '{"thresholds": {"\\u0061": {"min": 2, "max": "3"}}}'
    configs = [
        (2, "ann", at_minute(0), single_rule_json),
        (1, "ann", at_minute(1), '{"thresholds": {}}'),
    ]
    configs += [
        (3, "bob", at_minute(0), single_rule_json),
        (4, "bob", at_minute(1), None),
    ]
    assert report("threshold_config_rules", alert_configs=configs) == [
        (2, "a", "ann", at_minute(0), 2, None, False),
        (3, "a", "bob", at_minute(0), 2, None, True),
    ]
