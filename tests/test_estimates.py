"""Test sketch accuracy against exact results and evaluate models on holdout data."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandwatch.catalog import load_sql
from bandwatch.plans.market import aggregate, sketches
from bandwatch.plans.models import next_day, tiers
from bandwatch.schemas import CHANGE_COLUMN, FEED_SCHEMA
from tests.comparison import run_sql
from tests.rows import day, make_df, make_quote, make_snapshot, values, write_tables


@pytest.fixture(params=["data_dir", "odd_dir"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, market):
    sql = f"""SELECT run_date, list({CHANGE_COLUMN}::VARCHAR::DOUBLE ORDER BY {CHANGE_COLUMN}) AS changes
              FROM (SELECT DISTINCT * FROM market_feed) WHERE {CHANGE_COLUMN} IS NOT NULL GROUP BY run_date"""
    changes_by_date = {
        row["run_date"]: row["changes"] for row in run_sql(sql, market).to_pylist()
    }
    rows = sketches.approx_change_quantiles(spark, market).collect()
    assert sorted(row[:2] for row in rows) == [
        (dt, p) for dt in sorted(changes_by_date) for p in sketches.PERCENTILES
    ]
    for run_date, percentile, quote_count, estimate in rows:
        changes = changes_by_date[run_date]
        quantile = percentile / 100
        min_rank = max(1, math.floor((quantile - 0.005) * quote_count))
        max_rank = min(quote_count, math.ceil((quantile + 0.005) * quote_count) + 1)
        assert quote_count == len(changes)
        assert changes[min_rank - 1] <= estimate <= changes[max_rank - 1]


def test_distinct_symbol_estimates_are_within_five_percent(spark, market):
    symbols_pdf = run_sql(
        "SELECT DISTINCT run_date, symbol FROM market_feed WHERE symbol IS NOT NULL",
        market,
    ).to_pandas()
    rows = sketches.approx_active_symbols(spark, market).collect()
    assert sorted(row.run_date for row in rows) == sorted(set(symbols_pdf.run_date))
    for run_date, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 9999), strict=True):
            exact_count = symbols_pdf[
                symbols_pdf.run_date.between(
                    run_date - timedelta(window_days - 1), run_date
                )
            ].symbol.nunique()
            assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)


def test_stored_sketches_estimate_distinct_symbols_over_date_range(spark, tmp_path):
    # Each day has 30,000 symbols, a third of them new.
    feed_df = spark.range(4 * 30_000).select(
        F.date_add(F.lit(day(0)), (F.col("id") % 4).cast("int")).alias("run_date"),
        (F.floor(F.col("id") / 4) + F.col("id") % 4 * 10_000)
        .cast("string")
        .alias("symbol"),
    )
    table = sketches.symbol_sketch_table(spark, tmp_path)
    table.replace_days(sketches.build_symbol_sketches(feed_df))
    table.replace_days(
        sketches.build_symbol_sketches(
            make_df(spark, FEED_SCHEMA, [make_quote(1, "", run_date=day(9))])
        )
    )
    assert sketches.estimate_distinct_symbols(
        table.read(), day(1), day(3)
    ) == pytest.approx(50_000, rel=0.03)
    assert sketches.estimate_distinct_symbols(table.read(), day(9), day(9)) == 1


def test_comoving_pairs_have_high_recall_and_no_false_positives(spark, data_dir):
    all_pairs = run_sql(load_sql("all_comoving_pairs"), data_dir).to_pylist()
    expected = {(a, b): metrics for a, b, *metrics in map(dict.values, all_pairs)}
    actual = aggregate.comoving_symbol_pairs(spark, data_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.9 * len(expected) > 0
    assert all(
        metrics == pytest.approx(expected[a, b], rel=1e-9) for a, b, *metrics in actual
    )


def train_holdout_split(data_dir: str, condition: str):
    history_pdf = run_sql(
        f"SELECT * FROM ({load_sql('checked_history')})", data_dir
    ).to_pandas()
    is_holdout = history_pdf.inserted_at > history_pdf.inserted_at.max() - timedelta(14)
    return history_pdf[~is_holdout].query(condition), history_pdf[is_holdout].query(
        condition
    )


def test_breach_model_beats_base_rate_on_brier_score(spark, data_dir):
    train_pdf, holdout_pdf = train_holdout_split(data_dir, "has_rule and pct.notna()")
    scored_pdf = next_day.next_day_breach_model(spark, data_dir).toArrow().to_pandas()
    expected = zip(
        holdout_pdf.symbol, holdout_pdf.inserted_at, holdout_pdf.condition.notna()
    )
    assert sorted(
        zip(scored_pdf.symbol, scored_pdf.inserted_at, scored_pdf.breached)
    ) == sorted(expected)
    assert scored_pdf.probability.between(0, 1).all()
    baseline_brier_score = (
        (train_pdf.condition.notna().mean() - scored_pdf.breached) ** 2
    ).mean()
    assert (
        (scored_pdf.probability - scored_pdf.breached) ** 2
    ).mean() <= 0.8 * baseline_brier_score


def test_forecast_bands_have_ninety_percent_coverage_and_beat_global_band(
    spark, data_dir
):
    train_pdf, holdout_pdf = train_holdout_split(data_dir, "pct.notna()")
    bands_pdf = next_day.next_day_band_forecast(spark, data_dir).toArrow().to_pandas()
    assert sorted(zip(bands_pdf.symbol, bands_pdf.inserted_at)) == sorted(
        zip(holdout_pdf.symbol, holdout_pdf.inserted_at)
    )
    pct = bands_pdf.pct.astype(float)

    def mean_interval_score(low, high) -> float:
        return (
            high - low + 20 * np.maximum(0, np.maximum(low - pct, pct - high))
        ).mean()

    assert 0.85 <= pct.between(bands_pdf.min_t, bands_pdf.max_t).mean() <= 0.95
    assert mean_interval_score(bands_pdf.min_t, bands_pdf.max_t) < mean_interval_score(
        *np.percentile(train_pdf.pct.astype(float), [5, 95])
    )


@pytest.mark.parametrize(
    ("model", "forecast"),
    [
        (next_day.next_day_breach_model, "probability"),
        (next_day.next_day_band_forecast, "max_t"),
    ],
)
def test_forecasts_do_not_leak_same_day_or_future_data(
    spark, tmp_path_factory, model, forecast
):
    def run_forecasts(future_scale: int) -> list:
        rng = Random(8)
        history = [
            make_snapshot(
                symbol,
                day(n),
                round(rng.gauss(0, volatility) * (future_scale if n >= 30 else 1), 2),
            )
            for symbol, volatility, first_day in [
                ("calm", 0.5, 0),
                ("wild", 3, 0),
                ("new", 1, 30),
            ]
            for n in range(first_day, 40)
        ]
        bands = [("calm", -1.0, 1.0), ("wild", None, 1.0), ("new", 1.0, -1.0)]
        input_dir = write_tables(
            tmp_path_factory.mktemp("market"), market_history=history, alert_bands=bands
        )
        predictions_df = model(spark, input_dir).where(F.col("inserted_at") <= day(30))
        return [
            row[-1] for row in values(predictions_df, "symbol", "inserted_at", forecast)
        ]

    baseline = run_forecasts(future_scale=1)
    assert len(baseline) == 11 and all(map(math.isfinite, baseline))
    assert run_forecasts(future_scale=50) == pytest.approx(baseline, rel=1e-6)


def test_forecasts_fall_back_to_prior_without_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        market_history=[make_snapshot("aaa", pct=3)],
        alert_bands=[("aaa", -1.0, 1.0)],
    )
    assert next_day.next_day_breach_model(
        spark, input_dir
    ).head().probability == pytest.approx(0.5)
    assert next_day.next_day_band_forecast(spark, input_dir).head()[
        -2:
    ] == pytest.approx((-0.1, 0.1))


def test_tiers_have_low_within_cluster_variance_and_are_ordered_by_volatility(
    spark, market
):
    sql = f"""SELECT symbol, ln(avg(market_cap)) AS log_cap, ln(0.01 + avg(abs({CHANGE_COLUMN}))) AS log_move
              FROM market_history
              WHERE market_cap > 0 AND {CHANGE_COLUMN} IS NOT NULL GROUP BY symbol HAVING count(*) >= 20 ORDER BY symbol"""
    expected_pdf = run_sql(sql, market).to_pandas().set_index("symbol")
    actual_pdf = (
        tiers.band_tier_clusters(spark, market)
        .orderBy("symbol")
        .toArrow()
        .to_pandas()
        .set_index("symbol")
    )
    assert list(actual_pdf.index) == list(expected_pdf.index)
    assert np.allclose(actual_pdf[expected_pdf.columns], expected_pdf, rtol=1e-9)

    scaled_pdf = (expected_pdf - expected_pdf.mean()) / expected_pdf.std(ddof=0)
    assert list(actual_pdf.groupby("tier").log_move.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (
        (scaled_pdf - scaled_pdf.groupby(actual_pdf.tier).transform("mean")) ** 2
    ).to_numpy().mean() <= 0.3


@pytest.mark.parametrize(
    ("moves", "expected"),
    [
        ([], []),
        ([2.0] * 3, [1] * 3),
        ([1.0, 1.0, 7.0], [1, 1, 2]),
        ([0.0] * 50 + [0.001, 0.002, 0.003, 90.0], [1] * 50 + [2, 3, 4, 5]),
    ],
)
def test_tier_count_matches_distinct_point_count(spark, moves, expected):
    schema = {"symbol": "string", "log_cap": "double", "log_move": "double"}
    profiles_df = make_df(
        spark, schema, [(f"s{n}", 0.1, move) for n, move in enumerate(moves)]
    )
    assert [
        tier for _, tier in values(tiers.assign_tiers(profiles_df), "log_move", "tier")
    ] == expected


def test_assign_tiers_warns_when_unexplained_variance_exceeds_threshold(spark):
    schema = {"symbol": "string", "log_cap": "double", "log_move": "double"}
    grid_df = make_df(
        spark, schema, [(f"s{n}", float(n % 6), float(n // 6)) for n in range(36)]
    )
    with pytest.warns(tiers.ClusterQualityWarning, match="best of 2 splits"):
        assert (
            tiers.assign_tiers(grid_df, max_unexplained=0.01, max_starts=2).count()
            == 36
        )
