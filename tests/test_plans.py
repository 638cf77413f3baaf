"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from bandwatch import catalog, schemas
from bandwatch.operators.similarity import find_candidate_pairs
from bandwatch.plans.quality.identity import find_collisions, symbol_collisions
from tests.rows import make_df, make_quote, write_tables


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        catalog.discover_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_dedup_and_top_ten_apply_partial_limits_before_shuffle(plan_of):
    plan = plan_of("top_ten_band_breaches")
    assert re.findall(r"row_number\(\), (\d+), Partial", plan) == ["1", "10"]
    assert "Python" not in plan


def test_band_check_prunes_columns_and_avoids_shuffle(plan_of):
    plan = plan_of("history_band_alerts")
    assert (
        "struct<id:string,symbol:string,price_change_percentage_24h:decimal(18,2),inserted_at:date>"
        in plan
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_large_rules_table_broadcasts_only_hot_symbols(plan_of, as_if_large):
    plan = plan_of("overwritten_breaches")
    assert sorted(re.findall(r"^\(\d+\) (\w+Join)", plan, re.MULTILINE)) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]
    assert re.search(
        r"Condition : .*xxhash64\(symbol.*\n\n\(\d+\) BroadcastExchange", plan
    )


def test_adaptive_bands_use_no_python_udfs(plan_of):
    assert "Python" not in plan_of("adaptive_band_alerts")


@pytest.mark.parametrize("name", ["reported_change_check", "trailing_day_range"])
def test_lookback_without_skew_uses_one_shuffle_and_no_materialization(plan_of, name):
    plan = plan_of(name)
    assert plan.count("hashpartitioning") == 1
    assert "market_feed.parquet" in plan and "scratch" not in plan


def test_collisions_without_skew_use_one_shuffle_and_one_sort(spark, tmp_path, capsys):
    feed = [make_quote(seq, f"s{seq}") for seq in range(100)]
    symbol_collisions(spark, write_tables(tmp_path, market_feed=feed)).explain(
        "formatted"
    )
    operators = re.findall(
        r"^\(\d+\) (\w*Exchange|Sort|HashAggregate)$",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert operators == ["Exchange", "Sort"]


def test_collisions_partition_hot_symbol_by_seq_without_broadcast(
    spark, tmp_path, capsys
):
    feed = [make_quote(seq, f"s{seq}" if seq % 5 else "hot") for seq in range(100)]
    symbol_collisions(spark, write_tables(tmp_path, market_feed=feed)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "NOT (xxhash64(symbol" in plan and re.search(
        r"hashpartitioning\(seq#\d+L, \d+\)", plan
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize(("splits", "tasks"), [(2, 8), (20, 20)])
def test_collisions_scale_shuffle_partitions_with_input_partitions(
    spark, capsys, splits, tasks
):
    feed_df = make_df(
        spark, schemas.FEED_SCHEMA, [make_quote(seq, f"s{seq}") for seq in range(100)]
    ).repartition(splits)
    find_collisions(feed_df).explain("formatted")
    assert re.search(
        rf"hashpartitioning\(symbol#\d+, run_date#\d+, {tasks}\)",
        capsys.readouterr().out,
    )


def test_candidate_pairs_do_not_shuffle_vectors(spark, capsys):
    schema = {"key": "string", "indices": "array<int>", "values": "array<double>"}
    find_candidate_pairs(
        make_df(spark, schema, [("a", [1], [1.0])]), 0.85, 0.99, slice_size=8, seed=0
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "signature#" in plan and "values#" not in plan
