"""Test operators that distribute a large group across tasks against brute-force reference implementations."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandwatch.operators.clipping import sigma_clip
from bandwatch.operators.components import component_roots
from bandwatch.operators.ordered import (
    running_max,
    exact_medians,
    nearest_non_null,
    with_running_aggregates,
    total,
)
from bandwatch.operators.quotes import repartition_records
from bandwatch.operators.ranking import top_per_group
from bandwatch.operators.similarity import choose_lsh_params, find_similar_pairs
from bandwatch.operators.skew import HotKeys, join_lookup
from bandwatch.operators.spacing import throttle_times
from bandwatch.operators.trailing import as_of, trailing_extremes
from tests.rows import MIDNIGHT, make_df, values

pytestmark = pytest.mark.usefixtures("as_if_large")

SEQUENCED_ROW_SCHEMA = {"key": "string", "n": "bigint", "value": "bigint"}


def generate_skewed_rows(count: int = 400) -> list[tuple]:
    rng = Random(3)
    keys = ["hot"] * 8 + ["a", "b", "", "z"]
    return [
        (rng.choice(keys), n, rng.choice([None, None, rng.randrange(50)]))
        for n in range(count)
    ]


def test_running_aggregates_propagate_across_chunks_in_both_directions(spark):
    rows = generate_skewed_rows() + [
        (None, n, 1 if n == 1000 else None) for n in range(1000, 1200)
    ]
    value_col = F.col("value")
    result_df = with_running_aggregates(
        make_df(spark, SEQUENCED_ROW_SCHEMA, rows),
        ["key"],
        ["n"],
        earlier={
            "sum_before": total(value_col),
            "previous": nearest_non_null(value_col),
        },
        later={
            "max_after": running_max(value_col),
            "next": nearest_non_null(value_col),
        },
    )

    def compute_expected(key, n: int) -> tuple:
        before = [v for k, m, v in rows if k == key and m < n and v is not None]
        after = [v for k, m, v in rows if k == key and m > n and v is not None]
        return (
            n,
            sum(before),
            before[-1] if before else None,
            max(after, default=None),
            after[0] if after else None,
        )

    assert values(result_df, "n", "sum_before", "previous", "max_after", "next") == [
        compute_expected(k, n) for k, n, _ in rows
    ]


def test_running_aggregates_distribute_single_group_across_partitions(spark):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    result_df = with_running_aggregates(
        df, ["key"], ["id"], earlier={"before": total(F.col("id"))}
    )
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("before"))
        .collect()
    )
    assert max(partition.rows for partition in partition_stats) < 2000


def test_medians_are_exact(spark):
    rows = generate_skewed_rows() + [
        ("even", 0, 1),
        ("even", 1, 4),
        ("single", 0, 9),
        ("empty", 0, None),
    ]
    groups = defaultdict(list)
    for key, _, value in rows:
        groups[key] += [] if value is None else [value]
    medians_df = exact_medians(
        make_df(spark, SEQUENCED_ROW_SCHEMA, rows), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(group) for key, group in groups.items() if group
    }


def test_top_per_group_ranks_correctly_with_large_limit(spark):
    df = spark.range(3000).withColumn("key", F.col("id") % 2)
    top_df = top_per_group(df, ["key"], [F.desc("id")], 1200, "rank")
    assert values(top_df, "id", "rank") == [
        (n, (2999 - n) // 2 + 1) for n in range(600, 3000)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    df = make_df(
        spark,
        SEQUENCED_ROW_SCHEMA,
        generate_skewed_rows() + [(None, n, 0) for n in range(1000, 1200)],
    )
    lookup_df = make_df(
        spark,
        {"key": "string", "label": "int"},
        [("hot", 1), ("hot", 2), ("a", 3), ("q", 4), (None, 5)],
    )
    expected_df = df.join(lookup_df, "key", how)
    assert values(
        join_lookup(df, lookup_df, ["key"], how), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "copies"]
)
def test_skew_join_distributes_hot_key_across_partitions(spark, columns):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = (
        spark.range(8000, numPartitions=8)
        .withColumn("key", skewed_key)
        .select(*columns)
    )
    joined_df = join_lookup(df, spark.range(8000).toDF("key"), ["key"])
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 2000
    )


def test_skew_join_skips_input_scan_when_hot_keys_are_provided(spark):
    keys_df = spark.range(100).select(F.lit(0).cast("bigint").alias("key"))
    failing_df = keys_df.filter(F.raise_error("the rows were read").isNull())
    joined_df = join_lookup(
        failing_df, spark.range(3).toDF("key"), ["key"], hot=HotKeys(keys_df, ["key"])
    )
    assert joined_df.columns == ["key"]
    with pytest.raises(Exception, match="the rows were read"):
        join_lookup(failing_df, spark.range(3).toDF("key"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_from_unrelated_table_do_not_change_join_result(spark, how):
    df = make_df(
        spark, SEQUENCED_ROW_SCHEMA, generate_skewed_rows() + [(None, 1000, 0)]
    )
    lookup_df = make_df(
        spark, {"key": "string", "label": "int"}, [("hot", 1), ("a", 3)]
    )
    hot_keys = HotKeys(
        make_df(spark, {"name": "string"}, [("a",), ("z",), (None,)]), ["name"]
    )
    expected_df = df.join(lookup_df, "key", how)
    assert values(
        join_lookup(df, lookup_df, ["key"], how, hot_keys), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


@pytest.mark.parametrize(
    "max_group_rows", [1, 60, 10_000], ids=["all large", "mixed", "all small"]
)
def test_throttle_times_matches_greedy_reference(spark, max_group_rows):
    rng = Random(5)
    times_by_key = {
        "hot": rng.sample(range(-200, 400), 300),
        "even": range(0, 100, 10),
        "one": [7],
        "near": [1, 2, 10],
    }
    expected = []
    for key in sorted(times_by_key):
        next_allowed_ts = min(times_by_key[key])
        for ts in sorted(times_by_key[key]):
            if ts >= next_allowed_ts:
                expected.append((key, ts))
                next_allowed_ts = ts + 10
    df = make_df(
        spark,
        {"key": "string", "at": "bigint"},
        [(key, ts) for key in times_by_key for ts in times_by_key[key]],
    )
    assert (
        values(throttle_times(df, "key", 10, max_group_rows), "key", "at") == expected
    )


@pytest.mark.parametrize(
    "max_group_rows", [0, 100, 10_000], ids=["all large", "mixed", "all small"]
)
def test_sigma_clip_matches_iterative_reference(spark, max_group_rows):
    rng = Random(2)
    groups = {
        "tailed": [rng.gauss(0, 1) for _ in range(200)] + [8.0, -30.0, 500.0, 3e17],
        "flat": [0.1] * 30,
        "flat but one": [0.1] * 30 + [0.2],
        "single": [4.0],
    }
    df = make_df(
        spark,
        {"key": "string", "value": "double"},
        [(key, v) for key in groups for v in groups[key]],
    )
    stats_by_key = {
        row.key: tuple(row)[1:]
        for row in sigma_clip(df, "key", 3.0, max_group_rows).collect()
    }
    assert stats_by_key.keys() == groups.keys()
    for key, group in groups.items():
        retained, iterations = group, 0
        while True:
            mean, threshold = statistics.mean(retained), (
                3 * statistics.stdev(retained) if len(retained) > 1 else 0.0
            )
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        assert stats_by_key[key] == pytest.approx(
            (len(retained), len(group) - len(retained), iterations, mean, threshold),
            rel=1e-9,
            abs=0,
        )


@pytest.mark.parametrize("max_group_rows", [0, 10_000], ids=["all large", "all small"])
def test_sigma_clip_keeps_values_at_exactly_three_sigma(spark, max_group_rows):
    # With 17 values at the mean, a symmetric pair around it lies exactly on the three-sigma boundary.
    rng, rows = Random(1), []
    for group_id in range(30):
        mean, offset = round(rng.uniform(-50, 50), 2), round(rng.uniform(0.01, 5), 2)
        rows += [
            (f"g{group_id}", value)
            for value in [mean] * 17 + [mean - offset, mean + offset, mean + 1e4]
        ]
    stats_df = sigma_clip(
        make_df(spark, {"key": "string", "value": "double"}, rows),
        "key",
        3.0,
        max_group_rows,
    )
    assert values(stats_df, "kept", "dropped", "rounds") == [(19, 1, 1)] * 30


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    rng = Random(4)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(250, node) for node in range(200, 300)]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (900, 900)]
    expected = (
        [(n, 0) for n in range(1, 100)]
        + [(n, 200) for n in range(201, 300)]
        + [(501, 500), (502, 500)]
    )
    assert (
        values(
            component_roots(make_df(spark, {"a": "int", "b": "int"}, edges)),
            "node",
            "root",
        )
        == expected
    )


@pytest.fixture
def timed_rows() -> list[tuple]:
    rng = Random(6)
    return [
        (key, n, v or 0, MIDNIGHT + timedelta(hours=rng.randrange(90)))
        for key, n, v in generate_skewed_rows(200)
    ]


@pytest.mark.parametrize(
    ("max_block_rows", "hours"), [(0, 24), (20, 2), (10_000, 2), (10_000, 24)]
)
def test_as_of_selects_latest_row_within_tolerance(
    spark, timed_rows, max_block_rows, hours
):
    lag = timedelta(hours=hours)
    tolerance = timedelta(hours=1)
    df = make_df(
        spark,
        SEQUENCED_ROW_SCHEMA | {"at": "timestamp_ntz"},
        timed_rows + timed_rows[:50],
    )
    candidates_by_id = {
        n: [
            (t, m)
            for k, m, _, t in timed_rows
            if k == key and ts - lag - tolerance <= t <= ts - lag
        ]
        for key, n, _, ts in timed_rows
    }
    joined_df = as_of(
        df, "key", "at", "n", lag, tolerance, ["n"], "base", max_block_rows
    )
    joined_df = joined_df.withColumn("base", F.col("base.n"))
    assert values(joined_df, "n", "base") == [
        (n, max(candidates)[1])
        for n, candidates in candidates_by_id.items()
        if candidates
    ]


@pytest.mark.parametrize(
    "max_block_rows", [0, 10, 10_000], ids=["all large", "mixed", "all small"]
)
def test_trailing_windows_exclude_start_and_include_timestamp_ties(
    spark, timed_rows, max_block_rows
):
    duration = timedelta(hours=7)
    df = make_df(
        spark,
        SEQUENCED_ROW_SCHEMA | {"at": "timestamp_ntz"},
        timed_rows + timed_rows[:50],
    )
    windows = {
        n: [v for k, _, v, t in timed_rows if k == key and ts - duration < t <= ts]
        for key, n, _, ts in timed_rows
    }
    result_df = trailing_extremes(
        df, "key", "at", "n", duration, "value", max_block_rows
    )
    expected = [
        (n, len(window), max(window), min(window)) for n, window in windows.items()
    ]
    assert values(result_df, "n", "window_records", "seen_high", "seen_low") == expected


@pytest.mark.parametrize("keys", [200, 1], ids=["ordinary blocks", "oversized blocks"])
@pytest.mark.parametrize("look_back", [as_of, trailing_extremes])
def test_lookback_partition_size_stays_bounded_for_long_series(
    spark, monkeypatch, look_back, keys
):
    monkeypatch.setattr("bandwatch.operators.skew.TASK_ROWS", 200)
    one_day, id_col = timedelta(days=1), F.col("id")
    ts_col = F.lit("2024-04-01").cast("timestamp_ntz") + F.make_dt_interval(
        mins=(8 * id_col).cast("int")
    )
    df = spark.range(7200).withColumns({"key": id_col % keys, "at": ts_col})
    operator_args = (
        (timedelta(0), one_day, ["id"], "base")
        if look_back is as_of
        else (one_day, "id")
    )
    result_df = look_back(df, "key", "at", "id", *operator_args, max_block_rows=50)
    partition_sizes = Counter(
        row.task
        for row in result_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 7200
    assert max(partition_sizes.values()) < 400


@pytest.mark.parametrize(
    "slice_size", [16, 1024], ids=["sliced buckets", "whole buckets"]
)
def test_similar_pairs_have_high_recall_and_no_false_positives(spark, slice_size):
    rng = np.random.default_rng(0)
    duplicate_vectors = np.tile(rng.standard_normal(20), (60, 1))
    clustered_vectors = np.repeat(
        rng.standard_normal((30, 20)), 4, axis=0
    ) + 0.38 * rng.standard_normal((120, 20))
    vectors = {
        f"v{i:03}": vector
        for i, vector in enumerate(np.vstack([duplicate_vectors, clustered_vectors]))
    }
    unit_vectors = {
        key: vector / np.linalg.norm(vector) for key, vector in vectors.items()
    }
    expected = {
        (a, b): unit_vectors[a] @ unit_vectors[b]
        for a, b in combinations(unit_vectors, 2)
        if unit_vectors[a] @ unit_vectors[b] >= 0.85
    }

    schema = {"key": "string", "indices": "array<int>", "values": "array<double>"}
    df = make_df(
        spark,
        schema,
        [(key, list(range(-5, 15)), list(vector)) for key, vector in vectors.items()],
    )
    actual = {
        (a, b): similarity
        for a, b, similarity, _ in find_similar_pairs(
            df, 0.85, slice_size=slice_size
        ).collect()
    }

    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert actual.keys() >= set(combinations(list(vectors)[:60], 2))
    clustered_pairs = {pair for pair in expected if pair[0] >= "v060"}
    assert len(clustered_pairs & actual.keys()) >= 0.95 * len(clustered_pairs) > 50


def test_lsh_params_bound_bucket_size_and_table_count_at_scale():
    num_planes, num_tables = choose_lsh_params(10**9, 0.85, 0.99, 512)
    assert 10**9 / 2**num_planes <= 512
    assert num_tables < 300


def test_heavily_duplicated_record_does_not_skew_partitions(spark):
    feed_df = make_df(
        spark, {"seq": "bigint"}, [(seq,) for seq in range(4000)] + [(7,)] * 2000
    )
    repartitioned_rows = (
        repartition_records(feed_df, 8)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert {row.seq for row in repartitioned_rows} == set(range(4000))
    assert max(Counter(row.task for row in repartitioned_rows).values()) < 600
