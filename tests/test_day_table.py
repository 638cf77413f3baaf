from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bandwatch.operators import merge
from bandwatch.sinks.day_table import DayTable
from tests.rows import day, make_df, values

SCHEMA = {"id": "string", "price": "int", "day": "date"}
STORED = [
    ("a0", 10, day(0)),
    ("a1", 11, day(1)),
    ("b1", 20, day(1)),
    ("d1", 40, day(1)),
]
BATCH = [
    ("a1", 12, day(1)),
    ("c1", 30, day(1)),
    ("d1", None, day(1)),
    ("a2", 13, day(2)),
]
MERGED = sorted([STORED[0], STORED[2], *BATCH])


@pytest.fixture
def table(spark, tmp_path) -> DayTable:
    table = DayTable(spark, tmp_path / "table", SCHEMA, "day", ["id"])
    table.create_if_absent(make_df(spark, SCHEMA, STORED))
    return table


def content(table: DayTable) -> list:
    return values(table.read(), *SCHEMA)


def files(table: DayTable, pattern: str) -> set[Path]:
    return set(Path(table.path).glob(pattern))


def test_upsert_merges_affected_partitions_and_is_idempotent(spark, table):
    unaffected_files = files(table, f"day={day(0)}/*")
    assert table.upsert(make_df(spark, SCHEMA, BATCH)) == {day(1), day(2)}
    assert content(table) == MERGED
    assert files(table, f"day={day(0)}/*") == unaffected_files
    assert not files(table, "_staging/*")

    table.upsert(make_df(spark, SCHEMA, BATCH))
    table.upsert(make_df(spark, SCHEMA, []))
    assert content(table) == MERGED


def test_versioned_upsert_keeps_highest_version(spark, table):
    table.upsert(
        make_df(spark, SCHEMA, [("a1", 5, day(1)), ("b1", 25, day(1))]),
        version=["price"],
    )
    assert values(table.read([day(1)]), "price") == [11, 25, 40]


def test_create_if_absent_does_not_overwrite_existing_table(spark, table, tmp_path):
    table.create_if_absent(make_df(spark, SCHEMA, BATCH))
    assert content(table) == STORED

    make_df(spark, SCHEMA, STORED).write.partitionBy("day").parquet(
        str(tmp_path / "foreign")
    )
    external_table = DayTable(spark, tmp_path / "foreign", SCHEMA, "day", ["id"])
    external_table.create_if_absent(make_df(spark, SCHEMA, BATCH))
    assert content(external_table) == STORED


def interrupt_after_writing(monkeypatch, condition: str) -> None:
    """Patch the next partition overwrite to write only rows matching ``condition``, then raise InterruptedError."""
    original_overwrite = DayTable._overwrite_days

    def write_partial_and_fail(table, df):
        monkeypatch.undo()
        original_overwrite(table, df.filter(condition))
        raise InterruptedError

    monkeypatch.setattr(DayTable, "_overwrite_days", write_partial_and_fail)


def test_interrupted_creation_completes_on_retry(spark, tmp_path, monkeypatch):
    table = DayTable(spark, tmp_path, SCHEMA, "day", ["id"])
    interrupt_after_writing(monkeypatch, "id = 'a1'")
    with pytest.raises(InterruptedError):
        table.create_if_absent(make_df(spark, SCHEMA, STORED))
    table.create_if_absent(make_df(spark, SCHEMA, STORED))
    assert content(table) == STORED


def test_interrupted_upsert_recovers_without_data_loss(spark, table, monkeypatch):
    interrupt_after_writing(monkeypatch, "id = 'a1'")
    with pytest.raises(InterruptedError):
        table.upsert(make_df(spark, SCHEMA, BATCH))
    assert "b1" not in values(table.read(), "id")

    reopened_table = DayTable(spark, table.path, SCHEMA, "day", ["id"])
    reopened_table.upsert(make_df(spark, SCHEMA, BATCH))
    assert content(reopened_table) == MERGED

    reopened_table.upsert(make_df(spark, SCHEMA, [("b1", 21, day(1))]))
    reopened_table.recover()
    assert ("b1", 21, day(1)) in content(reopened_table)


def test_failed_upsert_leaves_table_unchanged_and_cleans_staging(spark, table):
    failing_df = (
        make_df(spark, SCHEMA, BATCH)
        .repartition(2)
        .withColumn("price", F.raise_error("no price").cast("int"))
    )
    with pytest.raises(Exception, match="no price"):
        table.upsert(failing_df)
    assert content(table) == STORED
    assert not files(table, "_staging/*")


def test_append_new_inserts_only_new_keys(spark, table):
    for _ in range(2):
        table.append_new(make_df(spark, SCHEMA, BATCH))
    assert content(table) == sorted([*STORED, BATCH[1], BATCH[3]])


def test_update_replaces_matched_rows_without_inserting(spark, table):
    table.update(make_df(spark, SCHEMA, BATCH))
    assert content(table) == [STORED[0], BATCH[0], STORED[2], BATCH[2]]


def test_append_new_recovers_interrupted_versioned_upsert(spark, table, monkeypatch):
    interrupt_after_writing(monkeypatch, "id = 'b1'")
    with pytest.raises(InterruptedError):
        table.upsert(
            make_df(spark, SCHEMA, [("a1", 5, day(1)), ("b1", 25, day(1))]),
            version=["price"],
        )
    table.append_new(make_df(spark, SCHEMA, [("a1", 6, day(1)), ("e1", 50, day(1))]))
    assert values(table.read([day(1)]), "price") == [11, 25, 40, 50]


def test_read_lists_only_requested_partitions(table):
    assert all(
        f"day={day(1)}" in path for path in table.read([day(1), day(9)]).inputFiles()
    )
    assert table.read([day(9)]).isEmpty()


def test_registered_table_is_queryable_with_sql(spark, table):
    for _ in range(2):
        table.register("registered_prices")
    assert (
        spark.sql(
            f"SELECT sum(price) FROM registered_prices WHERE day = '{day(1)}'"
        ).head()[0]
        == 71
    )


PRICES = st.dictionaries(st.sampled_from("abcdef"), st.none() | st.integers(0, 3))


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(PRICES, PRICES)
def test_upsert_equals_update_then_insert(spark, old_prices, new_prices):
    target_df, source_df = (
        make_df(spark, {"id": "string", "price": "int"}, list(prices.items()))
        for prices in (old_prices, new_prices)
    )
    expected = sorted((old_prices | new_prices).items())
    assert values(merge.upsert(target_df, source_df), "id", "price") == expected
    assert (
        values(
            merge.insert_new(merge.update_matched(target_df, source_df), source_df),
            "id",
            "price",
        )
        == expected
    )
