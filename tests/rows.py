"""Helpers for building small test inputs. All symbols, prices and addresses in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bandwatch.schemas import CHANGE_COLUMN, Schema, to_ddl
from bandwatch.sources.tables import TABLE_SCHEMAS, table_path

DAY = date(2024, 4, 1)
MIDNIGHT = datetime(2024, 4, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,18)": pa.decimal128(38, 18),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_arrow_table(schema: Schema, rows: list[dict] | list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. Missing columns default to null, and decimals may be strings or numbers."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]

    def make_column(name: str, sql_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if sql_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[sql_type])

    return pa.table(
        {name: make_column(name, sql_type) for name, sql_type in schema.items()}
    )


def make_df(
    spark: SparkSession, schema: Schema, rows: list[dict] | list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_tables(data_dir, **tables: list) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_quote(seq: int, symbol: str | None = "aaa", pct=0, **overrides) -> dict:
    """Build a feed record from valid defaults, with ``overrides`` applied."""
    return {
        "seq": seq,
        "batch_id": 1,
        "run_date": DAY,
        "fetched_at": MIDNIGHT + timedelta(minutes=seq),
        "asset_id": f"{symbol}-coin",
        "symbol": symbol,
        "name": "Some Coin",
        "current_price": 1,
        "market_cap": 1000,
        CHANGE_COLUMN: pct,
        "last_updated": "2024-04-01T00:00:00Z",
        **overrides,
    }


def make_snapshot(symbol: str, snapshot_date: date = DAY, pct=0, **overrides) -> dict:
    return {
        "id": f"{symbol}_{snapshot_date}",
        "symbol": symbol,
        "inserted_at": snapshot_date,
        CHANGE_COLUMN: pct,
        **overrides,
    }


def listed(symbol: str | None, market_cap=1000, pct=0, **overrides) -> dict:
    """Build a valid record for a listing API response."""
    return {
        "symbol": symbol,
        "market_cap": market_cap,
        CHANGE_COLUMN: pct,
        "last_updated": "2024-04-01T00:00:00Z",
        **overrides,
    }


def make_response(response_id: int, body: list | str | None, **overrides) -> dict:
    return {
        "response_id": response_id,
        "fetch_id": 1,
        "run_date": DAY,
        "vs_currency": "usd",
        "page_no": response_id,
        "fetched_at": MIDNIGHT,
        "status_code": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **overrides,
    }
