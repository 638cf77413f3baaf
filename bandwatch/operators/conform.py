"""Validate quote records against the snapshot table's constraints and conform them to its schema."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.numbers import round_to_type
from bandwatch.functions.times import parse_quote_time
from bandwatch.operators.ranking import latest_per_key
from bandwatch.schemas import (
    QUOTE_FIELDS,
    RAW_DECIMAL,
    SNAPSHOT_MAX_TEXT_BYTES,
    SNAPSHOT_SCHEMA,
)

_NUMERIC_FIELDS = [
    name for name, sql_type in QUOTE_FIELDS.items() if sql_type == RAW_DECIMAL
]

# Maps each text field of a record to the snapshot column that stores it.
_TEXT_FIELD_TO_COLUMN = {"symbol": "symbol", "name": "name", "image": "image_url"}


class InvalidRecordError(ValueError):
    """Raised when a strict load finds a record that violates the snapshot table's constraints."""


@cache
def faulty_columns(overflows: str | None = None) -> Column:
    """Return a record's invalid column names, sorted and comma-separated, or an empty string if it is valid.

    Checks for text that is too long, numeric overflow after rounding, a missing symbol and an unparseable timestamp.
    For decoded records, ``overflows`` names the map column whose keys are the fields that overflowed during decoding.
    """
    violations = {
        field: F.octet_length(field) > SNAPSHOT_MAX_TEXT_BYTES[column]
        for field, column in _TEXT_FIELD_TO_COLUMN.items()
    }
    violations |= {
        name: F.col(name).isNotNull()
        & round_to_type(F.col(name), SNAPSHOT_SCHEMA[name]).isNull()
        for name in _NUMERIC_FIELDS
    }
    violations["symbol"] |= F.col("symbol").isNull()
    violations["last_updated"] = parse_quote_time("last_updated").isNull()
    if overflows:
        for name in [*_NUMERIC_FIELDS, "market_cap_rank"]:
            violations[name] = F.map_contains_key(overflows, name) | violations.get(
                name, False
            )
    return F.concat_ws(
        ",", *[F.when(violations[name], name) for name in sorted(violations)]
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(faulty_columns() == "")


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, unchanged except for an added ``reasons`` column."""
    return records.withColumn("reasons", faulty_columns()).filter(
        F.col("reasons") != ""
    )


def require_valid(records: DataFrame) -> None:
    """Raise ``InvalidRecordError`` unless every record is valid."""
    if (
        invalid := invalid_records(records)
        .select("symbol", "run_date", "reasons")
        .head()
    ):
        raise InvalidRecordError(
            f"a record of {invalid.symbol!r} on {invalid.run_date} has faulty {invalid.reasons}"
        )


def snapshot_id() -> Column:
    """Build a record's snapshot table key from its symbol and run date, regardless of the quote's timestamp."""
    return F.concat("symbol", F.lit("_"), F.col("run_date").cast("string"))


def to_snapshots(records: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Convert valid records to the snapshot schema, followed by the columns in ``extra_cols``."""
    return records.select(*_snapshot_columns(), *extra_cols)


@cache
def _snapshot_columns() -> tuple[Column | str, ...]:
    derived = {
        "id": snapshot_id(),
        **{column: F.col(field) for field, column in _TEXT_FIELD_TO_COLUMN.items()},
        **{
            name: round_to_type(F.col(name), SNAPSHOT_SCHEMA[name])
            for name in _NUMERIC_FIELDS
        },
        "last_updated": parse_quote_time("last_updated"),
        "inserted_at": F.col("run_date"),
    }
    return tuple(
        derived[name].alias(name) if name in derived else name
        for name in SNAPSHOT_SCHEMA
    )


def latest_daily_snapshots(records: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Convert the latest valid record per symbol and day, by ``order_cols``, to a snapshot row plus those columns."""
    return to_snapshots(
        latest_per_key(records, ["symbol", "run_date"], order_cols), order_cols
    )
