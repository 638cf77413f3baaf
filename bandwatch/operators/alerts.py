"""Check snapshots and quotes against alert bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.bands import breach_condition
from bandwatch.functions.numbers import round_to_type
from bandwatch.operators.skew import join_lookup
from bandwatch.schemas import CHANGE_COLUMN, STORED_DECIMAL

DEFAULT_SENDER = "alerts@example.invalid"
DEFAULT_RECIPIENT = "desk@example.invalid"


class MissingBandError(LookupError):
    """Raised when a strict check finds a symbol with no alert band."""


def check_snapshots(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Return every snapshot with its band, ``has_rule``, its change as ``pct``, and its breach ``condition``, if any.

    Symbols are matched exactly. A symbol has at most one snapshot per day and one band, so the join has no hot key.
    """
    joined = snapshots.join(bands.withColumn("has_rule", F.lit(True)), "symbol", "left")
    return joined.withColumns(
        {
            "has_rule": F.col("has_rule").isNotNull(),
            "pct": F.col(CHANGE_COLUMN),
            "condition": breach_condition(F.col(CHANGE_COLUMN)),
        }
    )


def find_snapshot_breaches(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the snapshots that breach their symbol's band, with the band, ``pct`` and ``condition``."""
    return _filter_breaches(snapshots.join(bands, "symbol"))


def join_snapshots_to_rules(
    snapshots: DataFrame, rules: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Join rules on ``keys`` to snapshots with a non-null change. Rules may be heavily skewed towards one symbol."""
    changes = snapshots.select("id", *keys, "inserted_at", CHANGE_COLUMN).filter(
        F.col(CHANGE_COLUMN).isNotNull()
    )
    return join_lookup(rules, changes, keys)


def find_recipient_breaches(
    snapshots: DataFrame, rules: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the breaches of rules from multiple rule documents."""
    return _filter_breaches(join_snapshots_to_rules(snapshots, rules, keys))


def _filter_breaches(joined: DataFrame) -> DataFrame:
    checked = joined.withColumns(
        {
            "pct": F.col(CHANGE_COLUMN),
            "condition": breach_condition(F.col(CHANGE_COLUMN)),
        }
    )
    return checked.filter(F.col("condition").isNotNull())


def check_quotes(feed: DataFrame, bands: DataFrame, how: str = "inner") -> DataFrame:
    """Return feed records with their band, change rounded to storage precision (``pct``), and breach ``condition``.

    Records without a rule are kept only with ``how="left"``.
    """
    joined = join_lookup(feed, bands, ["symbol"], how=how)
    rounded = joined.withColumn(
        "pct", round_to_type(F.col(CHANGE_COLUMN), STORED_DECIMAL)
    )
    return rounded.withColumn("condition", breach_condition(F.col("pct")))


def find_quote_breaches(feed: DataFrame, bands: DataFrame) -> DataFrame:
    return check_quotes(feed, bands).filter(F.col("condition").isNotNull())


def filter_missing_band(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the rows whose symbol has no alert band."""
    return snapshots.join(bands, "symbol", "left_anti")


def require_bands(snapshots: DataFrame, bands: DataFrame) -> None:
    """Raise ``MissingBandError`` unless every symbol has an alert band."""
    if unmatched_row := filter_missing_band(snapshots, bands).select("symbol").head():
        raise MissingBandError(f"no alert band for symbol {unmatched_row.symbol!r}")
