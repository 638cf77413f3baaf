"""Threshold band breach detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default lower and upper thresholds for a symbol, in percentage points.
DEFAULT_BAND = (-0.10, 0.10)


def breach_condition(
    value: Column, low: Column | None = None, high: Column | None = None
) -> Column:
    """Return ``below`` or ``above`` for a value outside its band, otherwise null.

    Bounds default to ``min_t`` and ``max_t``, and values are compared as doubles. The band is inclusive, and a null
    bound is treated as unbounded. If an inverted band makes both conditions true, ``below`` takes precedence.
    """
    low = F.col("min_t") if low is None else low
    high = F.col("max_t") if high is None else high
    value = value.cast("double")
    return F.when(value < low, "below").when(value > high, "above")
