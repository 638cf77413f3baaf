"""Numeric rounding, exact comparison and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwatch.functions.binding import let


def round_to_type(value: Column, sql_type: str) -> Column:
    """Round a decimal to ``sql_type``, with ties rounded away from zero. Return null on overflow."""
    rounded = value if sql_type.startswith("decimal") else F.round(value)
    return rounded.try_cast(sql_type)


def exact_sum(column: Column) -> Column:
    """Sum a bigint column as a decimal to avoid bigint overflow."""
    return F.sum(column.cast("decimal(38,0)"))


def is_ratio_at_least(value: Column, base: Column, factor: int) -> Column:
    """Whether ``value >= factor * base``, exactly, for positive decimal(38,18) columns.

    Multiplying such a decimal rounds off its last digits, so whole and fractional parts are compared apart.
    """
    int_diff = F.floor(value) - F.floor(base) * factor
    frac_diff = value % 1 - (base % 1) * factor
    return F.when(F.abs(int_diff) > factor, int_diff > 0).otherwise(
        int_diff.cast("int") + frac_diff >= 0
    )


def plain_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip decimal string, without an exponent: ``5.0``, ``-0.0001``."""
    text = value.cast("string")
    abs_value = F.abs(value)
    candidates = [
        F.format_string(f"%.{precision}e", abs_value) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[
            F.when(candidate.try_cast("double") == abs_value, candidate)
            for candidate in candidates
        ]
    )
    unsigned = let(shortest, _expand_scientific_notation)
    return F.when(
        text.contains("E"), F.concat(F.when(value < 0, "-").otherwise(""), unsigned)
    ).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    point_index = F.substring_index(scientific, "e", -1).cast("int") + 1
    zero = F.lit("0")
    padded = F.concat(
        F.repeat(zero, 1 - point_index),
        digits,
        F.repeat(zero, point_index + 1 - F.length(digits)),
    )
    return F.overlay(padded, F.lit("."), F.greatest(point_index, F.lit(1)) + 1, 0)
