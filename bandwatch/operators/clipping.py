"""Sigma clipping: iteratively remove outliers far from their group's mean until convergence."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.operators.skew import (
    MAX_GROUP_ROWS,
    HotKeys,
    join_lookup,
    split_large_groups,
)
from bandwatch.schemas import Schema, to_ddl
from bandwatch.workspace import keeps_only_its_result, materialize

FIT_SCHEMA: Schema = {
    "kept": "bigint",
    "dropped": "bigint",
    "rounds": "int",
    "centre": "double",
    "half_width": "double",
}

_ROUNDING_TOLERANCE = 1e-12


def sigma_clip(
    values: DataFrame,
    key: str,
    sigmas: float,
    max_group_rows: int = MAX_GROUP_ROWS,
    min_values: int = 1,
) -> DataFrame:
    """Sigma-clip the double column ``value`` and return the fit for each ``key`` with at least ``min_values`` values.

    Clipping stops once no value is more than ``sigmas`` standard deviations from the mean. Each small group is clipped
    to convergence in a single task. Large groups stay distributed and need one aggregation per iteration.
    """
    small, large = split_large_groups(
        values, [key], max(max_group_rows, min_values - 1)
    )
    fits = _clip_in_task(small, key, sigmas, min_values)
    return (
        fits
        if large is None
        else fits.unionByName(_clip_distributed(large, key, sigmas))
    )


def _is_within_bounds(
    value: np.ndarray | Column, centre: float | Column, half_width: float | Column
) -> np.ndarray | Column:
    """Check values against inclusive bounds, allowing for rounding error in the fit. Shared by both clipping paths."""
    max_deviation = half_width + _ROUNDING_TOLERANCE * (
        half_width + (centre * centre) ** 0.5
    )
    return (value - centre <= max_deviation) & (centre - value <= max_deviation)


def _clip_in_task(
    values: DataFrame, key: str, sigmas: float, min_values: int
) -> DataFrame:
    def clip(group: np.ndarray) -> tuple:
        inliers, iterations = np.sort(group), 0
        while inliers[0] != inliers[-1]:
            centre = inliers.mean()
            half_width = sigmas * inliers.std(ddof=1)
            in_bounds = _is_within_bounds(inliers, centre, half_width)
            if in_bounds.all():
                return (
                    len(inliers),
                    len(group) - len(inliers),
                    iterations,
                    centre,
                    half_width,
                )
            inliers = inliers[in_bounds]
            iterations = iterations + 1
        return len(inliers), len(group) - len(inliers), iterations, inliers[0], 0.0

    @F.pandas_udf(to_ddl(FIT_SCHEMA))
    def clip_groups(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([clip(group) for group in groups], columns=list(FIT_SCHEMA))

    groups = (
        values.groupBy(key)
        .agg(F.collect_list("value").alias("values"))
        .where(F.size("values") >= min_values)
    )
    return groups.select(key, clip_groups("values").alias("fit")).select(key, "fit.*")


@keeps_only_its_result
def _clip_distributed(values: DataFrame, key: str, sigmas: float) -> DataFrame:
    """Clip large groups. Inliers form one interval, so an iteration needs only each group's ``low`` and ``high``."""
    value = F.col("value")
    centre = F.col("centre")
    half_width = F.col("half_width")
    is_constant = F.min(value) == F.max(value)
    has_converged = _is_within_bounds(
        F.col("low"), centre, half_width
    ) & _is_within_bounds(F.col("high"), centre, half_width)

    values = materialize(values)
    hot_keys = HotKeys(values, [key])
    inliers = values.withColumn("total", F.lit(None).cast("bigint"))
    converged_fits = []
    while True:
        fits = materialize(
            inliers.groupBy(key).agg(
                F.count("*").alias("kept"),
                F.coalesce(F.max("total"), F.count("*")).alias("total"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                F.when(is_constant, F.min(value))
                .otherwise(F.avg(value))
                .alias("centre"),
                F.when(is_constant, 0.0)
                .otherwise(sigmas * F.stddev_samp(value))
                .alias("half_width"),
            )
        )
        metrics = {
            "dropped": F.col("total") - F.col("kept"),
            "rounds": F.lit(len(converged_fits)),
        }
        converged_fits.append(
            fits.where(has_converged).withColumns(metrics).select(key, *FIT_SCHEMA)
        )
        bounds = fits.where(~has_converged).select(
            key, "total", "low", "high", centre, half_width
        )
        if bounds.isEmpty():
            return reduce(DataFrame.unionByName, converged_fits)
        inliers = join_lookup(values, bounds, [key], hot=hot_keys).where(
            value.between(F.col("low"), F.col("high"))
            & _is_within_bounds(value, centre, half_width)
        )
