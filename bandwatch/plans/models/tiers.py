"""Cluster symbols into tiers by market cap and volatility, so that a few shared bands can cover all symbols."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.numbers import exact_sum
from bandwatch.plans.models.next_day import MOVE_FLOOR
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sources.tables import read_table
from bandwatch.workspace import materialize

_FEATURE_COLUMNS = ("log_cap", "log_move")


class ClusterQualityWarning(UserWarning):
    """No clustering met the requested quality threshold."""


def build_symbol_profiles(snapshots: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each symbol's log mean market cap and log mean absolute change. Identical series give identical values."""
    day_count = F.count("*")
    return (
        snapshots.filter((F.col("market_cap") > 0) & F.col(CHANGE_COLUMN).isNotNull())
        .groupBy("symbol")
        .agg(
            F.log(exact_sum(F.col("market_cap")).cast("double") / day_count).alias(
                "log_cap"
            ),
            F.log(
                MOVE_FLOOR
                + (F.sum(F.abs(CHANGE_COLUMN)) * 100).cast("double") / (day_count * 100)
            ).alias("log_move"),
            day_count.alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def assign_tiers(
    profiles: DataFrame,
    num_tiers: int = 5,
    max_unexplained: float = 0.25,
    max_starts: int = 8,
) -> DataFrame:
    """Cluster the standardised profiles with k-means and number the clusters from 1 by ascending volatility.

    K-means can converge to a poor local optimum, so it is restarted until the within-cluster share of the variance is
    at most ``max_unexplained``. After ``max_starts`` attempts, the best fit is used with a ``ClusterQualityWarning``.
    """
    profiles = materialize(profiles)
    symbol_count, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, _FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, _FEATURE_COLUMNS)),
    ).head()
    if not any(stddevs):
        return profiles.withColumn("tier", F.lit(1))
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(_FEATURE_COLUMNS, means, stddevs)
        if stddev
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*scaled_features)))

    predictions = _fit_best_kmeans(
        points,
        num_tiers,
        max_unexplained * symbol_count * len(scaled_features),
        max_starts,
    ).transform(points)
    clusters = predictions.groupBy("prediction").avg("log_move", "log_cap").collect()
    ids_by_volatility = [
        cluster.prediction
        for cluster in sorted(clusters, key=lambda cluster: cluster[1:])
    ]
    tier = F.array_position(F.lit(ids_by_volatility), F.col("prediction")).cast("int")
    return predictions.select(*profiles.columns, tier.alias("tier"))


def _fit_best_kmeans(
    points: DataFrame, num_tiers: int, target_cost: float, max_starts: int
) -> KMeansModel:
    # Collapse duplicates into one weighted point, so that they cannot be chosen as multiple initial centroids.
    weighted_points = points.groupBy("features").agg(F.count("*").alias("weight"))
    fits = []
    for seed in range(max_starts):
        model = KMeans(k=num_tiers, weightCol="weight", seed=seed).fit(weighted_points)
        cost = model.summary.trainingCost
        has_empty_cluster = (
            cost > 0
            and sum(size > 0 for size in model.summary.clusterSizes) < num_tiers
        )
        fits.append((has_empty_cluster, cost, seed, model))
        if cost <= target_cost and not has_empty_cluster:
            return model
    has_empty_cluster, cost, _, model = min(fits)
    reason = (
        "leaves a tier unused"
        if has_empty_cluster
        else f"has a cost of {cost:.4g}, over {target_cost:.4g}"
    )
    warnings.warn(
        f"the best of {max_starts} splits {reason}", ClusterQualityWarning, stacklevel=3
    )
    return model


def band_tier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier of each symbol with enough history, from 1 (least volatile) to 5."""
    return assign_tiers(
        build_symbol_profiles(read_table(spark, data_dir, "market_history"))
    )
