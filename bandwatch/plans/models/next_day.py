"""Forecasts for a symbol's next snapshot.

Features use only the symbol's earlier days. The most recent days form the holdout set: models are trained on the
preceding days, saved, and then reloaded to score the holdout set.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from bandwatch.functions.bands import DEFAULT_BAND, breach_condition
from bandwatch.operators.daily import days_before_latest, symbol_window
from bandwatch.schemas import CHANGE_COLUMN
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.workspace import materialize, new_output_path, write_table

HOLDOUT_DAYS = 14

# Added to absolute changes to avoid log(0). Matches the precision at which changes are stored.
MOVE_FLOOR = 0.01

# Features look back over a symbol's last 3, last 10 and all earlier changes.
_LOOKBACK_STARTS = (-3, -10, Window.unboundedPreceding)


def _build_lookback_windows() -> list[WindowSpec]:
    return [symbol_window().rowsBetween(start, -1) for start in _LOOKBACK_STARTS]


def _build_base_samples(snapshots: DataFrame, holdout_days: int) -> DataFrame:
    is_held_out = days_before_latest(snapshots) < holdout_days
    return snapshots.filter(F.col(CHANGE_COLUMN).isNotNull()).select(
        "symbol",
        "inserted_at",
        F.col(CHANGE_COLUMN).alias("pct"),
        is_held_out.alias("is_held_out"),
    )


def _mean_abs_change(window: WindowSpec) -> Column:
    return F.avg(F.abs(F.col("pct").cast("double"))).over(window) + MOVE_FLOOR


def _build_training_set(
    samples: DataFrame, label_col: str, prior: list[float], width: int
) -> DataFrame:
    """Return the non-holdout samples plus one zero-vector sample per ``prior`` label, as a fallback with no history."""
    observed = samples.filter(~F.col("is_held_out")).select(
        F.col(label_col).cast("double"), "features"
    )
    synthetic = samples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(prior)), F.lit([0.0] * width)
    )
    return observed.union(synthetic).withColumn(
        "features", array_to_vector(F.col("features"))
    )


def _build_holdout_set(samples: DataFrame) -> DataFrame:
    return samples.filter("is_held_out").withColumn(
        "features", array_to_vector(F.col("features"))
    )


def build_breach_features(
    snapshots: DataFrame, bands: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Build labelled samples with log-odds features for past breach rate and volatility-based breach probability."""
    features = []
    for window in _build_lookback_windows():
        days = F.count("*").over(window)
        breaches = F.count_if("breached").over(window)
        scale = F.coalesce(_mean_abs_change(window), F.lit(1.0))
        # Probability of crossing each bound, assuming changes follow a zero-mean Laplace distribution.
        tail_probs = [
            F.when(
                distance.isNotNull(), F.least(F.exp(-distance / scale) / 2, F.lit(1.0))
            ).otherwise(0.0)
            for distance in (-F.col("min_t"), F.col("max_t"))
        ]
        prob = F.least(tail_probs[0] + tail_probs[1], F.lit(1.0))
        features += [
            F.log((breaches + 0.5) / (days - breaches + 0.5)),
            F.log((prob + 0.01) / (1.01 - prob)),
        ]
    samples = _build_base_samples(snapshots, holdout_days).join(bands, "symbol")
    return samples.withColumn(
        "breached", breach_condition(F.col("pct")).isNotNull()
    ).select(
        "symbol",
        "inserted_at",
        "breached",
        "is_held_out",
        F.array(*features).alias("features"),
    )


def fit_breach_model(samples: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression. With no training history it predicts a probability of 0.5."""
    training = _build_training_set(
        samples, "breached", prior=[0.0, 1.0], width=2 * len(_LOOKBACK_STARTS)
    )
    regression = LogisticRegression(
        labelCol="breached", family="binomial", regParam=0.001, tol=1e-4
    )
    regression.fit(training).write().save(model_path)


def score_breaches(samples: DataFrame, model_path: str) -> DataFrame:
    """Predict the breach ``probability`` for each holdout sample using the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _build_holdout_set(samples)
    )
    breach_prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "symbol", "inserted_at", "breached", breach_prob.alias("probability")
    )


def build_volatility_features(
    snapshots: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Build samples whose features are the log mean absolute change per lookback window and a no-history flag."""
    mean_abs_changes = [
        _mean_abs_change(window) for window in _build_lookback_windows()
    ]
    is_new = mean_abs_changes[0].isNull().cast("double")
    features = [
        *[F.coalesce(F.log(change), F.lit(0.0)) for change in mean_abs_changes],
        is_new,
    ]
    return _build_base_samples(snapshots, holdout_days).withColumn(
        "features", F.array(*features)
    )


def fit_band_model(samples: DataFrame, model_path: str, coverage: float = 0.9) -> None:
    """Fit a regression for the next change's log magnitude, then calibrate band multipliers to the target ``coverage``.

    With no training history, the model predicts the default band.
    """
    pct = F.col("pct")
    training = _build_training_set(
        samples, "pct", prior=list(DEFAULT_BAND), width=len(_LOOKBACK_STARTS) + 1
    )
    regression = LinearRegression(regParam=0.001, solver="normal")
    magnitude_model = regression.fit(
        training.withColumn("label", F.log(F.abs(pct) + MOVE_FLOOR))
    )
    magnitude_model.write().save(f"{model_path}/size")
    tail_prob = (1 - coverage) / 2
    multipliers = F.percentile_approx(
        pct / F.exp("prediction"), [tail_prob, 1 - tail_prob]
    )
    write_table(
        magnitude_model.transform(training).agg(multipliers.alias("multiples")),
        f"{model_path}/multiples",
    )


def forecast_bands(samples: DataFrame, model_path: str) -> DataFrame:
    """Predict a band for each holdout sample using the saved model."""
    low, high = (
        samples.sparkSession.read.schema("multiples array<double>")
        .parquet(f"{model_path}/multiples")
        .head()[0]
    )
    scored = LinearRegressionModel.load(f"{model_path}/size").transform(
        _build_holdout_set(samples)
    )
    scale = F.exp("prediction")
    return scored.select(
        "symbol",
        "inserted_at",
        "pct",
        (low * scale).alias("min_t"),
        (high * scale).alias("max_t"),
    )


def next_day_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the day-ahead breach probability for each snapshot in the last two weeks."""
    history, bands = read_tables(spark, data_dir, "market_history", "alert_bands")
    samples = materialize(build_breach_features(history, bands))
    model_path = new_output_path(spark, "breach-model")
    fit_breach_model(samples, model_path)
    return score_breaches(samples, model_path)


def next_day_band_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a day-ahead band with 90% target coverage for each snapshot in the last two weeks."""
    samples = materialize(
        build_volatility_features(read_table(spark, data_dir, "market_history"))
    )
    model_path = new_output_path(spark, "band-model")
    fit_band_model(samples, model_path)
    return forecast_bands(samples, model_path)
