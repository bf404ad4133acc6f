"""Machine learning models trained on the indicators of clean candles."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    log,
    tanh,
    to_date,
    try_divide,
    when,
)

from wickline.functions.clock import local_time_literal
from wickline.operators.indicators import score
from wickline.operators.series import Series, lead
from wickline.schemas import BUY, DAY, KEY, SELL, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.workspace import materialize

# Candidate features for the direction model. A model with n features uses the first n.
FEATURES = ("strength", "scaled_trend", "scaled_move", "unmoved")
REGIME_AXES = ("buy_share", "sell_share", "rsi_level")

_MIN_PROBABILITY = 1e-6
# Below these thresholds, a variance or a deviation from collinearity is only rounding noise.
_MIN_VARIANCE = 1e-26
_COLLINEARITY_TOLERANCE = 1e-12


def build_labelled_examples(
    clean_candles: Series, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Build features and labels for rows that have all indicators and a next close.

    Features use only candles up to the current row and are independent of the price level.
    """
    scored = score(
        clean_candles.select("close"),
        strategy,
        next_close=lead("close"),
        next_time=lead(TIME),
    )
    sma = col(strategy.sma)
    ema = col(strategy.ema)
    delta = col("delta")
    avg_abs_change = col(strategy.avg_gain) + col(strategy.avg_loss)
    return scored.dropna(
        subset=[strategy.sma, strategy.ema, strategy.rsi, "next_close"]
    ).select(
        *KEY,
        "next_time",
        (col(strategy.rsi) / 100 - 0.5).alias("strength"),
        (try_divide(sma, ema) - 1).alias("trend"),
        tanh((sma - ema) / avg_abs_change).alias("scaled_trend"),
        tanh(delta / avg_abs_change).alias("scaled_move"),
        (delta == 0).cast("double").alias("unmoved"),
        (col("next_close") > col("close")).alias("went_up"),
        log(col("next_close") / col("close")).alias("next_return"),
    )


def classify_direction(
    examples: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on examples with labels known before ``cutoff``, save the model and score later ones."""
    dataset = materialize(examples.select(*KEY, "next_time", "went_up", *FEATURES))
    train_direction_model(
        dataset.where(col("next_time") < local_time_literal(cutoff))
    ).save(model_path)
    test_df = dataset.where(col(TIME) >= local_time_literal(cutoff))
    return predict_direction(test_df, model_path).select(*KEY, "went_up", "p_up")


def train_direction_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit logistic regressions on the RSI alone and on all ``FEATURES``; return the better one.

    Selection uses the Bayesian information criterion, so small datasets favour the smaller model.
    """
    # Laplace smoothing: one positive and one negative example with all-zero features. This keeps
    # the intercept finite when all labels are equal and gives a probability of 0.5 on empty input.
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("went_up"), *(lit(0.0).alias(name) for name in FEATURES)
    )
    examples = train_df.select(*prior.columns).unionByName(prior)
    count = examples.count()
    label = col("went_up").cast("double").alias("label")

    def fit(num_features: int) -> LogisticRegressionModel:
        dataset = examples.select(label, _assemble_features(FEATURES[:num_features]))
        return LogisticRegression(regParam=1 / count, tol=1e-5).fit(dataset)

    def compute_bic(model: LogisticRegressionModel) -> float:
        return 2 * count * model.summary.objectiveHistory[
            -1
        ] + model.numFeatures * math.log(count)

    return min(_fit_concurrently(train_df, fit, (1, len(FEATURES))), key=compute_bic)


def predict_direction(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_up``, a saved model's probability that the next close is higher."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        df.select("*", _assemble_features(FEATURES[: model.numFeatures]))
    )
    p_up = vector_to_array(col("probability"))[1]
    clipped = least(greatest(p_up, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY))
    return predictions.select(*df.columns, clipped.alias("p_up"))


def return_regression(examples: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a least squares regression of the next return on trend and strength for each symbol.

    The normal equations are solved from covariances, which Spark computes by partial aggregation,
    so no single task needs all of a symbol's rows. The fit is null if it is not unique.
    """
    variables = {"t": "trend", "s": "strength", "y": "next_return"}
    pairs = ("tt", "ts", "ss", "ty", "sy", "yy")
    moments = examples.groupBy(SYMBOL).agg(
        F.count("*").alias("row_count"),
        (F.min("next_return") < F.max("next_return")).alias("varies"),
        *(avg(name).alias(alias) for alias, name in variables.items()),
        *(covar_pop(variables[a], variables[b]).alias(a + b) for a, b in pairs),
    )
    tt, ts, ss, ty, sy, yy = map(col, pairs)
    determinant = tt * ss - ts * ts
    is_full_rank = (least(tt, ss) > _MIN_VARIANCE) & (
        determinant > tt * ss * _COLLINEARITY_TOLERANCE
    )
    weights = {
        "trend_weight": when(is_full_rank, (ss * ty - ts * sy) / determinant),
        "strength_weight": when(is_full_rank, (tt * sy - ts * ty) / determinant),
    }
    w_trend, w_strength = map(col, weights)
    return (
        moments.where(col("row_count") >= min_rows)
        .withColumns(weights)
        .select(
            SYMBOL,
            "row_count",
            (col("y") - w_trend * col("t") - w_strength * col("s")).alias("intercept"),
            *weights,
            when(col("varies"), try_divide(w_trend * ty + w_strength * sy, yy)).alias(
                "r_squared"
            ),
        )
    )


def daily_behaviour(
    signals: DataFrame, min_rows: int = 5, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute the BUY share, SELL share and mean RSI per symbol and day, all scaled to [0, 1]."""
    return (
        signals.dropna(subset=[strategy.rsi])
        .groupBy(SYMBOL, to_date(TIME).alias(DAY))
        .agg(
            F.count("*").alias("row_count"),
            (count_if(col("signal") == BUY) / F.count("*")).alias("buy_share"),
            (count_if(col("signal") == SELL) / F.count("*")).alias("sell_share"),
            (avg(strategy.rsi) / 100).alias("rsi_level"),
        )
        .where(col("row_count") >= min_rows)
        .drop("row_count")
    )


def market_regimes(
    daily_df: DataFrame,
    model_path: str,
    num_regimes: int = 4,
    n_init: int = 6,
    max_iter: int = 500,
) -> DataFrame:
    """Add each ``daily_behaviour`` row's cluster as ``regime`` and save the k-means model.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is kept. Raises
    ``RuntimeError`` if that run has not converged within ``max_iter`` iterations.
    """
    points = materialize(daily_df).select("*", _assemble_features(REGIME_AXES))
    if points.isEmpty():
        return points.select(*daily_df.columns, lit(0).alias("regime"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_regimes, seed=seed, maxIter=max_iter, tol=3e-4, predictionCol="regime"
        )
        return kmeans.fit(points)

    best = min(
        _fit_concurrently(daily_df, fit, range(n_init)),
        key=lambda m: m.summary.trainingCost,
    )
    if best.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not converge in {max_iter} passes")
    best.save(model_path)
    return best.transform(points).drop("features")


def _assemble_features(columns: tuple[str, ...]) -> Column:
    return array_to_vector(array(*columns)).alias("features")


def _fit_concurrently(df: DataFrame, fit, param_values) -> list:
    """Fit one model per parameter value concurrently; each fit is a sequence of short jobs."""
    with ThreadPoolExecutor(len(param_values)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(fit), value)
            for value in param_values
        ]
        return [future.result() for future in futures]
