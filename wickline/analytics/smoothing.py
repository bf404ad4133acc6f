"""Fit the EMA smoothing factor that best predicts the next close.

For a factor ``a`` and ``r = 1 - a``, the prediction error of a log close follows the recurrence
``error[i] = log_return[i] + r * error[i - 1]``. The sum of squared errors over a chunk of returns
is therefore quadratic in the error carried into the chunk, with coefficients derived from the
chunk's autocorrelation. This allows evaluating all factors in one pass, with chunks in parallel.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    log,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from wickline.functions.recurrence import smoothing_factor
from wickline.operators.series import Series, lag, running_count
from wickline.operators.skew import reusable
from wickline.schemas import SYMBOL
from wickline.strategy import DEFAULT_STRATEGY, Strategy

DEFAULT_FACTORS = tuple(percent / 100 for percent in range(1, 101))

# Chunks are sized so that the carried-in error decays to this weight, far below double precision,
# by the end of the chunk. Each chunk therefore needs only the previous chunk's last error.
_NEGLIGIBLE_WEIGHT = 1e-18


def fit_ema_smoothing(
    clean_candles: Series,
    factors: Sequence[float] = DEFAULT_FACTORS,
    min_candles: int = 20,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Return the ``alpha`` that minimizes mean squared error for each symbol, with its loss.

    The strategy's own factor is also a candidate; its error is reported as ``default_loss``.
    """
    default_alpha = smoothing_factor(strategy.ema_span)
    grid = sorted({*factors, default_alpha})
    if not 0 < grid[0] < 1 or grid[-1] > 1:
        raise ValueError(f"smoothing factors must be above 0 and at most 1: {factors}")
    chunk_rows = int(np.ceil(np.log(_NEGLIGIBLE_WEIGHT) / np.log(1 - grid[0])))

    log_return = (log("close") - log("previous")).alias("move")
    chunks = (
        clean_candles.select("close")
        .with_windows(previous=lag("close"), position=running_count())
        .rows.where(col("position") > 1)
        .groupBy(SYMBOL, floor(col("position") / chunk_rows).alias("chunk"))
        .agg(
            sort_array(collect_list(struct("position", log_return)))["move"].alias(
                "moves"
            )
        )
        .select(
            SYMBOL,
            "chunk",
            size("moves").alias("moves"),
            _compute_loss_terms(grid, chunk_rows),
        )
    )
    lagged = (
        Series.of(reusable(chunks), order=["chunk"])
        .with_windows(before=lag("fits"))
        .rows
    )
    terms = col("fit")
    alpha = col("alpha")
    loss = col("loss")
    prev_error = coalesce(get("before", "index")["last_error"], lit(0.0))
    sse = terms["constant"] + prev_error * (
        terms["linear"] + prev_error * terms["quadratic"]
    )
    return (
        lagged.select("*", posexplode("fits").alias("index", "fit"))
        .groupBy(SYMBOL, terms["alpha"].alias("alpha"))
        .agg(
            (F.sum("moves") + 1).alias("candle_count"),
            (F.sum(sse) / F.sum("moves")).alias("loss"),
        )
        .where(col("candle_count") >= min_candles)
        .groupBy(SYMBOL, "candle_count")
        .agg(
            min_by(alpha, struct(loss, alpha)).alias("alpha"),
            F.min(loss).alias("fitted_loss"),
            F.max(when(alpha == default_alpha, loss)).alias("default_loss"),
        )
    )


def _compute_loss_terms(factors: Sequence[float], chunk_rows: int) -> Column:
    """Compute each factor's quadratic loss coefficients and last error from the ``moves`` array.

    The last error assumes that no error is carried into the chunk.
    """
    names = ["alpha", "constant", "linear", "quadratic", "last_error"]

    @arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in names)}>>")
    def loss_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alpha = np.array(factors)
        powers = (1 - alpha)[:, None] ** np.arange(chunk_rows + 1)
        r_squared = (1 - alpha) ** 2

        def compute_chunk_terms(returns: np.ndarray) -> np.ndarray:
            count = len(returns)
            autocorrelation = np.correlate(returns, returns, "full")[count - 1 :]
            energy = 2 * (powers[:, :count] @ autocorrelation) - autocorrelation[0]
            discounted_sum = powers[:, 1 : count + 1] @ returns
            last_error = powers[:, :count] @ returns[::-1].copy()
            decay = powers[:, count]
            constant = energy - r_squared * last_error**2
            linear = 2 * (discounted_sum - r_squared * decay * last_error)
            quadratic = r_squared * (1 - decay**2)
            coefficients = np.array([constant, linear, quadratic]) / (1 - r_squared)
            return np.vstack([alpha, coefficients, last_error])

        for chunks in batches:
            fields = np.hstack(
                [compute_chunk_terms(chunk.values.to_numpy()) for chunk in chunks]
            )
            offsets = pa.array(np.arange(len(chunks) + 1) * len(alpha), pa.int32())
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(list(fields), names)
            )

    return loss_terms_udf("moves").alias("fits")
