"""Test approximate aggregates and fitted models against brute-force NumPy references."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from tests import model
from tests.support import (
    NAN,
    assert_same_rows,
    make_candle,
    make_candles,
    frame,
    message,
    make_dirty_candles,
    minute_at,
    make_raw_message,
    collect_rows,
    run_sql,
    write_tables,
)
from wickline.analytics import models, sketches
from wickline.analytics.factor import common_market_factor
from wickline.analytics.smoothing import DEFAULT_FACTORS, fit_ema_smoothing
from wickline.operators.validation import clean_series
from wickline.plans import reports, reports_sql, research, shared_sql


def make_random_walk(length, seed, noise=0.0, momentum=0.0):
    """Generate random-walk closes with observation ``noise`` and AR(1) coefficient ``momentum``."""
    rng = random.Random(seed)
    level = 0.0
    step = 0.0
    closes = []
    for _ in range(length):
        step = momentum * step + rng.gauss(0, 0.01)
        level += step
        closes.append(100 * math.exp(level + rng.gauss(0, noise)))
    return closes


def assert_is_quantile(estimate, values, quantile):
    values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.002) * count), 1)
    max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def grouped(rows, key_col, value_col):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col]].append(row[value_col])
    return groups


@pytest.fixture(scope="module", params=["large", "messy"])
def data(request, spark, data_root, tmp_path_factory):
    """Return the path to a dataset large enough to saturate the sketches, or a small dirty one."""
    if request.param == "large":
        return f"{data_root}/sf0.1"
    candles = make_dirty_candles(400, seed=12)
    messages = [message(row, f"topic_{row['seq'] % 2}") for row in candles]
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        candles=candles,
        candle_messages=[*messages, make_raw_message(-1, None, "unreadable_topic")],
    )


def test_return_quantiles(spark, data):
    query = (
        f"SELECT stock_symbol, ratio - 1 AS change FROM ({reports_sql.CLOSE_RATIOS})"
    )
    returns = grouped(run_sql(data, query), "stock_symbol", "change")
    result = collect_rows(reports.approx_return_quantiles(spark, data))
    assert len(result) == len(returns)
    for row in result:
        assert row["return_count"] == len(returns[row["stock_symbol"]])
        for percentile in (1, 5, 50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile:02d}"],
                returns[row["stock_symbol"]],
                percentile / 100,
            )


def test_arrival_delay(spark, data):
    query = f"""
        SELECT topic,
            (epoch_us({shared_sql.to_local_time("msg_time")}) - epoch_us(local_time)) / 1e6 AS delay
        FROM ({shared_sql.DECODED_MESSAGES}) WHERE local_time IS NOT NULL"""
    delays = grouped(run_sql(data, query), "topic", "delay")
    result = collect_rows(reports.approx_arrival_delay(spark, data))
    assert len(result) == len(delays)
    for row in result:
        values = delays[row["topic"]]
        assert (row["messages"], row["max_delay"]) == (len(values), max(values))
        for percentile in (50, 95, 99):
            assert_is_quantile(row[f"p{percentile}"], values, percentile / 100)


def test_daily_coverage(spark, data):
    query = f"""
        SELECT coalesce(local_time::DATE::VARCHAR, 'all') AS period, count(*) AS row_count,
            count(DISTINCT stock_symbol) AS symbols,
            count(DISTINCT ({shared_sql.KEY})) AS symbol_minutes
        FROM candles WHERE {shared_sql.HAS_KEY} GROUP BY ROLLUP (local_time::DATE)"""
    exact = {row["period"]: row for row in run_sql(data, query)}
    result = collect_rows(reports.approx_daily_coverage(spark, data))
    assert len(result) == len(exact)
    for row in result:
        assert row["row_count"] == exact[row["period"]]["row_count"]
        for name in ("symbols", "symbol_minutes"):
            assert row[name] == pytest.approx(exact[row["period"]][name], rel=0.03)


def test_busiest_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"HOT": 30_000, "ONE_PERCENT": 1_000, "BELOW": 890})
    counts.update(f"S{i}" for i in range(100_000 - counts.total()))
    symbols = list(counts.elements())
    random.Random(0).shuffle(symbols)
    df = frame(spark, [{"stock_symbol": symbol} for symbol in symbols], "markets")
    result = sketches.busiest_symbols(df).orderBy("stock_symbol").collect()
    assert result == [
        ("HOT", pytest.approx(30_000, abs=100), 100_000),
        ("ONE_PERCENT", pytest.approx(1_000, abs=100), 100_000),
    ]
    assert sketches.busiest_symbols(df.where("stock_symbol = ''")).count() == 0


def test_smoothing_fit_matches_grid_search(spark, either_plan):
    closes = {
        "LONG": make_random_walk(9000, 0, noise=0.4),
        "SHORT": make_random_walk(20, 1),
        "FLAT": [3.0] * 25,
    }
    rows = [
        row for symbol, values in closes.items() for row in make_candles(values, symbol)
    ]
    rows += [
        *make_candles(make_random_walk(19, 2), "TOO_SHORT"),
        make_candle(99, 3, NAN, "SHORT"),
    ]
    alphas = np.array([*DEFAULT_FACTORS, 2 / 11])
    expected = []
    for symbol, values in closes.items():
        ema, sse = math.log(values[0]), 0.0
        for value in np.log(values[1:]):
            sse = sse + np.ones_like(alphas) * (value - ema) ** 2
            ema = ema + alphas * (value - ema)
        losses = sse / (len(values) - 1)
        fit = {"alpha": alphas[losses.argmin()], "fitted_loss": losses.min()}
        expected.append(
            {
                "stock_symbol": symbol,
                "candle_count": len(values),
                **fit,
                "default_loss": losses[-1],
            }
        )
    assert_same_rows(fit_ema_smoothing(clean_series(frame(spark, rows))), expected)


def assert_is_leading_factor(result, candles):
    non_flat_candles = [row for row in candles if row["close"] != row["open"]]
    counts = Counter(row["stock_symbol"] for row in non_flat_candles)
    assert {row["stock_symbol"]: row["move_count"] for row in result} == {
        symbol: count for symbol, count in counts.items() if count >= 10
    }
    symbol_index = {row["stock_symbol"]: index for index, row in enumerate(result)}
    time_index = {
        time: index
        for index, time in enumerate({row["local_time"] for row in non_flat_candles})
    }
    matrix = np.zeros((len(symbol_index), len(time_index)))
    for row in non_flat_candles:
        if row["stock_symbol"] in symbol_index:
            cell = symbol_index[row["stock_symbol"]], time_index[row["local_time"]]
            matrix[cell] = (
                np.sign(row["close"] - row["open"]) / counts[row["stock_symbol"]] ** 0.5
            )
    max_eigenvalue = np.linalg.eigvalsh(matrix @ matrix.T)[-1]
    loadings = np.array([row["loading"] for row in result])
    assert loadings @ loadings == pytest.approx(1) and loadings.sum() >= -1e-12
    assert np.sum((loadings @ matrix) ** 2) >= 0.99999 * max_eigenvalue
    assert result[0]["explained_share"] == pytest.approx(
        max_eigenvalue / len(result), rel=1e-5
    )


def test_market_factor_on_candle_history(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = collect_rows(research.common_market_factor(spark, data_dir))
    assert_is_leading_factor(result, run_sql(data_dir, shared_sql.CLEAN_CANDLES))


def test_market_factor_on_anticorrelated_symbols(spark):
    rng = random.Random(0)
    moves = [rng.choice([-1, 1]) for _ in range(40)]
    series = {
        "UP": moves,
        "DOWN": [-move for move in moves],
        "OWN": [rng.choice([-1, 0, 1]) for _ in moves],
        "RARE": moves[:9],
    }
    rows = [
        make_candle(minute, minute, 5.0 + move, symbol, open=5.0)
        for symbol, steps in series.items()
        for minute, move in enumerate(steps)
    ]
    assert_is_leading_factor(
        collect_rows(common_market_factor(frame(spark, rows))), rows
    )
    assert collect_rows(common_market_factor(frame(spark, rows[:5]))) == []


def build_labelled_rows(candles):
    """Return scored rows with a non-null RSI, each with the following row under ``next``."""
    return [
        row | {"next": next_row}
        for series in model.group_by_symbol(model.score_candles(candles)).values()
        for row, next_row in zip(series, series[1:])
        if row["RSI_10"] is not None
    ]


def test_return_regression_matches_least_squares(spark, either_plan):
    random_walk_candles = make_candles(make_random_walk(300, 3), "WAVY")
    falling_candles = make_candles(range(100, 50, -1), "FALLING")
    rows = build_labelled_rows(random_walk_candles)
    features = [
        [1, row["SMA_5"] / row["EMA_10"] - 1, row["RSI_10"] / 100 - 0.5] for row in rows
    ]
    returns = np.array([math.log(row["next"]["close"] / row["close"]) for row in rows])
    weights, [sse], *_ = np.linalg.lstsq(features, returns)
    fit = (*weights, 1 - sse / np.sum((returns - returns.mean()) ** 2))

    candles_df = frame(
        spark,
        random_walk_candles
        + falling_candles
        + make_candles(make_random_walk(40, 4), "TOO_SHORT"),
    )
    result_df = models.return_regression(
        models.build_labelled_examples(clean_series(candles_df))
    )
    expected = [("WAVY", len(rows), *fit), ("FALLING", 39, None, None, None, None)]
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row)) for row in expected],
        tolerance=1e-7,
    )


def log_loss(labels, probabilities):
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.array(probabilities)))
    )


def compute_holdout_losses(predictions, candles, cutoff):
    """Return the holdout log loss of ``predictions`` and of an RSI-only logistic regression."""

    def to_features_and_labels(rows):
        features = np.array([[1, row["RSI_10"] / 100] for row in rows])
        return features, np.array([row["next"]["close"] > row["close"] for row in rows])

    rows = build_labelled_rows(candles)
    features, labels = to_features_and_labels(
        [row for row in rows if row["next"]["local_time"] < cutoff]
    )
    weights = np.zeros(2)
    for _ in range(20):
        fitted = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * fitted * (1 - fitted)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - fitted))
    holdout_rows = sorted(
        (row for row in rows if row["local_time"] >= cutoff), key=model.key_of
    )
    features, labels = to_features_and_labels(holdout_rows)
    predictions = sorted(collect_rows(predictions), key=model.key_of)
    assert [(model.key_of(row), row["went_up"]) for row in predictions] == list(
        zip(map(model.key_of, holdout_rows), labels)
    )
    baseline = log_loss(labels, 1 / (1 + np.exp(-features @ weights)))
    return log_loss(labels, [row["p_up"] for row in predictions]), baseline


def test_direction_model_is_no_worse_than_rsi_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    candles = run_sql(data_dir, shared_sql.CLEAN_CANDLES)
    predictions_df = research.direction_classifier(spark, data_dir)
    loss, baseline = compute_holdout_losses(
        predictions_df, candles, research.TRAINING_CUT
    )
    assert loss <= baseline + 0.002


def test_direction_model_learns_momentum_and_predicts_chance_when_untrained(
    spark, tmp_path
):
    candles = make_candles(make_random_walk(3000, 5, momentum=0.7))
    labelled = models.build_labelled_examples(clean_series(frame(spark, candles)))
    predictions_df = models.classify_direction(
        labelled, minute_at(2000), str(tmp_path / "trained")
    )
    loss, baseline = compute_holdout_losses(predictions_df, candles, minute_at(2000))
    assert loss < baseline - 0.05
    untrained_df = models.classify_direction(
        labelled, minute_at(0), str(tmp_path / "untrained")
    )
    assert {row["p_up"] for row in collect_rows(untrained_df)} == {0.5}


def test_regime_clustering_converges_with_low_cost(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result_df = research.market_regimes(spark, data_dir)
    query = f"""
        SELECT stock_symbol, local_time::DATE AS day, avg((signal = 'BUY')::INT) AS buy_share,
            avg((signal = 'SELL')::INT) AS sell_share, avg(RSI_10) / 100 AS rsi_level
        FROM ({shared_sql.CLEAN_SIGNAL_ROWS}) WHERE RSI_10 IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 5"""
    assert_same_rows(result_df.drop("regime"), run_sql(data_dir, query))

    rows = collect_rows(result_df)
    points = np.array(
        [[row[feature] for feature in models.REGIME_AXES] for row in rows]
    )
    regimes = np.array([row["regime"] for row in rows])

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    costs = []
    for seed in range(10):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(100):
            labels = squared_distances(labels).argmin(axis=1)
        costs.append(squared_distances(labels).min(axis=1).sum())
    assert set(regimes) == {0, 1, 2, 3}
    assert np.mean(squared_distances(regimes).argmin(axis=1) == regimes) >= 0.98
    assert squared_distances(regimes)[
        np.arange(len(points)), regimes
    ].sum() <= 1.1 * min(costs)


def test_four_distinct_points_yield_four_regimes_despite_imbalance(spark, tmp_path):
    levels = [0.1] * 500 + [0.1001, 0.1002, 0.9]
    daily_features = [
        {"day": minute_at(0).date() + timedelta(i)}
        | dict.fromkeys(models.REGIME_AXES, level)
        for i, level in enumerate(levels)
    ]
    df = frame(
        spark,
        daily_features,
        "day date, buy_share double, sell_share double, rsi_level double",
    )
    result_df = models.market_regimes(df, str(tmp_path / "centres"))
    assert sorted(
        Counter(row["regime"] for row in collect_rows(result_df)).values()
    ) == [1, 1, 1, 500]
    assert len(KMeansModel.load(str(tmp_path / "centres")).clusterCenters()) == 4
