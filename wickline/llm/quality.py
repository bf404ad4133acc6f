"""Score document quality with hierarchical empirical Bayes.

A classifier converts text statistics into a log-likelihood ratio of high to low quality. This is
combined with a prior estimated from the other documents under the same path, shrunk towards the
host mean, which is in turn shrunk towards the corpus mean. The shrinkage strength is estimated from
the variance between hosts and between paths.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    struct,
)

from wickline.llm.addresses import url_host, url_path
from wickline.llm.tables import (
    bounded_sample,
    broadcast_if_small,
    doc_key,
    exclude_docs,
)
from wickline.workspace import materialize

# ASCII character groups whose relative frequencies in a text are used as features.
_CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_IN_GROUP = np.array(
    [[chr(byte) in group for byte in range(256)] for group in _CHARACTER_GROUPS]
)
_FEATURE_COUNT = len(_CHARACTER_GROUPS) + 6

_MAX_NEWTON_ITERATIONS = 100
# Bounds on the prior strength (a pseudo-count of documents) and on a site's prior probability.
_STRENGTH_RANGE = (2.0, 1e9)
_PRIOR_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the features from ``extract_text_features`` and their square roots.

    ``base_rate`` is the smoothed fraction of positive training examples.
    """

    weights: np.ndarray
    intercept: float
    base_rate: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return _add_sqrt_features(features) @ self.weights + self.intercept


def extract_text_features(text: bytes | None) -> list[float]:
    """Extract language-independent features from UTF-8 text. All are NaN if it has no words."""
    word_counts = Counter((text or b"").split())
    if not word_counts:
        return [math.nan] * _FEATURE_COUNT
    num_words = word_counts.total()
    lines = [line for line in text.split(b"\n") if line]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(_IN_GROUP @ histogram / len(text)),
        1 / math.sqrt(num_words),
        num_words / len(text),
        min(len(lines) / num_words, 1),
        1 - len(word_counts) / num_words,
        (max(word_counts.values()) - 1) / num_words,
        1 - len(set(lines)) / len(lines),
    ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Fit on at most ``sample_size`` documents that have a ``quality`` of 0 or 1 in ``labels``.

    Null ids, null labels and blank texts are skipped, and multiple labels for one id are averaged.
    With no examples or only one class, the model predicts the base rate regardless of the text.
    """
    labels = labels.select(
        "doc_id", col("quality").cast("double").alias("quality")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    matched_labels = materialize(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    features_udf = arrow_udf(_extract_feature_arrays, "array<double>")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(bounded_sample(matched_labels, sample_size)), "doc_id")
        .select(
            "doc_id",
            "quality",
            features_udf(col("text").cast("binary")).alias("features"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.array(examples["features"].to_pylist()).reshape(-1, _FEATURE_COUNT)
    has_words = ~np.isnan(features[:, 0])
    return _fit_logistic(
        features[has_words], examples["quality"].to_numpy()[has_words], l2_penalty
    )


def extract_site_levels(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory as the grouping levels for ``score_quality``."""
    return url_host(url), regexp_extract(url_path(url), "^/[^/]*/", 0)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute each document's ``quality`` probability and set ``kept`` if it reaches ``threshold``.

    The result also has ``doc_key``, ``doc_id``, the classifier-only score ``text_quality``, and the
    leave-one-out ``host_prior`` and ``path_prior``. A null or blank text has quality 0, is not kept
    and does not contribute to its site's priors. A null host or path forms its own group. Every row
    is counted and scored regardless of its id.
    """

    def predict_log_odds(texts: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(_feature_matrix(texts)), from_pandas=True)

    scored = materialize(
        docs.select(
            doc_key().alias("doc_key"),
            struct(host.alias("host")).alias("host"),
            struct(host.alias("host"), path.alias("path")).alias("path"),
            arrow_udf(predict_log_odds, "double")(col("text").cast("binary")).alias(
                "log_odds"
            ),
        )
    ).withColumn("own", _logistic(col("log_odds")))
    path_stats = materialize(
        scored.where("own IS NOT NULL")
        .groupBy("host", "path")
        .agg(
            *map(
                expr, ("count(*) AS n", "sum(own) AS good", "sum(own * own) AS squares")
            )
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    host_stats = materialize(path_stats.groupBy("host").agg(*sum_exprs))
    num_docs, score_sum, _ = (
        total or 0 for total in host_stats.agg(*sum_exprs).first()
    )
    host_totals = broadcast_if_small(
        host_stats.selectExpr("host", "n AS all_n", "good AS all_good")
    )
    corpus_totals = {"all_n": lit(max(num_docs, 1)), "all_good": lit(score_sum)}
    host_strength = _estimate_prior_strength(host_stats.withColumns(corpus_totals))
    path_strength = _estimate_prior_strength(path_stats.join(host_totals, "host"))

    corpus_rate = lit((score_sum + model.base_rate) / (num_docs + 1))
    prior = least(greatest("path_prior", lit(_PRIOR_RANGE[0])), lit(_PRIOR_RANGE[1]))
    log_likelihood_ratio = col("log_odds") - math.log(
        model.base_rate / (1 - model.base_rate)
    )
    return (
        scored.join(host_totals, "host", "left")
        .join(
            broadcast_if_small(path_stats.select("path", "n", "good")), "path", "left"
        )
        .withColumn(
            "host_prior",
            _shrink_to_prior("all_n", "all_good", corpus_rate, host_strength),
        )
        .withColumn(
            "path_prior",
            _shrink_to_prior("n", "good", col("host_prior"), path_strength),
        )
        .withColumn(
            "quality", _logistic(log_likelihood_ratio + log(prior / (1 - prior)))
        )
        .withColumn("kept", coalesce(col("quality") >= threshold, lit(False)))
        .selectExpr(
            *("doc_key", "doc_key.doc_id", "kept", "nvl(quality, 0D) AS quality"),
            *("nvl(own, 0D) AS text_quality", "host_prior", "path_prior"),
        )
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` keeps, preserving the schema.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return exclude_docs(
        docs, score_quality(docs, model, host, path, threshold).where("NOT kept")
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text.as_py()) for text in texts]).reshape(
        -1, _FEATURE_COUNT
    )


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))


def _add_sqrt_features(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.sqrt(features)])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> QualityModel:
    """Fit ridge logistic regression on standardised features by Newton's method with step halving."""
    base_rate = float((labels.sum() + 1) / (len(labels) + 2))
    inputs = _add_sqrt_features(features)
    if len(np.unique(labels)) < 2:
        intercept = math.log(base_rate / (1 - base_rate))
        return QualityModel(np.zeros(inputs.shape[1]), intercept, base_rate)
    mean = inputs.mean(axis=0)
    std = np.maximum(inputs.std(axis=0), 0.05)
    design = np.column_stack([(inputs - mean) / std, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (predicted - labels) + l2_penalty * weights
        hessian = (
            design.T * predicted * (1 - predicted)
        ) @ design + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-8:
            coefficients = weights[:-1] / std
            return QualityModel(
                coefficients, float(weights[-1] - mean @ coefficients), base_rate
            )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise RuntimeError(
        f"the quality model did not converge in {_MAX_NEWTON_ITERATIONS} steps"
    )


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the ratio of within-group to between-group variance using one-way ANOVA.

    This is the document count at which a group's mean and its parent's mean have equal weight.
    """
    ss_between, ss_within, dof_between, dof_within, effective_size = (
        group_stats.selectExpr(
            "sum(n * pow(good / n - all_good / all_n, 2))",
            "sum(squares - good * good / n)",
            "sum(1 - n / all_n)",
            "sum(n - 1)",
            "sum(n * (1 - n / all_n))",
        ).first()
    )
    min_strength, max_strength = _STRENGTH_RANGE
    if not dof_within or not effective_size:
        return max_strength
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, min_strength), max_strength)
        if var_between > 0
        else max_strength
    )


def _shrink_to_prior(
    count_col: str, sum_col: str, prior: Column, strength: float
) -> Column:
    leave_one_out_count = expr(f"nvl({count_col}, 0) - int(own IS NOT NULL)")
    return (expr(f"nvl({sum_col}, 0D) - nvl(own, 0D)") + strength * prior) / (
        leave_one_out_count + strength
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
