"""Language identification for web pages, using Bayesian fusion of text, markup, URL and host.

For each language ``l`` the posterior is proportional to::

    p(text | l) * p(declared | l) * p(suffix | l) * p(l | host)

The first factor comes from a byte trigram model. The others are estimated from the crawl itself,
by summing the text-based predictions of all other pages with the same declared language, suffix,
domain or host. A declared language is therefore weighted by its observed reliability. Each host's
prior is smoothed towards its domain's prior, which is smoothed towards the crawl-wide prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    col,
    element_at,
    expr,
    lit,
    nullif,
    regexp_replace,
    when,
)

from wickline.llm.addresses import ascii_lower, first_match, host_suffix, url_host
from wickline.llm.tables import bounded_sample, lookup_table
from wickline.workspace import materialize

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HASH_BITS = 16
_NUM_BUCKETS = 1 << _HASH_BITS
# Fraction of each language's probability mass that is spread uniformly over all trigrams.
_SMOOTHING = 0.01
# Trigrams looked up at a time. This bounds memory, as each yields one value per language.
_TRIGRAMS_PER_BATCH = 1 << 15
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_BOILERPLATE_PATTERN = r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed byte trigram (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def evidence(self, text: str | None) -> np.ndarray:
        """Return the log-likelihood of each language, shifted so that the maximum is zero.

        Trigrams are highly correlated, so the sum over ``n`` trigrams is divided by ``sqrt(n)``.
        """
        trigrams = _hash_trigrams(text)
        log_likelihoods = np.zeros(len(self.languages))
        for start in range(0, len(trigrams), _TRIGRAMS_PER_BATCH):
            batch = trigrams[start : start + _TRIGRAMS_PER_BATCH]
            log_likelihoods += self.log_probabilities.take(batch, axis=0).sum(
                axis=0, dtype=float
            )
        return (log_likelihoods - log_likelihoods.max()) / np.sqrt(
            max(len(trigrams), 1)
        )


def fit_language_model(docs: DataFrame, sample_size: int = 20_000) -> LanguageModel:
    """Fit a trigram model on up to ``sample_size`` documents that have ``text`` and ``lang``.

    If there are none, the model contains only the undetermined language.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    sample = bounded_sample(labelled, sample_size)
    counts = materialize(
        sample.mapInArrow(_count_trigrams, "lang string, trigram bigint, count bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
    )
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages are more than {MAX_LANGUAGES}")
    if not languages:
        return LanguageModel((UNDETERMINED,), np.zeros((_NUM_BUCKETS, 1), np.float32))
    language_index = array_position(lit(languages), col("lang")) - 1
    rows, columns, values = (
        counts.select("trigram", language_index, "count").toArrow().columns
    )
    count_matrix = np.zeros((_NUM_BUCKETS, len(languages)))
    count_matrix[rows.to_numpy(), columns.to_numpy()] = values.to_numpy()
    smoothed = (1 - _SMOOTHING) * count_matrix / count_matrix.sum(
        axis=0
    ) + _SMOOTHING / _NUM_BUCKETS
    return LanguageModel(tuple(languages), np.log(smoothed).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, prior_strength: float = 10.0
) -> DataFrame:
    """Return each page's most probable ``language``, with its probability as ``confidence``.

    The result also includes ``page_id``, ``host``, the ``declared`` language, and
    ``text_language``, the prediction from text alone. Each group's prior is smoothed towards its
    parent level's prior with a pseudocount of ``prior_strength`` pages.

    Missing evidence is neutral: a page without text is classified from the remaining signals and
    does not contribute to the priors, and a page with neither ``html`` nor ``url`` gets the crawl's
    most common language. Ties are broken by code point order. Rows are not deduplicated by id.
    """
    if prior_strength <= 0:
        raise ValueError(f"strength must be positive: {prior_strength}")

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.evidence(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    page_text = regexp_replace("html", _BOILERPLATE_PATTERN, " ")
    scored = materialize(
        pages.select(
            "page_id",
            url_host(col("url")).alias("host"),
            ascii_lower(first_match(col("html"), _HTML_LANG_PATTERN)).alias("declared"),
            arrow_udf(score_texts, "array<double>")(page_text).alias("evidence"),
        )
    )
    scored = _with_softmax(scored, "evidence", "vote").withColumns(
        {
            "vote": expr(
                "IF(array_min(evidence) < 0, vote, array_repeat(0D, size(vote)))"
            ),
            "domain": host_suffix(col("host"), 2),
            "suffix": host_suffix(col("host"), 1),
        }
    )
    indices = range(len(model.languages))
    vote_sums = array(*(F.sum(col("vote")[index]) for index in indices))
    grouped_votes = materialize(
        scored.groupBy("declared", "suffix", "domain", "host").agg(
            vote_sums.alias("vote")
        )
    )
    totals = np.array(
        [(total or 0) + 1.0 for total in grouped_votes.agg(vote_sums).first()[0]]
    )
    fused = scored.withColumn("by_crawl", lit((totals / totals.sum()).tolist()))
    parent_levels = {
        "declared": "crawl",
        "suffix": "crawl",
        "domain": "crawl",
        "host": "domain",
    }
    for level, parent in parent_levels.items():
        level_votes = (
            grouped_votes.where(col(level) != "")
            .groupBy(level)
            .agg(vote_sums.alias("votes"))
        )
        fused = fused.join(lookup_table(level_votes), level, "left")
        fused = _with_prior(fused, f"by_{parent}", f"by_{level}", prior_strength)

    score_expr = """transform(evidence, (text, l) -> text + ln(by_host[l])
        + ln(by_declared[l] / by_crawl[l]) + ln(by_suffix[l] / by_crawl[l]))"""
    fused = _with_softmax(
        fused.withColumn("score", expr(score_expr)), "score", "posterior"
    )
    return fused.select(
        "page_id",
        "host",
        _argmax_language(model, "posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        nullif("declared", lit("")).alias("declared"),
        when(array_min("evidence") < 0, _argmax_language(model, "evidence")).alias(
            "text_language"
        ),
    )


def _hash_trigrams(text: str | None) -> np.ndarray:
    """Hash the byte trigrams of the lowercased text, with a single space around each word."""
    normalized = b" ".join([b"", *(text or "").lower().encode().split(), b""])
    data = np.frombuffer(normalized, np.uint8).astype(np.uint32)
    packed = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return packed * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if language not in counts:
                counts[language] = np.zeros(_NUM_BUCKETS, np.int64)
            np.add.at(counts[language], _hash_trigrams(text.as_py()), 1)
    for language, trigram_counts in counts.items():
        trigrams = np.flatnonzero(trigram_counts)
        yield pa.record_batch(
            [pa.repeat(language, len(trigrams)), trigrams, trigram_counts[trigrams]],
            names=["lang", "trigram", "count"],
        )


def _with_normalized_weights(
    df: DataFrame, weights_expr: str, output_col: str
) -> DataFrame:
    """Add the SQL array expression ``weights_expr`` as ``output_col``, normalized to sum to 1."""
    total_expr = f"array_repeat(aggregate({output_col}, 0D, (sum, weight) -> sum + weight), size({output_col}))"
    normalized_expr = (
        f"zip_with({output_col}, {total_expr}, (weight, total) -> weight / total)"
    )
    return df.withColumn(output_col, expr(weights_expr)).withColumn(
        output_col, expr(normalized_expr)
    )


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    max_expr = f"array_repeat(array_max({logits_col}), size({logits_col}))"
    return _with_normalized_weights(
        df,
        f"zip_with({logits_col}, {max_expr}, (log, top) -> exp(log - top))",
        output_col,
    )


def _with_prior(
    df: DataFrame, parent_col: str, output_col: str, prior_strength: float
) -> DataFrame:
    """Replace the group's ``votes`` with a smoothed prior that excludes the page's own vote."""
    other_votes_expr = "greatest(votes[l] - vote[l], 0D)"
    weights_expr = f"transform({parent_col}, (share, l) -> share * {float(prior_strength)}D + {other_votes_expr})"
    return _with_normalized_weights(df, weights_expr, output_col).drop("votes")


def _argmax_language(model: LanguageModel, scores_col: str) -> Column:
    position = array_position(scores_col, array_max(scores_col)).cast("int")
    return element_at(lit(list(model.languages)), position)
