import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat, lit

from tests.llm.support import TextGenerator, table, with_conflicting_columns
from tests.support import collect_rows
from wickline.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    extract_site_levels,
    extract_text_features,
)
from wickline.llm.queries import document_site, read_table


def test_held_out_predictions_match_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id < 600"), sample_size=220)
    scored = score_quality(docs, model, *document_site()).select("doc_id", "kept")
    held_out = scored.join(labels.where("doc_id >= 600"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98
    assert keep_rates[0] <= 0.15


def test_site_priors_resolve_ambiguous_texts_and_are_smoothed_for_sparse_sites(
    spark, at_scale
):
    # This model uses only the uppercase feature: "aa" is good, "AA" is bad, and "aA" is ambiguous.
    weights = np.zeros(2 * len(extract_text_features(b"a")))
    weights[0] = -16
    model = QualityModel(weights, intercept=8.0, base_rate=0.5)
    corpus = [
        ("aa", "good/news/"),
        ("AA", "bad/news/"),
        ("aa", "mixed/a/"),
        ("AA", "mixed/b/"),
    ]
    corpus = corpus * 30 + [
        ("AA", "sparse/"),
        (None, "good/news/"),
        (" ", "good/news/"),
    ]
    cases = [
        ("aA", site)
        for site in ("good/new/", "bad/new/", "mixed/a/", "mixed/b/", "sparse/")
    ]
    cases += [
        ("aa", "bad/news/"),
        ("AA", "good/news/"),
        ("a " * 500_000, None),
        ("", "good/"),
    ]
    rows = [(None, *doc) for doc in corpus] + [(n, *doc) for n, doc in enumerate(cases)]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    result = collect_rows(
        score_quality(docs, model, *extract_site_levels(concat(lit("http://"), "lang")))
    )

    by_id = {row["doc_id"]: row for row in result}
    assert len(result) == len(rows)
    assert [n for n in range(len(cases)) if by_id[n]["kept"]] == [0, 2, 5, 7]
    assert by_id[1]["host_prior"] < 0.1 < 0.3 < by_id[4]["host_prior"] < 0.5
    assert by_id[4]["quality"] == pytest.approx(by_id[4]["path_prior"])
    assert by_id[8]["quality"] == 0


def test_single_class_labels_produce_intercept_only_model(spark):
    docs = table(
        spark,
        "documents",
        [(1, TextGenerator(0).text(50)), (1, "again"), (2, None), (None, "x")],
    )
    labels = table(
        spark, "labels", [(1, 1), (1, 1), (1, None), (2, 0), (None, 0), (9, 0)]
    )
    model = fit_quality_model(with_conflicting_columns(docs), labels)
    assert not model.weights.any()
    assert model.intercept == pytest.approx(math.log(2))
