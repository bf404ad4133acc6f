import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import read_table_rows, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, session_settings
from wickline.llm.mixing import (
    _round_pair,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from wickline.llm.queries import source_mix


def compute_expected_targets(sizes):
    """Allocate a 150% budget by cyclic weights 3, 1, 2, redistributing any excess over a 2x cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del active_weights[source]


def assert_meets_targets(plan, docs):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    by_id = {row["doc_id"]: row for row in plan}
    assert len(plan) == len(docs)
    for doc_id, text, _, source in docs:
        assert by_id[doc_id]["size"] == len((text or "").encode().split())
        sizes[source] += by_id[doc_id]["size"]
        rows_by_source[source].append(by_id[doc_id])
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] == row["size"] * row["copies"] <= 2 * row["size"]
            assert not row["size"] or abs(row["copies"] - target / sizes[source]) < 1
        deviation = abs(sum(row["taken"] for row in rows) - target)
        assert deviation <= max(row["size"] for row in rows) / 2 + 1e-6


def make_edge_case_docs():
    rng = random.Random(0)
    sources = {"hot": 40, "B": 8, "a": 1, "": 3, "\uff5e": 9, "😀": 6, None: 5}
    docs = [
        (doc_id, "w\t" * rng.choice([0, 1, 5, 20, 21]), "en", source)
        for doc_id, source in enumerate(
            rng.choices(list(sources), list(sources.values()), k=500)
        )
    ]
    return docs + [
        (-1, None, None, "void"),
        (None, "a b", None, "B"),
        (-2, "w " * 999, "", "one"),
    ]


def test_source_mix_meets_targets(spark, data_dir):
    docs = [tuple(doc.values())[:4] for doc in read_table_rows(data_dir, "documents")]
    assert_meets_targets(collect_rows(source_mix(spark, data_dir)), docs)


def test_deep_rounding_tree_meets_targets_and_is_independent_of_partitioning(
    spark, at_scale
):
    rows = make_edge_case_docs()
    docs = with_conflicting_columns(table(spark, "documents", rows + rows[:50]))
    settings = {
        "weights": assign_cyclic_weights(docs, (3, 1, 2)),
        "budget": 1.5,
        "fan_in": 8,
    }
    plan = collect_rows(plan_mix(docs, **settings))
    assert_meets_targets(plan, rows)

    mixed = mix_sources(docs.repartition(7), **settings)
    assert mixed.columns == [*docs.columns, "copy"]
    expected = [
        {"doc_id": r["doc_id"], "copy": n + 1} for r in plan for n in range(r["copies"])
    ]
    assert_same_rows(mixed.select("doc_id", "copy"), expected)


def test_high_cardinality_sources_are_ranked_and_allocated_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * int(rng.paretovariate(1.5)), "en", f"s{n % 701}") for n in range(900)
    ]
    docs = table(spark, "documents", rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = assign_cyclic_weights(docs, (3, 1, 2))
        assert len(weights.inputFiles()) > 1
        assert_meets_targets(collect_rows(plan_mix(docs, weights, budget=1.5)), rows)


def test_unweighted_sources_get_zero_target_and_max_repeats_is_enforced(spark):
    docs = table(
        spark, "documents", [(1, "a b", "", "x"), (2, "c", "", "y"), (3, "d", "", "z")]
    )
    weights = spark.createDataFrame(
        [("x", 1), ("y", 0), ("other", 5)], "source string, weight int"
    )
    plan = plan_mix(docs, weights, budget=10, max_repeats=3).select(
        "doc_id", "target", "taken"
    )
    assert sorted(plan.collect()) == [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)]


@pytest.mark.parametrize(
    "pair", [(0.3, 10, 0.4, 10), (1.9, 3, 1.2, 50), (0.5, 70, 0.99, 1)]
)
def test_pairwise_rounding_preserves_total_words_and_expected_values(pair):
    first, first_size, second, second_size = pair
    outcomes = [_round_pair(*pair, draw=(step + 0.5) / 2000) for step in range(2000)]
    for a, b in outcomes:
        assert a.is_integer() or b.is_integer()
        assert (a - first) * first_size == pytest.approx((second - b) * second_size)
    means = [sum(samples) / 2000 for samples in zip(*outcomes)]
    assert means == pytest.approx([first, second], abs=1e-3)
