import itertools
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    TextGenerator,
    compute_expected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from wickline.llm.inverted_lists import InvertedIndex
from wickline.llm.jaccard_join import cluster_by_jaccard
from wickline.llm.linkage import (
    TILE_KEY,
    connected_components,
    build_connectivity_forests,
    assign_tiles,
)


def brute_force_clusters(rows, width=5, percent=75):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]
    components = compute_expected_components(shingle_sets, edges)
    return [
        {"doc_id": id_, "n_shingles": len(shingle_sets[id_]), **components[id_]}
        for id_, _ in rows
    ]


def make_edge_case_texts(seed):
    gen = TextGenerator(seed)
    base_text = gen.text(120)
    footer = gen.text(40)
    long_text = gen.text(30_000)
    texts = [gen.edited(base_text, gen.randint(0, 4)) for _ in range(150)]
    texts += [f"{gen.text(gen.choice([1, 3, 6, 12, 80]))} {footer}" for _ in range(80)]
    revision = gen.text(60)
    texts += [revision := gen.edited(revision, 1) for _ in range(60)]
    texts += [" ".join(gen.choices("ab", k=gen.randint(1, 40))) for _ in range(80)]
    texts += [long_text, gen.edited(long_text, 300), gen.edited(long_text, 3000)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "É x",
        "é x",
        "A\x0bB",
        "a b",
        "a\u00a0b",
        "a\x1fb",
    ]
    gen.shuffle(texts)
    return list(enumerate(texts, start=-20))


def test_clusters_and_link_counts_match_brute_force(spark):
    rows = make_edge_case_texts(seed=1)
    rows += rows[:30]
    result = cluster_by_jaccard(
        with_conflicting_columns(table(spark, "documents", rows))
    )
    assert_same_rows(result.drop("doc_key"), brute_force_clusters(rows))


def test_tiling_with_custom_settings_does_not_drop_or_duplicate_links(spark, at_scale):
    rows = make_edge_case_texts(seed=2)
    docs = table(spark, "documents", rows).repartition(5)
    result = cluster_by_jaccard(docs, width=3, threshold=0.6, slice_shingles=12_000)
    assert_same_rows(
        result.drop("doc_key"), brute_force_clusters(rows, width=3, percent=60)
    )


def test_clusters_are_unchanged_when_link_counting_is_disabled(spark, at_scale):
    rows = make_edge_case_texts(seed=3)
    docs = table(spark, "documents", rows)
    result = cluster_by_jaccard(docs, slice_shingles=4_000, count_links=False).drop(
        "doc_key"
    )
    expected = [
        {name: row[name] for name in result.columns}
        for row in brute_force_clusters(rows)
    ]
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert_same_rows(result, expected)


def test_large_cluster_is_connected_with_bounded_replication(spark):
    # IDs below 5000 form a clique. Of the remaining IDs, only 5000 has an edge (to 4321).
    members = spark.range(5003).withColumn("bucket", lit(0))
    replica_counts = []

    def find_edges(members, visitor):
        assignments = assign_tiles(members, lit(1), 20, visitor).select("id", *TILE_KEY)
        replica_counts.append(assignments.count())
        pairs = assignments.join(
            assignments.withColumnRenamed("id", "root"), list(TILE_KEY)
        )
        edges = pairs.where("root < id AND (id < 5000 OR id = 5000 AND root = 4321)")
        return edges.select("id", "root")

    components = connected_components(
        build_connectivity_forests(members, lit(1), 20, find_edges)
    )
    assert sorted(components.collect()) == [(id_, 0) for id_ in range(1, 5001)]
    assert sum(replica_counts) < 6 * 5003


def test_threshold_is_inclusive_and_null_ids_are_not_linked(spark):
    three_shingles, four_shingles, five_shingles = (
        "a b c d e f g" + suffix for suffix in ("", " h", " x y")
    )
    rows = [
        (2**63 - 1, three_shingles),
        (-(2**63), four_shingles),
        (3, five_shingles),
        (None, three_shingles),
        (None, three_shingles),
    ]
    result = collect_rows(cluster_by_jaccard(table(spark, "documents", rows)))
    assert len(result) == 5
    assert {(row["doc_id"], row["component_id"], row["n_links"]) for row in result} == {
        (2**63 - 1, -(2**63), 1),
        (-(2**63), -(2**63), 1),
        (3, 3, 0),
        (None, None, 0),
    }


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.integers(1, 700), st.sampled_from([15, 60, 2000]))
def test_index_search_returns_exactly_the_sets_meeting_min_overlap(
    seed, n_sets, vocab_size
):
    rng = random.Random(seed)
    token_sets = [
        set(rng.sample(range(vocab_size), rng.randint(1, 12))) for _ in range(n_sets)
    ]
    query = rng.choice(token_sets) | set(rng.sample(range(vocab_size + 5), 3))
    min_overlap = rng.randint(1, len(query))
    inverted_index = InvertedIndex([np.array(sorted(tokens)) for tokens in token_sets])
    matches = dict(zip(*inverted_index.search(np.array(sorted(query)), min_overlap)))
    overlaps = dict(enumerate(len(query & tokens) for tokens in token_sets))
    assert matches == {
        i: overlap for i, overlap in overlaps.items() if overlap >= min_overlap
    }


def test_connected_components_on_long_shuffled_chain_and_random_graph(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(300, 600), 2) for _ in range(200)),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "id bigint, root bigint")
    )
    roots = {
        id_: row["component_id"]
        for id_, row in compute_expected_components(range(600), edges).items()
    }
    assert sorted(result.collect()) == [
        (id_, root) for id_, root in roots.items() if id_ != root
    ]
