"""Shuffle volume tests for near-duplicate detection. All texts are synthetic."""

from tests.llm.support import TextGenerator, table
from tests.support import session_settings, measure_shuffle_bytes
from wickline.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from wickline.llm.tables import BROADCAST_BYTES_KEY
from wickline.workspace import materialize


def materialize_docs(spark, texts):
    return materialize(table(spark, "documents", list(enumerate(texts))))


def get_deduplicated_ids(docs):
    return sorted(row.doc_id for row in drop_near_duplicates(docs).collect())


def test_texts_sharing_only_common_word_sequences_are_not_shuffled(spark):
    gen = TextGenerator(0)
    common_words = [gen.randbytes(20).hex() for _ in range(7)]

    def make_passage():
        return gen.choices(common_words, k=20) + [
            gen.randbytes(20).hex() for _ in range(20)
        ]

    texts = [
        " ".join(word for _ in range(5) for word in make_passage()) for _ in range(400)
    ]
    docs = materialize_docs(spark, texts)
    with measure_shuffle_bytes(spark) as get_shuffle_bytes:
        assert get_deduplicated_ids(docs) == list(range(400))
    assert get_shuffle_bytes() < sum(map(len, texts)) / 2


def test_shuffle_volume_stays_low_without_broadcast_joins(spark):
    gen = TextGenerator(1)
    texts = [" ".join(gen.randbytes(20).hex() for _ in range(200)) for _ in range(400)]
    docs = materialize_docs(spark, texts + [gen.edited(text, 1) for text in texts[:10]])
    settings = {BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings), measure_shuffle_bytes(
        spark
    ) as get_shuffle_bytes:
        assert get_deduplicated_ids(docs) == list(range(400))
    assert get_shuffle_bytes() < sum(map(len, texts)) / 2


def test_counting_links_in_large_cluster_does_not_replicate_texts_to_every_tile(spark):
    gen = TextGenerator(2)
    base_text = " ".join(gen.randbytes(100).hex() for _ in range(100))
    texts = [f"{base_text} {index}" for index in range(100)]
    docs = materialize_docs(spark, texts)
    with measure_shuffle_bytes(spark) as get_shuffle_bytes:
        result = cluster_by_jaccard(docs, slice_shingles=600).select(
            "component_id", "n_links"
        )
        assert result.collect() == [(0, 99)] * 100
    assert get_shuffle_bytes() < 2 * sum(map(len, texts))
