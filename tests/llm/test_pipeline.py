"""Corpus pipeline tests. All documents, low-quality text and addresses here are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    TextGenerator,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from wickline.sources.datasets import table_path
from wickline.workspace import materialize, get_shared_folder


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    gen = TextGenerator(0)
    item = gen.text(20)
    clean = {doc_id: gen.text(gen.randint(80, 300)) for doc_id in range(60)}
    low_quality = {
        doc_id: "!! ".join(gen.words(100)).upper() for doc_id in range(60, 80)
    }
    edge_cases = {
        100: clean[0],
        101: gen.edited(clean[1], 1),
        102: f"{gen.text(20_000)} {item}",
        103: f"{clean[2][:150]} {clean[3][:150]} write to ann@example.org today",
        104: None,
        105: "",
        None: gen.text(100),
    }
    texts = clean | low_quality | edge_cases
    rows = [
        (doc_id, text, None, [None, "a", "b"][index % 3], len(text or ""))
        for index, (doc_id, text) in enumerate(texts.items())
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(30, 75)]
    table(spark, "labels", labels).write.parquet(table_path(tmp_path, "labels"))
    table(spark, "benchmark", [(1, item)]).write.parquet(
        table_path(tmp_path, "benchmark")
    )

    docs = with_conflicting_columns(table(spark, "documents", rows + rows[5:7]))
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns + ["copy"] * (name == "mixing")
        outputs[name] = docs.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in outputs[stage_name])

    assert count_ids("quality") == Counter([*clean, 5, 6, 100, 101, 102, 103, None])
    assert count_ids("near_duplicates") == Counter([*clean, 102, 103, None])
    assert (
        count_ids("decontamination")
        == count_ids("personal_data")
        == Counter([*clean, 103, None])
    )
    (masked_row,) = (
        row for row in outputs["personal_data"] if row.text != texts[row.doc_id]
    )
    assert (masked_row.doc_id, masked_row.n_chars) == (103, len(masked_row.text))
    assert "[EMAIL]" in masked_row.text and "ann@" not in masked_row.text
    input_word_count, mixed_word_count = (
        sum(len(row.text.split()) for row in outputs[name])
        for name in ("personal_data", "mixing")
    )
    assert abs(mixed_word_count - 1.5 * input_word_count) <= 3 * 300 / 2
    assert max(count_ids("mixing").values()) == 2


def test_run_leaves_only_final_output_in_shared_folder(spark, data_dir):
    shared_dir = get_shared_folder(spark)
    existing_entries = set(shared_dir.names())
    copy_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    )
    (new_entry,) = set(shared_dir.names()) - existing_entries
    assert (shared_dir / new_entry).names() == ["mixing"]
    assert set(copy_counts.values()) == {1, 2}
    assert set(copy_counts) < {
        doc["doc_id"] for doc in read_table_rows(data_dir, "documents")
    }
