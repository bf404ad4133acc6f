import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    TextGenerator,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from wickline.llm import token_counts
from wickline.llm.queries import token_counts as token_counts_job
from wickline.llm.token_counts import MergeTable, with_token_counts


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def merges(file):
    return MergeTable.load(file)


@pytest.fixture(scope="module")
def count(file):
    tokenizer = Tokenizer.from_file(file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_token_counts_job_matches_reference_tokenizer(spark, data_dir, count):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len((doc["text"] or "").encode()),
            "n_tokens": (n_tokens := count(doc["text"])),
            "over_limit": n_tokens > 512,
        }
        for doc in read_table_rows(data_dir, "documents")
    ]
    result = token_counts_job(spark, data_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)


def test_counts_tokens_in_edge_case_rows_and_preserves_columns(
    spark, file, count, at_scale
):
    texts = [
        None,
        "",
        " ",
        "a" * 200_001,
        TextGenerator(0).text(600).replace(" ", ""),
        "x",
        "x",
    ] * 9
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, text) for text in texts])
    )
    result = with_token_counts(docs, file, column="size")
    assert result.columns == docs.columns
    counts = {text: count(text) for text in set(texts)}
    assert_same_rows(
        result.select("text", "size"), [{"text": t, "size": counts[t]} for t in texts]
    )


TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "\n",
    "\u00a0",
    "\x1c",
    "aaa",
    "=",
    "0",
    "😀",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6)).map("".join),
        max_size=6,
    )
)
def test_counts_match_reference_tokenizer_for_arbitrary_text(merges, count, texts):
    assert list(merges.count_texts(texts)) == list(map(count, texts))


def test_counts_newly_assigned_unicode_letters_across_many_batches(
    merges, count, monkeypatch
):
    monkeypatch.setattr(token_counts, "_GATHERED", 50)
    monkeypatch.setattr(token_counts, "_MERGED", 16)
    texts = [f"a{letter}'s 1{letter}." for letter in sorted(merges.unassigned)[::50]]
    assert list(merges.count_texts(texts)) == list(map(count, texts))


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
