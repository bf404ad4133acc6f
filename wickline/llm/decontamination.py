"""Detect short benchmark items in long documents using MinHash containment search.

The Jaccard similarity of an item and a long document is near zero even when the document contains
the entire item, so fixed-length signatures would miss it. Items are therefore partitioned by size,
and each partition uses a bottom-k MinHash signature longer than the number of unmatched shingles
allowed for its largest item. A document's signature includes all its hashes up to the maximum
signature hash of the partitions it is long enough to match. This prevents false negatives
regardless of document length. Candidates are then verified against all shingles. Everything runs
as built-in Spark expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wickline.llm.tables import (
    WORD_PATTERN,
    broadcast_if_small,
    doc_key,
    lookup_table,
    exclude_docs,
)
from wickline.workspace import materialize

# Minimum number of signature hashes a candidate must match, if the item has that many.
_MIN_HITS = 2


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return document-item pairs where the document has at least ``threshold`` of the item's shingles.

    ``benchmark_df`` has ``item_id`` and ``text``. The result has ``doc_key``, ``doc_id``,
    ``item_id`` and ``containment``. A shingle is ``width`` consecutive lowercased alphanumeric
    tokens, so matching ignores punctuation and whitespace. A shorter text forms a single shingle,
    so such an item only matches a document with exactly the same tokens. Texts that are null or
    have no tokens match nothing. Null IDs are preserved, and duplicate rows in either input
    produce a single output row.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"need a width from 1 and a threshold in (0, 1]: {width}, {threshold}"
        )
    texts_df = docs_df.select(doc_key().alias("doc_key"), "text")
    item_shingles_df = materialize(
        _build_item_shingles(benchmark_df, width, Decimal(str(threshold)))
    )
    signatures_df = item_shingles_df.where("in_signature")

    candidates_df = materialize(
        _explode_shingles(texts_df, "doc_key", width)
        .where(col("hash") <= _max_signature_hash(signatures_df))
        .join(
            broadcast_if_small(signatures_df.select("hash", "item", "hits_needed")),
            "hash",
        )
        .groupBy("doc_key", "item", "hits_needed")
        .agg(count_distinct("hash").alias("hits"))
        .where("hits >= hits_needed")
        .select("doc_key", "item")
    )
    candidate_texts_df = texts_df.join(
        broadcast_if_small(candidates_df.select("doc_key")), "doc_key", "left_semi"
    )
    return (
        _explode_shingles(candidate_texts_df, "doc_key", width)
        .join(
            broadcast_if_small(
                item_shingles_df.select("hash", "item", "size", "required")
            ),
            "hash",
        )
        .join(broadcast_if_small(candidates_df), ["doc_key", "item"], "left_semi")
        .groupBy("doc_key", "item", "size", "required")
        .agg(count_distinct("hash").alias("held"))
        .where("held >= required")
        .selectExpr(
            "doc_key", "doc_key.doc_id", "item.item_id", "held / size AS containment"
        )
    )


def contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Summarize the results of ``find_benchmark_matches`` for every row of ``docs_df``.

    The columns are ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and
    ``containment`` of the item with the highest containment. Ties go to the smallest item ID.
    """
    match_summary_df = (
        find_benchmark_matches(docs_df, benchmark_df, width, threshold)
        .groupBy("doc_key")
        .agg(
            count("*").alias("n_items"),
            expr("min_by(item_id, struct(-containment, item_id)) AS item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs_df.select(doc_key().alias("doc_key"))
        .join(lookup_table(match_summary_df), "doc_key", "left")
        .selectExpr(
            "doc_key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "item_id",
            "containment",
        )
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_matches``, preserving the input schema."""
    return exclude_docs(
        docs_df, find_benchmark_matches(docs_df, benchmark_df, width, threshold)
    )


def _explode_shingles(texts_df: DataFrame, key_col: str, width: int) -> DataFrame:
    """Return one row per shingle, with its ``hash`` and the text's shingle count (``positions``)."""
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    num_shingles = when(size("words") > 0, greatest(size("words") - width + 1, lit(1)))
    shingle = [get("words", col("start") + offset) for offset in range(width)]
    return (
        texts_df.select(key_col, words.alias("words"))
        .withColumn("positions", num_shingles)
        .withColumn("start", explode(sequence(lit(0), col("positions") - 1)))
        .select(key_col, "positions", xxhash64(*shingle).alias("hash"))
    )


def _build_item_shingles(
    benchmark_df: DataFrame, width: int, threshold: Decimal
) -> DataFrame:
    """Return each item's distinct shingles, with its size partition and a signature flag."""
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    hashes_df = _explode_shingles(
        benchmark_df.select(item_key.alias("item"), "text"), "item", width
    )
    item_window = Window.partitionBy("item")
    max_item_size = F.pow(2, "partition").cast("bigint")
    signature_length = least(
        max_item_size - ceil(max_item_size * threshold) + _MIN_HITS, col("size")
    )
    return (
        hashes_df.select("item", "hash")
        .distinct()
        .withColumn("size", count("*").over(item_window))
        .withColumn("required", ceil(col("size") * threshold).cast("bigint"))
        .withColumn("partition", length(F.bin(col("size") - 1)))
        .withColumn(
            "in_signature",
            row_number().over(item_window.orderBy("hash")) <= signature_length,
        )
        .withColumn(
            "hits_needed",
            (signature_length - col("size") + col("required")).cast("bigint"),
        )
    )


def _max_signature_hash(signatures_df: DataFrame) -> Column:
    """Build a document's signature hash cutoff from its ``positions``, one term per size partition."""
    partition_stats = (
        signatures_df.groupBy("partition")
        .agg(F.min("required"), F.max("hash"))
        .collect()
    )
    cutoffs = [
        when(col("positions") >= min_required, lit(max_hash).cast("bigint"))
        for _, min_required, max_hash in sorted(
            partition_stats, key=lambda row: -row[2]
        )
    ]
    return coalesce(*cutoffs, lit(None).cast("bigint"))
