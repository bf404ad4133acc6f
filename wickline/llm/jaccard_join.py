"""Exact Jaccard self-join of documents on word shingles, using T-occurrence search.

Spark routes documents so that similar ones always share a bucket, and each tile of a bucket is
searched with DivideSkip. Routing uses prefix filtering: under any global ordering of shingles, two
similar sets must share shingles within roughly the first quarter of each. Frequent shingles sort
last, so boilerplate does not generate candidates. Shingles of rare words sort first, because those
of common words recur by chance in a large corpus. The ordering only affects performance. Links are
always verified on the full sets, with shingles represented as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from wickline.llm.inverted_lists import InvertedIndex, find_sorted_positions
from wickline.llm.linkage import (
    FOREST_SCHEMA,
    build_connectivity_forests,
    group_exact_duplicates,
    build_comparison_mask,
    select_representatives,
    search_tiles,
    build_spanning_forest,
    with_components,
)
from wickline.llm.tables import (
    broadcast_if_small,
    doc_key,
    to_keyed_docs,
    lookup_table,
    split_by_bloom_filter,
    exclude_docs,
)
from wickline.workspace import materialize

# A shingle is a frequent-shingle candidate if at least this many documents in a batch contain it.
_MIN_BATCH_FREQUENCY = 3
# Maximum number of frequent shingles sent to every task.
_MAX_FREQUENT_SHINGLES = 1 << 19
# Number of hash slots for counting words, and how many of the top slots each batch reports.
_WORD_SLOTS = 1 << 18
_SLOTS_PER_BATCH = 1 << 13
# Fixed weight added to each document's shingle count, which bounds the number of rows per tile.
_DOCUMENT_WEIGHT = 200
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SHINGLE_STATS_SCHEMA = (
    "n_shingles bigint, least_shared bigint, fingerprint binary, "
    "repeated array<bigint>, holders array<bigint>, slots array<bigint>, uses array<bigint>"
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Converts texts to shingle sets and computes overlap bounds for a Jaccard threshold."""

    width: int
    threshold: Fraction

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text."""
        return self.shingles_of(_hash_words(text))

    def shingles_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct shingle hashes for a sequence of word hashes."""
        hashes = np.sort(self._fold(word_hashes, _HASH_MULTIPLIER).view(np.int64))
        return hashes[_run_starts(hashes)]

    def rated_shingles(
        self, word_hashes: np.ndarray, word_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same hashes as ``shingles_of``, and the sum of ``word_scores`` for each."""
        hashes = self._fold(word_hashes, _HASH_MULTIPLIER).view(np.int64)
        order = np.argsort(hashes)
        order = order[_run_starts(hashes[order])]
        return hashes[order], self._fold(word_scores, 1)[order]

    def _fold(self, values: np.ndarray, factor: int | np.uint64) -> np.ndarray:
        """Combine per-word values into one value per shingle, as a polynomial in ``factor``."""
        num_shingles = max(len(values) - self.width, 0) + 1
        combined = values[:num_shingles]
        for offset in range(1, min(self.width, len(values))):
            combined = combined * factor + values[offset : offset + num_shingles]
        return combined

    def required(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` shingles and any matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def links(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        union_sizes = size_sums - overlaps
        return (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def routing_count(self, size: int) -> int:
        """Return the routing prefix length, extended by a surplus to filter out chance matches."""
        return min(size, size - self.required(size) + self._surplus(size))

    def least_shared(self, size: int) -> int:
        """Return the minimum number of routing shingles a set shares with any matching set."""
        return self._surplus(self.required(size))

    @staticmethod
    def _surplus(size: int) -> int:
        return 1 + size // 50


class _FrequentShingles(NamedTuple):
    """Sorted frequent shingles, each with its observed document frequency and first document id."""

    shingles: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    slice_shingles: int = 200_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z are lowercased. A shingle is ``width`` consecutive
    words; a shorter text forms a single shingle. For each input row, return ``doc_key``,
    ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and
    ``n_links`` (the number of other directly linked ids).

    Null or blank texts have no shingles and no links. Rows with a null id have no links and a null
    component. Duplicate rows count as one document and get the same result; different texts that
    share an id have their links merged. Each task holds about twice ``slice_shingles`` shingles,
    but a longer text is always loaded in full.

    Exact duplicates take linear time. Counting links within a group of near-duplicates is quadratic
    in the group size, distributed across tasks. If ``count_links`` is false, ``n_links`` is omitted
    and the same clusters are found without comparing every pair in such a group.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"need a width from 1 and a threshold in (0, 1]: {width}, {threshold}"
        )
    similarity = JaccardSimilarity(width, Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(
        doc_key().alias("doc_key"),
        col("doc_id").cast("bigint").alias("id"),
        col("text").cast("binary").alias("text"),
    )
    schema = (
        f"{texts.drop('text').schema.toNullable().toDDL()}, {_SHINGLE_STATS_SCHEMA}"
    )
    stats = materialize(
        texts.mapInArrow(partial(_compute_shingle_stats, similarity), schema)
    )
    items = group_exact_duplicates(stats.drop("repeated", "holders", "slots", "uses"))

    texts = texts.where("id IS NOT NULL").drop("doc_key")
    routing_shingles = texts.mapInArrow(
        partial(
            _emit_routing_shingles,
            similarity,
            _find_frequent_shingles(stats),
            _compute_word_log_frequencies(stats),
        ),
        "id bigint, shingle bigint, leader bigint",
    )
    leader_assignments = materialize(
        _assign_leaders(routing_shingles, select_representatives(items))
    )
    bucketed_docs = materialize(_assign_buckets(leader_assignments, slice_shingles))
    members = bucketed_docs.withColumn("bucket", explode("buckets"))
    weight = col("weight")

    def with_texts(assignments: DataFrame) -> DataFrame:
        candidate_texts, _ = split_by_bloom_filter(texts, assignments, "id")
        return candidate_texts.repartition("id").distinct().join(assignments, "id")

    def search(members: DataFrame, is_visitor: Column | bool = False) -> DataFrame:
        search_tile = partial(_search_tile, similarity)
        return search_tiles(
            members, weight, slice_shingles, is_visitor, with_texts, search_tile
        )

    columns = ("doc_key", "doc_key.doc_id", "n_shingles", "component_id")
    if count_links:
        return with_components(items, search(members)).select(*columns, "n_links")
    forests = build_connectivity_forests(members, weight, slice_shingles, search)
    return with_components(items, forests).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the lowest-id document in each ``cluster_by_jaccard`` cluster, with columns unchanged.

    Documents with no words or a null id are never linked and are kept. Rows with the same id and
    text are deduplicated to one row.
    """
    duplicate_status = materialize(
        cluster_by_jaccard(docs, width, threshold, count_links=False)
        .groupBy("doc_key")
        .agg(
            expr("every(doc_id <=> component_id) AS stays"), F.count("*").alias("rows")
        )
        .where("NOT stays OR rows > 1")
    )
    unique_docs = exclude_docs(docs, duplicate_status)
    duplicate_keys = duplicate_status.where("stays").select("doc_key")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates, _ = split_by_bloom_filter(
        to_keyed_docs(docs), duplicate_keys, "doc_key"
    )
    duplicates = duplicates.join(
        broadcast_if_small(duplicate_keys), "doc_key", "left_semi"
    )
    return unique_docs.union(duplicates.dropDuplicates(["doc_key"]).select("doc.*"))


def _hash_words(text: bytes | None) -> np.ndarray:
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _to_hash_slots(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & (_WORD_SLOTS - 1)


def _run_starts(values: np.ndarray) -> np.ndarray:
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def _compute_shingle_stats(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute shingle statistics for each document.

    A shingle that is frequent in a batch is reported on the first row that contains it. The first
    row of each batch also holds the counts (``uses``) of the batch's most common words.
    """
    for batch in filter(len, batches):
        shingle_sets, word_counts = [], np.zeros(_WORD_SLOTS, np.int64)
        for text in batch["text"]:
            word_hashes = _hash_words(text.as_py())
            np.add.at(word_counts, _to_hash_slots(word_hashes), 1)
            shingle_sets.append(similarity.shingles_of(word_hashes))
        top_slots = np.flatnonzero(word_counts)
        top_slots = top_slots[
            np.argsort(-word_counts[top_slots], kind="stable")[:_SLOTS_PER_BATCH]
        ]
        null_padding = [None] * (len(batch) - 1)
        all_shingles = np.concatenate(shingle_sets)
        all_shingles.sort()
        lag = _MIN_BATCH_FREQUENCY - 1
        frequent, excess_counts = np.unique(
            all_shingles[lag:][all_shingles[lag:] == all_shingles[:-lag]],
            return_counts=True,
        )
        unreported, positions_per_doc = np.ones(len(frequent), bool), []
        for shingles in shingle_sets:
            positions = find_sorted_positions(frequent, shingles)
            positions = positions[positions >= 0]
            positions_per_doc.append(positions[unreported[positions]])
            unreported[positions] = False
        int_list_type = pa.list_(pa.int64())
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "id": batch["id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "least_shared": [
                    similarity.least_shared(len(shingles)) for shingles in shingle_sets
                ],
                "fingerprint": pa.array(
                    [
                        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                        for hashes in shingle_sets
                    ],
                    pa.binary(),
                ),
                "repeated": pa.array(
                    [frequent[idx] for idx in positions_per_doc], int_list_type
                ),
                "holders": pa.array(
                    [excess_counts[idx] + lag for idx in positions_per_doc],
                    int_list_type,
                ),
                "slots": pa.array([top_slots, *null_padding], int_list_type),
                "uses": pa.array(
                    [word_counts[top_slots], *null_padding], int_list_type
                ),
            }
        )


def _find_frequent_shingles(stats: DataFrame) -> _FrequentShingles:
    """Collect the most frequent reported shingles, up to ``_MAX_FREQUENT_SHINGLES``."""
    shingle_counts = materialize(
        stats.selectExpr("nvl(id, 0) AS id", "inline(arrays_zip(repeated, holders))")
        .groupBy("repeated")
        .agg(F.sum("holders").alias("holders"), F.min("id").alias("leader"))
    )
    frequency_bin = floor(4 * log2("holders"))
    running_total, cutoff = 0, -1
    for bin_index, count in sorted(
        shingle_counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        running_total += count
        if running_total > _MAX_FREQUENT_SHINGLES:
            cutoff = bin_index
            break
    table = shingle_counts.where(frequency_bin > cutoff).toArrow().sort_by("repeated")
    return _FrequentShingles(*(column.to_numpy() for column in table.columns))


def _compute_word_log_frequencies(stats: DataFrame) -> np.ndarray:
    """Return each hash slot's log-scaled relative frequency as a small non-negative integer."""
    batch_counts = stats.selectExpr("inline(arrays_zip(slots, uses))")
    totals = batch_counts.groupBy("slots").agg(F.sum("uses").alias("uses")).toArrow()
    word_counts = np.bincount(
        totals["slots"].to_numpy(), totals["uses"].to_numpy(), _WORD_SLOTS
    )
    return (
        4 * np.log2(1 + word_counts * _WORD_SLOTS / max(word_counts.sum(), 1))
    ).astype(np.uint16)


def _emit_routing_shingles(
    similarity: JaccardSimilarity,
    frequent: _FrequentShingles,
    commonness: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per routing shingle.

    Frequent shingles carry their precomputed leader and are salted with the document id.
    """
    for batch in filter(len, batches):
        prefixes, prefix_positions = [], []
        for text in batch["text"]:
            word_hashes = _hash_words(text.as_py())
            shingles, scores = similarity.rated_shingles(
                word_hashes, commonness[_to_hash_slots(word_hashes)]
            )
            order = np.argsort(scores, kind="stable")
            shingles, positions = (
                shingles[order],
                find_sorted_positions(frequent.shingles, shingles)[order],
            )
            prefix_length = similarity.routing_count(len(shingles))
            prefix_indices = np.flatnonzero(positions < 0)
            if len(prefix_indices) < prefix_length:
                frequent_indices = np.flatnonzero(positions >= 0)
                rarest_first = np.argsort(
                    frequent.holders[positions[frequent_indices]], kind="stable"
                )
                prefix_indices = np.concatenate(
                    [prefix_indices, frequent_indices[rarest_first]]
                )
            prefixes.append(shingles[prefix_indices[:prefix_length]])
            prefix_positions.append(positions[prefix_indices[:prefix_length]])
        ids = np.repeat(
            batch["id"].to_numpy(), [len(shingles) for shingles in prefixes]
        )
        shingles, positions = np.concatenate(prefixes), np.concatenate(prefix_positions)
        shingles[positions >= 0] += ids[positions >= 0]
        leaders = pa.array(frequent.leaders).take(
            pa.array(positions, mask=positions < 0)
        )
        yield pa.record_batch({"id": ids, "shingle": shingles, "leader": leaders})


def _assign_leaders(
    routing_shingles: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return one row per candidate document and ``leader`` it is assigned to.

    Documents that share a routing shingle take their minimum id as the leader. Matching documents
    share at least ``least_shared`` routing shingles, so each can drop leaders that together account
    for fewer than half that many.
    """
    shingle_window = Window.partitionBy("shingle")
    doc_window = Window.partitionBy("id")
    min_id = F.min("id").over(shingle_window)
    max_id = F.max("id").over(shingle_window)
    return (
        routing_shingles.withColumn(
            "leader", coalesce("leader", when(min_id < max_id, min_id))
        )
        .where("leader IS NOT NULL")
        .groupBy("id", "leader")
        .count()
        .join(representatives, "id")
        .withColumn("shared", F.sum("count").over(doc_window))
        .withColumn(
            "so_far", F.sum("count").over(doc_window.orderBy("count", desc("leader")))
        )
        .where("shared >= least_shared AND 2 * so_far >= least_shared")
        .withColumn("weight", col("n_shingles") + _DOCUMENT_WEIGHT)
        .select(
            "id",
            "copies",
            "weight",
            "leader",
            F.min("leader").over(doc_window).alias("chief"),
        )
    )


def _assign_buckets(leader_assignments: DataFrame, slice_shingles: int) -> DataFrame:
    """Return each document's sorted ``buckets``. A bucket holds the documents of many leaders.

    Each leader is bucketed by the minimum leader of any of its documents. This co-locates the few
    leaders of a near-duplicate group in one bucket, so the group's texts are shuffled only once.
    """
    leader_groups = materialize(
        leader_assignments.groupBy("leader")
        .agg(
            F.count("*").alias("size"),
            F.min("chief").alias("crowd"),
            expr("sum(IF(leader = chief, weight, 0)) AS total"),
        )
        .where("size > 1")
    )
    num_buckets = math.ceil(
        2 * (leader_groups.agg(F.sum("total")).first()[0] or 1) / slice_shingles
    )
    buckets = array_sort(collect_set(pmod(xxhash64("crowd"), lit(num_buckets))))
    return (
        leader_assignments.join(
            broadcast_if_small(leader_groups.select("leader", "crowd")), "leader"
        )
        .groupBy("id")
        .agg(
            *map(expr, ("max(copies) copies", "max(weight) weight")),
            buckets.alias("buckets"),
        )
    )


def _search_tile(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """Index the tile's high slice and query it for matches with each set in the low slice."""
    ids = tile["id"].to_numpy()
    slices = tile["slice"].to_numpy()
    low_slice = tile["low_slice"][0].as_py()
    high_slice = tile["high_slice"][0].as_py()
    pair_mask = build_comparison_mask(tile) & ~_shares_earlier_bucket(tile)
    pair_mask &= (
        (ids[:, None] < ids)
        if low_slice == high_slice
        else (slices == low_slice)[:, None]
    )
    left = [np.empty(0, np.int64)]
    right = [np.empty(0, np.int64)]
    if pair_mask.any():
        shingle_sets = [similarity.shingles(text.as_py()) for text in tile["text"]]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        indexed_rows = np.flatnonzero(pair_mask.any(axis=0))
        indexed_rows = indexed_rows[np.argsort(sizes[indexed_rows])]
        index = InvertedIndex([shingle_sets[row] for row in indexed_rows])
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            matches, overlaps = index.search(
                shingle_sets[row], similarity.required(len(shingle_sets[row]))
            )
            matches = indexed_rows[matches]
            matches = matches[
                pair_mask[row, matches]
                & similarity.links(overlaps, sizes[matches] + sizes[row])
            ]
            left.append(np.full(len(matches), row))
            right.append(matches)
    return build_spanning_forest(tile, [(np.concatenate(left), np.concatenate(right))])


def _shares_earlier_bucket(tile: pa.Table) -> np.ndarray:
    """Return a mask of row pairs that share an earlier bucket and are compared there instead."""
    bucket = tile["bucket"][0].as_py()
    rows_by_bucket = {}
    for row, buckets in enumerate(tile["buckets"].to_pylist()):
        for earlier_bucket in buckets[: buckets.index(bucket)]:
            rows_by_bucket.setdefault(earlier_bucket, []).append(row)
    shares_bucket = np.zeros((len(tile), len(tile)), bool)
    for rows in rows_by_bucket.values():
        shares_bucket[np.ix_(rows, rows)] = True
    return shares_bucket
