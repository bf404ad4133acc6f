"""Mix sources to target weights using pivotal dependent rounding.

A source's target sets the expected number of copies of each of its documents, such as 1.4. The
pivotal method (Deville and Tillé, 1998) rounds these counts in pairs, randomly shifting the word
allocation between two documents until one count is an integer. This preserves each document's
expected copies and the pair's total word count. Fractional remainders from small groups are merged
in a tree reduction, leaving at most one fractional document per source regardless of its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    shiftrightunsigned,
    signum,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wickline.llm.tables import broadcast_if_small, doc_key, to_keyed_docs, lookup_table
from wickline.workspace import materialize

_NON_SPACE = r"[^\x20\x09-\x0D]+"
# Decimal sums are order-independent, so reruns produce identical targets.
_EXACT_SUM = "decimal(38, 20)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources, in code point order with nulls last.

    Sources are ranked within range partitions, so this scales to one source per document.
    """
    sources = (
        docs.select("source").distinct().repartitionByRange(asc_nulls_last("source"))
    )
    sources = materialize(sources.withColumn("range", spark_partition_id()))
    sizes = dict(sources.groupBy("range").count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0))),
    ]
    local_rank = row_number().over(
        Window.partitionBy("range").orderBy(asc_nulls_last("source"))
    )
    position = (
        get(lit([offset % len(cycle) for offset in offsets]), col("range"))
        + local_rank
        - 1
    )
    weight = get(lit([float(weight) for weight in cycle]), position % len(cycle))
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute each document's copy count in the mix. ``weights`` has ``source`` and ``weight``.

    A document's ``size`` is its word count. ``budget`` times the total word count is allocated to
    sources by weight. Each ``target`` is capped at ``max_repeats`` times its ``source_size``, and
    the excess is redistributed by weight. A source's ``taken`` word count is within half a document
    of its target. The result also has ``doc_key``, ``doc_id``, ``source`` and ``copies``. It
    depends on ``seed`` and ``fan_in`` (the reduction tree's node size), but not on partitioning.

    A null source is treated as its own source. Sources without a positive weight and texts that are
    null or blank are never sampled. Rows with the same id, text and source are deduplicated into
    one result row and counted in ``n_rows``. A null id is treated like any other id.
    """
    if budget < 0 or max_repeats <= 0 or fan_in < 2:
        raise ValueError(
            "need a budget from 0, positive max_repeats and a fan_in from 2"
        )
    word_count = coalesce(regexp_count("text", lit(_NON_SPACE)), lit(0)).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            doc_key().alias("doc_key"),
            struct("source").alias("origin"),
            word_count.alias("size"),
        )
        .groupBy("doc_key", "origin", "size")
        .agg(count("*").alias("n_rows"))
    )
    sources = _allocate_source_targets(doc_sizes, weights, budget, max_repeats)
    expected_copies = least(
        try_divide("target", "source_size"), lit(float(max_repeats))
    )
    num_leaves = ceil(col("documents") / fan_in)
    pending = (
        doc_sizes.join(broadcast_if_small(sources), "origin")
        .withColumn("copies", when(col("size") > 0, expected_copies).otherwise(0.0))
        .withColumn("node", pmod(xxhash64(lit(seed), "doc_key"), num_leaves))
        .drop("documents")
    )
    levels = []
    max_pending = sources.agg(F.max("documents")).first()[0] or 0
    while max_pending > 1:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), lit(len(levels)), "doc_key"), 11
        )
        with_draws = pending.withColumn("draw", hash_bits / float(1 << 53))
        level = materialize(
            with_draws.groupBy("origin", "node").applyInArrow(
                _apply_pivotal_rounding, with_draws.schema
            )
        )
        levels.append(level.where("copies = floor(copies)").drop("draw"))
        pending = level.where("copies != floor(copies)").drop("draw")
        pending = pending.withColumn("node", expr(f"node div {fan_in:d}"))
        max_pending = -(-max_pending // fan_in)
    return (
        reduce(DataFrame.unionByName, levels, pending)
        .withColumn("copies", F.round("copies").cast("bigint"))
        .selectExpr(
            *("doc_key", "doc_key.doc_id", "size", "source_size", "target"),
            *("size * copies AS taken", "origin.source", "copies", "n_rows"),
        )
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **settings: float) -> DataFrame:
    """Return the mixed corpus, with documents repeated per ``plan_mix`` and numbered in ``copy``.

    All columns of ``docs`` are preserved, except that an existing ``copy`` column is overwritten.
    """
    plan = plan_mix(docs, weights, **settings).where("copies > 0")
    copy_counts = lookup_table(
        plan.selectExpr("doc_key", "struct(source) AS origin", "copies", "n_rows")
    )
    keyed_docs = to_keyed_docs(docs).withColumn(
        "origin", struct(col("doc.source").alias("source"))
    )
    join_keys = ["doc_key", "origin"]
    duplicates = copy_counts.where("n_rows > 1")
    sampled = keyed_docs.join(copy_counts.where("n_rows = 1"), join_keys)
    if not duplicates.isEmpty():
        sampled = sampled.union(
            keyed_docs.join(duplicates, join_keys).dropDuplicates(join_keys)
        )
    return (
        sampled.withColumn("copy", expr("explode(sequence(1, copies))"))
        .select(col("doc").withField("copy", col("copy")).alias("doc"))
        .select("doc.*")
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the word budget by water-filling: in proportion to weight, up to each source's cap.

    Each iteration redistributes the budget left over by capped sources. The resulting scale (words
    per unit of weight) is never an overestimate, and is exact once no more sources reach their cap.
    """
    weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("cap", signum("weight") * col("source_size") * max_repeats)
    )
    scale = 0.0
    scale_at_cap = try_divide("cap", "weight")
    while True:
        capped_words = when(scale_at_cap <= scale, col("cap")).otherwise(0)
        remaining_words, uncapped_weight, next_cap_scale = sources.agg(
            budget * F.sum("source_size")
            - F.sum(capped_words.cast(_EXACT_SUM)).cast("double"),
            F.sum(when(scale_at_cap > scale, col("weight").cast(_EXACT_SUM))).cast(
                "double"
            ),
            F.min(when(scale_at_cap > scale, scale_at_cap)),
        ).first()
        if uncapped_weight:
            scale = max(scale, remaining_words / uncapped_weight)
        if not uncapped_weight or scale <= next_cap_scale:
            target = when(scale_at_cap <= scale, col("cap")).otherwise(
                scale * col("weight")
            )
            return sources.select(
                "origin", "documents", "source_size", target.alias("target")
            )


def _apply_pivotal_rounding(node: pa.Table) -> pa.Table:
    """Round ``copies`` for all but at most one row of a node, preserving the total word count."""
    sort_keys = [("doc_key.text_hash", "ascending"), ("doc_key.doc_id", "ascending")]
    node = node.take(pc.sort_indices(node.flatten(), sort_keys))
    sizes, copies, draws = (
        node[name].to_pylist() for name in ("size", "copies", "draw")
    )
    pivot = None
    for row, draw in enumerate(draws):
        if copies[row].is_integer():
            continue
        if pivot is not None:
            copies[pivot], copies[row] = _round_pair(
                copies[pivot], sizes[pivot], copies[row], sizes[row], draw
            )
        if pivot is None or copies[pivot].is_integer():
            pivot = None if copies[row].is_integer() else row
    return node.set_column(
        node.schema.get_field_index("copies"), "copies", pa.array(copies)
    )


def _round_pair(
    first_copies: float,
    first_size: int,
    second_copies: float,
    second_size: int,
    draw: float,
) -> tuple[float, float]:
    """Round one of two fractional copy counts without bias, preserving their total word count."""
    first_floor = first_copies // 1
    second_floor = second_copies // 1
    first_words = (first_copies - first_floor) * first_size
    pooled_words = first_words + (second_copies - second_floor) * second_size
    lower = max(0.0, pooled_words - second_size)
    upper = min(pooled_words, first_size)
    if draw * (upper - lower) < first_words - lower:
        remainder = min((pooled_words - upper) / second_size, 1.0)
        return first_floor + upper / first_size, second_floor + remainder
    remainder = min(lower / first_size, 1.0)
    return (
        first_floor + remainder,
        second_floor + min(pooled_words, second_size) / second_size,
    )
