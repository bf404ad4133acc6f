"""Helpers for joining lookup tables to large tables and filter results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from wickline.workspace import materialize

BROADCAST_BYTES_KEY = "spark.wickline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 24
# Maximum number of 64-bit words in a Bloom filter.
_BLOOM_FILTER_WORDS = 1 << 19

# A run of letters, marks and digits in any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame fits the ``BROADCAST_BYTES_KEY`` limit.

    Larger DataFrames get a sort-merge join hint, so adaptive query execution can handle skew.
    """
    return df.hint("broadcast" if _fits_broadcast(df) else "merge")


def _fits_broadcast(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            row_bytes += coalesce(octet_length(df[field.name].cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a size-based hint for joining it to a larger table."""
    return broadcast_if_small(materialize(df))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose ``key`` may be in ``keys_df`` and the rest.

    The keys are broadcast as a Bloom filter whose size is bounded regardless of the key count.
    The false positive rate is about 3% for one million keys.
    """
    slot = expr(f"pmod(shiftright(xxhash64({key}), 6), {_BLOOM_FILTER_WORDS})")
    bit = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    masks = broadcast(
        keys_df.groupBy(slot.alias("_slot")).agg(bit_or(bit).alias("_mask"))
    )
    might_contain = (slot == col("_slot")) & (bit.bitwiseAND(col("_mask")) != 0)
    return df.join(masks, might_contain, "left_semi"), df.join(
        masks, might_contain, "left_anti"
    )


def doc_key() -> Column:
    """Build a document join key that tolerates null or reused ids. Duplicate rows share a key."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest the original columns in a ``doc`` struct to avoid name clashes."""
    return docs.select(doc_key().alias("doc_key"), struct("*").alias("doc"))


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_key``, preserving all document columns."""
    keys = materialize(excluded.select("doc_key").distinct())
    if _fits_broadcast(keys):
        return (
            to_keyed_docs(docs)
            .join(broadcast(keys), "doc_key", "left_anti")
            .select("doc.*")
        )
    candidates, unmatched = split_by_bloom_filter(to_keyed_docs(docs), keys, "doc_key")
    false_positives = candidates.join(keys.hint("merge"), "doc_key", "left_anti")
    return unmatched.unionByName(false_positives).select("doc.*")


def bounded_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample rows with the ``size`` lowest ``doc_id`` hashes, independent of partitioning."""
    id_hash = xxhash64(lit(seed), "doc_id")
    lowest_hashes = (
        df.select(id_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    return df.where(id_hash <= lit(lowest_hashes.agg(F.max("draw")).first()[0]))
