"""Detect hot keys and mitigate data skew with range splitting and salting.

A key is hot if it has more rows than one task would receive from a balanced shuffle. Hot keys
cannot outnumber partitions, which bounds everything this module collects or broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from wickline.functions.sql_text import quote_columns
from wickline.workspace import materialize

# Keys with fewer rows than this session setting are never split, as a single task is faster.
MIN_SPLIT_ROWS = "spark.wickline.minSplitRows"
DEFAULT_MIN_SPLIT_ROWS = 100_000

MAX_PARTITIONS = 25_000
BLOCKS_PER_PARTITION = 4

_SAMPLES_PER_PARTITION = 100
_SAMPLES_PER_BLOCK = 16
_BYTES_PER_ROW = 64
_SPLIT_POSITION = "_cut_place"
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys whose row count exceeds the ``share`` threshold."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    share: float

    def match(self) -> Column:
        return expr(
            f"xxhash64({quote_columns(*self.columns)}) IN ({', '.join(map(str, self.hashes))})"
        )


@dataclass(frozen=True)
class SplitPoints:
    """Sorted range boundaries for hot series, each a JSON-encoded key and its order values.

    The points are literals in the query plan, so a row is assigned to the same block on every
    pass and every retry. Spark's built-in range partitioning does not guarantee this.
    """

    hot: HotKeys
    point_type: StructType
    points: tuple[str, ...]

    def with_block(self, rows: DataFrame, block_col: str) -> DataFrame:
        """Add a block ID: the number of split points at or before a hot row, or 0 for other rows.

        Uses a binary search unrolled into one projection per step, so it runs as generated code.
        """
        sort_key = when(self.hot.match(), struct(*self.point_type.names))
        rows = rows.withColumns({_SPLIT_POSITION: sort_key, block_col: lit(0)})
        for bit in reversed(range(max(len(self.points), 1).bit_length())):
            step = 2**bit
            midpoints_json = lit(f"[{','.join(self.points[step - 1 :: 2 * step])}]")
            midpoint = get(
                from_json(midpoints_json, ArrayType(self.point_type)), block_col
            )
            upper_half = when(midpoint <= col(_SPLIT_POSITION), 1).otherwise(0)
            rows = rows.withColumn(block_col, 2 * col(block_col) + upper_half)
        return rows.drop(_SPLIT_POSITION)


def min_split_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SPLIT_ROWS, str(DEFAULT_MIN_SPLIT_ROWS)))


def input_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for all sources of ``rows``; very large if it is unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(rows: DataFrame, *other_dfs: DataFrame) -> bool:
    """Check, without running a job, whether the inputs are too small to need key splitting."""
    total_bytes = sum(map(input_bytes, (rows, *other_dfs)))
    return total_bytes < min_split_rows(rows.sparkSession) * _BYTES_PER_ROW


def reusable(rows: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is too small to need a second pass.

    ``other_dfs`` are tables read alongside ``rows`` that count towards the input size.
    """
    return rows if is_small(rows, *other_dfs) else materialize(rows)


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], threshold: float = 0
) -> HotKeys | None:
    """Estimate the hot keys from a sample. ``threshold`` is a lower bound on their row count.

    An inaccurate estimate affects performance but not correctness.
    """
    keys_df = rows.select(*columns)
    if is_small(keys_df):
        return None
    threshold = max(threshold, min_split_rows(rows.sparkSession))
    fraction = min(1.0, _SAMPLES_PER_PARTITION / threshold)
    top_keys_df = (
        keys_df.sample(fraction=fraction, seed=0)
        .select(xxhash64(*columns).alias("hash"))
        .rollup("hash")
        .count()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .limit(_partition_count(rows.sparkSession) + 1)
    )
    row_counts = {
        key_hash: count / fraction for key_hash, count in top_keys_df.collect()
    }
    threshold = max(
        threshold, _rows_per_task(rows.sparkSession, total=row_counts.pop(None, 0))
    )
    hashes = tuple(
        key_hash for key_hash, row_count in row_counts.items() if row_count > threshold
    )
    return HotKeys(tuple(columns), hashes, threshold) if hashes else None


def plan_split_points(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    threshold: float = 0,
    hot: HotKeys | None = None,
) -> SplitPoints | None:
    """Choose points that split hot series into similar-sized blocks, or None if no key is hot.

    Pass ``hot`` to skip detection when the hot keys are already known.
    """
    hot = hot or find_hot_keys(rows, [key], threshold)
    if hot is None:
        return None
    sort_keys_df = rows.where(hot.match()).select(key, *order)
    rows_per_block = max(1.0, hot.share / BLOCKS_PER_PARTITION)
    stride = min(_SAMPLES_PER_BLOCK, int(rows_per_block))
    sample_df = sort_keys_df.sample(fraction=stride / rows_per_block, seed=0)
    sorted_samples = sort_array(collect_list(struct(key, *order)))
    points = F.filter(sorted_samples, lambda _, index: index % stride == stride - 1)
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    json_points = sample_df.agg(
        transform(points, lambda point: to_json(point, json_options))
    ).first()[0]
    return SplitPoints(hot, sort_keys_df.schema, tuple(json_points))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key, salting the hot keys of ``rows``.

    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return salted_join(rows, lookup_df, on, how, find_hot_keys(rows, on))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot: HotKeys | None,
) -> DataFrame:
    """Perform a ``lookup_join`` with precomputed hot keys."""
    if hot is None:
        return rows.join(lookup_df, list(on), how)
    hot_salt_count = max(BLOCKS_PER_PARTITION, _partition_count(rows.sparkSession))
    salt_count = when(hot.match(), hot_salt_count).otherwise(1).cast("bigint")
    salted_df = rows.withColumn(_SALT, pmod(xxhash64(*rows.columns), salt_count))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def _rows_per_task(spark: SparkSession, total: float) -> float:
    """Estimate the rows per task when ``total`` rows are shuffled without skew."""
    rows_per_partition = total / _partition_count(spark)
    aqe_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if any(spark.conf.get(flag).lower() == "false" for flag in aqe_flags):
        return rows_per_partition
    # AQE coalesces small partitions up to the advisory size while keeping at least one per core.
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    rows_per_core = total / spark.sparkContext.defaultParallelism
    return max(rows_per_partition, min(rows_per_core, size_bytes / _BYTES_PER_ROW))


def _partition_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), MAX_PARTITIONS
    )
