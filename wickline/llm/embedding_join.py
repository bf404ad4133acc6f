"""Exact near-duplicate detection for embeddings, using a pigeonhole join over subspaces.

Unit vectors with cosine similarity ``c`` have a squared distance of ``2 - 2c``. When split into
``m`` blocks, two similar vectors must be within ``1 / m`` of that bound in at least one block. A
random rotation first spreads the variance evenly across blocks. Each block is range-joined on a
grid, and a pair is verified on the original vectors in the first block where it is a candidate.

Large labels are partitioned by the cells of a coarse grid in each block. Smaller labels need less
replication if their slices are paired directly and each task joins all blocks. In both cases a
task holds at most two slices and range-joins them on a finer local grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    lit,
    log2,
    size,
    struct,
    when,
    xxhash64,
)

from wickline.llm.linkage import (
    FOREST_SCHEMA,
    TILE_KEY,
    group_exact_duplicates,
    select_representatives,
    build_spanning_forest,
    assign_tiles,
    with_components,
)
from wickline.llm.tables import lookup_table
from wickline.workspace import materialize

# Rotated unit vectors are quantized at this scale. Squared distances are then integers that
# float32 represents exactly, so all tasks agree on which block finds a pair.
_QUANTIZATION_SCALE = 2000
# Both operands of the rotation are quantized at this scale, which makes their product exact.
_ROTATION_SCALE = 2.0**24
# Grid cell width as a multiple of the radius. Each grid axis roughly halves the rows per cell.
_CELL_RADII = 6
# Approximate replication factor per block on the coarse grid.
_COPIES_PER_BLOCK = 6
# Vectors with more dimensions than this count as multiple rows when sizing slices.
_ROW_DIMENSIONS = 64
# Per task: the target rows per cell, and the maximum number of distances in memory at once.
_CELL_ROWS = 256
_PAIRS_PER_BATCH = 1 << 19

_VALID_VECTOR_FILTER = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)
"""


@dataclass(frozen=True)
class Subspaces:
    """Splits rotated vectors into blocks of ``block_size`` dimensions."""

    threshold: float
    block_size: int
    seed: int

    def block_count(self, dimensions: int) -> int:
        return -(-dimensions // self.block_size)

    def radius(self, dimensions: int) -> int:
        """Return the per-block search radius in quantized units, allowing for rounding error."""
        max_sq_distance = (2 - 2 * self.threshold) / self.block_count(dimensions)
        return (
            math.ceil(
                _QUANTIZATION_SCALE * math.sqrt(max_sq_distance)
                + math.sqrt(self.block_size)
            )
            + 1
        )

    def project(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Return the quantized coordinates for each block. Rows are projected independently."""
        dimensions = matrix.shape[1]
        num_blocks = self.block_count(dimensions)
        normalized = np.rint(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True) * _ROTATION_SCALE
        )
        rotated = normalized @ _build_rotation_matrix(
            dimensions, num_blocks * self.block_size, self.seed
        )
        return np.hsplit(
            np.rint(rotated / _ROTATION_SCALE**2 * _QUANTIZATION_SCALE).astype(
                np.float32
            ),
            num_blocks,
        )


class _CandidatePairs(NamedTuple):
    """Pairs of ``left`` and ``right`` row indices, selected by the boolean mask ``due``."""

    left: np.ndarray
    right: np.ndarray
    due: np.ndarray

    def where(self, condition: np.ndarray) -> _CandidatePairs:
        mask = self.due & condition
        rows, columns = mask.any(axis=1), mask.any(axis=0)
        return _CandidatePairs(
            self.left[rows], self.right[columns], mask[rows].compress(columns, 1)
        )


def assign_grid_cells(
    points: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign points to grid cells, returning row indices, cell ids and replica flags.

    Each point has one home cell and is replicated to the later cells within its radius. Any two
    points within the radius therefore share exactly one cell that is home to at least one of them.
    """
    cell_width = _CELL_RADII * radius
    home_cells, cell_offsets = np.divmod(points.astype(np.int64), cell_width)
    rows = np.arange(len(points))
    cell_ids, sq_distances = np.zeros((2, len(points)), np.int64)
    is_replica = np.zeros(len(points), bool)
    for axis in range(points.shape[1]):
        offset = cell_offsets[rows, axis]
        step = np.where(2 * offset < cell_width, -1, 1)
        neighbor_sq_distances = (
            sq_distances + np.where(step < 0, offset + 1, cell_width - offset) ** 2
        )
        should_replicate = (neighbor_sq_distances <= radius**2) & (
            is_replica | (step > 0)
        )
        cell_ids = cell_ids * (2 * _QUANTIZATION_SCALE + 5) + home_cells[rows, axis]
        cell_ids = np.concatenate([cell_ids, (cell_ids + step)[should_replicate]])
        sq_distances = np.concatenate(
            [sq_distances, neighbor_sq_distances[should_replicate]]
        )
        is_replica = np.concatenate([is_replica, should_replicate[should_replicate]])
        rows = np.concatenate([rows, rows[should_replicate]])
    return rows, cell_ids, is_replica


def cluster_by_embedding(
    vectors: DataFrame,
    threshold: float = 0.98,
    block_size: int = 8,
    slice_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors with the same ``label`` and a float64 cosine of at least ``threshold``.

    For each input row (``vec_id``, ``embedding``, ``label``), return ``vec_id``, ``n_links`` (the
    number of other directly linked ids), ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether the row has that id).

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has
    a null label or id. Rows with a null id are kept and get a null component. Vectors of different
    lengths are never linked. Duplicate rows count as one vector and get the same result; different
    vectors that share an id have their links merged. Each task holds about twice ``slice_rows``
    vectors. ``slice_rows``, ``block_size`` and ``seed`` do not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1: {threshold}")
    hashes = struct(
        xxhash64("label", "embedding"), xxhash64("embedding", "label", lit(1))
    )
    items = group_exact_duplicates(
        vectors.select(
            col("vec_id").cast("bigint").alias("id"),
            "embedding",
            "label",
            when(expr(_VALID_VECTOR_FILTER), hashes).alias("fingerprint"),
        )
    )
    space = struct("label", size("embedding").alias("dimensions")).alias("space")
    representatives = materialize(
        select_representatives(items)
        .select("id", "copies", space, "embedding")
        .distinct()
    )
    subspaces = Subspaces(threshold, block_size, seed)
    weight = greatest(col("space.dimensions") / _ROW_DIMENSIONS, lit(1))
    members = _assign_buckets(representatives, subspaces, weight / slice_rows)
    tiles = (
        assign_tiles(members, weight, slice_rows, col("visitor"))
        .drop("space")
        .groupBy(*TILE_KEY)
    )
    forests = tiles.applyInArrow(
        lambda tile: build_spanning_forest(tile, _find_verified_pairs(subspaces, tile)),
        FOREST_SCHEMA,
    )
    return with_components(items, forests).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _assign_buckets(
    vectors: DataFrame, subspaces: Subspaces, slice_fraction: Column
) -> DataFrame:
    """Return one row per vector and ``bucket``: its whole ``space``, or grid cells within it."""
    num_blocks = ceil(col("space.dimensions") / subspaces.block_size)
    large_spaces = lookup_table(
        vectors.groupBy("space")
        .agg(F.sum(slice_fraction).alias("slices"))
        .where(col("slices") > _COPIES_PER_BLOCK * num_blocks)
        .select("space", ceil(log2("slices")).alias("axes"))
    )
    schema = f"{vectors.schema.toDDL()}, block int, cell bigint, visitor boolean"
    large_space_vectors = vectors.join(large_spaces, "space").select(
        *vectors.columns, "axes"
    )
    return (
        large_space_vectors.mapInArrow(partial(_replicate_to_cells, subspaces), schema)
        .unionByName(
            vectors.join(large_spaces, "space", "left_anti"), allowMissingColumns=True
        )
        .fillna(False, "visitor")
        .withColumn("bucket", struct("space.*", "block", "cell"))
        .drop("block", "cell")
    )


@lru_cache(maxsize=4)
def _build_rotation_matrix(dimensions: int, padded: int, seed: int) -> np.ndarray:
    """Build a quantized random projection into ``padded`` dimensions that preserves distances."""
    gaussian = np.random.default_rng(seed).standard_normal((padded, dimensions))
    q, r = np.linalg.qr(gaussian)
    return np.rint(q * np.sign(np.diag(r)) * _ROTATION_SCALE).T


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled exactly, by a power of two, so its squared norm cannot overflow or underflow.
    """
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _replicate_to_cells(
    subspaces: Subspaces, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for num_axes, batch in _batch_by_grid(batches):
        matrix = _to_scaled_matrix(batch["embedding"])
        for block, points in enumerate(subspaces.project(matrix)):
            rows, cell_ids, is_replica = assign_grid_cells(
                points[:, :num_axes], subspaces.radius(matrix.shape[1])
            )
            yield (
                batch.take(rows)
                .append_column("block", pa.array(np.full(len(rows), block, np.int32)))
                .append_column("cell", pa.array(cell_ids))
                .append_column("visitor", pa.array(is_replica))
            )


def _batch_by_grid(
    batches: Iterator[pa.RecordBatch], batch_size: int = 1024
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield small batches grouped by vector length and ``axes``, each with its number of axes."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        grid_keys = np.column_stack([batch["axes"].to_numpy(), lengths.to_numpy()])
        for grid_key in np.unique(grid_keys, axis=0):
            group = batch.drop_columns("axes").filter(
                (grid_keys == grid_key).all(axis=1)
            )
            for start in range(0, len(group), batch_size):
                yield grid_key[0], group.slice(start, batch_size)


def _find_verified_pairs(
    subspaces: Subspaces, tile: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the verified row pairs assigned to this tile, in batches of bounded size."""
    matrix = _to_scaled_matrix(tile["embedding"])
    tile_block = tile["bucket"][0]["block"].as_py()
    ids, slices, is_replica = (
        tile[name].to_numpy() for name in ("id", "slice", "visitor")
    )
    blocks = subspaces.project(matrix)
    radius = subspaces.radius(matrix.shape[1])
    norms = np.linalg.norm(matrix, axis=1)
    is_cross_slice = tile["low_slice"][0] != tile["high_slice"][0]

    def is_assigned_to_tile(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        slice_mask = (slices[left, None] != slices[right]) == is_cross_slice
        return (
            slice_mask
            & (ids[left, None] != ids[right])
            & ~(is_replica[left, None] & is_replica[right])
        )

    for block in range(len(blocks)) if tile_block is None else [tile_block]:
        for pairs in _range_join(blocks[block], radius):
            pairs = pairs.where(is_assigned_to_tile(pairs.left, pairs.right))
            for prev_block in blocks[:block]:
                pairs = pairs.where(
                    ~_is_within_radius(
                        prev_block[pairs.left], prev_block[pairs.right], radius
                    )
                )
            left, right, mask = pairs
            if mask.size:
                cosines = (
                    matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
                )
                rows, columns = np.nonzero(mask & (cosines >= subspaces.threshold))
                yield left[rows], right[columns]


def _range_join(points: np.ndarray, radius: int) -> Iterator[_CandidatePairs]:
    """Yield each pair of points within ``radius`` once, using a grid on the block's last axes."""
    num_axes = ((len(points) - 1) // _CELL_ROWS).bit_length()
    rows, cell_ids, is_replica = assign_grid_cells(
        points[:, ::-1][:, :num_axes], radius
    )
    order = np.lexsort((is_replica, cell_ids))
    for cell in np.split(order, np.flatnonzero(np.diff(cell_ids[order])) + 1):
        members = rows[cell]
        num_home_rows = np.count_nonzero(~is_replica[cell])
        if not num_home_rows:
            continue
        step = max(_PAIRS_PER_BATCH // num_home_rows, 1)
        for start in range(0, len(members), step):
            left = members[start : start + step]
            right = members[: min(num_home_rows, start + step)]
            pairs = _CandidatePairs(
                left, right, np.tri(len(left), len(right), start - 1, bool)
            )
            pairs = pairs.where(_is_within_radius(points[left], points[right], radius))
            if pairs.due.size:
                yield pairs


def _is_within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    sq_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return sq_norm_sums - (2 * left) @ right.T <= radius**2
