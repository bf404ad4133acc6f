"""Shared similarity join utilities: exact deduplication, bucket tiling and connected components.

A join compares only one representative per group of exact duplicates. Candidate representatives
are assigned to the same bucket, and each bucket is searched tile by tile. A tile emits per-item
edge counts and a spanning forest of its edges, so matching pairs never leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wickline.llm.tables import broadcast_if_small, lookup_table
from wickline.workspace import materialize

TILE_KEY = ("bucket", "low_slice", "high_slice")
FOREST_SCHEMA = "id bigint, root bigint, links bigint"

_EDGES_PER_TASK = 2_000_000
_MAX_BROADCAST_EDGES = 500_000
# Buckets with more slices than this are not replicated to their tiles.
_MAX_REPLICATED_SLICES = 4


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Add the minimum ``id`` per ``fingerprint`` as ``representative`` and the count as ``copies``.

    An item with a null id or fingerprint forms its own group. Duplicate ids are counted once.
    """
    items = items.withColumn(
        "fingerprint", when(col("id").isNotNull(), col("fingerprint"))
    )
    duplicate_groups = (
        items.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("representative"), count_distinct("id").alias("copies"))
        .where("copies > 1")
    )
    return items.join(
        lookup_table(duplicate_groups), "fingerprint", "left"
    ).withColumns(
        {
            "representative": expr("nvl(representative, id)"),
            "copies": expr("nvl(copies, 1)"),
        }
    )


def select_representatives(items: DataFrame) -> DataFrame:
    """Filter the output of ``group_exact_duplicates`` to the representatives to be compared."""
    return items.where("fingerprint IS NOT NULL AND id = representative")


def assign_tiles(
    members: DataFrame,
    weight: Column,
    slice_weight: int,
    probe_only: Column | bool = False,
) -> DataFrame:
    """Split each ``bucket`` into slices of about ``slice_weight`` and pair the slices into tiles.

    Each pair of bucket members is selected by ``build_comparison_mask`` in exactly one tile, and a
    tile has at most two slices regardless of bucket size. ``probe_only`` members need not be
    compared with each other, so they get separate slices that are never paired with one another.
    ``members`` is read twice.
    """
    return _replicate_to_tiles(
        _assign_slices(members, weight, slice_weight, probe_only)
    )


def search_tiles(
    members: DataFrame,
    weight: Column,
    slice_weight: int,
    probe_only: Column | bool,
    join_items: Callable[[DataFrame], DataFrame],
    judge: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Tile the members, add item data with ``join_items`` and return the forests from ``judge``.

    Replicating items to all their tiles takes space quadratic in the bucket size. Large buckets are
    instead stored once, one compressed row per slice, and each task reads the slices it compares.
    """
    sliced = materialize(_assign_slices(members, weight, slice_weight, probe_only))
    is_large = expr(f"nvl(home_slices, 1) > {_MAX_REPLICATED_SLICES}")
    tiles = _replicate_to_tiles(
        join_items(broadcast_if_small(sliced.where(~is_large)))
    ).groupBy(*TILE_KEY)
    forests = tiles.applyInArrow(lambda tile: judge(tile), FOREST_SCHEMA)
    if sliced.where(is_large).isEmpty():
        return forests

    slices = join_items(broadcast_if_small(sliced.where(is_large))).groupBy(
        "bucket", "slice"
    )
    serialized = slices.applyInArrow(
        _serialize_slice, "bucket long, slice long, home_slices long, rows binary"
    )
    # Each pair of files becomes one task, which gives about four tasks per core.
    num_files = math.ceil(
        2 * math.sqrt(members.sparkSession.sparkContext.defaultParallelism)
    )
    serialized = materialize(serialized.repartition(num_files, "bucket", "slice"))
    low = serialized.where("slice < home_slices").selectExpr(
        "bucket", "slice low_slice", "rows low"
    )
    high = serialized.selectExpr("bucket high_bucket", "slice high_slice", "rows high")
    join_condition = expr("bucket = high_bucket AND low_slice <= high_slice")
    pairs = low.join(high.hint("shuffle_replicate_nl"), join_condition)
    return forests.union(
        pairs.mapInArrow(partial(_compare_slice_pairs, judge), FOREST_SCHEMA)
    )


def _serialize_slice(rows: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    slice_metadata = rows.select(["bucket", "slice", "home_slices"]).slice(0, 1)
    return slice_metadata.append_column(
        "rows", pa.array([sink.getvalue().to_pybytes()])
    )


def _compare_slice_pairs(
    judge: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            [pair] = batch.slice(row_idx, 1).to_pylist()
            sides = (
                ["low"] if pair["low_slice"] == pair["high_slice"] else ["low", "high"]
            )
            tile = pa.concat_tables(
                pa.ipc.open_stream(pair[side]).read_all() for side in sides
            )
            for name in ("low_slice", "high_slice"):
                tile = tile.append_column(name, pa.repeat(pair[name], len(tile)))
            yield from judge(tile).to_batches()


def _assign_slices(
    members: DataFrame, weight: Column, slice_weight: int, probe_only: Column | bool
) -> DataFrame:
    """Add each member's ``slice``, to be compared with the bucket's first ``partners`` slices."""
    probe_only = lit(probe_only)
    member_hash = xxhash64("id", "bucket")
    build_slices = col("home_slices")
    probe_slices = col("visitor_slices")

    def count_slices(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / slice_weight)

    bucket_sizes = members.groupBy("bucket").agg(
        (F.sum(weight) > slice_weight).alias("crowded"),
        count_slices(~probe_only).alias("home_slices"),
        count_slices(probe_only).alias("visitor_slices"),
    )
    slice_id = when(
        probe_only, build_slices + pmod(member_hash, probe_slices)
    ).otherwise(pmod(member_hash, build_slices))
    num_paired_slices = nvl(
        when(probe_only, build_slices).otherwise(build_slices + probe_slices), lit(1)
    )
    return (
        members.join(lookup_table(bucket_sizes.where("crowded")), "bucket", "left")
        .where(num_paired_slices > 0)
        .withColumns({"slice": nvl(slice_id, lit(0)), "partners": num_paired_slices})
        .drop("crowded", "visitor_slices")
    )


def _replicate_to_tiles(sliced: DataFrame) -> DataFrame:
    return (
        sliced.withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumn("low_slice", least("slice", "other"))
        .withColumn("high_slice", greatest("slice", "other"))
        .drop("home_slices", "partners", "other")
    )


def build_comparison_mask(tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix of the row pairs that this tile is responsible for comparing."""
    slices = tile["slice"].to_numpy()
    if tile["low_slice"][0] == tile["high_slice"][0]:
        return ~np.eye(len(slices), dtype=bool)
    return slices[:, None] != slices


def build_spanning_forest(
    tile: pa.Table, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Build a tile's spanning forest from batches of edges ``(left[i], right[i])``.

    Each edge must appear only once. Every row with an edge gets its component's ``root``, and the
    sum of its neighbours' ``copies`` as ``links``.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    root = np.arange(len(ids))
    degrees = np.zeros(len(ids))
    for left, right in edge_batches:
        degrees += np.bincount(left, copies[right], len(ids))
        degrees += np.bincount(right, copies[left], len(ids))
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    has_edges = degrees > 0
    return pa.table(
        {
            "id": ids[has_edges],
            "root": ids[root[has_edges]],
            "links": degrees[has_edges].astype(np.int64),
        }
    )


def build_connectivity_forests(
    members: DataFrame,
    weight: Column,
    slice_weight: int,
    search: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Build forests with the same components as a full tile search, but without its edge counts.

    ``search(members, probe_only)`` tiles the members and returns their forests. The first pass
    compares all members of a bucket with a random sample the size of one slice, which connects a
    large cluster of near-duplicates in linear time. The second pass compares the unsampled members,
    skipping pairs where both are already in the bucket's largest component.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        ceil(F.sum(weight) / slice_weight).alias("slices")
    )
    members = members.join(
        lookup_table(bucket_sizes.where("slices > 1")), "bucket", "left"
    )
    is_unsampled = expr("pmod(xxhash64(bucket, id), nvl(slices, 1)) > 0")
    forests = search(members, is_unsampled)
    unsampled = members.where(is_unsampled)
    if unsampled.isEmpty():
        return forests
    components = connected_components(materialize(forests.select("id", "root")))
    unsampled = unsampled.join(components, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    unsampled = materialize(unsampled)
    counts = unsampled.groupBy("bucket", "root").count()
    largest = counts.groupBy("bucket").agg(
        expr("max_by(root, struct(count, root)) AS largest")
    )
    remaining_forests = search(
        unsampled.join(lookup_table(largest), "bucket"), expr("root = largest")
    )
    return remaining_forests.unionByName(components, allowMissingColumns=True)


def with_components(items: DataFrame, forests: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` by merging the forests of all tiles.

    ``items`` is the output of ``group_exact_duplicates``.
    """
    forests = materialize(forests)
    linked_nodes = (
        forests.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(forests.select("id", "root")), "id", "full")
        .withColumnRenamed("id", "representative")
    )
    return items.join(lookup_table(linked_nodes), "representative", "left").withColumns(
        {
            "n_links": expr("copies - 1 + nvl(links, 0)"),
            "component_id": coalesce("root", "representative"),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(id, root)``, label each node with its component's minimum id as ``root``.

    The minimum node itself is omitted. A node's parent is its smallest neighbour. Each iteration
    points nodes at their grandparents and moves their other edges to their parents, so path lengths
    halve and the edge count never grows. It converges when every component is a star. Each
    iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = _orient_edges(edges.withColumn("moved", lit(True)))
    while True:
        edge_count, changed = edges.agg(count("*"), bool_or("moved")).first()
        if not changed:
            return edges.drop("moved")
        parents = edges.groupBy("id").agg(F.min("root").alias("parent"))
        parents = (
            broadcast(parents)
            if edge_count <= _MAX_BROADCAST_EDGES
            else materialize(parents)
        )
        reparented = (
            edges.join(parents, "id")
            .join(parents.toDF("root", "above"), "root", "left")
            .selectExpr(
                "IF(root = parent, id, parent) AS id",
                "nvl(above, root) AS root",
                "root != parent OR above IS NOT NULL AS moved",
            )
        )
        deduplicated = (
            _orient_edges(reparented)
            .groupBy("id", "root")
            .agg(bool_or("moved").alias("moved"))
        )
        edges = materialize(
            deduplicated.coalesce(max(parallelism, edge_count // _EDGES_PER_TASK))
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("id != root").selectExpr(
        "greatest(id, root) AS id", "least(id, root) AS root", "moved"
    )
